"""Structured Streaming jobs: loading landed documents once, folding station lists into
the history, and keeping the availability and weather marts current as readings and
forecasts arrive, late ones included. Every job keeps its progress in a checkpoint, runs
what is available and stops, and ends with the same tables as the batch jobs."""
