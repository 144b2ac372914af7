"""Preparing text for training language models: counting tokens, cleaning, removing
repeats, decontaminating, packing and writing token ids. Nothing else in the library
imports this subpackage."""
