"""Generic DataFrame operators: ordered picks, sequence deltas, sized joins, type-2 history,
data checks, statistics and child tables. Each takes column names, so the domain plans in
:mod:`dockflow.plans` bind them to stations and forecasts."""
