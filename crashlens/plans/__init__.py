"""Query plans: the crash analyses, profiles, time series and table-building jobs."""
