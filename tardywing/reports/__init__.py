"""Flight reports. Each reduces the flights in one partial aggregation; window functions run only on aggregated rows."""
