"""DataFrame-in, DataFrame-out operators: cleaning, profiling, per-segment statistics,
data quality, business reports, estimates, record linkage, geography, models and merges."""
