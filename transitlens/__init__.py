"""transitlens: behavioural segmentation and table profiling on Spark DataFrames.

The library turns metro gate taps or a delivered weekly activity pivot into
per-card weekday-by-hour vectors, scores or clusters them, and reports each
segment's size and mean week.  Supporting operators clean and profile wide
delimited tables, build histograms and quantiles, normalise vectors and fit
logistic regressions.  Every operator takes and returns Spark DataFrames so
that Catalyst plans the work; only model-sized values reach the driver.
"""

__version__ = "0.1.0"
