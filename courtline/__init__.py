"""courtline: basketball results and bookmaker point-spread analytics on Apache Spark.

The package turns landed bookmaker odds snapshots and team game logs into keyed
tables, builds leakage-safe team form features, evaluates margin predictors on
walk-forward folds and measures how far each bookmaker's line misses the result.
Every public function takes and returns Spark DataFrames; nothing is collected
to the driver except scalars (counts, fold boundaries, model coefficients).
"""

__version__ = "0.1.0"
