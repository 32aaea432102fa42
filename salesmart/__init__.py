"""salesmart: Spark jobs for a food wholesaler's order, delivery and sales-force data.

The package replicates operational tables incrementally, builds an order fact and a
customer dimension, produces sales-rep and customer reports, fits revenue-per-vehicle
regressions, loads paged training-platform results, and digests job logs. Every job
is a DataFrame plan over Parquet or catalog tables; nothing is collected except small
lists of days, model coefficients and counters.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
