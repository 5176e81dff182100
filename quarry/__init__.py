"""quarry: structure mining on Spark DataFrames.

Three workloads, each a set of plain functions from DataFrames to DataFrames:

* frequent itemsets over baskets (level-wise Apriori, SON, FP-growth),
* low-rank factorization of rating matrices (ridge ALS and coordinate-descent UV),
* CURE clustering of point sets (exact single linkage, scattered representatives).

``quarry.plans`` holds ready-made jobs that read the raw tables of a data folder and run
those operators end to end; ``quarry.streaming`` keeps some of the results current while
rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
