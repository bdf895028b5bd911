"""Head-to-head match analytics on Spark.

From a table of match results the library builds every pair's running
history and per-match features, summarises records by surface, trains one
boosted-tree classifier per pair and surface across the cluster, keeps the
models in a snapshot store and scores win probabilities for every pair or for
a table of requested matchups.
"""

__version__ = "0.1.0"
