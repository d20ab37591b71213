"""Regularised gradient-boosted regression trees (Chen and Guestrin, 2016), trained on Spark.

Spark ML's ``GBTRegressor`` has no leaf penalty and no minimum total gain, and it does not shrink
its first tree, so it cannot fit these models. Training here has three steps:

1. ``binning`` finds each feature's thresholds and aggregates the rows into *cells*, one per
   combination of bins. A cell's row count and label sum are sufficient statistics for squared
   error, and the number of cells plateaus as the row count grows.
2. ``growing`` splits large nodes using histograms aggregated across all partitions.
3. It then shuffles the cells by node, so that tasks build the small nodes' subtrees in parallel
   (Panda et al., 2009). A deep tree therefore takes a few Spark stages instead of one job per level.

``estimator`` is the Spark ML interface, ``search`` tunes hyperparameters, and ``node_tables``
scores models supplied as tables.
"""
