"""Models fitted on Spark: standardisation, PCA and an isolation forest.

Fitting reduces the data to small, bounded parameters (feature moments, a
13 x 13 covariance, at most 100 trees of at most 511 nodes) with distributed
aggregates; scoring applies them row by row without a shuffle.
"""
