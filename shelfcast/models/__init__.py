"""Sales forecasters, implemented as Spark ML estimators that train on the full distributed dataset.

Training data stays on the executors. Only aggregates, split decisions and weights are transferred.
"""
