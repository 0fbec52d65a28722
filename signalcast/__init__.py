"""signalcast: forecast the change of one time series from the recent history of another, on Spark.

The library cleans raw signal and price feeds, derives lag and rolling features per series,
splits by time, trains and evaluates random-forest regressors with MLlib, produces diagnostic
tables and scores tables or streams with a saved model bundle.  Every step is a function from
DataFrames to DataFrames so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
