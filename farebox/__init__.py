"""farebox: taxi and for-hire trip analytics on Spark.

Loads landed monthly trip files into typed, partitioned and clustered Parquet tables, stages the
trip families into dimension and fact tables, reports on revenue, demand, routes and tips, and trains
and applies a tip model. Every operation is a function from DataFrames to DataFrames built on the
DataFrame, SQL, Structured Streaming and MLlib APIs, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
