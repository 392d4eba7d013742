"""Sales analytics over a star schema of sales, products and customers, on Spark.

Every report is a function from DataFrames to a DataFrame built from built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join and aggregation strategy. :mod:`starsight.jobs` wraps each report as a job that reads a
folder of Parquet tables.
"""

__all__ = ["jobs", "session"]
