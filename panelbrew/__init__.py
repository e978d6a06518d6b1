"""panelbrew: Spark-native exploration and feature preparation for beverage sales panels.

The library profiles and audits staging tables (sales history, customer master, district
demographics, macro indicators), summarises distributions, enriches sales with dimension
data and builds per-customer monthly time-series features. Every operator takes and
returns Spark DataFrames built from Spark SQL expressions, so the heavy work stays on the
cluster and only small summaries ever reach the driver.
"""

__version__ = "0.1.0"
