"""Marketplace analytics on Spark.

The library turns the raw extracts of an online marketplace (order headers, units sold, buyers,
sellers, products, payments, reviews, geography, returns and campaigns) into a star schema and
answers business questions about sales, customers, sellers, products and logistics.

Every query is a lazy function from DataFrames to a DataFrame built from Spark SQL built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the shuffles; the same code
runs on a laptop and on a cluster. Each query also has a runner taking ``(spark, root)`` where
``root`` is a folder holding one Parquet dataset per raw table.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
