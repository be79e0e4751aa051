"""Marketplace analytics on Spark.

Raw order, line, payment, review, customer, seller and product tables are
joined into enriched order and line tables and a line-level fact table, from
which daily sales and product performance metrics are derived. Reports,
business questions, a small semantic model, refresh monitoring, order cloning
and incremental and streaming refresh are built on those tables.

Everything is expressed with the DataFrame API so that Catalyst plans the
joins and aggregations and the work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
