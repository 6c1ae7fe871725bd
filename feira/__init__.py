"""feira: marketplace analytics on Spark.

Reports over an online-marketplace export (orders, item lines, products,
customers, sellers, reviews, payments), built as lazy Spark DataFrame plans
from reusable operators: per-group ranking, running totals, top-n with an
"others" bucket, calendar gap filling, pivoting, sketches and graph
iterations. Every report reads Parquet tables and returns a DataFrame; the
caller decides whether to collect, write or stream it.
"""

from feira.model import Marketplace, TABLE_SCHEMAS, load_marketplace
from feira.session import build_session, checkpoint_root

__all__ = ["Marketplace", "TABLE_SCHEMAS", "load_marketplace", "build_session", "checkpoint_root"]
