"""Graph analytics over the marketplace: seller communities and product co-purchase ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.operators.graph import bipartite_components, copurchase_pagerank
from feira.plans.common import customer_persons, orders


def seller_customer_components(m: Marketplace) -> DataFrame:
    """Groups of sellers linked through shared buying persons (connected components).

    ``component`` is the smallest seller id of the group and ``sellers`` its size.
    """
    edges = (
        m.order_products.select("order_id", "seller_id").join(orders(m), "order_id")
        .join(customer_persons(m), "customer_id").select("seller_id", "unique_id")
    )
    labels = bipartite_components(edges, "seller_id", "unique_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("sellers"))
    return labels.join(sizes, "component").select("seller_id", "component", "sellers")


def product_copurchase_rank(m: Marketplace, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of products over "bought in the same order", weighted by the number of shared orders."""
    incidence = m.order_products.select("order_id", "product_id")
    return copurchase_pagerank(incidence, "product_id", "order_id", damping, tol)
