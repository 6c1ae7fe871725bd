"""How many different persons buy, day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.model import Marketplace
from feira.plans.common import customer_persons


def active_buyers_by_day(m: Marketplace, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct persons who bought on a day or shortly before, one row per calendar day: ``day, buyers_<span>...``.

    A purchase keeps its person active for the days of a span, or until the person's next day with a purchase, which
    takes over. So each person counts once a day, and only the days on which someone becomes active or stops being so
    are added up: no row is repeated for every day of a span.
    """
    bought = m.purchases.select("customer_id", F.to_date("purchase_timestamp").alias("day")).join(customer_persons(m), "customer_id")
    gap = F.datediff(F.lead("day").over(Window.partitionBy("unique_id").orderBy("day")), "day").alias("gap")
    days = bought.select("unique_id", "day").distinct().select("day", gap)
    stops = [F.struct(F.date_add("day", F.least("gap", F.lit(n))).alias("day"), *[F.lit(-1 if n == s else 0).alias(f"buyers_{s}") for s in spans]) for n in spans]
    starts = F.struct("day", *[F.lit(1).alias(f"buyers_{s}") for s in spans])
    changes = days.select(F.inline(F.array(starts, *stops))).groupBy("day").agg(*[F.sum(f"buyers_{s}").alias(f"buyers_{s}") for s in spans])
    calendar = bought.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f"buyers_{s}").over(so_far), F.lit(0)).cast("long").alias(f"buyers_{s}") for s in spans])


ACTIVE_BUYERS_BY_DAY_SQL = """
WITH b AS (SELECT DISTINCT c.unique_id, CAST(p.purchase_timestamp AS DATE) AS day
           FROM purchases p JOIN customers c ON c.id = p.customer_id),
d AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.day, COUNT(DISTINCT CASE WHEN b.day = d.day THEN unique_id END) AS buyers_1,
       COUNT(DISTINCT CASE WHEN b.day > d.day - 7 THEN unique_id END) AS buyers_7, COUNT(DISTINCT unique_id) AS buyers_30
FROM d LEFT JOIN b ON b.day <= d.day AND b.day > d.day - 30 GROUP BY d.day
"""
