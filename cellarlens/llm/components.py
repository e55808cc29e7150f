"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with: ``id`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``. Every pass hooks ids to the smallest one near them, first among larger,
    then among smaller neighbours, until each component is a star around its smallest id. The passes grow with the
    logarithm of a component's width. Ids without a link to another id aren't returned.
    """
    stars = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        larger = (both.filter("b > a").join(least, F.col("a") == F.col("_a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct())
        larger = stored(larger)
        least = larger.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
        others = larger.join(least, F.col("a") == F.col("_a")).filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(least.select(F.col("_a").alias("a"), F.col("m").alias("b")).unionByName(others).distinct())
