"""Product names that differ only slightly and may stand for one product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import strip_ws
from ..session import materialize

PIECE = 3


def product_name_matches(master: DataFrame, tenths: int = 7) -> DataFrame:
    """All pairs of names that share at least ``tenths`` tenths of their pieces of three characters.

    Names are compared in lower case, with single spaces. Each name lists its pieces from the rarest to the most frequent.
    Two names that are similar enough must share a piece near the beginning of both lists, so only these few are joined,
    and frequent pieces bring hardly any names together. The pairs found are then compared in full.
    """
    name = F.regexp_replace(strip_ws(F.lower("Description")), r"(?U)\s+", " ")
    n = F.length("Name")
    pieces = F.when(n <= PIECE, F.array("Name")).otherwise(F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(n - PIECE + 1, F.lit(1))), lambda i: F.substring("Name", i, F.lit(PIECE)))))
    names = materialize(
        master.select(name.alias("Name"), "ProductId").filter("Name != ''").groupBy("Name").agg(F.count_distinct("ProductId").alias("Skus"))
        .withColumn("Pieces", pieces))
    long = names.select("Name", F.size("Pieces").alias("size"), F.explode("Pieces").alias("piece"))
    often = long.groupBy("piece").agg(F.count(F.lit(1)).alias("often"))
    place = F.row_number().over(Window.partitionBy("Name").orderBy("often", "piece"))
    # With fewer than ``needed`` pieces left after the listed ones, too few could be shared.
    needed = F.ceil(F.col("size") * tenths / 10)
    listed = long.join(often, "piece").withColumn("place", place).filter(F.col("place") <= F.col("size") - needed + 1)
    a, b = (listed.select("piece", F.col("Name").alias(f"Name{x}"), F.col("size").alias(f"size{x}")) for x in "AB")
    near = (F.col("sizeA") * 10 >= F.col("sizeB") * tenths) & (F.col("sizeB") * 10 >= F.col("sizeA") * tenths)
    pairs = a.join(b, "piece").filter((F.col("NameA") < F.col("NameB")) & near).select("NameA", "NameB").distinct()
    for x in "AB":
        pairs = pairs.join(names.select(F.col("Name").alias(f"Name{x}"), F.col("Skus").alias(f"Skus{x}"), F.col("Pieces").alias(f"_{x}")), f"Name{x}")
    shared = F.size(F.array_intersect("_A", "_B"))
    either = F.size("_A") + F.size("_B") - F.col("_shared")
    return (pairs.withColumn("_shared", shared).filter(F.col("_shared") * 10 >= either * tenths)
            .select("NameA", "NameB", (F.col("_shared") / either).alias("Similarity"), "SkusA", "SkusB"))
