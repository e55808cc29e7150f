"""Auditing replicas of an archive with Merkle trees.

An archive is a set of files with records at ascending offsets. Every record is
hashed; the leaves of the tree are ranges of offsets, each hashed from its
records in order, and each higher level joins a fixed number of neighbouring
ranges, up to one root for each file. Two replicas are compared from the roots
down, and only children of nodes that differ are read, so damage is located
without sending or comparing the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Bytes of the offset range of a leaf, and children of a node.
LEAF_BYTES, FANOUT = 1 << 18, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """The hashes of an archive's records: ``file``, ``offset``, ``length``, ``hash``. Null content counts as empty."""
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    return records.filter("file is not null and offset is not null").select(
        "file", F.col("offset").cast("long").alias("offset"), F.length(content).cast("long").alias("length"),
        F.unhex(F.sha2(content, 256)).alias("hash"))


class FixityTree:
    """The stored levels of one replica: record hashes below, then offset ranges, then one root for each file."""

    def __init__(self, records: DataFrame, height: int, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT):
        self.records = stored(record_hashes(records).withColumn("node", F.floor(F.col("offset") / leaf_bytes)))
        self.levels: list[DataFrame] = []
        below = self.records.select("file", "node", F.col("offset").alias("at"), "hash")
        for level in range(height):
            parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
            joined = F.transform(parts, lambda p: F.concat(p["at"].cast("string"), F.lit(":"), F.hex(p["hash"])))
            nodes = stored(below.groupBy("file", "node").agg(F.unhex(F.sha2(F.array_join(joined, ";"), 256)).alias("hash")))
            self.levels.append(nodes)
            # The last level joins whatever a file has, so that there is one root for it.
            up = F.lit(0).cast("long") if level == height - 2 else F.floor(F.col("node") / fanout)
            below = nodes.select("file", up.alias("node"), F.col("node").alias("at"), "hash")


def tree_height(last_offset: int, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT) -> int:
    """Levels that an archive with files of this length needs until one node covers a file."""
    height, nodes = 1, last_offset // leaf_bytes + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // fanout)
    return height


def audit(original: DataFrame, replica: DataFrame, *, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT) -> DataFrame:
    """The records in which two replicas of an archive differ.

    Both frames have ``file``, ``offset`` and ``content``; other columns aren't read. Returns ``file``, ``offset``,
    ``state`` (``altered``, ``missing`` from the replica or ``added`` to it), ``length`` and ``replica_length``. Several
    records at one offset are compared as a sorted list. Rows with null file or offset can't be placed and take no part;
    null content counts as empty. Equal or empty replicas give no rows.
    """
    ends = [r.agg(F.max("offset")).first()[0] or 0 for r in (original, replica)]
    height = tree_height(max(ends), leaf_bytes, fanout)
    left, right = (FixityTree(r, height, leaf_bytes, fanout) for r in (original, replica))
    suspects = None
    for level in reversed(range(height)):
        a, b = left.levels[level], right.levels[level]
        if suspects is not None:
            up = F.lit(0).cast("long") if level == height - 2 else F.floor(F.col("node") / fanout)
            a, b = (x.withColumn("up", up).join(suspects, ["file", "up"], "left_semi").drop("up") for x in (a, b))
        differ = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "node"], "full")
        suspects = stored(differ.filter(~F.col("a").eqNullSafe(F.col("b"))).select("file", F.col("node").alias("up")))
    found = []
    for tree, name in ((left, "a"), (right, "b")):
        at = tree.records.withColumnRenamed("node", "up").join(suspects, ["file", "up"], "left_semi")
        found.append(at.groupBy("file", "offset").agg(
            F.array_sort(F.collect_list(F.struct("hash", "length"))).alias(name), F.sum("length").alias(f"{name}_length")))
    both = found[0].join(found[1], ["file", "offset"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
    state = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("altered")
    return both.select("file", "offset", state.alias("state"), F.col("a_length").alias("length"),
                       F.col("b_length").alias("replica_length"))


def archive_records(pages: DataFrame, file_bytes: int = 64 << 20) -> DataFrame:
    """Lay crawled pages out as the records of WARC files: ``file``, ``offset``, ``page_id`` and ``content``.

    ``pages`` has ``page_id``, ``url`` and ``html``, null url and html counting as empty. Pages are dealt into files of
    about ``file_bytes`` by a hash of their id and stand there in the order of ids.
    """
    html = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    total = pages.agg(F.sum(F.octet_length(head) + F.octet_length(html) + 4)).first()[0] or 0
    files = max(1, -(-total // file_bytes))
    before = Window.partitionBy("file").orderBy("page_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select("page_id", F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("content"))
            .withColumns({"file": F.format_string("pages-%06d.warc", F.pmod(F.xxhash64("page_id"), F.lit(files))),
                          "hash": F.xxhash64("content")})
            .withColumn("offset", F.coalesce(F.sum(F.length("content")).over(before), F.lit(0)).cast("long"))
            .select("file", "offset", "page_id", "content"))
