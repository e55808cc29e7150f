"""Packing documents into training sequences by conflict-constrained best fit.

Documents are cut into pieces of at most one sequence and put, longest first,
into the fullest sequence (bin) that still has room. A bin takes no two pieces
that conflict: copies of the same text, documents of one cluster, or more documents of one source than its
share of the corpus calls for. Each bin carries a bitmap of the duplicate
clusters and source places it holds. Bins are kept in order of the room they
have left; the search starts at the tightest one that fits and moves on to its
successors until the bitmaps agree.

Documents are dealt into groups by a hash of their id, and each group is packed
on its own, so tasks stay small however large the corpus, a source or a group of
copies is. Only sizes, sources and text hashes are moved, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .source_mix import word_count
from .storage import stored

#: Words of a sequence, and documents that are packed together.
CAPACITY, GROUP_DOCS = 4096, 4096
_PACKED = "row long, piece int, bin long, start int, words int"


def best_fit(words: list[int], conflicts: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; pieces whose ``conflicts`` bitmaps share a bit never meet in a bin."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(words)
    room: list[tuple[int, int]] = []  # (words left, bin), tightest first
    held: list[int] = []
    for i in sorted(range(len(words)), key=lambda i: (-words[i], i)):
        at = bisect_left(room, (words[i], -1))
        while at < len(room) and held[room[at][1]] & conflicts[i]:
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(held)
            held.append(0)
        placed[i] = (number, capacity - left)
        held[number] |= conflicts[i]
        if left > words[i]:
            insort(room, (left - words[i], number))
    return placed


def _bitmaps(sources: pd.Series, copies: pd.Series, clusters: pd.Series, words: np.ndarray, capacity: int) -> list[int]:
    """Bits for the text and the duplicate cluster of each row, where they have several, and one for its place in its source.

    A source has as many places in a bin as its share of the rows of an average bin, rounded up, and one more.
    """
    a_bin = len(words) / max(1.0, words.sum() / capacity)
    sizes = sources.value_counts()
    places = {s: int(np.ceil(a_bin * n / len(sources))) + 1 for s, n in sizes.items()}
    first, bits = {}, 0
    for s in sizes.index:
        first[s], bits = bits, bits + places[s]
    shared = pd.concat([clusters, copies[copies != clusters]]).value_counts()
    several = {c: 1 << bits + i for i, c in enumerate(c for c, n in shared.items() if n > 1)}
    seen: Counter = Counter()
    out = []
    for source, copy, cluster in zip(sources, copies, clusters):
        out.append(1 << (first[source] + seen[source] % places[source]) | several.get(copy, 0) | several.get(cluster, 0))
        seen[source] += 1
    return out


def _pack_group(capacity: int):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "row"], ignore_index=True)
        sizes = rows["size"].to_numpy()
        full = np.maximum(0, -(-sizes // capacity) - 1)  # pieces that fill a bin
        last = sizes - full * capacity
        places = best_fit(last.tolist(), _bitmaps(rows["source"], rows["copy"], rows["cluster"], last, capacity), capacity)
        bins = 1 + max(b for b, _ in places)
        row = np.repeat(rows["row"].to_numpy(), full)
        ends = pd.DataFrame({"row": rows["row"], "piece": full, "bin": [b for b, _ in places],
                             "start": [s for _, s in places], "words": last})
        whole = pd.DataFrame({"row": row, "piece": np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full),
                              "bin": bins + np.arange(len(row)), "start": 0, "words": capacity})
        out = pd.concat([ends, whole])
        out["bin"] += int(key[0]) << 32
        return out
    return pack


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, *, cluster: str | None = None,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` has ``doc_id``, ``text``, ``source`` and, if named, the column ``cluster``, whose equal values never share a bin
    (null is no cluster); other columns aren't read. Returns ``doc_id``, ``piece`` (from 0, in text order), ``bin``, ``start``
    (word offset in the bin) and ``words``. A text of more than ``capacity`` words gives full pieces, a bin each, and a
    last one that is packed with others. The pieces of a document have all its words; in a bin they don't overlap and
    add up to ``capacity`` words at most. Null and empty texts give one piece of no words, with null ``bin`` and
    ``start``. Texts that differ only in letter case or white space count as copies; a null source is a source of its
    own. Repeated rows are packed each. An empty table gives no rows.
    """
    plain = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    copy = F.xxhash64(plain)
    group = F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster, F.lit("cluster"))).otherwise(copy) if cluster else copy
    sizes = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                               word_count(F.col("text")).alias("size"), copy.alias("copy"), group.alias("cluster"))
                   .withColumn("row", F.monotonically_increasing_id()))
    some = sizes.filter("size > 0")
    groups = max(1, -(-some.count() // group_docs))
    packed = (some.withColumns({"group": F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(groups)), "order": F.xxhash64("doc_id")})
              .select("group", "order", "row", "source", "size", "copy", "cluster")
              .groupBy("group").applyInPandas(_pack_group(capacity), _PACKED))
    ids = sizes.select("row", "doc_id")
    empty = sizes.filter("size = 0").selectExpr("doc_id", "0 piece", "cast(null as long) bin", "cast(null as int) start", "0 words")
    return packed.join(ids, "row").select("doc_id", "piece", "bin", "start", "words").unionByName(empty)
