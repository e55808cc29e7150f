"""Near-duplicate documents by HyperMinHash.

A document is its set of word shingles. The sketch keeps, for each of 128
buckets of the hash space, the smallest hash in short: its number of leading
zeros and its next ten bits. Bands of four registers name the buckets in which
documents with similar sets meet. From the share of equal registers, less the
few that agree by chance, follows an estimate of the similarity; what may reach
the threshold is verified on the full sets.

Equal sets are joined first, so copies cost one sketch. In a band, everyone is
compared with the smallest id only, and links join the two at once. A second
pass compares what is left: pairs that met in a band, but are not yet connected.
A large group of near copies thus mostly takes one comparison for each member,
and no link between groups is lost. Where many documents meet that are almost,
but not quite, similar enough, the second pass compares them in blocks and hands
on only the links it finds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import mixed, shingle_sets, text_parts
from .storage import stored

#: 2^7 registers; at a similarity of 0.8, one pair in twenty million shares no band of four.
BUCKET_BITS, MANTISSA_BITS, BAND_ROWS = 7, 10, 4
_REGISTERS = 1 << BUCKET_BITS
_EMPTY = np.uint16(0xFFFF)
#: Registers that agree by chance in sketches of large disjoint sets.
_CHANCE = 0.17 * 2.0 ** (BUCKET_BITS - MANTISSA_BITS)
#: Bands with more documents are compared in blocks of about so many documents and shingles.
SMALL_BAND, BLOCK_DOCS, BLOCK_SHINGLES = 32, 512, 1 << 20
_COLUMNS = 8192


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of hashes."""
    registers = np.full(_REGISTERS, _EMPTY)
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))  # the smallest hash of each bucket
    rest = hashes[first] << np.uint64(BUCKET_BITS) | np.uint64(1 << (BUCKET_BITS - 1))
    # The exponent of the float is the place of the leading one; the bits after it are the mantissa.
    high = (rest >> np.uint64(12)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 51) - (high >> np.uint64(52))
    mantissa = high >> np.uint64(52 - MANTISSA_BITS) & np.uint64((1 << MANTISSA_BITS) - 1)
    registers[bucket[first]] = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    return registers


def _signed(width: int):
    def sign(batches):
        for batch in batches:
            for a, b in text_parts(batch["text"]):
                part = batch.slice(a, b - a)
                rows = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mixed(s ^ np.uint64(77))).view(np.int64)) if len(s) else 0,
                         sketch(s).tobytes()) for s in shingle_sets(part["text"], width)]
                n, total, parity, registers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(parity, pa.int64()), pa.array(registers, pa.binary())],
                    ["doc_id", "n_shingles", "total", "parity", "registers"])
    return sign


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), _REGISTERS)


def _band_keys(batches):
    for batch in batches:
        bands = np.ascontiguousarray(_registers(batch["registers"])).view(np.uint64)
        number = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        row, band = np.nonzero(bands != np.uint64(0xFFFFFFFFFFFFFFFF))  # not where all registers are empty
        keys = mixed(mixed(bands) + number)[row, band].view(np.int64)
        yield pa.RecordBatch.from_pydict({"band": keys, "id": batch["doc_id"].take(pa.array(row)), "n": batch["n_shingles"].take(pa.array(row))})


def _likely(threshold: float):
    """Keeps pairs whose estimate is within five standard errors of the threshold."""
    def keep(batches):
        for batch in batches:
            a, b = _registers(batch["ra"]), _registers(batch["rb"])
            used = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=1)
            equal = ((a == b) & (a != _EMPTY)).sum(axis=1)
            estimate = (equal - _CHANCE * used / _REGISTERS) / np.maximum(used, 1)
            error = np.sqrt(threshold * (1 - threshold) / np.maximum(used, 1))
            yield batch.select(["a", "b"]).filter(pa.array(estimate >= threshold - 5 * error))
    return keep


def _packed_sets(width: int):
    def pack(batches):
        for batch in batches:
            for a, b in text_parts(batch["text"]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([s.tobytes() for s in shingle_sets(part["text"], width)], pa.binary())], ["id", "shingles"])
    return pack


def _verified(percent: int):
    def verify(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["sa"], batch["sb"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate((a, b)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verify


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each left set has in common with each right one, as matrix products over slices of the hashes."""
    hashes = np.concatenate(left + right)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    order = np.argsort(hashes, kind="stable")
    hashes, row = hashes[order], row[order]
    same = hashes[1:] == hashes[:-1]
    several = np.append(same, False) | np.append(False, same)  # others can't be in common
    hashes, row = hashes[several], row[several]
    column = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(left) + len(right), _COLUMNS), dtype=np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += holds[:len(left)] @ holds[len(left):].T
    return common


def _block_links(percent: int):
    """Links between the documents of two blocks that aren't connected yet: for each left one, one link to each component."""
    def link(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in t["shingles"]] for t in (left, right)]
            sizes = [np.array([len(x) for x in side]) for side in sets]
            common = _common_counts(*sets)
            components = [t["component"].to_numpy() for t in (left, right)]
            linked = (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)) & (components[0][:, None] != components[1])
            a, b = np.nonzero(linked)
            _, first = np.unique(np.stack((a, components[1][b])), axis=1, return_index=True)
            found = [left["id"].to_numpy()[a[first]], right["id"].to_numpy()[b[first]]]
        return pa.table(dict(zip("ab", found or [np.empty(0, np.int64)] * 2)))
    return link


class _Matcher:
    """Finds the truly similar among candidate pairs of distinct sets."""

    def __init__(self, sets: DataFrame, texts: DataFrame, percent: int):
        """``sets`` has doc_id and registers; ``texts`` has id and shingles of all that can be asked for."""
        self.sets, self.texts, self.percent = sets.select("doc_id", "registers"), texts, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        side = lambda df, key, value, at, name: df.select(F.col(key).alias(at), F.col(value).alias(name))
        with_registers = (pairs.join(side(self.sets, "doc_id", "registers", "a", "ra"), "a")
                          .join(side(self.sets, "doc_id", "registers", "b", "rb"), "b"))
        likely = stored(with_registers.mapInArrow(_likely(self.percent / 100), "a long, b long"))
        with_sets = (likely.join(side(self.texts, "id", "shingles", "a", "sa"), "a")
                     .join(side(self.texts, "id", "shingles", "b", "sb"), "b"))
        return stored(with_sets.mapInArrow(_verified(self.percent), "a long, b long"))

    def links_within(self, crowds: DataFrame) -> DataFrame:
        """Links between the members (``id``, ``n``, ``component``) of the same ``crowd``.

        The largest component of a crowd comes last in the order of blocks and is only compared with the others.
        """
        blocks = lambda docs, n: F.ceil(F.greatest(docs / BLOCK_DOCS, n / BLOCK_SHINGLES)).cast("int")
        parts = crowds.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))
        sizes = (parts.groupBy("crowd").agg(F.max(F.struct("docs", "component", "n")).alias("main"), F.sum("docs").alias("docs"), F.sum("n").alias("n"))
                 .select("crowd", F.col("main.component").alias("main"), blocks(F.col("main.docs"), F.col("main.n")).alias("last"),
                         blocks(F.col("docs") - F.col("main.docs"), F.col("n") - F.col("main.n")).alias("others")).filter("others > 0"))
        place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        block = F.when(F.col("component") == F.col("main"), F.col("others") + place("last")).otherwise(place("others"))
        dealt = stored(crowds.join(sizes, "crowd").select("crowd", "id", "component", "last", "others", block.alias("block")))
        if dealt.isEmpty():
            return dealt.select(F.col("id").alias("a"), F.col("id").alias("b"))
        every = lambda first, last: F.explode(F.sequence(first, last))
        left = (dealt.filter("block < others").withColumnRenamed("block", "low")
                .withColumn("high", every(F.col("low"), F.col("others") + F.col("last") - 1)))
        right = (dealt.toDF(*dealt.columns).withColumnRenamed("block", "high")
                 .withColumn("low", every(F.lit(0), F.least(F.col("high"), F.col("others") - 1))))
        left, right = (x.join(self.texts.toDF("id", "shingles"), "id").groupBy("crowd", "low", "high") for x in (left, right))
        return stored(left.cogroup(right).applyInArrow(_block_links(self.percent), "a long, b long"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    Two documents are linked if their distinct shingles of ``shingle_words`` words (split at white space, A-Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100; groups are connected by links. ``docs`` has
    ``doc_id``, a unique long, and ``text``; other columns aren't read. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (whether that is the document itself). A text with
    fewer words is one shingle; a null text or one without words has none and is linked with nothing. Rows with null
    ``doc_id`` are left out. An empty table gives no rows.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signed(shingle_words), "doc_id long, n_shingles long, total long, parity long, registers binary"))
    same = ["n_shingles", "total", "parity"]
    classes = stored(signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    sets = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    bands = sets.select("doc_id", "n_shingles", "registers").mapInArrow(_band_keys, "band long, id long, n long")
    shared = bands.groupBy("band").agg(F.min(F.struct("id", "n")).alias("pivot"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = stored(bands.join(shared, "band"))
    near = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent  # else the sizes rule it out
    pairs = (met.filter((F.col("id") != F.col("pivot.id")) & near(F.col("n"), F.col("pivot.n")))
             .select(F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct())
    texts = docs.withColumnRenamed("doc_id", "id").join(met.select("id").distinct(), "id", "left_semi")
    matcher = _Matcher(sets, stored(texts.mapInArrow(_packed_sets(shingle_words), "id long, shingles binary")), percent)
    links = matcher.links(pairs)

    # What met in a band and isn't connected yet is compared directly.
    groups = connected_components(links)
    placed = (met.select("band", "id", "n", "size", F.col("pivot.id").alias("crowd")).join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    placed = stored(placed.join(mixed_bands.select("band"), "band", "left_semi"))
    small = placed.filter(F.col("size") <= SMALL_BAND)
    other = small.toDF(*[f"{c}_2" for c in small.columns])
    rest = (small.join(other, (F.col("band") == F.col("band_2")) & (F.col("id") > F.col("id_2")) & (F.col("component") != F.col("component_2"))
                        & near(F.col("n"), F.col("n_2")))
            .select(F.col("id").alias("a"), F.col("id_2").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    # Documents that meet in a band also have its smallest id in common.
    crowds = placed.filter(F.col("size") > SMALL_BAND).select("crowd", "id", "n", "component").distinct()
    groups = connected_components(links.unionByName(matcher.links(rest)).unionByName(matcher.links_within(crowds)))

    classes = classes.join(groups, F.col("first") == F.col("id"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return (signed.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
