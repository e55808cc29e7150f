"""Removing passages that an earlier document already has, by a family of suffix arrays.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller id. All strings of 50 bytes are compared, as follows.

Every such string (window) has an anchor: of the 8-byte strings within it, the
one with the smallest hash. Equal windows have equal anchors, so windows can be
dealt out by anchor and still meet. Neighbouring windows mostly share theirs, and
travel together as one short piece of text.

Each task then keeps an index in levels. A batch of windows gets a suffix array,
sorted by the fingerprint of the 50 bytes that follow each place. It is scanned
against the levels there are, which finds the matches, and becomes a level
itself; levels of equal size are merged, so there are only a few. The index keeps
the places in the smallest document alone: all others are covered by it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import POWERS, joined_bytes, mixed, text_parts
from .storage import stored

#: Bytes of the strings that hash to an anchor.
ANCHOR = 8
#: Text of a part that is cut at once, pieces that are sent at once, and text that a task indexes, in bytes.
PART_BYTES, SEND_BYTES, TASK_BYTES = 1 << 20, 3 << 23, 1 << 22
#: Pieces of text that get a suffix array together, in bytes.
BATCH_BYTES = 3 << 20
#: Levels with more places are not merged any further, as a merge holds both and the new one; a task has few of them.
LARGEST_LEVEL = 1 << 19
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64
_LEVEL = 7
_SPANS = "doc_id long, start int, stop int"


def _sums(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Running sums of a polynomial in the bytes, from which the hash of any range follows."""
    n = 1 << int(len(data) + 1).bit_length()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(data + _U(1), POWERS[_BASE, n][:len(data)], out=sums[1:])
    return np.cumsum(sums, out=sums), n


def _range_hashes(sums: np.ndarray, n: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mixed((sums[stop] - sums[start]) * POWERS[_INVERSE, n][start])


def _anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, its anchor's hash (32 bits) and place."""
    grams = np.empty(len(data) - ANCHOR + 1, dtype=np.uint64)
    for shift in range(min(ANCHOR, len(grams))):
        row = data[shift:]
        grams[shift::8] = np.frombuffer(row[:len(row) // 8 * 8].tobytes(), np.uint64)[:len(grams[shift::8])]
    grams *= _U(0x9E3779B97F4A7C15)
    grams ^= grams >> _U(29)
    grams *= _U(0xBF58476D1CE4E5B9)
    least = (grams >> _U(32) << _U(32)) | np.arange(len(grams), dtype=np.uint64)
    width, span = window - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    return (least >> _U(32)).astype(np.uint32), least.astype(np.uint32)


def _pieces(data: np.ndarray, begins: np.ndarray, window: int):
    """Runs of windows with the same anchor: first window, number of windows, anchor hash, row of the text."""
    none = np.empty(0, np.int64)
    if len(data) < window:
        return none, none, none.astype(np.uint32), none
    order, place = _anchors(data, window)
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    within = row[:len(place)] == row[window - 1:]
    change = np.flatnonzero((place[1:] != place[:-1]) | (row[1:len(place)] != row[:len(place) - 1]) | (within[1:] != within[:-1])) + 1
    first = np.concatenate(([0], change))
    count = np.diff(np.append(first, len(place)))
    keep = within[first]
    return first[keep], count[keep], order[first[keep]], row[first[keep]]


def _gathered(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of several ranges one after another."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)]


def _cut(window: int, tasks: int):
    """Cuts texts into pieces and sends them to the task of their anchor.

    Pieces that are equal within a part are sent once, from the smallest document; the others are covered already.
    """
    def cut(batches):
        waiting, size = [], 0
        for batch in batches:
            for a, b in text_parts(batch["text"], PART_BYTES):
                data, begins = joined_bytes(batch["text"].slice(a, b - a))
                doc = batch["doc_id"].slice(a, b - a).to_numpy()
                first, count, anchor, row = _pieces(data, begins, window)
                if not len(first):
                    continue
                length = count + window - 1
                sums, n = _sums(data)
                same = _range_hashes(sums, n, first, first + length) ^ length.astype(np.uint64)
                del sums
                start, doc = first - begins[row], doc[row]
                order = np.lexsort((doc, same))
                new = np.append(True, same[order][1:] != same[order][:-1])
                smallest = np.empty_like(doc)
                smallest[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
                sent = doc == smallest
                task = mixed(anchor.astype(np.uint64)) % _U(tasks)
                covered = np.stack((doc, start, start + length))[:, ~sent]
                order = np.flatnonzero(sent)
                order = order[np.argsort(task[order], kind="stable")]
                text = _gathered(data, first[order], length[order])
                waiting.append((task[order].astype(np.int64), doc[order], start[order], count[order], text, covered))
                size += len(text)
                if size >= SEND_BYTES:
                    yield from _packed(waiting, window, tasks)
                    waiting, size = [], 0
        yield from _packed(waiting, window, tasks)
    return cut


def _planes(values: np.ndarray) -> np.ndarray:
    """Differences of neighbouring numbers, byte by byte, which compress well where the numbers grow slowly."""
    return np.ascontiguousarray(np.diff(values.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T)


def _numbers(planes: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _packed(waiting, window: int, tasks: int):
    """A row for each task with everything that waits for it, compressed."""
    if not waiting:
        return
    cuts = [np.searchsorted(w[0], np.arange(tasks + 1)) for w in waiting]
    ends = [np.concatenate(([0], np.cumsum(w[3] + window - 1))) for w in waiting]
    covered = np.concatenate([w[5] for w in waiting], axis=1)
    share = np.linspace(0, covered.shape[1], tasks + 1).astype(np.int64)
    for task in range(tasks):
        some = [(w, c[task], c[task + 1], e) for w, c, e in zip(waiting, cuts, ends)]
        doc, start, count = (np.concatenate([w[i][a:b] for w, a, b, _ in some]) for i in (1, 2, 3))
        text = np.concatenate([w[4][e[a]:e[b]] for w, a, b, e in some])
        known = covered[:, share[task]:share[task + 1]]
        if len(doc) or known.shape[1]:
            blobs = [_planes(doc), _planes(start), count.astype(np.uint8), text, _planes(known.ravel())]
            yield pa.RecordBatch.from_pydict({
                "task": pa.array([task], pa.int32()), "pieces": pa.array([len(doc)], pa.int32()),
                "sizes": [[x.nbytes for x in blobs]], "blobs": [[pa.Codec("zstd", compression_level=_LEVEL).compress(x.tobytes(), asbytes=True) for x in blobs]]})


class SuffixFamily:
    """Suffix arrays of growing size over (fingerprint, document, place), which report the places they find covered."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, key: np.ndarray, doc: np.ndarray, start: np.ndarray):
        """Index new places; yields (document, place) arrays that a smaller document covers."""
        level, covered = self._smallest(key, doc, start)
        yield covered
        for other in self.levels:
            yield from self._scan(*sorted((level, other), key=lambda x: len(x[0])))
        self.levels.append(level)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= min(2 * len(self.levels[-1][0]), LARGEST_LEVEL):
            a, b = self.levels.pop(), self.levels.pop()
            self.levels.append(self._smallest(*map(np.concatenate, zip(a, b)))[0])

    @staticmethod
    def _smallest(key, doc, start):
        """Sort places, and part those in the smallest document of their fingerprint from the others."""
        order = np.argsort(key, kind="stable")
        key, doc, start = key[order], doc[order], start[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
        size = np.diff(np.append(first, len(key)))
        keep = np.ones(len(key), dtype=bool)
        if len(first) < len(key):
            keep = doc == np.repeat(np.minimum.reduceat(doc, first), size)
        return (key[keep], doc[keep], start[keep]), (doc[~keep], start[~keep])

    @staticmethod
    def _scan(small, large):
        """Places of two levels whose fingerprint the other one has in a smaller document.

        A level has each fingerprint in one document only, so it is enough to look up those of the smaller level.
        """
        (key, doc, start), (keys, docs, starts) = small, large
        if not len(key):
            return
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = np.flatnonzero(keys[at] == key)
        at, own = at[found], doc[found]
        covered = found[docs[at] < own]
        yield doc[covered], start[covered]
        # In the larger level, all places with this fingerprint stand side by side.
        first = np.unique(at[own < docs[at]])
        size = np.searchsorted(keys, keys[first], side="right") - first
        covered = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        yield docs[covered], starts[covered]


def _joined_spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """Merge spans of the same document that touch or overlap; they must be equally long or already apart."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1]))) if len(doc) else np.empty(0, np.int64)
    return doc[new], start[new], np.maximum.reduceat(stop, new) if len(new) else stop


def _indexed(window: int):
    def index(batches):
        family, waiting, size = SuffixFamily(), [], 0

        def found():
            doc, start, count, text = (np.concatenate(x) for x in zip(*waiting))
            sums, n = _sums(text)
            length = count + np.int64(window - 1)
            begin = np.cumsum(length) - length
            offset = np.arange(count.sum(dtype=np.int64)) - np.repeat(np.cumsum(count, dtype=np.int64) - count, count)
            at = np.repeat(begin, count) + offset
            key = _range_hashes(sums, n, at, at + window)
            del sums, text, at
            covered = list(family.add(key, np.repeat(doc, count), (np.repeat(start, count) + offset).astype(np.int32)))
            doc, start = (np.concatenate(x) for x in zip(*covered))
            return spans(doc, start, start + np.int32(window))

        def spans(doc, start, stop):
            doc, start, stop = _joined_spans(doc, start, stop)
            return pa.RecordBatch.from_pydict({"doc_id": doc, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})

        for batch in batches:
            for sizes, blobs in zip(batch["sizes"].to_pylist(), batch["blobs"].to_pylist()):
                doc, start, count, text, known = (pa.Codec("zstd", compression_level=_LEVEL).decompress(b, n, asbytes=True) for b, n in zip(blobs, sizes))
                doc, start, known = map(_numbers, (doc, start, known))
                count, text = np.frombuffer(count, np.uint8), np.frombuffer(text, np.uint8)
                if len(known):
                    yield spans(*known.reshape(3, -1))
                if len(doc):
                    waiting.append((doc, start, count, text))
                    size += len(text)
                if size >= BATCH_BYTES:
                    yield found()
                    waiting, size = [], 0
        if waiting:
            yield found()
    return index


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """The byte ranges of each document that smaller documents cover: ``doc_id``, ``start``, ``stop``; they may overlap."""
    if not ANCHOR <= window <= 255:
        raise ValueError(f"window must be from {ANCHOR} to 255 bytes, not {window}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_BYTES))
    sent = docs.mapInArrow(_cut(window, tasks), "task int, pieces int, sizes array<long>, blobs array<binary>")
    return sent.repartitionById(tasks, F.col("task")).mapInArrow(_indexed(window), _SPANS)


def _kept(texts: bool, carry: bool):
    def keep(batches):
        for batch in batches:
            rows, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = memoryview(text.as_buffer() if text.is_valid else b"")
                parts, end, runs, removed = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > end or not runs:
                        parts.append(data[end:start])
                        runs += 1
                        end = start
                    if stop > end:
                        removed += stop - end
                        end = stop
                parts.append(data[end:])
                left = b"".join(parts)
                rows.append((len(data), removed, runs, hashlib.sha256(left).hexdigest()))
                if texts:
                    kept.append(left.decode("utf-8", "ignore") if text.is_valid else None)
            n, removed, runs, sha = zip(*rows) if rows else [()] * 4
            columns = {"doc_id": batch["doc_id"], "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                       "n_spans": pa.array(runs, pa.int64()), "kept_sha256": pa.array(sha, pa.string())}
            columns |= {"kept": pa.array(kept, pa.string())} if texts else {}
            yield pa.RecordBatch.from_pydict(columns | ({"row": batch["row"]} if carry else {}))
    return keep


def remove_repeated_passages(docs: DataFrame, window: int = 50, *, texts: bool = True, carry: bool = False) -> DataFrame:
    """Each document without the passages that a document with a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id``, a unique long, and ``text``. Removed is each UTF-8 byte within a string of ``window`` bytes that
    also starts in a document with a smaller id, judged on the given texts. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed runs), ``kept_sha256`` (lower-case hex), with ``texts`` also ``kept`` (the remaining text,
    without the rest of a character that a cut parts; null for a null text), and with ``carry`` also ``row``, a struct of all
    columns but ``text``; else other columns aren't read. Null texts count as empty, and texts shorter than ``window`` stay
    whole. Rows with null ``doc_id`` are left out. An empty table gives no rows.
    """
    row = [F.struct(*[c for c in docs.columns if c != "text"]).alias("row")] if carry else []
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *row)
    # Written first, so that Spark knows their size: where few passages repeat, the texts needn't be shuffled.
    spans = stored(repeated_spans(docs.select("doc_id", "text"), window).groupBy(F.col("doc_id").alias("_id"))
                   .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * texts)
    return joined.mapInArrow(_kept(texts, carry), schema.add(joined.schema["row"]) if carry else schema)
