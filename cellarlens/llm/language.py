"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts holds how often each byte followed
the one, two or three bytes before it. A byte is coded in the longest context
that is known; one that never followed there costs an escape and is coded in the
next shorter context, down to a uniform code. The statistics are frozen after
training, so the exact length of this code can be looked up for every context
and byte, and a text belongs to the language that codes it in the fewest bits.

The trees are counted over a bounded sample of labelled documents; every text is
scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents of each language that the trees are counted over.
SAMPLE_DOCS = 300
UNKNOWN = "und"
_START = b"\n\n\n"  # stands before every text, so that its first bytes have a context
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PART_BYTES = 1 << 22
#: Bytes that are scored at once, also within a long text.
STRETCH_BYTES = 1 << 18


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, lower-cased, each after the start marks, and where each begins."""
    raw = texts.cast(pa.large_binary())
    joined = pc.binary_join_element_wise(pa.scalar(_START, pa.large_binary()), raw, pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] else np.empty(0, np.uint8)
    return _LOWER[data], offsets - offsets[0]


def _batch_parts(batch: pa.RecordBatch):
    """Slices of a batch with a few megabytes of text, or one longer text, each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _count_grams(batches):
    """Adds up how often each string of four bytes occurs in each language of a batch."""
    for batch in batches:
        langs = np.asarray(batch["lang"].to_pylist(), dtype=object)
        for lang in dict.fromkeys(langs):
            data, _ = _padded(batch["text"].filter(pa.array(langs == lang)))
            b = data.astype(np.int64)
            grams, counts = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})


@dataclass
class LanguageModel:
    """Code lengths in bits for every known context and next byte, by language."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes never seen in training share symbol 0
    context: np.ndarray  # three symbols -> row of ``bits``, 0 where no language has this context
    bits: np.ndarray  # (context, symbol, language)
    short_bits: np.ndarray  # (two symbols, symbol, language), for unknown contexts

    @classmethod
    def from_counts(cls, counts: list[tuple[str, int, int]]) -> LanguageModel:
        """``counts`` has language, four bytes as a number, and how often they occur."""
        languages = sorted({c[0] for c in counts})
        of = np.array([languages.index(c[0]) for c in counts], dtype=np.int64)
        gram = np.array([c[1] for c in counts], dtype=np.int64)
        n = np.array([c[2] for c in counts], dtype=np.float64)
        seen = np.unique(np.concatenate([gram >> s & 255 for s in (24, 16, 8, 0)])) if len(gram) else np.empty(0, np.int64)
        symbol = np.zeros(256, dtype=np.int64)
        symbol[seen] = np.arange(1, len(seen) + 1)
        m = len(seen) + 1
        s = [symbol[gram >> k & 255] for k in (24, 16, 8, 0)]
        wide = (s[0] * m + s[1]) * m + s[2]
        known = np.unique(wide)
        context = np.zeros(m ** 3, dtype=np.int32)
        context[known] = np.arange(1, len(known) + 1)

        shape = (len(languages),)
        bits = np.full((1, m, *shape), 8.0)  # without any context, all 256 bytes cost the same
        shorter = np.zeros(1, dtype=np.int64)
        # From the empty context to two bytes: where a context is new to a language, the shorter one's lengths hold.
        for order, where in enumerate((np.zeros_like(of), s[2], s[1] * m + s[2])):
            rows = m ** order
            shorter = np.arange(rows) % max(1, rows // m)
            bits = cls._coded(where, rows, s[3], of, n, bits[shorter])
        short_bits = bits
        rows = np.concatenate(([0], known % (m * m)))
        bits = cls._coded(context[wide].astype(np.int64), len(known) + 1, s[3], of, n, short_bits[rows])
        return cls(languages, symbol.astype(np.int32), context, bits.astype(np.float32), short_bits.astype(np.float32))

    @staticmethod
    def _coded(where, rows, symbols, languages, n, shorter):
        """Code lengths of one order; an escape is as likely as the number of different bytes in its context says."""
        counts = np.zeros((rows, *shorter.shape[1:]))
        np.add.at(counts, (where, symbols, languages), n)
        different = (counts > 0).sum(axis=1, keepdims=True)
        total = counts.sum(axis=1, keepdims=True) + different
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = np.where(total > 0, np.log2(total / different), 0.0) + shorter
            return np.where(counts > 0, np.log2(total / counts), escaped)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        data, starts = _padded(texts)
        m = int(np.count_nonzero(self.symbol)) + 1
        total = np.zeros((len(texts), len(self.languages)))
        # The first byte after the start marks is at place 3. Each stretch also sees the three bytes before it.
        for begin in range(3, len(data), STRETCH_BYTES):
            s = self.symbol[data[begin - 3:begin + STRETCH_BYTES]]
            two = s[1:-2] * m + s[2:-1]
            row = self.context[s[:-3] * (m * m) + two]
            bits = self.bits.reshape(-1, len(self.languages))[row * m + s[3:]]
            new = np.flatnonzero(row == 0)
            bits[new] = self.short_bits.reshape(-1, len(self.languages))[two[new] * m + s[3:][new]]
            ends = np.concatenate((np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)))
            total += ends[np.clip(starts[1:] - begin, 0, len(bits))] - ends[np.clip(starts[:-1] + 3 - begin, 0, len(bits))]
        return total


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Count the trees over at most ``sample_docs`` documents of each language, chosen by a hash of their id.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows where one of them is null don't count.
    """
    usable = labelled.select("doc_id", "lang", "text").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= sample_docs).select("doc_id"))
    # ``sample_docs`` ids for each language at most, so the texts needn't move.
    grams = (usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
             .mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    t = grams.toArrow()  # bounded by the sample
    return LanguageModel.from_counts(list(zip(t["lang"].to_pylist(), t["gram"].to_pylist(), t["n"].to_pylist())))


def _scored(shared, keep):
    def score(batches):
        model = LanguageModel(**shared.value)
        for batch in batches:
            for part in _batch_parts(batch):
                bits = model.code_lengths(pc.fill_null(part["text"], ""))
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                known = part["_known"].to_numpy(zero_copy_only=False)
                columns = {c: part[c] for c in keep}
                yield pa.RecordBatch.from_pydict(columns | {
                    "lang_pred": pa.array(np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN), pa.string()),
                    "score": pa.array(np.where(known, chance, 0.0))})
    return score


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame, *, sample_docs: int = SAMPLE_DOCS,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every text from the languages of ``labelled``.

    Returns the columns ``keep`` (but for old ones with these names), ``lang_pred`` and ``score``, the probability of that language if all were equally common
    and no other existed. Texts that are null or have no letter are ``und`` with score 0, and so is every text where
    ``labelled`` has no usable row. Only the text decides; a tie goes to the first language in order. An empty table
    gives no rows.
    """
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    model = train(labelled, sample_docs)
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*dict.fromkeys((*keep, "text")), has_letter(F.col("text")).alias("_known"))
    schema = T.StructType([rows.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(vars(model)), keep), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a third of all."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
