"""Alignment of two tokenizers' tokens over the same texts, by composing fragments.

Where tokens of both tokenizers end at the same byte, a text falls into groups: the shortest stretches that both
cover with whole tokens. A range of a text, cut anywhere, is a ``Fragment``: an open beginning up to the first common
border, closed groups, and an open end from the last one on. Fragments compose associatively, so a very long text is
cut into ranges that different tasks align, and a tree of compositions puts its groups together.

Both tokenizers start anew at a single space between two characters that are no white space. What stands between such
spaces is called a word here; a worker aligns it once and looks it up when it occurs again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shingles import text_parts
from .storage import stored

#: Longer texts are cut into ranges of about this many characters, which are aligned apart.
RANGE_CHARS = 1 << 16
#: Fragments that one composition puts together.
FAN_IN = 8
#: Pairs of token ids whose counts a task looks up at once.
PAIRS_AT_ONCE = 4_000_000
#: Aligned words that a worker remembers, and words that are tokenized in one go.
KEEP_WORDS, WORDS_AT_ONCE = 200_000, 1000

#: How byte-level vocabularies of this kind split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BORDER = re.compile(r"(?<=\S) (?=\S)")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "_pairs array<long>, _times array<long>")
_FRAGMENT = ("_row long, doc_id long, _at long, valid boolean, split boolean, head_a array<long>, head_b array<long>, groups string, "
             "n_a long, n_b long, n_groups long, pairs array<long>, times array<long>, tail_a array<long>, tail_b array<long>")


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _none() -> np.ndarray:
    return np.empty(0, np.int64)


@dataclass
class Fragment:
    """The tokens that begin in a range of a text. Without a common border (``split``) all are its open beginning."""

    valid: bool = True
    split: bool = False
    head_a: list[int] = field(default_factory=list)
    head_b: list[int] = field(default_factory=list)
    groups: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    pairs: np.ndarray = field(default_factory=_none)
    times: np.ndarray = field(default_factory=_none)
    tail_a: list[int] = field(default_factory=list)
    tail_b: list[int] = field(default_factory=list)


class Aligner:
    """Both tokenizers, and the words that they have aligned so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        code = _byte_characters()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        # Special tokens have no merge of their own: in a text, they are plain text.
        ranks = {bytes(code[c] for c in token): i for token, i in vocabulary.items() if all(c in code for c in token)}
        special = {x["content"] for x in json.loads(byte_level)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if token.decode(errors="replace") not in special}
        self.a = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces go on after a space, so texts can't be cut there")
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        # An id as it stands before the next one of its side, last on its side, and last in its group.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.index, self.known = {}, self.aligned(*(np.empty(0, np.int64) for _ in "abc")) | {"valid": np.empty(0, bool)}

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, bool]:
        """The A and B tokens of words with a space before each, and whether both give the bytes back."""
        text = " ".join(words)
        a, b, data = self.a.encode_ordinary(f" {text}"), self.b.encode(text, num_threads=1), f" {text}".encode()
        valid = all(b"".join(map(side.__getitem__, ids)) == data for side, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return np.array(a, np.int64), np.array(b, np.int64), valid

    def aligned(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Count and write the groups of A and B tokens over the same bytes, and link them, by unit of ``sizes`` bytes."""
        a_ends, b_ends, unit_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), np.cumsum(sizes)
        ends = np.sort(np.concatenate((a_ends, b_ends)), kind="stable")
        again = np.append(ends[1:] == ends[:-1], False)[:len(ends)]
        # Between two neighbouring borders of any side, one A token overlaps one B token.
        borders, common = ends[~again], ends[again]
        pairs = a[np.searchsorted(a_ends, borders)] * len(self.b_bytes) + b[np.searchsorted(b_ends, borders)]
        written = []
        for ids, side_ends, last in ((a, a_ends, 1), (b, b_ends, 2)):
            group = np.searchsorted(common, side_ends)
            closes = np.append(group[1:] != group[:-1], True)[:len(group)]
            written.append((2 * group + last, self.written[np.where(closes, last, 0), ids]))
        order = np.argsort(np.concatenate([place for place, _ in written]), kind="stable")
        parts = np.concatenate([text for _, text in written])[order].tolist()
        n_a, n_b, n_groups, n_links = (np.bincount(np.searchsorted(unit_ends, x), minlength=len(sizes))
                                       for x in (a_ends, b_ends, common, borders))
        edges = [0, *np.cumsum(n_a + n_b).tolist()]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "pairs": pairs,
                "groups": np.array(["".join(parts[i:j]) for i, j in pairwise(edges)], object)}

    def learned(self, words: list[str]) -> Iterator[dict[str, np.ndarray]]:
        """Align new words, many in one go; those that the tokens don't give back stay empty."""
        a, b, valid = self.tokens(words)
        if valid or len(words) == 1:
            sizes = np.array([1 + len(w.encode()) for w in words]) * valid
            yield self.aligned(a[:len(a) * valid], b[:len(b) * valid], sizes) | {"valid": np.full(len(words), valid)}
        else:
            half = len(words) // 2
            yield from self.learned(words[:half])
            yield from self.learned(words[half:])

    def keep(self, n: int) -> None:
        """Forget all words but the first ``n``."""
        for w in list(self.index)[n:]:
            del self.index[w]
        links = int(self.known["n_links"][:n].sum())
        self.known = {k: v[:links if k == "pairs" else n].copy() for k, v in self.known.items()}

    def closed(self, texts: list[list[str]]) -> list[Fragment]:
        """A fragment for each list of whole words."""
        words = Counter(chain.from_iterable(texts))
        if len(self.index) > KEEP_WORDS:
            self.forget()
        # The first and last word of a text may have spaces at the edge, which would join those between words.
        loose = {w for text in texts for w in text[:1] + text[-1:] if w != w.strip()}
        # Words that occur once here are not worth remembering; they come last.
        new = sorted((w for w in words if w not in self.index and w not in loose), key=lambda w: words[w] == 1)
        kept = len(self.index) + sum(words[w] > 1 for w in new)
        groups = [new[i:i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)] + [[w] for w in loose]
        found = [self.known, *(x for group in groups for x in self.learned(group))]
        self.known = {k: np.concatenate([x[k] for x in found]) for k in self.known}
        self.index.update(zip(chain(new, loose), range(len(self.index), len(self.index) + len(new) + len(loose))))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64)
        edges = np.cumsum([0, *map(len, texts)])
        owner = np.repeat(np.arange(len(texts)), np.diff(edges))
        sums = {k: np.diff(np.append(0, np.cumsum(self.known[k][at]))[edges]).tolist() for k in ("n_a", "n_b", "n_groups")}
        wrong = set(owner[~self.known["valid"][at]].tolist())
        n = self.known["n_links"][at]
        first = (np.cumsum(self.known["n_links"]) - self.known["n_links"])[at]
        links = self.known["pairs"][np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        span = len(self.a_bytes) * len(self.b_bytes)
        keys, times = np.unique(np.repeat(owner, n) * span + links, return_counts=True)
        cuts, pairs = np.searchsorted(keys, np.arange(len(texts) + 1) * span).tolist(), keys % span
        written = self.known["groups"][at].tolist()
        self.keep(kept)
        return [Fragment(i not in wrong, j > h, groups="".join(written[h:j]), pairs=pairs[p:q], times=times[p:q],
                         **{k: v[i] for k, v in sums.items()})
                for i, ((h, j), (p, q)) in enumerate(zip(pairwise(edges.tolist()), pairwise(cuts)))]

    def group(self, a: list[int], b: list[int]) -> Fragment:
        """A fragment of closed groups from tokens that cover the same bytes."""
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        found = self.aligned(a, b, self.a_size[a].sum(keepdims=True))
        pairs, times = np.unique(found["pairs"], return_counts=True)
        return Fragment(True, bool(len(a)), groups=found["groups"][0], n_a=len(a), n_b=len(b), n_groups=int(found["n_groups"][0]),
                        pairs=pairs, times=times)

    def part(self, word: str, begin: int, end: int | None) -> Fragment:
        """The fragment of the tokens of one word that begin at its byte ``begin`` or later and before ``end``."""
        a, b, valid = self.tokens([word])
        if not valid:
            return Fragment(False)
        inside = []
        for ids, size in ((a, self.a_size), (b, self.b_size)):
            starts = np.cumsum(size[ids]) - size[ids]
            chosen = (starts >= begin) & (starts < (np.inf if end is None else end))
            inside.append((ids[chosen], starts[chosen]))
        (a, a_starts), (b, b_starts) = inside
        common = np.intersect1d(a_starts, b_starts)
        if not len(common):
            return Fragment(head_a=a.tolist(), head_b=b.tolist())
        cut = lambda ids, starts: [x.tolist() for x in np.split(ids, np.searchsorted(starts, common[[0, -1]]))]
        (head_a, mid_a, tail_a), (head_b, mid_b, tail_b) = cut(a, a_starts), cut(b, b_starts)
        middle = self.group(mid_a, mid_b)
        middle.split, middle.head_a, middle.head_b, middle.tail_a, middle.tail_b = True, head_a, head_b, tail_a, tail_b
        return middle

    def then(self, x: Fragment, y: Fragment) -> Fragment:
        """Compose two neighbouring fragments: what is open between them becomes a group once it has both borders."""
        if not y.split:
            side = "tail" if x.split else "head"
            more = {f"{side}_{t}": getattr(x, f"{side}_{t}") + getattr(y, f"head_{t}") for t in "ab"}
            return Fragment(**vars(x) | more | {"valid": x.valid and y.valid})
        if not x.split:
            return Fragment(**vars(y) | {"head_a": x.head_a + y.head_a, "head_b": x.head_b + y.head_b, "valid": x.valid and y.valid})
        between = (x.tail_a + y.head_a, x.tail_b + y.head_b)
        valid = x.valid and y.valid
        parts = [x, *([self.group(*between)] if valid and between[0] else []), y]
        pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
        times = np.bincount(at, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.int64)
        total = {k: sum(getattr(p, k) for p in parts) for k in ("n_a", "n_b", "n_groups")}
        return Fragment(valid, True, x.head_a, x.head_b, "".join(p.groups for p in parts), **total, pairs=pairs, times=times,
                        tail_a=y.tail_a, tail_b=y.tail_b)

    def finished(self, x: Fragment) -> dict:
        """The columns of a whole text, whose end is a common border."""
        x = self.then(x, Fragment(split=True)) if x.tail_a else x
        if not x.valid or not x.n_a:
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "_pairs": [], "_times": []}
        return {"n_a": x.n_a, "n_b": x.n_b, "n_groups": x.n_groups, "n_links": int(x.times.sum()),
                "groups_sha256": hashlib.sha256(x.groups[:-1].encode()).hexdigest(),
                "_pairs": x.pairs // len(self.b_bytes) << 32 | x.pairs % len(self.b_bytes), "_times": x.times}


def _aligner(shared) -> Aligner:
    """The aligner of this worker, which lives on with the words it knows while the worker does."""
    state = shared.value
    if "aligner" not in state:
        state["aligner"] = Aligner(state["byte_level"], state["pieces"])
    return state["aligner"]


def _table(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"groups_sha256": pa.string(), "groups": pa.string(), "valid": pa.bool_(), "split": pa.bool_()}
    lists = {"_pairs", "_times", "pairs", "times", "head_a", "head_b", "tail_a", "tail_b"}
    return pa.RecordBatch.from_pydict({k: pa.array([r[k] for r in rows], kinds.get(k, pa.list_(pa.int64()) if k in lists else pa.int64()))
                                       for k in names})


def _fragment(row: dict) -> Fragment:
    return Fragment(**{k: np.array(row[k], np.int64) if k in ("pairs", "times") else row[k] for k in Fragment.__dataclass_fields__})


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _whole(shared):
    """Align texts in one piece."""
    def align(batches):
        aligner = _aligner(shared)
        for batch in batches:
            for i, j in text_parts(batch["text"], 1 << 20):
                ids, texts = (batch[c].slice(i, j - i).to_pylist() for c in ("doc_id", "text"))
                found = aligner.closed([_BORDER.split(t) if t else [] for t in texts])
                yield _table([{"doc_id": d, **aligner.finished(x)} for d, x in zip(ids, found)], _names(_ALIGNED))
    return align


def cut_text(text: str, range_chars: int) -> list[tuple[str, int, int | None]]:
    """Cut a text into ranges, at any character but once in a word at most.

    Each range comes with the whole words that it touches, the byte of its first word at which it begins and the byte of
    its last word before which it ends (None: with the word).
    """
    out, begin, skip = [], 0, 0
    for at in range(range_chars, len(text), range_chars):
        space = text.rfind(" ", 0, at + 1)
        while space > 0 and not _BORDER.match(text, space):
            space = text.rfind(" ", 0, space)
        word = space + 1 if space > 0 else 0
        if word <= begin:
            continue  # the range before begins in this word
        after = _BORDER.search(text, at + 1)
        end = after.start() if after else len(text)
        keep = 1 + len(text[word:at].encode())
        out.append((text[begin:end], skip, keep))
        begin, skip = word, keep
    return [*out, (text[begin:], skip, None)]


def _cut(range_chars: int):
    def cut(batches):
        for batch in batches:
            for row, doc_id, text in zip(*(batch[c] for c in ("_row", "doc_id", "text"))):
                parts = cut_text(text.as_py(), range_chars)
                for i in range(0, len(parts), 16):
                    some = parts[i:i + 16]
                    yield pa.RecordBatch.from_pydict({
                        "_row": [row.as_py()] * len(some), "doc_id": pa.array([doc_id.as_py()] * len(some), pa.int64()),
                        "_at": list(range(i, i + len(some))), "text": [p[0] for p in some], "skip": [p[1] for p in some],
                        "keep": pa.array([p[2] for p in some], pa.int64())})
    return cut


def _range_fragments(shared):
    """Align ranges of long texts, each on its own."""
    def align(batches):
        aligner = _aligner(shared)
        for batch in batches:
            for row in batch.to_pylist():
                words = _BORDER.split(row["text"])
                parts = []
                if row["skip"]:
                    parts.append(aligner.part(words.pop(0), row["skip"], None))
                last = aligner.part(words.pop(), 0, row["keep"]) if row["keep"] is not None and words else Fragment()
                whole = reduce(aligner.then, [*parts, *aligner.closed([words]), last])
                yield _table([row | vars(whole)], _names(_FRAGMENT))
    return align


def _composed(shared, finish: bool):
    """Compose neighbouring fragments of one text, up to its columns if they are all."""
    def compose(table: pa.Table) -> pa.Table:
        aligner, rows = _aligner(shared), table.sort_by("_at").to_pylist()
        whole = reduce(aligner.then, map(_fragment, rows))
        found, names = (aligner.finished(whole), _ALIGNED) if finish else (vars(whole) | {"_at": rows[0]["_at"] // FAN_IN}, _FRAGMENT)
        return pa.Table.from_batches([_table([rows[0] | found], _names(names))])
    return compose


def _long_texts(docs: DataFrame, shared, range_chars: int) -> DataFrame:
    """Align long texts in ranges and put these together in a tree."""
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text")
    ranges = stored(rows.mapInArrow(_cut(range_chars), "_row long, doc_id long, _at long, text string, skip long, keep long"))
    fragments = ranges.repartition("_row", "_at").mapInArrow(_range_fragments(shared), _FRAGMENT)
    last = ranges.agg(F.max("_at")).first()[0] or 0
    while last >= FAN_IN:
        fragments = fragments.groupBy("_row", F.expr(f"_at div {FAN_IN}")).applyInArrow(_composed(shared, False), _FRAGMENT)
        last //= FAN_IN
    return fragments.groupBy("_row").applyInArrow(_composed(shared, True), _ALIGNED)


def _scored(shared):
    """Add up what the links of each text count, for the id pairs in ``shared``."""
    def score(batches):
        pairs, counts, best = shared.value
        for batch in batches:
            links = batch["_pairs"]
            own, times = (x.flatten().to_numpy() for x in (links, batch["_times"]))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            times = np.where(pairs[at] == own, times, 0)
            edges = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
            more = {k: np.diff(np.append(0, np.cumsum(times * v[at]))[edges]) for k, v in (("n_best", best), ("count_sum", counts))}
            yield pa.RecordBatch.from_pydict({c: batch[c] if c not in more else pa.array(batch[c].to_numpy() + more[c])
                                              for c in batch.schema.names})
    return score


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, *, range_chars: int = RANGE_CHARS,
                 pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a piece vocabulary (B) over every text after a space.

    Returns one row for each row of ``docs``: ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``, the overlapping
    pairs of an A and a B token ``n_links``, ``groups_sha256`` over the ids of all groups, and, where the count of an id
    pair is the number of rows that link it, the links with the highest count of their A id ``n_best`` and the sum of the
    counts of all links ``count_sum``.

    Texts that are null or empty, or that one side's tokens don't give back byte by byte, have no tokens: zeros and an
    empty digest. Repeated and null ids stay rows of their own; other columns are ignored; an empty table gives no rows.
    A text without a single space between other characters is one word, which is tokenized in one piece.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:  # they may lie on the driver alone
        shared = context.broadcast({"byte_level": a.read(), "pieces": b.read()})
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_chars
    short = docs.filter(~is_long).mapInArrow(_whole(shared), _ALIGNED)
    links = stored(short.unionByName(_long_texts(docs.filter(is_long), shared, range_chars)))

    counts = links.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # An A id has at most as many pairs as the other vocabulary has ids.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.withColumn("best", F.col("n") == highest))
    slices = max(1, -(-counts.count() // pairs_at_once))
    none = F.lit(0).cast("long")
    scored = links.withColumns({"n_best": none, "count_sum": none})
    for i in range(slices):
        some = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).sort("pair").toArrow()
        if some.num_rows:
            columns = tuple(some[c].to_numpy() for c in ("pair", "n", "best"))
            scored = scored.mapInArrow(_scored(context.broadcast(columns)), scored.schema)
            scored = stored(scored) if slices > 1 else scored
    return scored.drop("_pairs", "_times")
