"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

Four patterns find e-mail addresses, network addresses, card and phone numbers in their plain forms. Numbers that stand
side by side, or are written in another way, escape them. A linear-chain conditional random field, trained on a small
table of labelled lines, sees the shapes of words and of their neighbours, and finds these too.

Words without a digit or an ``@`` are never part of a span in the model. They part a text into short runs of words that
can be labelled each on its own, with the same result as in the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .personal_data_examples import EXAMPLES
from .shingles import text_parts

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is none; each kind has one label for the first word of a span and one for the others.
LABELS = 1 + 2 * len(KINDS)
#: Words that are labelled together, and with that what a batch of runs may hold.
WORDS_AT_ONCE = 1 << 18
_NEVER = -1e9

_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?\"'*&#$<>[]{}"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number is tried from its first digit only, and its digits are never given back: long ones take no longer.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(_digits(p) == p != "" and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each ``@`` with the longest name before it that no earlier address holds."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = at = domain.end() if domain else at + 1
        if domain:
            yield start, domain.end()


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place."""
    if not _SIGN.search(text):
        return []
    found = [("email", i, j) for i, j in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m.group())]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring words with a digit or ``@``, as places."""
    run, done = [], 0
    while sign := _SIGN.search(text, done):
        start = sign.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        space = _SPACE.search(text, sign.end())
        end = space.start() if space else len(text)
        if run and not text[run[-1][1]:start].isspace():
            yield run
            run = []
        run.append((start, end))
        done = end
    if run:
        yield run


def _shape(word: str, lengths: bool) -> str:
    """A word with ``9`` for digits, ``A`` and ``a`` for letters; runs are shortened or, for digits, counted."""
    signs = ("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64])
    return "".join(f"9{len(list(same))}" if lengths and sign == "9" else sign for sign, same in groupby(signs))


def _features(word: str, before: str, after: str) -> list[str]:
    word, before, after = (w.strip(_EDGES) for w in (word, before, after))
    return ["any", f"shape {_shape(word, False)}", f"long {_shape(word, True)}", f"digits {min(len(_digits(word)), 24)}",
            f"before {before.lower()[:24]}", f"after {after.lower()[:24]}",
            f"before long {_shape(before, True)}", f"after long {_shape(after, True)}"]


def _run_features(text: str, run: list[tuple[int, int]]) -> list[list[str]]:
    before = text[max(0, run[0][0] - 64):run[0][0]].split()[-1:]
    after = text[run[-1][1]:run[-1][1] + 64].split()[:1]
    words = [*(before or [""]), *(text[i:j] for i, j in run), *(after or [""])]
    return [_features(*words[i:i + 3][1::-1], words[i + 2]) for i in range(len(run))]


def _allowed() -> np.ndarray:
    """Scores of label pairs that can't be neighbours: a span goes on only after the same kind."""
    out = np.zeros((LABELS, LABELS))
    for inner in range(2, LABELS, 2):
        out[[x for x in range(LABELS) if x not in (inner, inner - 1)], inner] = _NEVER
    return out


def _sum_log(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class ChainModel:
    """A linear-chain conditional random field: weights of features and of neighbouring labels."""

    def __init__(self, weights: dict[str, np.ndarray], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def train(cls, runs: list[tuple[list[list[str]], list[int]]], rounds: int = 250, rate: float = 0.1, decay: float = 0.02) -> ChainModel:
        """Climb the likelihood of the labels of all runs, with a penalty on large weights."""
        names = {f: i for i, f in enumerate(dict.fromkeys(f for words, _ in runs for w in words for f in w))}
        n, longest = len(runs), max((len(labels) for _, labels in runs), default=0)
        if not n:
            return cls({}, _allowed())
        sizes = np.array([len(labels) for _, labels in runs])
        gold = np.zeros((n, longest), int)
        at, feature = [], []
        for i, (words, labels) in enumerate(runs):
            gold[i, :len(labels)] = labels
            for t, word in enumerate(words):
                at += [i * longest + t] * len(word)
                feature += [names[f] for f in word]
        at, feature = np.array(at), np.array(feature)
        used = np.arange(longest) < sizes[:, None]
        inner = used[:, 1:]
        w, steps, allowed = np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS)), _allowed()
        first = np.where(np.arange(LABELS) % 2 + (np.arange(LABELS) == 0), 0.0, _NEVER)  # no run begins inside a span
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, steps)]
        one_hot = np.eye(LABELS)[gold] * used[..., None]
        gold_steps = np.einsum("nta,ntb->ab", one_hot[:, :-1], one_hot[:, 1:])
        for k in range(1, rounds + 1):
            scores = np.zeros((n * longest, LABELS))
            np.add.at(scores, at, w[feature])
            scores = scores.reshape(n, longest, LABELS)
            pair = steps + allowed
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + first
            for t in range(1, longest):
                ahead[:, t] = _sum_log(ahead[:, t - 1, :, None] + pair, 1) + scores[:, t]
            for t in range(longest - 2, -1, -1):
                onward = _sum_log(pair + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
                back[:, t] = np.where(inner[:, t, None], onward, 0)
            total = _sum_log(ahead[np.arange(n), sizes - 1], 1)
            chance = np.exp(ahead + back - total[:, None, None]) * used[..., None]
            both = ahead[:, :-1, :, None] + pair + (scores[:, 1:] + back[:, 1:])[:, :, None] - total[:, None, None, None]
            expected_steps = (np.exp(np.minimum(both, 0)) * inner[..., None, None]).sum(axis=(0, 1))
            slope = np.zeros_like(w)
            np.add.at(slope, feature, (one_hot - chance).reshape(-1, LABELS)[at])
            for x, g, (mean, square) in ((w, slope - decay * w, moments[0]), (steps, gold_steps - expected_steps - decay * steps, moments[1])):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                x += rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
        return cls({f: w[i] for f, i in names.items()}, steps + allowed)

    def scores(self, words: list[list[str]]) -> np.ndarray:
        none = np.zeros(LABELS)
        return np.array([sum((self.weights.get(f, none) for f in word), none) for word in words])

    def labels(self, runs: list[np.ndarray]) -> list[list[int]]:
        """The best labels of runs of about the same length, by the Viterbi algorithm for all at once."""
        sizes = np.array([len(r) for r in runs])
        best = np.full((len(runs), sizes.max(), LABELS), 0.0)
        for i, r in enumerate(runs):
            best[i, :len(r)] = r
        came = np.zeros(best.shape, np.int8)
        best[:, 0, 2::2] = _NEVER
        for t in range(1, best.shape[1]):
            ways = best[:, t - 1, :, None] + self.steps
            came[:, t] = ways.argmax(axis=1)
            best[:, t] += ways.max(axis=1)
        rows = np.arange(len(runs))
        label, out = best[rows, sizes - 1].argmax(axis=1), np.zeros(best.shape[:2], np.int8)
        for t in range(best.shape[1] - 1, -1, -1):
            out[:, t] = label
            label = np.where(t < sizes, came[rows, t, label], label) if t else label
        return [out[i, :n].tolist() for i, n in enumerate(sizes)]


def _spans(labels: list[int], run: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """Spans of whole words from the labels of a run."""
    start = None
    for i, label in enumerate([*labels, 0]):
        if start is not None and (label == 0 or label % 2):
            yield KINDS[(labels[start] - 1) // 2], run[start][0], run[i - 1][1]
            start = None
        if label % 2:
            start = i


def _trimmed(text: str, kind: str, start: int, end: int) -> Span | None:
    """A span without signs at its edges, if it can be what it is taken for."""
    while start < end and not (text[start].isalnum() or kind == "phone" and text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    part = text[start:end]
    digits = _digits(part)
    fits = {"email": part.count("@") == 1 and not part.startswith("@"), "ip": _is_ip(part),
            "card": 15 <= len(digits) <= 19 and passes_luhn(digits), "phone": 7 <= len(digits) <= 15}
    return (kind, start, end) if fits[kind] else None


def all_spans(texts: list[str], model: ChainModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and those that the model adds where no pattern has found anything."""
    places = [(i, run) for i, text in enumerate(texts) for run in _runs(text)]
    places.sort(key=lambda p: len(p[1]))
    more: dict[int, list[Span]] = {}
    while places:
        n = max(1, WORDS_AT_ONCE // len(places[-1][1]))
        some, places = places[-n:], places[:-n]
        scores = [model.scores(_run_features(texts[i], run)) for i, run in some]
        for (i, run), labels in zip(some, model.labels(scores)):
            more.setdefault(i, []).extend(s for found in _spans(labels, run) if (s := _trimmed(texts[i], *found)))
    for i, text in enumerate(texts):
        plain = plain_spans(text)
        taken = sorted((a, b) for _, a, b in plain)
        added = []
        for kind, a, b in sorted(more.get(i, []), key=lambda s: s[1]):
            while taken and taken[0][1] <= a and (len(taken) == 1 or taken[1][0] <= a):
                taken.pop(0)
            if not any(x < b and a < y for x, y in taken[:2]):
                added.append((kind, a, b))
        yield plain, added


def parse_example(line: str) -> tuple[str, list[Span]]:
    """The text of a labelled line, and its spans."""
    text, spans = "", []
    for part in re.split(r"(\[[a-z]+:[^\]]*\])", line):
        if m := re.fullmatch(r"\[([a-z]+):([^\]]*)\]", part):
            spans.append((m[1], len(text), len(text) + len(m[2])))
            part = m[2]
        text += part
    return text, spans


def labelled_lines(spark: SparkSession) -> DataFrame:
    """The labelled lines that come with the library: ``text`` and its ``spans``."""
    rows = [parse_example(line) for line in EXAMPLES.strip().splitlines()]
    return spark.createDataFrame(rows, "text string, spans array<struct<kind: string, start: int, end: int>>")


def train(labelled: DataFrame) -> ChainModel:
    """Learn from a small table with ``text`` and ``spans`` (``kind``, ``start``, ``end``); it is read by the driver."""
    runs = []
    for text, spans in labelled.select("text", "spans").dropna().toLocalIterator():
        for run in _runs(text):
            labels = []
            for i, j in run:
                inside = [(KINDS.index(s["kind"]), s["start"]) for s in spans if s["start"] < j and i < s["end"]]
                labels.append(1 + 2 * inside[0][0] + (inside[0][1] < i and bool(labels) and labels[-1] > 0) if inside else 0)
            runs.append((_run_features(text, run), labels))
    return ChainModel.train(runs)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def _marked(shared):
    def mark(batches):
        model = ChainModel(*shared.value)
        for batch in batches:
            for i, j in text_parts(batch["text"]):
                part = batch.slice(i, j - i)
                rows = []
                for plain, added in all_spans([t or "" for t in part["text"].to_pylist()], model):
                    n = Counter(kind for kind, *_ in plain)
                    rows.append({**{f"n_{kind}": n[kind] for kind in KINDS}, "n_added": len(added),
                                 "base_sha256": hashlib.sha256(_written(plain).encode()).hexdigest(), "spans": _written(plain + added)})
                columns = {k: [r[k] for r in rows] for k in rows[0]}
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **columns})
    return mark


def find_personal_data(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Find e-mail addresses, network addresses, card and phone numbers in every text.

    Returns one row for each row of ``docs``: ``doc_id``, how many spans of each kind the patterns find (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), how many more the model trained on ``labelled`` finds (``n_added``),
    ``base_sha256`` over the former, and ``spans``: all of them as ``kind:start:end`` in characters, by kind and place,
    joined by commas. Added card numbers have a right check digit too, and added spans overlap none of the patterns'.

    Null and empty texts have no spans. Repeated and null ids stay rows of their own; other columns are ignored; an empty
    table gives no rows. Without labelled lines, only the patterns count.
    """
    model = train(labelled)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.steps))
    return docs.select("doc_id", "text").mapInArrow(
        _marked(shared), f"doc_id {dict(docs.dtypes)['doc_id']}, n_email long, n_ip long, n_card long, n_phone long, n_added long, "
        "base_sha256 string, spans string")
