"""Finding licence texts in documents with a positional index of rare words.

Licence templates are short phrases. Most of their words are common, so each
template is indexed only under the words that are rarest in the corpus itself,
together with their place in its key phrase. A document is looked up by the rare
words it holds: each one says where a key phrase would have to start, and a
template is a candidate where all its rare words name the same start. Candidates
are then verified: the key phrase must stand there word for word. The rest of the
template may be missing, also where the text opens with the key phrase.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of letters, digits and non-ASCII characters, before and after A-Z are lower-cased. Java matches this list of what
#: is in a word several times faster than one of what is not.
ANY_CASE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_NOT_IN_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A licence phrase, its label, and the part that must stand in the text word for word."""

    label: str
    text: str
    key_phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_at(self) -> int:
        key = self.key_phrase.split()
        return next(i for i in range(len(self.words)) if self.words[i:i + len(key)] == key)


BASE_TEMPLATES = (
    Template("cc-by", "cc by", "cc by", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
)
MORE_TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("apache-2.0", "http www apache org licenses license 2 0", "apache org licenses license 2 0"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "creative commons zero v1 0 universal", "creative commons zero"),
)


def lower_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(ANY_CASE_WORD), F.lit(0))


def words_in_place(phrase: list[str], places: list[int]) -> str:
    """A pattern for the words at ``places`` of the phrase, as far apart as there, with any words between them."""
    return rf"{_NOT_IN_WORD}+".join(phrase[i] if i in places else ANY_CASE_WORD for i in range(min(places), max(places) + 1))


def mentions(text: Column, patterns: list[str]) -> Column:
    """Whether any of ``patterns`` stands in the text as whole words; ASCII letters match in either case."""
    return text.rlike(rf"(?i)(?:^|{_NOT_IN_WORD})(?:{'|'.join(patterns)})(?:$|{_NOT_IN_WORD})")


def word_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs; the result has a row for each of them at most."""
    known = F.array(*map(F.lit, sorted(words)))
    found = docs.select(F.explode(F.array_intersect(lower_words(F.col("text")), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = BASE_TEMPLATES + MORE_TEMPLATES,
                  rare_words: int = 2) -> DataFrame:
    """One row for each row of ``docs``: its licence phrases, where they stand, and labels.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (smallest and
    largest start of a base phrase, else null), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; empty if
    none), ``score`` (the largest share of a template's words that stand in place at a candidate, 0 without one) and
    ``matches`` (template label, start and share of each verified place). Where a text opens within a template, the words
    before it don't count for the share, and the start is 0. Null and empty texts have no words. Other columns of
    ``docs`` aren't read. An empty table gives no rows.
    """
    text = F.col("text")
    frequency = word_frequencies(docs, {w for t in templates for w in t.key_phrase.split()})
    postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
    lookups, in_place = [], []
    for n, t in enumerate(templates):
        key = range(t.key_at, t.key_at + len(t.key_phrase.split()))
        rarest = sorted(key, key=lambda i: (frequency.get(t.words[i], 0), i))[:rare_words]
        lookups.append(len(rarest))
        in_place += [words_in_place(t.words, rarest)] if rarest else []
        for i in rarest:
            postings[t.words[i]].append((n, i - t.key_at))
    index = F.create_map(*[x for w, places in sorted(postings.items()) for x in (
        F.lit(w), F.array(*[F.struct(F.lit(n).alias("n"), F.lit(i).alias("at")) for n, i in places]))])
    known = F.array(*map(F.lit, sorted(postings)))
    rows = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.base).alias("base"), F.lit(k).alias("lookups"),
                              F.array(*map(F.lit, t.words)).alias("words"), F.lit(t.key_at).alias("key_at"),
                              F.array(*map(F.lit, t.key_phrase.split())).alias("key")) for t, k in zip(templates, lookups)])

    # Only texts where all rare words of a template stand in place are cut into words.
    words = F.when(mentions(text, in_place), lower_words(text))
    scanned = docs.select("doc_id", F.coalesce(F.regexp_count(text, F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"),
                          words.alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: F.array_contains(known, h["word"]))
    starts = F.flatten(F.transform(hits, lambda h: F.transform(
        F.element_at(index, h["word"]), lambda p: F.struct(p["n"].alias("n"), (h["at"] - p["at"]).alias("start")))))
    scanned = scanned.withColumn("starts", F.array_sort(starts))
    # In sorted order, all of a template's lookups agree where the one that many places before is the same.
    agreed = F.filter("starts", lambda s, i: (s["start"] >= 0) & F.coalesce(
        F.get("starts", i - F.get(rows, s["n"])["lookups"] + 1) == s, F.lit(False)))
    scanned = scanned.withColumn("candidates", F.array_distinct(agreed))

    def judged(c: Column) -> Column:
        t = F.get(rows, c["n"])
        before = F.least(c["start"], t["key_at"])  # words of the template that fit between the text's start and the key phrase
        start = c["start"] - before
        inside = F.slice(t["words"], t["key_at"] - before + 1, F.size(t["words"]))
        there = F.slice("words", start + 1, F.size(inside))
        same = F.size(F.filter(F.zip_with(inside, there, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x))
        verified = F.slice("words", c["start"] + 1, F.size(t["key"])) == t["key"]
        return F.struct(t["label"].alias("label"), t["base"].alias("base"), start.cast("long").alias("start"),
                        (same / F.size(inside)).alias("share"), verified.alias("verified"))

    scanned = scanned.withColumn("judged", F.coalesce(F.transform("candidates", judged), F.array()))
    verified = F.filter("judged", lambda m: m["verified"])
    base = F.transform(F.filter("judged", lambda m: m["verified"] & m["base"]), lambda m: m["start"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base).alias("first_word"),
        F.array_max(base).alias("last_word"), labels(F.filter(verified, lambda m: m["base"])).alias("base_labels"),
        labels(verified).alias("labels"),
        F.coalesce(F.array_max(F.transform("judged", lambda m: m["share"])), F.lit(0.0)).alias("score"),
        F.transform(verified, lambda m: F.struct(m["label"].alias("label"), m["start"].alias("start"), m["share"].alias("share"))).alias("matches"))
