"""Text operators against brute force on small, odd tables."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellarlens.llm.jobs import document_packing
from cellarlens.llm.language import held_out, identify_languages
from cellarlens.llm.license_scan import mentions, scan_licenses, words_in_place
from cellarlens.llm.near_duplicates import near_duplicates
from cellarlens.llm.packing import best_fit, pack_documents
from cellarlens.llm.repeated_passages import remove_repeated_passages
from cellarlens.llm.source_mix import mix_sources


def made_up_texts(seed=1):
    """Random words, copies, near copies and shared passages, with null, empty, short and very long texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(12)]
    passage = " ".join(word() for _ in range(15))
    out = [None, "", "  \n", "one", "One", "two words", " ".join(word() for _ in range(30_000))]
    for t in texts:
        words = t.split()
        words[len(words) // 2] = word()
        out += [t, t, " ".join(words), f"{t[:40]} {passage} {t[40:]}"]
    rng.shuffle(out)
    return list(enumerate(out))


def test_repeated_passages_match_brute_force(docs):
    rows, seen, expected = made_up_texts(), set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, w in enumerate(own) if w in seen for j in range(50)}
        seen.update(own)
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        expected[doc_id] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest())
    found = remove_repeated_passages(docs(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def crowded_texts(seed=3):
    """Many random variants of one text, of which some are similar enough and some only almost."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    out = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(150), rng.choice((1, 2, 3, 4, 8))):
            words[at] = f"x{rng.randrange(1000)}"
        out.append(" ".join(words))
    return list(enumerate(out))


@pytest.mark.parametrize("rows, block_docs", [(made_up_texts(2), 512), (crowded_texts(), 16)])
def test_near_duplicates_match_brute_force(docs, monkeypatch, rows, block_docs):
    monkeypatch.setattr("cellarlens.llm.near_duplicates.BLOCK_DOCS", block_docs)
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_licenses_and_their_places(docs):
    rows = [(1, "Under CC-BY, cc by"), (2, "All rights. Reserved; all rights reserved"), (3, None), (4, "ccby GENERAL public\tlicense"),
            (5, "Released under the MIT License."), (6, "")]
    found = {r.doc_id: r for r in scan_licenses(docs(rows)).collect()}
    base = lambda i: (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels)
    assert base(1) == (5, 2, 1, 3, "cc-by")
    assert base(2) == (6, 2, 0, 3, "reserved")
    assert base(3) == base(6) == (0, 0, None, None, "")
    assert base(4) == (4, 1, 1, 1, "gpl")
    assert found[5].labels == "mit" and found[5].score == 1.0 and found[3].score == 0.0


def test_texts_that_open_with_a_licence_name(docs):
    names = {"MIT License (c) someone": "mit", "Apache License Version 2.0, January": "apache-2.0", "Mozilla Public License Version 2.0": "mpl-2.0",
             "CC BY-NC 4.0 applies": "cc-by,cc-by-nc", "Affero General Public License": "agpl,gpl", "license": ""}
    opening = {r.doc_id: r for r in scan_licenses(docs(list(enumerate(names)))).collect()}
    later = {r.doc_id: r for r in scan_licenses(docs([(i, f"{'word ' * 20}{t}") for i, t in enumerate(names)])).collect()}
    assert [opening[i].labels for i in range(len(names))] == [later[i].labels for i in range(len(names))] == list(names.values())
    assert [(m.start, m.share) for m in opening[0].matches] == [(0, 1.0)]  # words before the text don't count
    assert opening[2].score == pytest.approx(5 / 6) and opening[5].score == 0.0


def test_words_hold_letters_digits_and_all_beyond_ascii(docs):
    texts = ["", " ", "a_b-c", "\x00x\x7fy\x80z", "née Ünal\u2028x", "日本 語\u3000。", "😀 a😀b", "\u212a k", "A[B]{C}`D@9:0/", None]
    found = {r.doc_id: r.n_words for r in scan_licenses(docs(list(enumerate(texts)))).collect()}
    assert found == {i: len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for i, t in enumerate(texts)}


def test_only_rare_words_in_place_make_a_candidate(docs):
    phrase = "apache license version 2".split()
    texts = ["Apache-License, Version 2.0", "the APACHE x\ny 2", "apache 2", "apache license version", "2 x y apache", "apaches x y 2", "apache x y 20", None]
    held = docs(list(enumerate(texts))).filter(mentions(F.col("text"), [words_in_place(phrase, [3, 0])]))
    assert {r.doc_id for r in held.collect()} == {0, 1}


def test_languages_of_held_out_texts(docs):
    # Made-up languages: each has letters and endings of its own.
    rng = random.Random(3)
    kinds = {"xa": ("ka", "lo", "mi"), "xb": ("sch", "ung", "er")}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), "s", k) for i in range(60) for k in [rng.choice(list(kinds))]]
    frame = docs([*rows, (100, None), (101, "12 34"), (102, "")])
    found = {r.doc_id: r for r in identify_languages(frame, frame.filter(~held_out(frame["doc_id"]))).collect()}
    assert all(found[i].lang_pred == k for i, _, _, k in rows)
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    assert identify_languages(frame, frame.limit(0)).filter("lang_pred != 'und'").isEmpty()


def test_mix_reaches_targets(docs):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(300)]
    frame = docs([*rows, (900, None, "a"), (901, "x", "tiny")])
    found = mix_sources(frame).collect()
    assert len(found) == 302 and max(r.copies for r in found) <= 3
    by_source = {}
    for r in found:
        by_source.setdefault((r.source, r.target), []).append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(sum(r.size for r in found))
    assert all(abs(sum(taken) - target) <= 30 for (_, target), taken in by_source.items())
    assert sorted(found) == sorted(mix_sources(frame.repartition(3)).collect())


def test_packing_places_every_word_once(docs):
    rows = [(i, "same text here " * 5 if i % 3 == 0 else f"w{i} " * (i % 50), "hot" if i % 2 else None) for i in range(200)]
    found = pack_documents(docs([*rows, (500, "long " * 250), (501, None)]), 64).collect()
    words = {}
    bins = {}
    for r in found:
        words[r.doc_id] = words.get(r.doc_id, 0) + r.words
        if r.words:
            bins.setdefault(r.bin, []).append((r.start, r.start + r.words, r.doc_id))
    assert words == {i: len((t or "").split()) for i, t, *_ in [*rows, (500, "long " * 250), (501, None)]}
    for held in bins.values():
        held.sort()
        assert all(a[1] <= b[0] for a, b in zip(held, held[1:])) and held[-1][1] <= 64
        assert sum(i % 3 == 0 and i < 200 for *_, i in held) <= 1  # copies never meet
    assert best_fit([5, 4, 3, 2], [1, 2, 1, 4], 8) == [(0, 0), (1, 0), (1, 4), (0, 5)]


def bins_of(packed):
    bins = {}
    for r in packed.collect():
        bins.setdefault(r.bin, []).append(r.doc_id)
    return bins.values()


def test_clusters_never_share_a_sequence(docs):
    # Near copies: each has a word of its own.
    rows = [(i, f"the same few words again {i}" if i % 4 == 0 else f"w{i} " * 6, "s") for i in range(80)]
    frame = docs([*rows, (100, "COPY É", "s"), (101, "copy é", "s")])
    clusters = frame.withColumn("group", F.when(F.col("doc_id") % 4 == 0, "near").when(F.col("doc_id") == 101, "other"))
    found = bins_of(pack_documents(clusters, 64, cluster="group"))
    assert sorted(i for held in found for i in held) == [*range(80), 100, 101]
    assert all(sum(i % 4 == 0 for i in held) <= 1 and not {100, 101} <= {*held} for held in found)


def test_packing_job_keeps_near_copies_apart(spark, docs, tmp_path):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:30], f"x{i}", *base[31:]]), "s") for i in range(12)]
    rows += [(i, f"v{i} " * 60, "s") for i in range(12, 40)]
    odd = [(None, "no id", "s"), (5, "an id twice", "s"), (50, None, "s")]
    docs([*rows, *odd]).write.parquet(str(tmp_path / "documents.parquet"))
    packed = document_packing(spark, str(tmp_path))
    assert sorted((r.doc_id is None, r.doc_id, r.words) for r in packed.collect() if r.doc_id is not None) == sorted(
        (False, i, len((t or "").split())) for i, t, _ in [*rows, *odd] if i is not None)
    assert packed.filter("doc_id is null").count() == 1
    whole = bins_of(packed.filter("words = 60"))
    assert all(sum(i < 12 for i in held) <= 1 for held in whole)


@pytest.mark.parametrize("job", [remove_repeated_passages, near_duplicates, scan_licenses, mix_sources, pack_documents,
                                 lambda d: identify_languages(d, d)])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs([])).collect() == []


def test_code_lengths_match_plain_version(spark, monkeypatch):
    from math import log2

    import pyarrow as pa

    from cellarlens.llm import language
    rng = random.Random(9)
    labelled = [(i, lang, "".join(rng.choice(signs) for _ in range(200))) for i, (lang, signs) in enumerate([("a", "abcab "), ("b", "bcdEé")] * 4)]
    model = language.train(spark.createDataFrame(labelled, "doc_id long, lang string, text string"))
    texts = ["abcdé bca", "", "x", "a" * 5000, "".join(rng.choice("abcdxé ") for _ in range(3000))]

    def bits(lang, text):
        """The code of each byte in the longest context that knows it, with an escape for each that doesn't."""
        grams = Counter(d[i:i + 4] for _, own, t in labelled if own == lang for d in [b"\n\n\n" + t.lower().encode()] for i in range(len(d) - 3))
        total, data = 0.0, b"\n\n\n" + text.lower().encode()
        for i in range(3, len(data)):
            for order in (3, 2, 1, 0):
                seen = Counter()
                for gram, n in grams.items():
                    if gram[3 - order:3] == data[i - order:i]:
                        seen[gram[3]] += n
                if data[i] in seen:
                    total += log2((sum(seen.values()) + len(seen)) / seen[data[i]])
                    break
                if seen:
                    total += log2((sum(seen.values()) + len(seen)) / len(seen))
            else:
                total += 8  # known nowhere
        return total

    whole = model.code_lengths(pa.array(texts))
    monkeypatch.setattr(language, "STRETCH_BYTES", 7)
    assert abs(model.code_lengths(pa.array(texts)) - whole).max() < 1e-6
    expected = [[bits(lang, t) for lang in model.languages] for t in texts[:3]]
    assert abs(whole[:3] - expected).max() < 0.01, (whole[:3], expected)
