"""The chain from raw documents to training sequences, on a small table with odd rows."""

import random

import corpus_pipeline
from cellarlens.llm.storage import stored


def made_up_documents():
    """Made-up words in two invented languages, with copies, near copies, a shared passage, and null and empty texts."""
    rng = random.Random(6)
    kinds = {"xa": ("ka", "lo", "mi", "ta"), "xb": ("sch", "ung", "er", "ich")}
    text = lambda kind, n: " ".join("".join(rng.choices(kinds[kind], k=4)) for _ in range(n))
    passage = text("xa", 12)
    rows = [(i, text(kind, 60), f"s{i % 3}", kind) for i in range(40) for kind in [("xa", "xb")[i % 2]]]
    rows += [(100, rows[0][1], "s1", "xa"), (101, rows[2][1] + " kalomita", "s1", None), (102, None, "s0", "xa"), (103, "", None, "xb"),
             (104, f"{text('xa', 30)} {passage} {text('xa', 30)}", None, "xa"), (105, f"{passage} {text('xa', 30)}", "s0", "xa"),
             (None, text("xa", 20), "s0", "xa"), rows[5], rows[5], (7, text("xb", 60), "s1", "xb")]
    return rows, passage


def test_every_stage_takes_effect(spark, docs):
    rows, passage = made_up_documents()
    frame = docs(rows)
    columns, kept = frame.columns, []
    for name, stage in corpus_pipeline.STAGES:
        frame = stored(stage(spark, frame, ""))
        kept.append(frame.collect())
        if len(kept) < len(corpus_pipeline.STAGES):
            assert frame.columns == columns, name
    known, single, cut, mixed, packed = kept
    assert {r.doc_id for r in known} == {r[0] for r in rows} - {102, 103}
    assert {r.lang for r in known} == {"xa", "xb"}
    # The row without an id and both texts of id 7 stay.
    assert sorted((r.doc_id for r in single), key=str) == sorted([*range(40), 7, 104, 105, None], key=str)
    assert {r.text for r in single} >= {rows[7][1], rows[-1][1], rows[-4][1]}
    assert sorted((r.doc_id for r in cut), key=str) == sorted((r.doc_id for r in single), key=str)
    assert {r.doc_id: passage in r.text for r in cut if (r.doc_id or 0) > 100} == {104: True, 105: False}
    words = sum(len(r.text.split()) for r in cut)
    assert abs(sum(len(r.text.split()) for r in mixed) - words) < 200
    assert {r.doc_id for r in mixed} == {r.doc_id for r in packed}
    assert sum(r.words for r in packed) == sum(len(r.text.split()) for r in mixed)


def test_documents_without_labels_stay(spark, docs):
    rows = [(1, "some words", "s", None), (2, "12 34", "s", None), (3, None, "s", "xa"), (4, "", "s", None), (None, "more words", "s", "xa")]
    found = corpus_pipeline.known_language(spark, docs(rows), "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in found} == {(1, "some words", None), (None, "more words", "xa")}


def test_no_documents_give_no_sequences(spark, docs):
    frame = docs([])
    for _, stage in corpus_pipeline.STAGES:
        frame = stored(stage(spark, frame, ""))
    assert frame.isEmpty()
