"""Personal data: the patterns against plain regular expressions, the model on held-out lines. All data are made up."""

import hashlib
import random
import re

import pytest

from cellarlens.llm.personal_data import (KINDS, all_spans, find_personal_data, labelled_lines, parse_example, passes_luhn, plain_spans,
                                          train)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def by_expression(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return ([("email", *m.span()) for m in re.finditer(EMAIL, text)]
            + [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m.group().split("."))]
            + [("card", *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
            + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15])


def test_patterns_match_plain_expressions():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789123@@.+- ()aZé\n_%") for _ in range(rng.randint(0, 45)))
        assert plain_spans(text) == by_expression(text), text


def test_model_finds_spans_of_held_out_lines(spark):
    rows = [(r.text, [tuple(s) for s in r.spans]) for r in labelled_lines(spark).collect()]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    hits = wrong = missed = 0
    for fold in range(5):
        model = train(spark.createDataFrame([r for i, r in enumerate(rows) if i % 5 != fold], schema))
        held_out = rows[fold::5]
        for (_, spans), (plain, added) in zip(held_out, all_spans([t for t, _ in held_out], model)):
            # Most card numbers of the lines have a wrong check digit, with which no span is reported.
            true, found = ({s for s in x if s[0] != "card"} for x in (spans, plain + added))
            hits, wrong, missed = hits + len(true & found), wrong + len(found - true), missed + len(true - found)
    assert hits / (hits + wrong) >= 0.9 and hits / (hits + missed) >= 0.8, (hits, wrong, missed)


@pytest.fixture(scope="module")
def labelled(spark):
    return labelled_lines(spark).cache()


def test_spans_of_odd_texts(docs, labelled):
    lines = ["[card:4111111111111111] [card:5500000000000004] side by side", "no data in 2024, nor in version 1.2.3",
             "[phone:+1 (555) 010-4081] [ip:192.0.2.204] here", "at 999.1.1.1 nobody is", "write to [email:x@example.com]!",
             "an order of 4111111111111112"]
    expected = dict(enumerate(map(parse_example, lines)))
    rows = [(i, t) for i, (t, _) in expected.items()] + [(7, None), (8, ""), (8, ""), (None, "x" * 200_000), (9, "1" * 200_000), (10, "1 " * 50_000)]
    found = find_personal_data(docs(rows), labelled).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = expected.get(r.doc_id, ("", []))[1]
        assert r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    by_id = {r.doc_id: r for r in found}
    assert (by_id[0].n_card, by_id[0].n_added, by_id[4].n_email) == (0, 2, 1)
    assert by_id[8].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_tables(docs, labelled):
    assert find_personal_data(docs([]), labelled).count() == 0
    assert find_personal_data(docs([(1, "a@b.cd 192.0.2.1")]), labelled.limit(0)).first().spans == "email:0:6,ip:7:16"
