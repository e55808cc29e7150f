"""Token alignment against a plain version that walks through whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cellarlens.llm.token_alignment import Aligner, align_tokens, cut_text

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def placed(ids, sizes):
    end, out = 0, []
    for i in ids:
        out.append((end, end := end + int(sizes[i]), i))
    return out


def plainly_aligned(rows):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        both = Aligner(a.read(), b.read())
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    links, out = {}, {}
    for row, (_, text) in enumerate(rows):
        if not text or "▁" in text:  # the piece vocabulary can't tell this sign from a space
            continue
        a = placed(byte_level.encode(f" {text}", add_special_tokens=False).ids, both.a_size)
        b = placed(both.b.encode(text), both.b_size)
        links[row] = [(x, y) for i, j, x in a for k, m, y in b if i < m and k < j]
        groups, common = [], {e for _, e, _ in a} & {e for _, e, _ in b}
        for begin, end in zip([0, *sorted(common)], sorted(common)):
            groups.append("|".join(",".join(str(t) for i, _, t in side if begin <= i < end) for side in (a, b)))
        out[row] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for pairs in links.values() for pair in set(pairs))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    full = []
    for row, (doc_id, _) in enumerate(rows):
        own = links.get(row, [])
        n_a, n_b, n_groups, digest = out.get(row, (0, 0, 0, ""))
        full.append((doc_id, n_a, n_b, n_groups, len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own), digest))
    return full


# Made-up texts with odd signs, special tokens as plain text, and a word that ranges would cut twice.
TEXTS = [None, "", " ", "  two  spaces ", "one", "a▁b", "<|endoftext|> </s> <0x41>", "naïve 日本語のテキスト 👩‍👩‍👧 é́", "x\r\n\ty\x00z",
         "it's 1234567 don't ... stop!!!", "word " * 40, "unbrokenwordwithoutanyspace" * 9, "ends \n", " \t starts", "a  \n b \u00a0 c \u3000", "tail " + "ü" * 50 + " end"]


@pytest.mark.parametrize("settings", [{}, {"range_chars": 7}, {"range_chars": 23, "pairs_at_once": 50}])
def test_alignment_matches_plain_version(docs, settings):
    rows = [*enumerate(TEXTS), (3, "one"), (None, "one more"), (None, None)]
    found = [tuple(r) for r in align_tokens(docs(rows), *FILES, **settings).select(COLUMNS).collect()]
    assert sorted(found, key=repr) == sorted(plainly_aligned(rows), key=repr)


def test_empty_table(docs):
    assert align_tokens(docs([]), *FILES).count() == 0


def test_ranges_cut_each_word_once_at_most():
    text = "aa bb " + "c" * 30 + " dd ee ff gg"
    parts = cut_text(text, 5)
    assert all(begin[2] == after[1] for begin, after in zip(parts, parts[1:]))  # one goes on where the other ends
    assert sum("c" * 30 in part for part, _, _ in parts) == 2
