"""Conversation repair against a plain search over all edits; the turns are made up for the test."""

import hashlib
import random
from functools import lru_cache

import pytest

from cellarlens.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"


def plainly_repaired(turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def cheapest(i, last, inserted):
        """Cost, letters and lines of the best edits from turn ``i`` on, after a turn of role ``last``."""
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        role = "assistant" if last == "u" else "user"
        if inserted < 3:
            ways.append((5, "I", (f"{role}:",), cheapest(i, role[0], inserted + 1)))
        if i < len(turns):
            _, given, text = turns[i]
            ways.append((2, "D", (), cheapest(i + 1, last, 0)))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                ways.append((1 + extra, "R", (f"{role}:{text}",), cheapest(i + 1, role[0], 0)))
                if given[:1] == role[0] or given[:1] == "s" and not last:
                    ways.append((extra, "K", (f"{given}:{text}",), cheapest(i + 1, given[0], 0)))
        joined = [(c + r[0], a + r[1], x + r[2]) for c, a, x, *rest in ways for r in (rest or [(0, "", ())])]
        return min(joined, default=(10 ** 6, "", ()))

    cost, audit, lines = cheapest(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk_turns", [1, 5, 4096])
def test_repair_matches_plain_search(spark, chunk_turns):
    rng = random.Random(chunk_turns)
    texts = [None, "", " \n", "Cut off", *(f"Line {i}." for i in range(40)), "Why?", "No! \t"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [(c, rng.choice([None, *range(50)]), rng.choice(roles), rng.choice(texts), "x") for c in (None, 1, 2, 3, 4) for _ in range(30)]
    rows += [(5, 1, "user", "Hello?", "x"), (6, None, None, None, "x"), (7, 3, "user", "Hi.", "x"), (7, 9, "assistant", "Hi.", "x")]
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, TURNS), chunk_turns=chunk_turns).collect()}
    assert found == {c: plainly_repaired([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found[7][6] == "KK"


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
