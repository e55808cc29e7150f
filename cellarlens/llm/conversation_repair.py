"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

The cheapest edits that leave an alternating conversation are a shortest path: after each turn, what was written last
(nothing, system, user or assistant) is the state, and keeping, reassigning, deleting and inserting turns are the steps.
A vector holds the cost to the end from each state. Long conversations are cut into chunks that start from a guessed
vector at the same time; a chunk runs again while the vector that the next chunk has found differs from its guess by more
than a constant, for only differences decide. With the right vectors, each chunk traces its edits from every state that
it may be entered in, and the traces are put together.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Turns of one conversation that a task works through at once.
CHUNK_TURNS = 4096
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

_BLANK, _DUPLICATE, _TRUNCATED = 4, 8, 16  # faults of a turn, added to the number of its role
_ROLES = " sua"  # by state; the first stands for the beginning, and for any other role
_SPACE = " \t\n\v\f\r"
_NEXT = (2, 2, 3, 2)  # the state after a turn that is inserted or gets a new role
_PLAN = "begin long, codes binary, letters string"
_RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def _relaxed(costs: list[float]) -> tuple[float, ...]:
    """The costs where turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


#: From each state at the end of a conversation: it may be empty or end with the assistant.
END = _relaxed([0, float("inf"), float("inf"), 0])


def _steps(code: int, state: int):
    """The edits that a turn allows, by letter: what they cost, and the state after them."""
    yield "D", DELETE, state
    if not code & (_BLANK | _DUPLICATE):
        extra, role = CUT_OFF if code & _TRUNCATED else 0, code & 3
        if role and (state == 0 if role == 1 else _NEXT[state] == role):
            yield "K", KEEP + extra, role
        yield "R", REROLE + extra, _NEXT[state]


def _costs(code: int, after: tuple) -> tuple:
    """The costs from each state before a turn, given those after it."""
    return _relaxed([min(cost + after[to] for _, cost, to in _steps(code, state)) for state in range(4)])


def _before(code: int, after: tuple) -> tuple:
    """These costs without what they have in common, so that vectors that differ by a constant are equal."""
    costs = _costs(code, after)
    return tuple(c - min(costs) for c in costs)


def _edits(code: int, after: tuple, state: int) -> tuple[str, int]:
    """The first letters in order among the cheapest edits up to and with a turn, and the state after them."""
    costs, letters = _costs(code, after), ""
    while True:
        steps = [(letter, to) for letter, cost, to in _steps(code, state) if cost + after[to] == costs[state]]
        if costs[state] == INSERT + costs[_NEXT[state]] and not any(letter == "D" for letter, _ in steps):
            letters, state = letters + "I", _NEXT[state]
        else:
            letter, to = min(steps)
            return letters + letter, to


class Solver:
    """Shortest paths through chunks of turns. Few different vectors occur, so each step is worked out once."""

    def __init__(self):
        self.before, self.edits = lru_cache(1 << 16)(_before), lru_cache(1 << 16)(_edits)

    def vectors(self, codes: bytes, after: tuple) -> list[tuple]:
        """The cost vectors after each turn and before the first, last turn first."""
        out = [after]
        for code in reversed(codes):
            out.append(self.before(code, out[-1]))
        return out

    def trace(self, codes: bytes, vectors: list[tuple], state: int, last: bool) -> tuple[str, int]:
        """The letters of the edits of a chunk that is entered in ``state``, and the state that it is left in."""
        letters = []
        for code, after in zip(codes, vectors[-2::-1]):
            more, state = self.edits(code, after, state)
            letters.append(more)
        return "".join(letters) + ("I" * (END[state] // INSERT) if last else ""), state


def _whole(batches):
    """Edits of conversations of one chunk."""
    solver = Solver()
    for batch in batches:
        codes = batch["codes"].to_pylist()
        letters = [solver.trace(c, solver.vectors(c, END), 0, True)[0] for c in codes]
        yield pa.RecordBatch.from_pydict({"begin": batch["begin"], "codes": batch["codes"], "letters": letters})


def _first_vectors(batches):
    """The cost vector before the first turn of each chunk."""
    solver = Solver()
    for batch in batches:
        found = [solver.vectors(c, tuple(a))[-1] for c, a in zip(batch["codes"].to_pylist(), batch["after"].to_pylist())]
        yield pa.RecordBatch.from_pydict({"begin": batch["begin"], "before": pa.array(found, pa.list_(pa.int64()))})


def _all_traces(batches):
    """The edits of each chunk from each state."""
    solver = Solver()
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            after = solver.vectors(r["codes"], tuple(r["after"]))
            rows.append([solver.trace(r["codes"], after, state, r["next"] is None) for state in range(4)])
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"], "begin": batch["begin"], "codes": batch["codes"],
            "traces": [[letters for letters, _ in r] for r in rows], "exits": [[state for _, state in r] for r in rows]})


def _entered(table: pa.Table) -> pa.Table:
    """The state in which each chunk of a conversation is entered."""
    table, state, states = table.sort_by("begin"), 0, []
    for exits in table["exits"].to_pylist():
        states.append(state)
        state = exits[state]
    return pa.table({"begin": table["begin"], "state": states})


def _long_plans(chunks: DataFrame) -> DataFrame:
    """Edits of conversations of several chunks."""
    end = F.array(*[F.lit(c).cast("long") for c in END])
    # Each chunk first takes the end of the conversation for what comes after it, which is true for the last.
    guesses = stored(chunks.select("begin", "next", end.alias("after")))
    known = stored(chunks.join(guesses.select("begin", "after"), "begin").mapInArrow(_first_vectors, "begin long, before array<long>"))
    while True:
        found = guesses.join(known.select(F.col("begin").alias("next"), "before"), "next", "left")
        true = F.coalesce("before", "after")
        checked = stored(found.select("begin", "next", true.alias("after"), (true != F.col("after")).alias("changed")))
        changed = checked.filter("changed")
        guesses = checked.drop("changed")
        if changed.isEmpty():
            break
        again = chunks.join(changed.select("begin", "after"), "begin").mapInArrow(_first_vectors, "begin long, before array<long>")
        known = stored(known.join(changed, "begin", "left_anti").unionByName(again))
    traced = stored(chunks.join(guesses.select("begin", "after"), "begin").mapInArrow(
        _all_traces, f"conv_id {dict(chunks.dtypes)['conv_id']}, begin long, codes binary, traces array<string>, exits array<long>"))
    states = traced.select("conv_id", "begin", "exits").groupBy("conv_id").applyInArrow(_entered, "begin long, state long")
    return traced.join(states, "begin").select("begin", "codes", F.col("traces")[F.col("state").cast("int")].alias("letters"))


class _Report:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.hash, self.audit, self.state, self.empty = conv_id, hashlib.sha256(), [], 0, True
        self.codes, self.edits, self.role = iter(b""), iter(""), None
        self.turns, self.first, self.last = 0, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)

    def plan(self, codes: bytes, letters: str) -> None:
        self.inserted()
        self.codes, self.edits = iter(codes), iter(letters)
        self.audit.append(letters)
        self.counts["cost"] += sum(letters.count(x) * cost for x, cost in (("R", REROLE), ("D", DELETE), ("I", INSERT)))

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
        self.empty = False

    def renamed(self) -> str:
        self.state = _NEXT[self.state]
        return "user" if self.state == 2 else "assistant"

    def inserted(self) -> str | None:
        """Write the turns that are inserted next, and return the edit after them."""
        while (edit := next(self.edits, None)) == "I":
            self.write(self.renamed(), "")
        return edit

    def turn(self, turn: int | None, role: str, text: str) -> None:
        code, edit = next(self.codes), self.inserted()
        if edit == "K":
            self.state = code & 3
            self.write(role, text)
        elif edit == "R":
            self.write(self.renamed(), text)
        for fault, bit in (("blank", _BLANK), ("duplicate", _DUPLICATE), ("truncated", _TRUNCATED)):
            self.counts[fault] += bool(code & bit)
        self.counts["cost"] += CUT_OFF if code & _TRUNCATED and edit != "D" else 0
        self.counts["illegal"] += self.role is not None and (self.role, code & 3) not in ((1, 2), (2, 3), (3, 2))
        self.role = code & 3
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn

    def row(self) -> dict:
        self.inserted()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.hash.hexdigest()}


def _reports(batches):
    """Write out the repaired conversations in order; each chunk's edits stand before its turns."""
    report = None
    for batch in batches:
        done = []
        for conv_id, codes, letters, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "codes", "letters", "turn", "role", "text"))):
            if report is None or conv_id != report.conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            if codes is None:
                report.turn(*turn)
            else:
                report.plan(codes, letters)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if report:
        yield pa.RecordBatch.from_pylist([report.row()])


def _role_number() -> Column:
    return F.coalesce(*[F.when(F.substring("role", 1, 1) == r, i) for i, r in enumerate(_ROLES) if i], F.lit(0))


def _fault() -> Column:
    """The first fault of a turn, from its last visible character ``end`` and whether it is the ``first`` of its kind."""
    end = F.col("end")
    return F.when(end == "", _BLANK).when(F.col("first").isNull(), _DUPLICATE).when(~end.isin(*".!?"), _TRUNCATED).otherwise(0)


def repair_conversations(turns: DataFrame, *, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Find the cheapest edits that make each conversation ``system? (user assistant)+``, or leave nothing of it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as one space. Turns are taken in
    the order of ``turn``, nulls first, then of role and text. A turn that is blank, or has the role and text of an earlier
    one, must go; one that ends without a full stop, question or exclamation mark costs extra if it stays. Among equally
    cheap edits, the first in the order of their letters (Delete, Insert, Keep, Rerole) are taken.

    Returns one row per ``conv_id`` (null is one of its own): ``gaps`` in the numbers of its turns, how many turns have the
    first fault ``blank``, ``duplicate`` or ``truncated``, how many neighbours are ``illegal``, the ``cost``, the letters of
    the edits ``audit``, and ``repaired_sha256`` over the repaired lines ``role:text``. An empty table gives no rows; other
    columns are ignored. The digest covers a conversation in order, so one task writes it out, turn by turn.
    """
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    # The last key lets several tasks share a turn that is often repeated.
    ordered = rows.sort("conv_id", "turn", "role", "text", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()))
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    ends = ordered.select("conv_id", "at", _role_number().alias("role"), F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1).alias("end"))
    coded = ends.join(firsts, "at", "left").select("conv_id", "at", (F.col("role") + _fault()).alias("code"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "code")))
    chunks = coded.groupBy("conv_id", F.floor(F.col("at") / chunk_turns).alias("chunk")).agg(F.min("at").alias("begin"), in_order.alias("_codes"))
    written = F.unhex(F.array_join(F.transform("_codes", lambda c: F.lpad(F.hex(c["code"]), 2, "0")), ""))
    chunks = stored(chunks.select("conv_id", "begin", written.alias("codes")))

    order = Window.partitionBy("conv_id").orderBy("begin")
    places = stored(chunks.select("begin", F.lead("begin").over(order).alias("next"), F.lag("begin").over(order).alias("previous"))
                    .filter("next is not null or previous is not null").drop("previous"))
    plans = chunks.join(places, "begin", "left_anti").mapInArrow(_whole, _PLAN)
    if not places.isEmpty():
        plans = plans.unionByName(_long_plans(chunks.join(places, "begin")))
    plans = chunks.select("conv_id", "begin").join(plans, "begin").withColumnRenamed("begin", "at")
    passing = ordered.unionByName(plans, allowMissingColumns=True)
    return (passing.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("codes").isNull())
            .mapInArrow(_reports, _RESULT))
