"""Repair of conversation structure by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with an assistant.  Turns can be kept
(0), given the other role (3), deleted (4) or inserted without text (3); blank
and repeated turns must go, and a truncated turn that stays costs 3 more.  Of
equally cheap repairs the one whose edits, written as ``D``, ``I``, ``K``, ``R``,
come first in the alphabet is taken.

A conversation is a string of symbols, one per turn: its role and its fault.  A
symbol acts as a matrix over the states of the role order: for every state
before and after it, the least cost and the edits.  Matrices multiply by
(minimum, sum), in any grouping.  So the symbols of many conversations are
compressed together by a grammar in which every frequent pair becomes a rule
(Re-Pair); each rule's matrix is one product of two earlier ones and serves all
conversations that use it.  The edits in a matrix are ropes: pairs of earlier
ropes, compared by digests and only written out for the answer.

Defined results: null roles and texts count as one space; turns go by ``turn``,
null first, equal ones by role and text; conversations without turns are empty.
Conversations are streamed in the order of their turns: a task holds the symbols
of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.corpus import slices

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
NOT_BLANK = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"
#: Symbols of a turn: role (system, user, assistant, other) by fault.
FAULTS = ("none", "truncated", "duplicate", "blank")
SYMBOLS = {"s": "abcd", "u": "efgh", "a": "ijkl", "": "mnop"}
LEGAL = {"su", "ua", "au"}
#: States: nothing yet, after the system turn, after a user, after an assistant.
NEXT_STATE = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES, FINAL = range(4), (0, 3)
PRIME, BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """A string of edits as a letter or the chain of two ropes, with length and digest."""

    __slots__ = ("left", "right", "size", "digest")

    def __init__(self, left, right=None):
        self.left, self.right = left, right
        if right is None:
            self.size, self.digest = len(left), ord(left) if left else 0
        else:
            self.size = left.size + right.size
            self.digest = (left.digest * pow(BASE, right.size, PRIME) + right.digest) % PRIME

    def __add__(self, other: Rope) -> Rope:
        return other if not self.size else self if not other.size else Rope(self, other)

    def __lt__(self, other: Rope) -> bool:
        """Alphabetical order; equal beginnings are passed over whole."""
        mine, theirs = [self], [other]
        while mine and theirs:
            a, b = mine.pop(), theirs.pop()
            if a.size == b.size and a.digest == b.digest:
                continue
            if a.size >= b.size and a.right is not None:
                mine += [a.right, a.left]
                theirs.append(b)
            elif b.right is not None:
                mine.append(a)
                theirs += [b.right, b.left]
            else:
                return a.left < b.left
        return bool(theirs)

    def __str__(self) -> str:
        letters, rest = [], [self]
        while rest:
            rope = rest.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                rest += [rope.right, rope.left]
        return "".join(letters)


#: ``matrix[before][after]`` is a cost with its edits; impossible steps are absent.
Matrix = list[dict[int, tuple[int, Rope]]]


def add_edit(row: dict[int, tuple[int, Rope]], state: int, found: tuple[int, Rope]) -> None:
    """Keep the cheaper of two ways to a state, between equals the first in the alphabet."""
    if state not in row or found < row[state]:
        row[state] = found


def product(first: Matrix, second: Matrix) -> Matrix:
    """Best way through both matrices for every pair of states."""
    result: Matrix = []
    for row in first:
        best: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in row.items():
            for state, (more, further) in second[middle].items():
                total = cost + more
                if state not in best or total <= best[state][0]:
                    add_edit(best, state, (total, edits + further))
        result.append(best)
    return result


def insertions() -> Matrix:
    """Turns added between two others: none, one, or a user and an assistant."""
    result: Matrix = [{state: (0, Rope(""))} for state in STATES]
    for state in STATES:
        at, edits = state, Rope("")
        for count in (1, 2):
            at = NEXT_STATE["u"].get(at) or NEXT_STATE["a"][at]
            edits = edits + Rope("I")
            add_edit(result[state], at, (count * INSERT, edits))
    return result


def symbol_matrix(role: str, fault: str) -> Matrix:
    """Edits of one turn, with insertions before it."""
    result: Matrix = [{state: (DELETE, Rope("D"))} for state in STATES]
    if fault in ("none", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        for new_role, steps in NEXT_STATE.items():
            for state, after in steps.items():
                if new_role == role:
                    add_edit(result[state], after, (KEEP + extra, Rope("K")))
                elif new_role != "s":
                    add_edit(result[state], after, (REROLE + extra, Rope("R")))
    return product(insertions(), result)


def compress(codes: Sequence[str], first_rule: int = 0x100) -> tuple[list[str], dict[str, str]]:
    """Replace frequent pairs of symbols by rules until no pair occurs twice.

    Returns the shortened codes and each rule's pair; a pair uses earlier rules
    only.  Every pass replaces the pairs at least half as frequent as the first.
    """
    text, rules, number = "\n".join(codes), {}, first_rule
    while True:
        pairs = Counter(map("".join, zip(text, text[1:])))
        ranked = [(n, pair) for pair, n in pairs.items() if n > 1 and "\n" not in pair]
        if not ranked:
            return text.split("\n"), rules
        most = max(ranked)[0]
        before = number
        for _, pair in sorted((r for r in ranked if 2 * r[0] >= most), key=lambda r: (-r[0], r[1])):
            if text.count(pair) > 1 and number < 0x110000:
                rules[chr(number)] = pair
                text = text.replace(pair, chr(number))
                number += 1
        if number == before:            # only overlapping pairs such as in "aaa" are left
            return text.split("\n"), rules


def cheapest_edits(codes: Sequence[str]) -> list[tuple[int, str]]:
    """Cost and edits of the best repair of every code."""
    matrices = {SYMBOLS[role][i]: symbol_matrix(role, fault)
                for role in SYMBOLS for i, fault in enumerate(FAULTS)}
    short, rules = compress(codes)
    for rule, pair in rules.items():
        matrices[rule] = product(matrices[pair[0]], matrices[pair[1]])
    end, found = insertions(), []
    for code in short:
        way: Matrix = [{0: (0, Rope(""))}]
        for symbol in code:
            way = product(way, matrices[symbol])
        last = product(way, end)[0]
        cost, edits = min(last[state] for state in FINAL if state in last)
        found.append((cost, str(edits)))
    return found


def _classified(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` in the conversation and their ``symbol``."""
    space = F.lit(" ")
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", space).alias("role"),
                         F.coalesce("text", space).alias("text")).repartition("conv_id")
    order = ["turn", "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), 4).when(seen, 3)
             .when(~F.col("text").rlike(ENDS_WELL), 2).otherwise(1))
    symbols = F.coalesce(*(F.when(initial == role, letters) for role, letters in SYMBOLS.items()),
                         F.lit(SYMBOLS[""]))
    return (turns.withColumn("symbol", F.substring(symbols, fault, F.lit(1)))
            .withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))))


def repair_plans(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, from classified turns."""
    present = conversations.select("conv_id", *(F.lit(None).cast(t).alias(n) for n, t in (
        ("turn", "long"), ("position", "int"), ("symbol", "string"))))
    step = F.when(F.col("position").isNotNull(), F.struct("position", "symbol"))
    codes = (turns.select("conv_id", "turn", "position", "symbol").union(present).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(step)), lambda s: s["symbol"]), "").alias("code"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        role = {letter: r for r, letters in SYMBOLS.items() for letter in letters}
        for batch in batches:
            codes = batch.column("code").to_pylist()
            for start, stop in slices(codes):
                distinct = sorted(set(codes[start:stop]))
                best = dict(zip(distinct, cheapest_edits(distinct)))
                rows = []
                for code in codes[start:stop]:
                    of = Counter(code)
                    count = [sum(of[letters[i]] for letters in SYMBOLS.values()) for i in (3, 2, 1)]
                    illegal = sum(role[a] + role[b] not in LEGAL for a, b in zip(code, code[1:]))
                    rows.append((*count, illegal, *best[code]))
                names = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
                part = batch.slice(start, stop - start).select(["conv_id", "gaps"])
                yield pa.RecordBatch.from_arrays(
                    part.columns + [pa.array(column, pa.string() if name == "audit" else pa.int64())
                                    for name, column in zip(names, zip(*rows))], ["conv_id", "gaps", *names])

    return codes.select("conv_id", "gaps", "code").mapInArrow(
        solve, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string")


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Apply edits to the turns (role, text) of a conversation."""
    before = "a"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "user" if before != "u" else "assistant"
        before = role[:1]
        yield role, text


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Structure report of every conversation and a digest of its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; ``conversations``
    lists every ``conv_id`` once, those without turns included.  The digest is
    that of ``role:text`` of all repaired turns, joined by line breaks.
    """
    turns = _classified(turns)
    plans = repair_plans(turns, conversations)
    report = [c for c in plans.columns if c != "conv_id"]
    # each plan comes before the turns that it is for, so that these can pass one by one
    rows = (plans.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.struct(*report).alias("plan"))
            .unionByName(turns.select("conv_id", "position", "role", "text"), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "position"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text", "plan")))

        stream = rows()
        row = next(stream, None)
        done: list[dict] = []
        while row is not None:
            conv_id, _, _, _, plan = row
            row = None

            def own_turns() -> Iterator[tuple[str, str]]:
                nonlocal row
                for row in stream:
                    if row[1] == 0:
                        return
                    yield row[2], row[3]
                row = None

            own, joined = own_turns(), hashlib.sha256()
            for i, (role, text) in enumerate(repaired_turns(plan["audit"], own)):
                joined.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            next(own, None)             # moves on to the next conversation
            done.append({"conv_id": conv_id, **plan, "repaired_sha256": joined.hexdigest()})
            if len(done) == 4096:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.string() if c == "audit" else pa.int64()) for c in report),
                        ("repaired_sha256", pa.string())])
    return rows.mapInArrow(digest, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                   "illegal long, cost long, audit string, repaired_sha256 string")
