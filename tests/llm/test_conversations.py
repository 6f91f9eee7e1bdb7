"""Chat formatting and structure repair.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from roadcast.llm.chat_format import format_conversations, format_digests, read_turns
from roadcast.llm.turn_repair import SYMBOLS, Rope, cheapest_edits, repair_conversations, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


MARKER_TEXTS = ["</s>[INST] ok [/INST]", r"<\s> <\\s> [\INST]", "<<s>", "[", "<", "", "a\nb", "<role>x<says>y</role>", "\\"]


def test_texts_full_of_markers_come_back(spark):
    rows = [(i, j, role, text + MARKER_TEXTS[(i + j) % len(MARKER_TEXTS)])
            for i, text in enumerate(MARKER_TEXTS) for j, role in enumerate(["system", "user", "assistant", "<says>"])]
    done = format_conversations(spark.createDataFrame(rows, TURNS))
    for row in done.select("conv_id", read_turns(done["formatted"]).alias("turns"), "segments", "formatted").collect():
        assert [tuple(t) for t in row.turns] == [(r, t) for i, _, r, t in rows if i == row.conv_id]
        assert "".join(s.text for s in row.segments) == row.formatted
        assert [s.loss for s in row.segments] == [False] * 7 + [True] + [False] * 4


def test_roles_out_of_order_are_marked_and_kept(spark):
    orders = {1: ["user", "assistant"], 2: ["system", "user", "assistant", "user"], 3: ["assistant"],
              4: ["user", "system"], 5: ["user", "user"], 6: ["tool"], 7: [None]}
    rows = [(i, j, role, "x") for i, roles in orders.items() for j, role in enumerate(roles)]
    done = {r.conv_id: r for r in format_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert {i for i, r in done.items() if r.in_order} == {1, 2}
    for i, roles in orders.items():
        assert done[i].n_turns == len(roles)
        assert done[i].turns_sha256 == sha("".join(f"{role or ''}\nx\n" for role in roles))


def test_formatting_takes_nulls_repeats_other_columns_and_empty_tables(spark):
    rows = [(1, None, None, None, 0), (1, 0, "assistant", "é😀", 0), (1, 0, "assistant", "é😀", 0), (None, 0, "user", "q", 0)]
    turns = spark.createDataFrame(rows, TURNS + ", `rows` int")
    done = {r.conv_id: r for r in format_digests(turns).collect()}
    assert (done[1].n_turns, done[1].loss_chars, done[1].loss_sha256) == (3, 4, sha("é😀é😀"))
    assert done[None].n_turns == 1
    assert format_digests(turns.limit(0)).collect() == []


def plain_repair(code: str) -> tuple[int, str]:
    """Best (cost, edits) by trying every way, one turn after the other."""
    of = {letter: (role, i) for role, letters in SYMBOLS.items() for i, letter in enumerate(letters)}
    ways = {("", 0): {""}}          # roles so far, cost -> edits

    def add(found, roles, cost, edits):
        if cost <= 4 * len(code) and re.fullmatch("s?(ua)*u?", roles):
            found.setdefault((roles, cost), set()).add(edits)

    def inserted(ways):
        found = {}
        for (roles, cost), many in ways.items():
            for edits, extra in itertools.product(many, ["", "u", "a", "ua", "au"]):
                add(found, roles + extra, cost + 3 * len(extra), edits + "I" * len(extra))
        return found

    for letter in code:
        role, fault = of[letter]
        found = {}
        for (roles, cost), many in inserted(ways).items():
            for edits in many:
                add(found, roles, cost + 4, edits + "D")
                if fault < 2:
                    add(found, roles + (role or "x"), cost + 3 * fault, edits + "K")
                    for new in "ua":
                        add(found, roles + new, cost + 3 * fault + 3, edits + "R")
        ways = found
    return min((cost, min(many)) for (roles, cost), many in inserted(ways).items() if re.fullmatch("(s?(ua)+)?", roles))


def test_edits_equal_those_of_an_exhaustive_search():
    letters = "".join(SYMBOLS.values())
    rng = random.Random(5)
    codes = ["", *letters, *("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(150))]
    assert cheapest_edits(codes) == [plain_repair(code) for code in codes]


def test_shared_rules_change_no_result():
    rng = random.Random(6)
    codes = ["".join(rng.choices("aeijfm", weights=[1, 9, 9, 1, 1, 1], k=rng.randint(0, 300))) for _ in range(40)]
    codes += ["a" + "ei" * 500, "e" * 301]
    together = cheapest_edits(codes)
    assert together == [cheapest_edits([code])[0] for code in codes]
    assert together[-2] == (0, "K" * 1001)


def test_ropes_compare_like_their_strings():
    rng = random.Random(7)
    ropes = [Rope(letter) for letter in "DIKR"]
    for _ in range(200):
        ropes.append(rng.choice(ropes[-40:]) + rng.choice(ropes[-40:]) if rng.random() < 0.5
                     else ropes[rng.randrange(4)] + ropes[rng.randrange(min(len(ropes), 30))])
    ropes = [r for r in ropes if r.size < 5000]
    for a, b in itertools.product(rng.sample(ropes, 40), repeat=2):
        assert (a < b) == (str(a) < str(b))


def test_repaired_conversations_follow_their_edits(spark):
    said = {1: [("user", "Hi."), ("assistant", "Yes."), ("assistant", "Yes."), ("user", "cut off")],
            2: [("system", "Be kind."), ("user", " \t"), ("assistant", "Well.")],
            3: [(None, None)], 4: []}
    rows = [(i, 2 * j, role, text, 0) for i, turns in said.items() for j, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS + ", symbol int")
    done = {r.conv_id: r for r in repair_conversations(
        turns, spark.createDataFrame([(i,) for i in said], "conv_id long")).collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in done.items()} == {
        1: (3, 0, 1, 1, 1, 8, "KKDD"), 2: (2, 1, 0, 0, 0, 7, "KDIK"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 0, "")}
    assert done[1].repaired_sha256 == sha("user:Hi.\nassistant:Yes.")
    assert done[2].repaired_sha256 == sha("system:Be kind.\nuser:\nassistant:Well.")
    assert done[3].repaired_sha256 == done[4].repaired_sha256 == sha("")


def test_repair_of_one_very_long_conversation(spark):
    turns = spark.range(6001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                         "concat(id, '.') text")
    [row] = repair_conversations(turns, turns.select("conv_id").distinct()).collect()
    assert (row.cost, row.illegal) == (3, 0) and sorted(row.audit) == ["I"] + ["K"] * 6001
    assert row.repaired_sha256 == sha("\n".join(
        f"{r}:{t}" for r, t in repaired_turns(row.audit, iter(
            [("assistant" if i % 2 else "user", f"{i}.") for i in range(6001)]))))


def test_repair_of_an_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert repair_conversations(turns, turns.select("conv_id")).collect() == []


@pytest.mark.parametrize("edits,expected", [("KK", "us"), ("RR", "ua"), ("DII", None)])
def test_edits_are_applied_in_order(edits, expected):
    turns = [("user", "a"), ("system", "b")]
    if expected:
        assert "".join(role[0] for role, _ in repaired_turns(edits, iter(turns))) == expected
    else:
        assert list(repaired_turns(edits, iter(turns))) == [("user", ""), ("assistant", "")]
