"""Chat formatting from a declarative template, with loss flags per segment.

A template lists what each role's turn looks like and which turns may come
before it.  Read as a finite-state machine, the state is the role of the turn
before (``START`` at first); a turn whose role may not follow that state marks
the conversation as out of order, and formatting goes on from there.  Every turn
gives three segments: opening marker, text, closing marker.  The loss flag is
set on the texts of the roles that a model should learn to write.

A marker inside a text gets a backslash behind its first character (and one
more if it has some already), so no text can end its turn or start another, and
``read_turns`` gives back every role and text as it was.

Defined results: null texts and roles count as empty; turns go by ``turn``, null
first, equal ones by role and text; roles that the template doesn't list are
written out by name, never in order and without loss.  A formatted conversation
is one value and has to fit in a row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "^"


@dataclass(frozen=True)
class TurnRule:
    """How a role's turn is written, and the states in which it may come."""

    role: str
    opening: str
    closing: str
    loss: bool
    after: tuple[str, ...]


#: No marker may end with the beginning of another one.
CHAT_TEMPLATE = (
    TurnRule("system", "<sys>", "</sys>", False, (START,)),
    TurnRule("user", "[INST]", "[/INST]", False, (START, "system", "assistant")),
    TurnRule("assistant", "<s>", "</s>", True, ("user",)),
)
#: Opening, end of the name and closing of a turn by any other role.
OTHER_OPENING, OTHER_NAMED, OTHER_CLOSING = "<role>", "<says>", "</role>"


def _markers(template: Sequence[TurnRule]) -> list[str]:
    return [OTHER_OPENING, OTHER_NAMED, OTHER_CLOSING,
            *(marker for rule in template for marker in (rule.opening, rule.closing))]


def _any_of(strings: Sequence[str]) -> str:
    return "|".join(re.escape(s) for s in dict.fromkeys(strings))


def _inside_marker(template: Sequence[TurnRule], backslashes: str) -> str:
    """Pattern of a marker's first character and the backslashes behind it."""
    markers = _markers(template)
    return f"({_any_of([m[0] for m in markers])}){backslashes}(?={_any_of([m[1:] for m in markers])})"


def escape(text: Column, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> Column:
    """The text without any marker in it."""
    return F.regexp_replace(text, _inside_marker(template, r"(\\*)"), r"$1\\$2")


def unescape(text: Column, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _inside_marker(template, r"\\(\\*)"), "$1$2")


def _by_role(template: Sequence[TurnRule], role: Column, value, other: Column) -> Column:
    """``value(rule)`` of the rule for a role, ``other`` without one."""
    return F.coalesce(*(F.when(role == rule.role, value(rule)) for rule in template), other)


def format_conversations(turns: DataFrame, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` lists text and loss flag of every segment, ``formatted`` is their
    text in one piece, ``in_order`` says whether every role was allowed to come.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit("")), template).alias("text")).alias("row"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segments(row: Column) -> Column:
        role = row["role"]
        other = F.concat(F.lit(OTHER_OPENING), escape(role, template), F.lit(OTHER_NAMED))
        return F.array(
            F.struct(_by_role(template, role, lambda r: F.lit(r.opening), other).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(row["text"].alias("text"),
                     _by_role(template, role, lambda r: F.lit(r.loss), F.lit(False)).alias("loss")),
            F.struct(_by_role(template, role, lambda r: F.lit(r.closing), F.lit(OTHER_CLOSING)).alias("text"),
                     F.lit(False).alias("loss")))

    def allowed(state: Column, role: Column) -> Column:
        return _by_role(template, role, lambda r: state.isin(*r.after), F.lit(False))

    return (listed.withColumn("roles", F.transform("rows", lambda row: row["role"]))
            .withColumn("states", F.concat(F.array(F.lit(START)), F.slice("roles", 1, F.size("roles") - 1)))
            .select("conv_id", F.flatten(F.transform("rows", segments)).alias("segments"),
                    F.forall(F.zip_with("states", "roles", allowed), lambda ok: ok).alias("in_order"))
            .select("conv_id", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "in_order"))


def read_turns(formatted: Column, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> Column:
    """Roles and texts of a formatted conversation, in order."""
    closing = _any_of([OTHER_CLOSING, *(rule.closing for rule in template)])

    def turn(piece: Column) -> Column:
        def said(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text, template).alias("text"))

        named = F.instr(piece, OTHER_NAMED)
        other = said(unescape(F.substring(piece, len(OTHER_OPENING) + 1, named - len(OTHER_OPENING) - 1), template),
                     F.substring(piece, named + len(OTHER_NAMED), F.length(piece)))
        return F.coalesce(*(
            F.when(piece.startswith(rule.opening),
                   said(F.lit(rule.role), F.substring(piece, F.lit(len(rule.opening) + 1), F.length(piece))))
            for rule in template), other)

    pieces = F.split(formatted, closing, -1)        # the last one is empty
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def format_digests(turns: DataFrame, template: Sequence[TurnRule] = CHAT_TEMPLATE) -> DataFrame:
    """Digests of what can be read back from each formatted conversation.

    They show, without moving the texts, that formatting lost and added nothing.
    """
    done = format_conversations(turns, template).select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments"), template).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "in_order")
