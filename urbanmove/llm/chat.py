"""Conversations formatted by a declarative template, with loss flags.

The template's transitions are a finite-state machine over roles: its state is
the last role, and each turn either is an allowed step or is reported.  Every
turn gives three segments: its opening, its text and its closing.  Only texts of
the learned roles count in the loss.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


class Template(NamedTuple):
    """Control strings, learned roles, and the roles that may follow each role."""

    open_turn: str = "<|im_start|>"
    close_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    steps: tuple[tuple[str, tuple[str, ...]], ...] = (
        (START, ("system", "user")), ("system", ("user",)), ("user", ("assistant",)),
        ("assistant", ("user", "tool")), ("tool", ("assistant", "tool")))


CHATML = Template()
# All control strings start with "<|", which no escaped text contains.
LINE_BREAK = "<|newline|>"


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` are the parts of the formatted conversation, each with ``text``
    and ``loss``; ``text`` is all of them joined; ``wrong_turns`` counts turns
    whose role may not follow the one before.  Such turns stay.  Turns go by
    ``turn`` (NULL first), ties by role and text; repeated rows stay.  NULL
    roles and texts count as empty.  Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    steps = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.steps for b in after))

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        return F.array(
            segment(F.concat(F.lit(template.open_turn), role, F.lit(template.close_role)), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.close_turn), F.lit(False)))

    gathered = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                .withColumn("roles", F.col("turns.role")))
    before = F.concat(F.array(F.lit(START)), F.slice("roles", F.lit(1), F.size("roles") - 1))
    allowed = F.zip_with(before, "roles", lambda a, b: F.array_contains(steps, F.concat(a, F.lit("\n"), b)))
    return (gathered.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        F.size(F.filter(allowed, lambda ok: ~ok)).cast("long").alias("wrong_turns"))
        .withColumn("text", F.array_join("segments.text", "")))


def parse_turns(text: Column, template: Template = CHATML) -> Column:
    """Roles and texts read back from a formatted conversation."""
    def parse(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.open_turn) + 1))
        cut = F.instr(body, template.close_role)
        role = F.replace(F.substr(body, F.lit(1), cut - 1), F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(body, cut + len(template.close_role))).alias("text"))

    pieces = F.split(text, rf"\Q{template.close_turn}\E")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parse)


def conversation_digests(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Format all conversations and sum up what can be read back from the result.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break of each
    turn) come from the formatted text; ``loss_chars`` and ``loss_sha256`` from
    the segments under the loss.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    back = format_conversations(turns, template).select(
        "conv_id", "wrong_turns", F.length("text").cast("long").alias("formatted_chars"),
        parse_turns(F.col("text"), template).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "wrong_turns")
