"""Chat transcripts as training text, with a loss flag on every segment.

A declarative template gives each role its opening and closing text and says whether its words
are learned. A finite-state machine over the roles finds turns out of order. Control strings
inside a text are escaped, so they can never be taken for the template's own marks, and the
text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Template:
    """Marks of a turn, the roles whose text is learned, and which role may follow which.

    The empty role stands for the beginning of a conversation.
    """

    start: str = START
    end: str = END
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escaped(text: Column) -> Column:
    """One more bar after each ``<`` that bars follow: marks have exactly one, escaped texts two or more."""
    return F.regexp_replace(text, r"<(?=\|)", "<|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(?=\|)", "<")


def segments(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Each conversation as segments: conv_id, valid and an array of (text, loss).

    A turn gives its opening (with the role), its text and its closing; only the text of a
    learned role has the loss flag. Turns are ordered by number, repeated numbers by role and text.
    Null roles and texts count as empty. ``valid`` says whether every role may follow the one
    before; conversations that break the order are formatted all the same.
    """
    template = template or Template()
    moves = [f"{before}>{after}" for before, allowed in template.follows.items() for after in allowed]
    told = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    # A conversation is one training example, so its turns belong in one row.
    told = told.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    roles = F.col("turns.role")
    before = F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size("turns") - 1))
    steps = F.zip_with(before, roles, lambda a, b: F.concat(a, F.lit(">"), b))
    parts = F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.start), escaped(t["role"]), F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("loss"))))
    return told.select("conv_id", F.forall(steps, lambda s: s.isin(*moves)).alias("valid"),
                       F.flatten(parts).alias("segments"))


def read_back(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """The turns and the learned text that the segments of a conversation spell, as digests.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of every turn),
    loss_chars, loss_sha256 (over all text under the loss flag), formatted_chars and valid.
    """
    template = template or Template()
    whole = F.array_join("segments.text", "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    rows = formatted.select("conv_id", "valid", whole.alias("whole"), learned.alias("learned"))
    marked = F.filter(F.split("whole", rf"\Q{template.start}\E"), lambda _, i: i > 0)
    close = len(template.end) + 1
    told = F.transform(marked, lambda t: unescaped(F.substring(t, F.lit(1), F.char_length(t) - close)))
    rows = rows.select("*", told.alias("told"))
    return rows.select(
        "conv_id", F.size("told").cast("long").alias("n_turns"),
        F.sha2(F.concat(F.array_join("told", "\n"), F.lit("\n")), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("whole").cast("long").alias("formatted_chars"), "valid")
