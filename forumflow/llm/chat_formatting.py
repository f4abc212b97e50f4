"""Chat formatting: conversations to training text with loss flags.

A declarative template names the marks around a turn, the roles that count
towards the loss, and the states and transitions of a finite-state machine
over roles. Control strings that occur inside a text are escaped, so that a
text can't end its own turn, and reading the output back gives the texts
exactly. Everything is built from SQL functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``opening``, its role, a line feed, its escaped text and ``closing``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    #: Strings that a tokenizer or another template could take for a mark.
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; "" is the start.
    transitions: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first = {c[0] for c in self.control}
        # A control string may start with one mark character repeated, but no mark may start inside another.
        if any(f in c.lstrip(c[0]) for c in self.control for f in first) or not {self.opening, self.closing.rstrip()} <= set(self.control):
            raise ValueError("control strings must include the marks, and none may contain the first character of another")

    def _pattern(self, escapes: str) -> str:
        starts = sorted({c[: len(c) - len(c.lstrip(c[0]))] for c in self.control}, key=len, reverse=True)
        by_start = [f"{re.escape(s)}{escapes}(?:{'|'.join(re.escape(c[len(s):]) for c in self.control if re.match(re.escape(s) + '(?!' + re.escape(s[0]) + ')', c))})" for s in starts]
        return "|".join(by_start)

    def escape(self, text: Column) -> Column:
        """Puts one more backslash between the start and the rest of each control string."""
        return F.regexp_replace(text, rf"(?={self._pattern(r'\\*')})([<\[]+)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"(?={self._pattern(r'\\+')})([<\[]+)\\", "$1")


def formatted(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, valid, segments)``: one row per conversation.

    Turns are taken in order of ``turn``, nulls first; equal turns in order of role
    and text, repeated rows each count. Null roles and texts count as empty.
    ``segments`` is an array of ``(text, loss)``, three for each turn: head,
    text and end. ``valid`` tells whether the machine accepts the roles;
    conversations that it rejects are formatted as well.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    step = F.create_map(*[F.lit(x) for state, roles in template.transitions.items() for role in roles for x in (f"{state}>{role}", role)])
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.coalesce(F.element_at(step, F.concat(state, F.lit(">"), t["role"])), F.lit("rejected")))
    parts = F.transform(
        "turns",
        lambda t: F.array(
            F.struct(F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return ordered.select("conv_id", last.isin(*template.final).alias("valid"), F.flatten(parts).alias("segments"))


def read_back(text: Column, template: Template = Template()) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = F.filter(F.split(text, re.escape(template.opening)), lambda t, i: i > 0)
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"),
            template.unescape(F.regexp_replace(F.regexp_replace(t, r"\A[^\n]*\n", ""), re.escape(template.closing) + r"\z", "")).alias("text"),
        ),
    )


def with_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and hashes of formatted conversations, all taken from the output alone."""
    whole = F.array_join("segments.text", "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return (
        rows.select("conv_id", "valid", whole.alias("whole"), loss.alias("loss"))
        .select("conv_id", "valid", "loss", F.length("whole").cast("bigint").alias("formatted_chars"), read_back(F.col("whole"), template).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
            "formatted_chars",
            "valid",
        )
    )
