"""Chat formatting that is proven by reading it back.

A conversation is rendered with markers around each turn, parsed again with the template's own
grammar, and compared with its source. Only if the parse differs, because a text contains
something that reads as a marker, are the texts escaped. All of it is built-in SQL functions.

    <|im_start|>ROLE
    TEXT<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: An escaped text has one more backslash inside each `<|`, `<\\|`, `<\\\\|` and so on.
_MARKER_LIKE, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def _render(turn: Column, escape: bool) -> Column:
    role, text = turn["role"], turn["text"]
    # A role is one line; a backslash or line break in it is always escaped.
    role = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    if escape:
        role, text = (F.regexp_replace(c, _MARKER_LIKE, r"<\\$1|") for c in (role, text))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _formatted(turns: Column, escape: bool) -> Column:
    return F.array_join(F.transform(turns, lambda t: _render(t, escape)), "")


def parse(formatted: Column) -> Column:
    """The turns (array of role and text) that a formatted conversation reads as."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def read(block: Column) -> Column:
        role = F.regexp_replace(F.substring_index(block, "\n", 1), _ESCAPED, r"<$1|")
        # `\\` stands for a backslash and `\n` for a line break, read from left to right.
        role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")),
                         F.lit("\0"), F.lit("\\"))
        body = F.regexp_replace(block, r"^[^\n]*\n", "")
        text = F.regexp_replace(F.regexp_replace(body, r"(?s)<\|im_end\|>.*$", ""), _ESCAPED, r"<$1|")
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(blocks, read)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conv_id: formatted, turns (as parsed back), loss_text, escaped and identical.

    `turns` has conv_id, turn, role and text. Turns are put in order of turn, role and text, nulls
    first; a null role or text counts as empty, and repeated rows stay repeated turns. `turns` of
    the result and `loss_text`, the texts of `learn_role` that a model is to learn, joined
    together, are read back from `formatted`. `identical` says that they equal the source; it is
    false only for a role with a NUL character in it. Other columns are ignored. A conversation
    becomes one row, however many turns it has.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    source = F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = grouped.select("conv_id", source.alias("source"), _formatted(F.col("t"), False).alias("plain"))
    checked = plain.withColumn("escaped", ~(parse(F.col("plain")) == F.col("source")))
    formatted = checked.select("conv_id", "source", "escaped", F.when(
        F.col("escaped"), _formatted(F.col("source"), True)).otherwise(F.col("plain")).alias("formatted"))
    back = formatted.withColumn("turns", parse(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == learn_role), lambda t: t["text"]), "")
    return back.select("conv_id", "formatted", "turns", learned.alias("loss_text"), "escaped",
                       (F.col("turns") == F.col("source")).alias("identical"))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Sizes and hashes of each formatted conversation, all taken from what reads back from it."""
    done = format_conversations(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped", "identical")
