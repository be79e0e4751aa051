"""Format conversations as training texts that can be read back exactly.

A turn is rendered as ``### Assistant: text</turn>`` and a line feed. A text may
hold such control strings itself. Each rendered turn is therefore read by the
same parser that reads whole texts; where it does not give back the turn, the
text is rendered again with a backslash in each of its control strings, as in
``<\\/turn>``. The parser takes that backslash out again. Control strings begin
and end in unlike characters, so none can arise where two turns meet.

All of this is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role names with a label of their own; other roles are written in URL encoding behind "=".
LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}
END = "</turn>"

_LABEL = "(" + "|".join(LABELS.values()) + "|=[A-Za-z0-9_.*%+-]*)"
_HEAD = f"### {_LABEL}: "


def _label(role: Column) -> Column:
    other = F.concat(F.lit("="), F.url_encode(role))
    for name, label in LABELS.items():
        other = F.when(role == name, label).otherwise(other)
    return other


def _role(label: Column) -> Column:
    other = F.url_decode(F.substr(label, F.lit(2)))
    for name, known in LABELS.items():
        other = F.when(label == known, name).otherwise(other)
    return other


def escape(text: Column) -> Column:
    """Put one more backslash into each control string, escaped ones included."""
    text = F.regexp_replace(text, rf"###(\\*) {_LABEL}: ", r"###\\$1 $2: ")
    return F.regexp_replace(text, r"<(\\*)/turn>", r"<\\$1/turn>")


def unescape(text: Column) -> Column:
    """Take one backslash out of each escaped control string."""
    text = F.regexp_replace(text, rf"###\\(\\*) {_LABEL}: ", "###$1 $2: ")
    return F.regexp_replace(text, r"<\\(\\*)/turn>", "<$1/turn>")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted text into its turns, a list of ``role`` and ``text``.

    Every unescaped head opens a turn, and the first unescaped end closes it.
    """
    labels = F.regexp_extract_all(formatted, F.lit(_HEAD), F.lit(1))
    bodies = F.split(formatted, _HEAD)
    return F.zip_with(
        labels, F.slice(bodies, F.lit(2), F.size(labels)),
        lambda label, body: F.struct(_role(label).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text")),
    )


def _head(role: Column) -> Column:
    return F.concat(F.lit("### "), _label(role), F.lit(": "))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, its text in pieces.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not used. A segment has ``text`` and ``loss``, which is true for what the
    assistant says and thus covers what a model is to learn. The segments in
    order make up the formatted text (``formatted_text``).

    Turns are ordered by ``turn``, those without a number first; ties are
    ordered by role and text. Repeated rows are repeated turns. A null role or
    text counts as empty. A row without a ``conv_id`` is a conversation of its
    own. Texts of any length are kept whole; the text of one conversation must
    fit into one cell, 2 GB.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    given = turns.select("conv_id", alone.alias("alone"), "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(_head(F.col("role")), "text", F.lit(END))
    same = read_turns(plain) == F.array(F.struct("role", "text"))
    safe = given.select("conv_id", "alone", "turn", "role", F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("text"))
    whole = safe.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def pieces(turn: Column) -> Column:
        return F.array(
            F.struct(_head(turn["role"]).alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["text"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    return whole.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What a model is to learn from a conversation, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
