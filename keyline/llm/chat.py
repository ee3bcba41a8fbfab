"""Chat formatting: conversations of single turns to one training string each.

Every conversation becomes a list of segments.  A segment holds a piece of the
formatted string and whether the training loss covers it; the formatted string
is the segments' texts in order.  The template is::

    <s>user\\nfirst question<sep>second question</s><s>assistant\\nanswer</s>

Adjacent turns of one role share a block, with ``<sep>`` between their texts.
Control strings inside a text get a backslash after their first character
(``<\\s>``), and one more where there already is one, so ``unescape`` restores
every text exactly.

Defined results: a null text or role counts as empty; turns are ordered by turn
number (nulls first), then role and text, so repeated turns keep a fixed order
and none is dropped; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A control string in any state of escape: first character, backslashes, rest.
_CONTROL = r"([<\[])(\\*)(/?s>|sep>|nl>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|sep>|nl>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Text in which no control string is left; :func:`unescape` undoes it."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss).

    ``turns`` has ``conv_id, turn, role, text``.  The loss covers exactly the
    texts of ``loss_role``, not the marks around them.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit("<nl>"))
        head = F.when(before == t["role"], F.lit("<sep>")).otherwise(
            F.concat(F.lit("<s>"), role, F.lit("\n"))
        )
        tail = F.when(after == t["role"], F.lit("")).otherwise(F.lit("</s>"))
        text = F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss"))
        return F.array(_segment(head, False), text, _segment(tail, False))

    return chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Returns ``conv_id``, ``formatted`` (the whole string), ``turns`` (role,
    text; unescaped, as they went in) and ``loss_text`` (all text under the
    loss, unescaped).
    """

    def block(b: Column) -> Column:
        role = F.substring_index(b, "\n", 1)
        body = b.substr(F.length(role) + 2, F.length(b) - F.length(role) - 1 - len("</s>"))
        name = unescape(F.replace(role, F.lit("<nl>"), F.lit("\n")))
        return F.transform(
            F.split(body, "<sep>", -1),
            lambda x: F.struct(name.alias("role"), unescape(x).alias("text")),
        )

    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", text.alias("formatted"), F.array_join(loss, "").alias("loss_text"))
    blocks = F.filter(F.split("formatted", "<s>", -1), lambda b: b != "")
    return read.select("conv_id", "formatted", F.flatten(F.transform(blocks, block)).alias("turns"), "loss_text")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the result back and sum it up per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss.
    """
    read = read_chats(format_chats(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
