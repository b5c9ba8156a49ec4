"""Chat conversations as training text, checked by a grammar round trip.

A turn is rendered as ``<|im_start|>ROLE``, a line break, its text, ``<|im_end|>`` and a line
break. The rendered text is parsed again and compared with the source. The parser takes
``<|im_start|>`` and ``<|im_end|>`` for control strings wherever they stand, so where a text
holds one, the turns differ and all texts are escaped: a backslash goes
between ``<`` and ``|``. Text that already has backslashes there gets one more, and
the parser takes one away, so every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(turns: Column, form) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), form(t["role"]), F.lit("\n"), form(t["text"]), F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: ``array<struct<role string, text string>>``."""
    pieces = F.split(formatted, r"<\|im_(?:start|end)\|>")
    turns = F.filter(pieces, lambda _, place: place % 2 == 1)  # each turn stands between two control strings

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(turns, turn)


def format_chats(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """Render each conversation, its rows in order of turn, then role and text.

    Returns ``id_col``, ``formatted`` and ``loss_spans``: for each text of ``learned_role``,
    its ``start`` in the formatted text (from 1) and its ``length``, in characters. Null
    texts and roles count as empty ones; a line break in a role becomes a space. Rows
    without an id form one conversation. A conversation is one training example and
    is put together in one task.
    """
    turns = F.transform(
        F.array_sort(F.collect_list(F.struct(
            F.col(turn_col).alias("turn"), F.regexp_replace(F.coalesce(role_col, F.lit("")), "\n", " ").alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    rendered = (
        conversations.groupBy(id_col).agg(turns.alias("turns"))
        .withColumn("plain", _render(F.col("turns"), lambda x: x))
        .withColumn("formatted", F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain"))
                    .otherwise(_render(F.col("turns"), escape)))
    )
    pieces = F.split("formatted", r"(?<=<\|im_end\|>\n)")
    state = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        head = F.length(F.substring_index(piece, "\n", 1)) + 1
        span = F.struct((done["at"] + head).alias("start"), (F.length(piece) - head - len(END)).alias("length"))
        learned = F.startswith(piece, F.lit(f"{START}{learned_role}\n"))
        return F.struct((done["at"] + F.length(piece)).alias("at"),
                        F.when(learned, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return rendered.select(id_col, "formatted", F.aggregate(pieces, state, step)["spans"].alias("loss_spans"))


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Parse formatted conversations again: ``id_col``, ``turns``, ``loss_text`` and ``formatted_chars``."""
    return formatted.select(
        id_col, parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"]))), "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"))
