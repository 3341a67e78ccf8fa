"""Chat conversations as training texts, with a mask for what the model learns to say.

A turn is rendered as ``### role: text</turn>`` and a newline.  Texts may hold
these marks themselves, so each rendered turn is parsed again, and if the parser
does not recover the turn exactly, its text is escaped: a backslash is doubled,
and one is put inside each mark.  The parser takes every backslash as a sign
that the next character is literal, so an escaped text always comes back.
Rendering, parsing and escaping are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
START = "### "


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit(START), F.lit("#\\## "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, body: Column) -> Column:
    """One turn; roles are written as in URLs, so a role cannot hold a mark."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit(": "), body, F.lit(END))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text: ``(role, body, start)``.

    ``body`` is the text as written, escapes included, and ``start`` its offset
    in code points.
    """
    pieces = F.split(formatted, END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    empty = F.array().cast("array<struct<role:string,body:string,start:int>>")

    def step(done: Column, piece: Column) -> Column:
        head = F.substring_index(piece, ": ", 1)
        offset = F.char_length(head) + 2
        turn = F.struct(F.url_decode(F.substring(head, len(START) + 1, 2_000_000_000)).alias("role"),
                        piece.substr(offset + 1, F.char_length(piece)).alias("body"),
                        (done["at"] + offset).alias("start"))
        return F.struct((done["at"] + F.char_length(piece) + len(END)).alias("at"),
                        F.concat(done["turns"], F.array(turn)).alias("turns"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("turns")), step, lambda done: done["turns"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, restored``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are put in order of
    ``turn`` (null first), then role and text, so repeated turn numbers and
    repeated rows have a fixed place and all stay.  Null roles and texts count
    as empty; a null ``conv_id`` is a conversation of its own.  ``loss_spans`` are
    the ``(start, length)`` of the assistant's texts in ``formatted``, in code
    points.  ``restored`` tells that parsing gives all turns back.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = parse(render(F.col("role"), F.col("text")))
    recovered = ((F.size(plain) == 1) & (plain[0]["role"] == F.col("role"))
                 & (unescape(plain[0]["body"]) == F.col("text")) & ~F.contains("text", F.lit("</turn>"))
                 & ~F.contains("text", F.lit(START)))
    written = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
               .withColumn("body", F.when(recovered, F.col("text")).otherwise(escape(F.col("text")))))
    grouped = written.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "body"))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: render(t["role"], t["body"])), "")
    parsed = grouped.select("conv_id", "turns", formatted.alias("formatted")).withColumn("parsed", parse(F.col("formatted")))
    spoken = F.filter("parsed", lambda t: t["role"] == "assistant")
    return parsed.select(
        "conv_id", "formatted",
        F.transform(spoken, lambda t: F.struct(t["start"].alias("start"), F.char_length(t["body"]).alias("length"))).alias("loss_spans"),
        (F.transform("parsed", lambda t: F.struct(t["role"].alias("role"), unescape(t["body"]).alias("text")))
         == F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))).alias("restored"))


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, restored``.  The first digest is over role, newline, text,
    newline of every turn; the second over all text under the loss mask.
    """
    turns = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), unescape(t["body"]), F.lit("\n")))
    loss = F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["length"]))), "")
    return (formatted.withColumn("parsed", parse(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "restored"))
