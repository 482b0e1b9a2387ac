"""Conversations as single training texts with loss masks.

A message is a list of typed parts. Texts are escaped; images, audio and documents become
placeholders in the order of their parts, recorded as attachments with the number of tokens
that a model puts in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The parts of a message. Only the fields of a part's type are read.
CONTENT = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Pixels on each side of an image patch that becomes a token; tokens per second and page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1_500


def escaped(text: Column) -> Column:
    """``text`` with a backslash after each ``<``, so that it holds no control string."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_content(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type:string,text:string>>")


def _flat(part: Column) -> Column:
    shown = escaped(part["text"])
    for kind, placeholder in PLACEHOLDERS.items():
        shown = F.when(part["type"] == kind, F.lit(placeholder)).otherwise(shown)
    return shown


def _tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_RATE))
        .otherwise(part["pages"] * PAGE_TOKENS)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation as one text: ``conv_id, formatted, loss_spans, attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``content``, a list of parts with the
    fields of ``CONTENT`` (see ``text_content`` for plain texts); other columns are ignored.
    ``loss_spans`` lists start, from 0, and length in characters of what the assistant says.
    ``attachments`` lists type, reference and expanded token count of each placeholder.

    Turns are in order of ``turn``, NULL first; equal ones, repeated rows too, are all kept,
    in order of role and text. A NULL role, text or content is empty. Rows without a
    ``conv_id`` form one conversation. Parts of an unknown type count as text.
    """
    media = F.array(*map(F.lit, PLACEHOLDERS))
    flat = turns.select("conv_id", "turn", "role", _complete(turns).alias("content")).select(
        "conv_id",
        F.struct(
            "turn",
            F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT)).alias("head"),
            F.coalesce(F.array_join(F.transform("content", _flat), ""), F.lit("")).alias("body"),
            F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"),
            F.transform(
                F.filter(F.coalesce("content", F.array().cast(CONTENT)), lambda p: F.array_contains(media, p["type"])),
                lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
            ).alias("attachments"),
        ).alias("turn"),
    )
    grouped = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        body_at = done["at"] + F.char_length(turn["head"])
        length = F.char_length(turn["body"])
        span = F.array(F.struct(body_at.alias("start"), length.alias("length")))
        spans = F.when(turn["learned"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((body_at + length + len(END)).alias("at"), spans.alias("spans"))

    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def _complete(turns: DataFrame) -> Column:
    """The content with all fields of a part, NULL where the table has none."""
    given = turns.schema["content"].dataType.elementType.names
    fields = [field.split(":") for field in CONTENT.removeprefix("array<struct<").removesuffix(">>").split(",")]
    return F.transform(
        "content",
        lambda p: F.struct(*[(p[name] if name in given else F.lit(None)).cast(kind).alias(name) for name, kind in fields]),
    )


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|role\|>"), lambda turn: turn != "")
    parts = F.transform(turns, lambda turn: F.split(turn, r"<\|text\|>|<\|end\|>"))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask."""
    spans = F.transform(loss_spans, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["length"])))
    return F.array_join(spans, "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from their texts."""
    turn = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id", turn.alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), F.char_length("formatted").alias("chars")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
