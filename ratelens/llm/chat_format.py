"""Chat transcripts as training text, with a loss mask and references to attachments.

A turn's content is a list of typed parts. Each kind of part has a visitor that turns it into
text: plain text stays, with control strings escaped, and an image, a recording or a document
becomes a placeholder, whose reference and number of tokens are recorded. Turns are marked as::

    <|turn|>role<|text|>content<|end|>

Inside texts and roles, a backslash after the first character keeps control strings apart from
real ones, and reading takes exactly that backslash away again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# After "<" or "[", what makes a control string of this format or of common vocabularies.
CONTROL = r"(?=\||/?s>|/?INST\])"

PATCH_PIXELS = 28  # an image takes one token per square patch of this many pixels
TOKENS_PER_SECOND = 25.0
TOKENS_PER_PAGE = 1024

FIELDS = {
    "type": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in FIELDS.items())}>>"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, rf"(?<=[<\[])(\\*){CONTROL}", r"\\$1")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, rf"(?<=[<\[])\\(\\*){CONTROL}", "$1")


def _visit_image(part: Column) -> Column:
    return F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)


def _visit_audio(part: Column) -> Column:
    return F.ceil(part["seconds"] * TOKENS_PER_SECOND)


def _visit_document(part: Column) -> Column:
    return part["pages"] * TOKENS_PER_PAGE


# Kinds of attachments, each with the number of tokens that its placeholder expands to.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "image": _visit_image,
    "audio": _visit_audio,
    "document": _visit_document,
}


def _content(part: Column) -> Column:
    """A part as text: its placeholder, or its own text."""
    kind = part["type"]
    placeholder = F.concat(F.lit("<|"), kind, F.lit("|>"))
    return F.when(kind.isin(*VISITORS), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    """An attachment's type, reference and tokens; sizes that are null or negative count as 0."""
    tokens = F.lit(None)
    for kind, visit in VISITORS.items():
        tokens = F.when(part["type"] == kind, visit(part)).otherwise(tokens)
    tokens = F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long")
    return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A part that is plain text."""
    values = {"type": F.lit("text"), "text": text}
    return F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FIELDS.items()))


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, segments, attachments``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, typed as in ``PARTS``. ``segments`` are
    consecutive stretches of the formatted text, ``struct<text, loss>``; ``loss`` is true for
    what ``learned_role`` says, without the marks around it. ``attachments`` lists type,
    reference and expanded tokens in the order of the placeholders.

    Turns are ordered by ``turn``, null first, then by role and content, and repeated rows are
    repeated turns. Null roles, texts and part lists count as empty; parts of other types, or
    of none, are texts. Parts of one turn are separated by line breaks. Other columns are
    ignored, and an empty table gives an empty one. A conversation is one row of the result, so
    it must fit into a cell.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    spoken = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            role.alias("role"),
            F.array_join(F.transform(parts, _content), "\n").alias("content"),
            F.transform(F.filter(parts, lambda p: p["type"].isin(*VISITORS)), _attachment).alias("attachments"),
        ).alias("turn"),
    )

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        start = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.array(
            segment(start, F.lit(False)),
            segment(turn["content"], turn["role"] == learned_role),
            segment(F.lit(END), F.lit(False)),
        )

    ordered = spoken.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.flatten("turns.attachments").alias("attachments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(learned, lambda segment: unescape(segment["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, ``array<struct<role, text>>``, in order."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")

    def fields(turn: Column) -> Column:
        role = F.substring_index(turn, TEXT, 1)
        text = F.substring(turn, F.char_length(role) + len(TEXT) + 1, F.char_length(turn))
        return F.struct(
            unescape(F.substring(role, F.lit(len(TURN) + 1), F.char_length(role))).alias("role"),
            unescape(text).alias("text"),
        )

    return F.transform(turns, fields)
