"""Raw JSON-lines ingestion.

Each raw line is trimmed and parsed once into a VARIANT with ``try_parse_json``; fields are
then taken by name and cast to the target type. A line is *good* when it parses as one JSON
object; an object that repeats a key is ambiguous and counts as damaged. A good line is *usable*
when it carries a non-empty string id for its file. Quoted numbers (``"4.5"``) are read as
numbers; values of another type than the field's become null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions.text import strip_ws

FILE_KIND = {
    "business.json": "business",
    "review.json": "review",
    "user.json": "user",
    "checkin.json": "checkin",
}

RECORD_ID = {"business": "business_id", "review": "review_id", "user": "user_id", "checkin": "business_id"}
ID_FIELD = {file: RECORD_ID[kind] for file, kind in FILE_KIND.items()}


def read_json_lines(spark, files: dict[str, str]) -> DataFrame:
    """Raw lines of JSON-lines files as a feed table (line_id, file, line).

    ``files`` maps a file kind (``business.json``, ``review.json``, ``user.json``,
    ``checkin.json``) to a path or glob of that input. Line ids are unique across the whole
    feed (partition-based ids, ascending within each file split).
    """
    parts = [
        spark.read.text(path).select(F.lit(kind).alias("file"), F.col("value").alias("line"))
        for kind, path in files.items()
    ]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    return feed.select(F.monotonically_increasing_id().alias("line_id"), "file", "line")


def _field(v: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", dtype)


def _json_type(v: Column, name: str) -> Column:
    """Variant type name of a field ('STRING', 'BIGINT', 'ARRAY<...>', ...); null if absent."""
    return F.schema_of_variant(_field(v, name, "variant"))


def _present(v: Column, name: str) -> Column:
    """The key exists in the object, even with a JSON null value."""
    return _field(v, name, "variant").isNotNull()


def _string_field(v: Column, name: str) -> Column:
    """Text of a JSON string field; other JSON types give null."""
    return F.when(_json_type(v, name) == "STRING", _field(v, name, "string"))


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _number_text(v: Column, name: str) -> Column:
    """Text of a JSON number or of a number written as quoted text; anything else gives null."""
    text = _field(v, name, "string")
    kind = _json_type(v, name)
    return F.when(~kind.startswith("BOOLEAN") & F.regexp_like(text, F.lit(NUMBER)), text)


def _double_field(v: Column, name: str) -> Column:
    number = _number_text(v, name).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _whole_field(v: Column, name: str) -> Column:
    """Whole numbers, ``3.0`` included; a number with a fraction gives null."""
    number = _number_text(v, name).try_cast("decimal(38,12)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed VARIANT or null), ``is_blank`` and ``is_object``.

    The trimmed line is parsed as the first of two elements, ``[<line>, "<end mark>"]``. Unless
    both come back, there was text after the line's JSON value (``{"a": 1} {"b": 2}``, or a
    bracket that closes the list early), which makes the line invalid. The end mark is drawn
    anew each time, so no line can hold it.
    """
    end_mark = uuid.uuid4().hex
    trimmed = strip_ws(F.col("line"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f',"{end_mark}"]')))
    single = (F.try_variant_get(wrapped, "$[1]", "string") == end_mark) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    doc = F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))
    return (
        feed.withColumn("is_blank", trimmed == "")
        .withColumn("doc", doc)
        .withColumn(
            "is_object",
            F.coalesce(F.schema_of_variant(F.col("doc")).startswith("OBJECT"), F.lit(False)),
        )
    )


def _id_of_file(doc: Column, file: Column) -> Column:
    expr = None
    for fname, field in ID_FIELD.items():
        value = _string_field(doc, field)
        expr = F.when(file == fname, value) if expr is None else expr.when(file == fname, value)
    return expr


def line_status(feed: DataFrame) -> DataFrame:
    """Parsed lines with ``reason``: null for usable lines, else blank / not_object / missing_id."""
    parsed = parse_lines(feed)
    rid = _id_of_file(F.col("doc"), F.col("file"))
    reason = (
        F.when(F.col("is_blank"), "blank")
        .when(~F.col("is_object"), "not_object")
        .when(rid.isNull() | (rid == ""), "missing_id")
    )
    return parsed.withColumn("reason", reason)


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Every line that cannot be used, with its reason."""
    return (
        line_status(feed)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file", "reason")
    )


def _category_list(doc: Column) -> Column:
    as_array = _field(doc, "categories", "array<string>")
    as_text = _string_field(doc, "categories")
    split = F.filter(
        F.transform(F.split(as_text, ","), lambda x: strip_ws(x)), lambda x: x != ""
    )
    return F.coalesce(as_array, F.when(as_text.isNotNull(), split))


def _typed_columns(kind: str, doc: Column) -> list[Column]:
    def s(name: str) -> Column:
        return _string_field(doc, name).alias(name)

    def whole(name: str) -> Column:
        return _whole_field(doc, name).alias(name)

    if kind == "business":
        return [
            s("business_id"), s("name"), s("city"), s("state"),
            _double_field(doc, "stars").alias("stars"),
            _category_list(doc).alias("categories"),
            _field(doc, "hours", "map<string,string>").alias("hours"),
        ]
    if kind == "review":
        return [
            s("review_id"), s("user_id"), s("business_id"),
            _double_field(doc, "stars").alias("stars"),
            s("text"), s("date"),
        ]
    if kind == "user":
        return [
            s("user_id"), s("name"), s("yelping_since"),
            whole("compliment_hot"), whole("compliment_more"), whole("compliment_profile"),
        ]
    if kind == "checkin":
        return [s("business_id"), s("date")]
    raise ValueError(f"unknown record kind {kind!r}")


def entity_rows(parsed: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """The stored table's columns, and ``line_id``, of the parsed lines that carry a usable id.

    Fields are read as for the entity's own file, whatever file a line came in. Fields that a
    line lacks are null. Categories given as a list are stored as JSON text.
    """
    doc = F.col("doc")
    hours = F.when(doc.isNotNull(), _field(doc, "hours", "map<string,string>"))
    categories = F.coalesce(_string_field(doc, "categories"), F.to_json(_field(doc, "categories", "array<string>")))
    special = {"hours": hours, "categories": categories}

    def value(field: T.StructField) -> Column:
        if field.name in special:
            return special[field.name]
        if isinstance(field.dataType, T.StringType):
            return _string_field(doc, field.name)
        if isinstance(field.dataType, T.DoubleType):
            return _double_field(doc, field.name)
        return _whole_field(doc, field.name).try_cast(field.dataType)

    record_id = _string_field(doc, RECORD_ID[kind])
    columns = [value(field).alias(field.name) for field in schema]
    return parsed.filter(record_id != "").select("line_id", *columns)


def typed_lines(feed: DataFrame, file: str) -> DataFrame:
    """Every line of one input file, parsed once: ``line_id, file, reason`` and the entity's fields.

    ``reason`` is null for usable lines.
    """
    status = line_status(feed.filter(F.col("file") == file))
    return status.select("line_id", "file", "reason", *_typed_columns(FILE_KIND[file], F.col("doc")))


def split_usable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of what :func:`typed_lines` returned."""
    return (
        lines.filter(F.col("reason").isNull()).drop("file", "reason"),
        lines.filter(F.col("reason").isNotNull()).select("line_id", "file", "reason"),
    )


def ingest(feed: DataFrame, file: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of one input file.

    Returns ``(typed, quarantine)``: ``typed`` has ``line_id`` and the fields of the file's
    entity, one row per usable line (ids may repeat across lines); ``quarantine`` has
    ``line_id``, ``file`` and ``reason`` for every other line of that file.
    """
    return split_usable(typed_lines(feed, file))


def record_kind() -> Column:
    """Kind of a line of :func:`parse_lines` from the keys it carries; the first rule wins.

    business_id + name is a business; else review_id a review; else user_id a user; else
    business_id + date a check-in; else other. Unparseable lines are invalid.
    """
    doc = F.col("doc")
    return (
        F.when(~F.col("is_object"), "invalid")
        .when(_present(doc, "business_id") & _present(doc, "name"), "business")
        .when(_present(doc, "review_id"), "review")
        .when(_present(doc, "user_id"), "user")
        .when(_present(doc, "business_id") & _present(doc, "date"), "checkin")
        .otherwise("other")
    )


def route_records(feed: DataFrame) -> DataFrame:
    """Kind of each line, see :func:`record_kind`, and whether it lies in another kind's file."""
    file_kind = F.coalesce(
        *[F.when(F.col("file") == f, F.lit(k)) for f, k in FILE_KIND.items()]
    )
    four = F.col("kind").isin(*FILE_KIND.values())
    misfiled = four & (file_kind.isNull() | (F.col("kind") != file_kind))
    return (
        parse_lines(feed)
        .withColumn("kind", record_kind())
        .select("line_id", "file", "kind", misfiled.alias("misfiled"))
    )
