"""The JSON message form of an application, and its strict decoder.

A message body is one UTF-8 JSON object with the 18 application fields.
Decoding is a per-row ``from_json`` with a declared schema (no inference), run
inside whole-stage code generation; it works the same on batch and streaming
DataFrames. A body is corrupt when it is empty, not exactly one JSON object, or
holds a value its field's type rejects; corrupt rows keep their position and
get all-null fields, so a bad message never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import APPLICATION_FIELDS, APPLICATION_SCHEMA, DOUBLE_NUMERICS

CORRUPT = "_corrupt_record"
TEXT_FIELDS = tuple(f.name for f in APPLICATION_SCHEMA.fields if isinstance(f.dataType, T.StringType))
# Text fields are read as variants, which remember whether the JSON value was a string.
_PARSE_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType() if f.name in TEXT_FIELDS else f.dataType) for f in APPLICATION_SCHEMA.fields]
                             + [T.StructField(CORRUPT, T.StringType(), True)])
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **_JSON_OPTIONS}

# Reasons a message is rejected.
EMPTY = "empty"
MALFORMED = "malformed"
TYPE = "type"

POSITION_COLUMNS = ("seq", "partition", "offset", "ts")


def _blank(body: Column) -> Column:
    return body.isNull() | F.regexp_like(body, F.lit(r"^\s*$"))


def _one_object(body: Column) -> Column:
    """Exactly one JSON object: the parser stops after the first value, so the
    body is read as an array's content, which also shows what comes after."""
    inside = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())), _JSON_OPTIONS)
    return F.coalesce(F.transform(inside, lambda x: x.isNotNull()) == F.array(F.lit(True)), F.lit(False))


def _text_is_not_string(parsed: Column) -> Column:
    """A text field given as a number, a boolean, an object or an array."""
    cond = F.lit(False)
    for c in TEXT_FIELDS:
        cond = cond | ~F.coalesce(F.schema_of_variant(parsed[c]).isin("STRING", "VOID"), F.lit(True))
    return cond


def _odd_double(parsed: Column, body: Column) -> Column:
    """A double field that is neither a number nor a bare NaN, Infinity or
    -Infinity, though the parser accepts it ("NaN" as a string, +INF)."""
    cond = F.lit(False)
    for c in DOUBLE_NUMERICS:
        v = parsed[c]
        special = F.isnan(v) | (v == float("inf")) | (v == float("-inf"))
        plain = F.regexp_like(body, F.lit(r'(?<!\\)"' + c + r'"\s*:\s*(NaN|-?Infinity|-?[0-9])'))
        cond = cond | F.coalesce(special & ~plain, F.lit(False))
    return cond


def corrupt_flag(parsed: Column, body: Column) -> Column:
    corrupt = (
        _blank(body)
        | parsed.isNull()
        | parsed[CORRUPT].isNotNull()
        | _text_is_not_string(parsed)
        | _odd_double(parsed, body)
        | ~_one_object(body)
    )
    return F.coalesce(corrupt, F.lit(True))


def with_parsed(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``value``, the parsed body ``__p`` and ``corrupt``.

    The body is parsed once per row and checked once per row: the parsed
    struct and then the flag each come out of a one-element generator, so
    later filters (on ``corrupt`` or on decoded fields, such as the skip
    filter of an indexer) cannot be pushed below them and repeat the work.
    """
    parsed = F.from_json(F.col("value"), _PARSE_SCHEMA, _PARSE_OPTIONS)
    once = messages.select(*keep, "value", F.inline(F.array(F.struct(parsed.alias("__raw")))))
    raw = F.col("__raw")
    typed = F.struct(*[(F.try_variant_get(raw[c], "$", "string") if c in TEXT_FIELDS else raw[c]).alias(c) for c in APPLICATION_FIELDS])
    flag = corrupt_flag(raw, F.col("value"))
    return once.select(*keep, "value", F.inline(F.array(F.struct(typed.alias("__p"), flag.alias("corrupt")))))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS) -> DataFrame:
    """Typed application rows with a ``corrupt`` flag, one per message.

    ``keep`` names the position columns carried through; the raw body is
    dropped. Corrupt rows have all 18 fields null.
    """
    staged = with_parsed(messages, keep)
    fields = [F.when(~F.col("corrupt"), F.col("__p")[c]).alias(c) for c in APPLICATION_FIELDS]
    return staged.select(*keep, *fields, "corrupt")


def reason_column(corrupt: Column, body: Column) -> Column:
    """Why a body cannot be decoded: empty, malformed or type; null when it decodes.

    The second, untyped parse only runs for corrupt rows.
    """
    return (F.when(~corrupt, F.lit(None).cast("string"))
            .when(_blank(body), F.lit(EMPTY))
            .when(~_one_object(body), F.lit(MALFORMED))
            .otherwise(F.lit(TYPE)))


def with_reasons(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, ``value`` and ``reason`` (null when the body decodes)."""
    return with_parsed(messages, keep).select(*keep, "value", reason_column(F.col("corrupt"), F.col("value")).alias("reason"))


def quarantine_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq", "partition", "offset")) -> DataFrame:
    """The messages that cannot be decoded, with their body unchanged and a reason."""
    return with_reasons(messages, keep).where(F.col("reason").isNotNull())


def encode_applications(df: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``value``: each record's 18 fields as one JSON object.

    Nulls are written as JSON null and NaN or infinities as bare tokens, so
    decoding gives back exactly the record.
    """
    raw = F.to_json(F.struct(*[F.col(c) for c in APPLICATION_FIELDS]), {"ignoreNullFields": "false"})
    bare = F.regexp_replace(raw, r'(?<!\\)"(' + "|".join(DOUBLE_NUMERICS) + r')":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return df.select(*keep, bare.alias("value"))
