"""Expressions over hotel directory messages.

A message value is one hotel as a JSON object whose keys are capitalised
(``Id``, ``Name``, ...).  Keys match exactly, so a message with lower-case
keys has none of the fields.  Parsing uses Spark's JSON functions, which run
in the JVM on whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.columns import as_column
from innkeep.schemas import HOTEL_FIELDS, HOTEL_JSON_KEYS

# Every field is read as text: a JSON string as its content, a number as its
# literal, so nothing is lost before the id is read as an exact number.
HOTEL_JSON_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for key in HOTEL_JSON_KEYS.values()])

# Fields a strict reader requires besides the id; Address may be missing.
REQUIRED_HOTEL_KEYS = ("Name", "Country", "City", "Latitude", "Longitude", "Geohash")

# A number with a fraction or an exponent, outside of quotes or after a colon inside them.
UNQUOTED_NUMBER = r":\s*-?[0-9]+(\.|[eE])"

# The next JSON number outside of strings (group 2) and all that stands before it (group 1).
NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])")

# Precision used to read an id as an exact decimal before checking it is whole.
_ID_DECIMAL = "decimal(38,18)"


def message_text(value="value") -> Column:
    """The message value decoded as UTF-8 text (null for a tombstone)."""
    return as_column(value).cast("string")


def is_json_object(text) -> Column:
    """True when the text is one well-formed JSON object, false otherwise, null for null."""
    return F.when(as_column(text).isNotNull(), hotel_json(text).isNotNull())


def hotel_json(text) -> Column:
    """The hotel's JSON fields as a struct of text, keyed by their JSON names; null unless the text is one object.

    The parser would change how a number is written (``41.50``, ``1E2``), so numbers are quoted first.  It also
    ignores what follows a complete value, so the text is read as a member of an object that ends behind it.
    """
    t = as_column(text)
    quoted = F.when(t.rlike(UNQUOTED_NUMBER), F.regexp_replace(t, NEXT_NUMBER, '$1"$2"')).otherwise(t)
    found = F.from_json(F.concat(F.lit('{"hotel":'), quoted, F.lit(',"complete":true}')),
                        T.StructType([T.StructField("hotel", HOTEL_JSON_SCHEMA), T.StructField("complete", T.BooleanType())]),
                        {"allowSingleQuotes": "false"})
    return F.when(found["complete"], found["hotel"])


def exact_id(raw) -> Column:
    """An id written as a decimal number (plain, fraction or exponent) as bigint.

    Null unless the number is whole and fits in 64 bits, so ``1.36580E+12``
    gives 1365800000000 and ``1006983035793.0`` gives 1006983035793.
    """
    text = as_column(raw)
    d = text.try_cast(_ID_DECIMAL)
    fraction = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*(?:[eE]|\s*$)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    # The decimal rounds what lies beyond its last digit, so a longer fraction isn't whole.
    return F.when((d == F.floor(d)) & (fraction - exponent <= 18), d.try_cast("bigint"))


def double_id(raw) -> Column:
    """An id read as the nearest double, null when it is not a number."""
    return as_column(raw).try_cast("double")


def parse_hotel_messages(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the eight directory columns parsed from the ``text`` column.

    A text that is not a JSON object (an array, a scalar, malformed or cut
    off) gives null in every directory column: Spark's JSON parser yields
    fields only for an object.  The JSON is parsed once per row in its own
    projection; the fields are then read from the parsed struct.
    """
    parsed = df.select(*keep, hotel_json(text).alias("_j"))
    cols = [exact_id(F.col("_j")[HOTEL_JSON_KEYS["id"]]).alias("id")]
    cols += [F.col("_j")[HOTEL_JSON_KEYS[name]].alias(name) for name in HOTEL_FIELDS]
    return parsed.select(*keep, *cols)
