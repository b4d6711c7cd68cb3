"""Schema inference for a column of JSON text, computed as a distributed aggregate.

Each value is parsed once into Spark's variant type; the top-level fields of
every object are exploded and their kinds aggregated per field name with
partial aggregation, so no value or group of values ever reaches the driver.
The result follows the rules of Spark's JSON reader: integers are ``bigint``,
any fraction or exponent makes a numeric field ``double``, mixed kinds or any
string make it ``string``, objects are ``struct`` and arrays ``array``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.functions.columns import as_column

CORRUPT_RECORD = "_corrupt_record"


def _kind(value: Column) -> Column:
    """The JSON kind of one variant value."""
    s = F.schema_of_variant(value)
    return (F.when(s == "VOID", F.lit("null"))
            .when(s == "STRING", F.lit("string"))
            .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("integer"))
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("string")))


def _type_of(kinds: Column) -> Column:
    """The Spark type name covering a set of kinds."""
    seen = F.array_remove(kinds, "null")
    only = lambda *ks: F.size(F.array_except(seen, F.array(*[F.lit(k) for k in ks]))) == 0
    return (F.when(F.size(seen) == 0, F.lit("string"))
            .when(only("integer"), F.lit("bigint"))
            .when(only("integer", "fraction"), F.lit("double"))
            .when(only("boolean"), F.lit("boolean"))
            .when(only("object"), F.lit("struct"))
            .when(only("array"), F.lit("array"))
            .otherwise(F.lit("string")))


def infer_json_schema(df: DataFrame, text="value") -> DataFrame:
    """One row per top-level key of the JSON objects in ``text``: (field, type).

    Keys are case-sensitive.  A value that is not a JSON object adds one row
    ``_corrupt_record`` of type string; null values are ignored.
    """
    t = as_column(text)
    parsed = (df.where(t.isNotNull())
              .select(F.try_variant_get(F.try_parse_json(t), "$", "map<string,variant>")
                      .alias("fields")))
    per_key = (parsed.where(F.col("fields").isNotNull())
               .select(F.explode("fields").alias("field", "value"))
               .groupBy("field")
               .agg(F.collect_set(_kind(F.col("value"))).alias("kinds"))
               .select("field", _type_of(F.col("kinds")).alias("type")))
    corrupt = (parsed.where(F.col("fields").isNull())
               .agg(F.count(F.lit(1)).alias("n"))
               .where("n > 0")
               .select(F.lit(CORRUPT_RECORD).alias("field"), F.lit("string").alias("type")))
    return per_key.unionByName(corrupt)


_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
                "string": T.StringType()}


def schema_from_inferred(inferred: DataFrame) -> T.StructType:
    """A struct type from (field, type) rows, fields sorted by name as Spark's JSON reader does.

    Nested objects and arrays are kept as their JSON text.  The rows are one
    per distinct key, so collecting them costs nothing that grows with the data.
    """
    rows = sorted(inferred.collect(), key=lambda r: r["field"])
    return T.StructType([T.StructField(r["field"], _SPARK_TYPES.get(r["type"], T.StringType()))
                         for r in rows])


def read_json_column(df: DataFrame, text="value") -> DataFrame:
    """Turn a column of JSON text into a table, inferring its schema over every row.

    A value that is not a JSON object keeps its text in ``_corrupt_record``
    (when any such value exists) and null in every other column.
    """
    schema = schema_from_inferred(infer_json_schema(df, text))
    parsed = F.from_json(as_column(text), schema,
                         {"columnNameOfCorruptRecord": CORRUPT_RECORD, "mode": "PERMISSIVE"})
    return df.select(parsed.alias("_r")).select("_r.*")
