"""Reading the text tables of a folder, and keeping what a job needs more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import work_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Paths written by `keep` since the innermost `tidied` block began; None outside of one.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `keep` writes within this block when it ends; their rows must be needed no longer."""
    token = _written.set([])
    try:
        yield
    finally:
        delete(spark, _written.get())
        _written.reset(token)


def delete(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that this run has written."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the cluster's shared folder and read them back.

    This cuts the lineage: later steps, and tasks repeated after a lost executor, read the files.
    """
    path = work_path(df.sparkSession, name)
    if _written.get() is not None:
        _written.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_megabytes(df: DataFrame, column: str = "text") -> float:
    """Megabytes of UTF-8 text in a column, to choose how many parts to work in."""
    total = df.agg(F.sum(F.octet_length(F.col(column)))).first()[0]
    return (total or 0) / 1e6


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """`df` less its columns of these names, whatever their case; results take their place."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of these columns, cast to the schema."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema, strict=True)], schema=schema)
