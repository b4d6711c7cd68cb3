"""Token ids of a corpus as Parquet files that can be read in part.

Ids are a list column with dictionary encoding, numbers about documents are plain columns with delta
encoding, and every column has page indexes.  A reader that asks for a document's place and length
never touches the ids, and a filter on doc_id skips row groups and pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.tables import batch, text_megabytes
from innkeep.llm.tokens import checksum, encoded

#: Megabytes of text in a file.
FILE_MEGABYTES = 32
_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # delta encoding where there is no dictionary
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
}
_ROWS = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()),
                   ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))])
_SUMS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end: int) -> None:
    """Encode every text, add the id `end`, and write the documents in ascending order of doc_id.

    A null text has only the end.  Rows without an id come first; rows of one id follow each other.
    """
    n = max(1, math.ceil(text_megabytes(documents) / FILE_MEGABYTES))
    # The text's hash lets the rows of one frequent id spread over several files.
    in_order = (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
                .repartitionByRange(n, "doc_id", "tie").sortWithinPartitions("doc_id", "tie"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for documents_, ids, counts in encoded(batches, tokenizer_file, end):
            ends = np.cumsum(counts)
            tokens = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(ids, pa.int32()))
            yield batch(_ROWS, np.full(len(counts), part), documents_["doc_id"], before + ends - counts, counts, tokens)
            before += int(ends[-1])

    (in_order.mapInArrow(rows, "part int, doc_id long, start_in_part long, n_tokens long, tokens array<int>")
     .write.options(**_LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before), n_tokens and tokens of written files."""
    rows = spark.read.parquet(path)
    sizes = sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect())  # a row for each file
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts, strict=False)],
                                   "part int, before long")
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian 32-bit integers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            ids, edges = found["tokens"].flatten().to_numpy(), np.r_[0, np.cumsum(found["n_tokens"].to_numpy())]
            sums = [checksum(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield batch(_SUMS, found["doc_id"], found["start"], found["n_tokens"], sums)

    return tokens.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
