"""Turns raw documents into training sequences, a stage at a time.

Each stage takes (spark, documents so far, folder of tables).  All but the last return the columns of
`documents`, whatever further columns it has and whatever their names; the last returns where each piece of each
document goes in the training sequences.  Of the columns, only `doc_id` and `text` are needed, and `lang` by the
first stage.  An empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import decontamination, language_id, minhash, packing, substring_dedup
from innkeep.llm.queries import tokenizer_file
from innkeep.llm.tables import delete, read, tidied
from innkeep.session import work_path

#: How clearly a text must be in one of the known languages.
CLEAR = 0.5
_USED = ("doc_id", "text", "lang")


def _through(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that an operator leaves, with the columns of `docs`, none of which its own results can replace."""
    names = {name: name if name in _USED else f"__column_{i}" for i, name in enumerate(docs.columns)}
    found = operator(docs.select(*[F.col(f"`{name}`").alias(own) for name, own in names.items()]))
    return found.select(*[F.col(own).alias(name) for name, own in names.items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the texts without letters, and the rare ones that three languages or more dispute.

    A text in a language that no labelled document teaches stays, under the nearest language known:
    scores compare the known languages with each other, and the better of two is always CLEAR.  Null and
    empty texts have no letters and go; repeated rows stay or go together.
    """
    return _through(docs, lambda rows: language_id.identify(rows, language_id.learn(rows)).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= CLEAR)))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest doc_id.

    Null texts and texts without words are like no other and stay; of rows with equal id and text, one stays.
    """
    return _through(docs, minhash.drop_near_duplicates)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages of 50 words or more that earlier ones hold; a text that loses all goes.

    Null and empty texts stay.  A column `n_chars` follows the new text.
    """
    found = _through(docs, lambda rows: substring_dedup.remove_repeated_passages(rows).where("n_removed < n_words OR n_words = 0"))
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    items = read(spark, sf_dir, "benchmark")
    return _through(docs, lambda rows: decontamination.find_items(rows, items).where(F.size("items") == 0))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their places in sequences of 2048 tokens; a null text has only its end."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark items", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written before the next one reads it.

    What a stage wrote for itself, and the documents it was given, are deleted once its result is written.
    """
    docs, given = read(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        with tidied(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        delete(spark, given)
        given = [path]
    return docs
