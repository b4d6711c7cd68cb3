"""Named queries over a folder of text tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (collocations, decontamination, embedding_dedup, html_extraction, importance, language_id,
                         language_model, minhash, packing, sharding, substring_dedup, token_files, url_filter)
from innkeep.llm.tables import read
from innkeep.session import work_path

#: White space between words, as a pattern.
_SPACES = r"[\x20\x09-\x0D]+"


def _bucket(n: int) -> Column:
    """One of n parts for each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-probability under a model of four fifths of the documents."""
    return language_model.score_texts(read(spark, folder, "documents"), held_out=_bucket(5) == 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = substring_dedup.remove_repeated_passages(documents, size=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _SPACES, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token files of the whole corpus."""
    path = work_path(spark, "tokens")
    token_files.write_tokens(read(spark, folder, "documents"), path, tokenizer_file(), end=2)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_file())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    documents = read(spark, folder, "documents")
    held_out = F.coalesce(_bucket(4) == 2, F.lit(False))
    found = language_id.identify(documents.select("doc_id", "text"), language_id.learn(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are runs of ten words from benchmark items, and of which items."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, read(spark, folder, "benchmark"), size=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    found = html_extraction.main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Verdicts on hosts, with all below them, and the start of a path there.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    found = url_filter.judge(read(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of three words."""
    return minhash.near_duplicates(read(spark, folder, "documents"), shingle=3, percent=85)


def close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings of the same label each one all but equals, and the first that links reach."""
    return embedding_dedup.near_vectors(read(spark, folder, "embeddings"), least=0.93)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40 with nearly equal sizes, and its place there.

    Sizes decide, so a further shard would move documents between all of them; `grown_shard` is null.
    """
    found = sharding.assign(read(spark, folder, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"), at_least=10, within=50, most=2000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of one document in twenty, by how much its phrases are like those of the benchmark."""
    weighted = importance.weigh(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return importance.draw(weighted, percent=5, least_words=20, seed=42).select("doc_id", "n_features", "weight", "score", "rank")
