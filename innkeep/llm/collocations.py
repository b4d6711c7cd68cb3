"""Phrases whose words occur together far more often than apart, for each language.

Every word of a text starts a suffix: a pointer to it, read up to the greatest length of a phrase.
Suffixes are routed by their leading words, so that all occurrences of a phrase meet in one bucket.
There a multikey three-way quicksort orders the pointers: it splits them by one word at a time into
smaller, equal and larger ones, and sorts the equal ones by the next word.  The size of an equal part is
the count of its phrase, and a part with too few occurrences is given up with all that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.llm.blocks import bucket_of, by_block, unpacked
from innkeep.llm.tables import keep
from innkeep.llm.words import column, hashes_of, mix, slices, spans_of, text_bytes

LONGEST = 3
#: Bytes that end a piece of text; no phrase runs across them.
ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
_PIECES = bytes(0x0A if b in ENDS else 0x20 if b in b" \t" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_WORDS = bytes(0x20 if b == 0x0A else b for b in range(256))

#: Suffixes that a bucket should hold, and that a task gathers before it sends them.
BUCKET_SUFFIXES, _GATHER = 1_000_000, 1_500_000
#: Parts of fewer pointers are ordered all together at the end.
SMALL = 256
#: Parts that a language's phrases are ranked in first.
PARTS = 64
_LANG, _KEY = "__lang", "__key"


def _by_language(documents: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return documents.select(lang.alias(_LANG), F.xxhash64(lang).alias(_KEY), "text")


def _read(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: bytes, begins, ends, text, piece, and fingerprint together with the language."""
    data, offsets = text_bytes(column(rows, "text"))
    data = data.translate(_PIECES)
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 0x0A)
    raw = np.frombuffer(data.translate(_WORDS), dtype=np.uint8)
    start, stop = spans_of(raw, offsets)
    text = np.searchsorted(offsets, start, side="right") - 1
    piece = np.searchsorted(breaks, start) + text  # rises with every break and every text
    language = column(rows, _KEY).to_numpy(zero_copy_only=False).view(np.uint64)
    return raw, start, stop, text, piece, mix(hashes_of(raw, start, stop) ^ language[text])


def _strings(raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Words as an array of strings."""
    size = stop - start
    edges = np.r_[0, np.cumsum(size)]
    taken = raw[np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)]
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(taken.tobytes())).cast(pa.string())


def word_counts(documents: DataFrame) -> DataFrame:
    """lang, word, key (a fingerprint of both) and n of every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows):
                raw, start, stop, text, _, keys = _read(part)
                distinct, example, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [column(part, _LANG).take(pa.array(text[example])), _strings(raw, start[example], stop[example]),
                     pa.array(distinct.view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])

    return (_by_language(documents).mapInArrow(count, "lang string, word string, key long, n long")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))


def _sent(words: np.ndarray, hot: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Suffixes, each distinct one once with its count, as one row for each bucket.

    The two leading words choose the bucket.  A pair of two hot words could overfill it, so there all words
    choose, and the pair itself goes along separately; bucket 2b holds whole suffixes, 2b + 1 such ones.
    """
    whole = mix(words[0] ^ mix(words[1] ^ mix(words[2])))
    _, example, n = np.unique(whole, return_index=True, return_counts=True)
    words, whole = words[:, example], whole[example]
    pair = mix(words[0] ^ mix(words[1]))
    both = np.isin(words[0], hot) & np.isin(words[1], hot)
    _, example, which = np.unique(pair[both], return_index=True, return_inverse=True)
    pairs = words[:, both][:, example]
    pairs[2] = 0
    total = np.bincount(which, weights=n[both], minlength=len(example)).astype(np.int64)
    key = np.r_[bucket_of(buckets, np.where(both, whole, pair)) * 2 + both, bucket_of(buckets, pair[both][example]) * 2]
    words, n = np.concatenate([words, pairs], axis=1), np.r_[n, total]
    order = np.argsort(words[0], kind="stable")  # runs of one leading word take little room
    yield from by_block(key[order], *words[:, order].view(np.int64), n[order].astype(np.int32)).to_batches()


def sorted_phrases(words: np.ndarray, n: np.ndarray, at_least: int, shortest: int = 2) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Phrases that occur `at_least` times among suffixes: a pointer to an example of each, its length, its count.

    `words[d]` holds word d of each suffix, 0 where the suffix has ended, and `n` how often it occurs.
    """
    small: list[list[np.ndarray]] = [[] for _ in words]
    parts = [(np.arange(len(n)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if len(pointers) <= SMALL:
            small[depth].append(pointers)
            continue
        keys = words[depth][pointers]
        pivot = np.sort(keys[::len(keys) // 9])[4]
        for part in (pointers[keys < pivot], pointers[keys > pivot]):
            if n[part].sum() >= at_least:
                parts.append((part, depth))
        equal = pointers[keys == pivot]
        total = n[equal].sum()
        if pivot and total >= at_least:
            if depth + 1 >= shortest:
                yield equal[:1], depth + 1, np.array([total])
            if depth + 1 < len(words):
                parts.append((equal, depth + 1))
    for depth, found in enumerate(small):
        if not found:
            continue
        pointers = np.concatenate(found)
        pointers = pointers[np.lexsort([w[pointers] for w in words[::-1]])]
        changed = np.zeros(len(pointers), dtype=bool)
        changed[:1] = True
        for length, word in enumerate(words, 1):
            keys = word[pointers]
            changed[1:] |= keys[1:] != keys[:-1]
            if length > depth and length >= shortest and len(pointers):
                first = np.flatnonzero(changed)
                total = np.add.reduceat(n[pointers], first)
                often = (total >= at_least) & (keys[first] != 0)
                yield pointers[first[often]], length, total[often]


def phrase_counts(documents: DataFrame, at_least: int, hot: np.ndarray, buckets: int) -> DataFrame:
    """Phrases of two words or more that occur `at_least` times: the keys w0, w1, ... of their words, and n."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for rows in batches:
            for part in slices(rows):
                *_, piece, keys = _read(part)
                piece, keys = np.r_[piece, np.full(LONGEST, -1)], np.r_[keys, np.zeros(LONGEST, dtype=np.uint64)]
                n = len(keys) - LONGEST
                suffixes = np.stack([np.where(piece[d:n + d] == piece[:n], keys[d:n + d], 0) for d in range(LONGEST)])
                gathered.append(suffixes[:, suffixes[1] != 0])
                if sum(found.shape[1] for found in gathered) >= _GATHER:
                    yield from _sent(np.concatenate(gathered, axis=1), hot, buckets)
                    gathered = []
        if gathered:
            yield from _sent(np.concatenate(gathered, axis=1), hot, buckets)

    def count(rows: pa.Table) -> pa.Table:
        split = rows["key"][0].as_py() & 1
        _, *words, n = unpacked(rows)
        words = np.stack(words).view(np.uint64)
        out = [(words[:, at] * (np.arange(LONGEST) < length)[:, None], total)
               for at, length, total in sorted_phrases(words, n.astype(np.int64), at_least, 2 + split)]
        keys = np.concatenate([np.zeros((LONGEST, 0), dtype=np.uint64), *(k for k, _ in out)], axis=1).view(np.int64)
        return pa.table([*map(pa.array, keys), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *(t for _, t in out)]))],
                        names=["w0", "w1", "w2", "n"])

    lists = ", ".join(f"v{i} array<long>" for i in range(LONGEST))
    return (_by_language(documents).mapInArrow(send, f"key int, sender int, {lists}, v{LONGEST} array<int>")
            .groupBy("key").applyInArrow(count, "w0 long, w1 long, w2 long, n long"))


def score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact, as the products may pass 64 bits."""
    exact = {name: f"cast({name} AS decimal(18,0))" for name in (a, left, right)}
    return F.expr(f"(1000000BD * {exact[a]} * {exact[a]}) DIV ({exact[left]} * {exact[right]})")


def collocations(documents: DataFrame, at_least: int = 10, within: int = 50, most: int = 2000) -> DataFrame:
    """The `most` highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Needs the columns `text` and `lang`; a null language counts as `und`, a null or empty text has no words.
    A phrase has two or three words of one piece of text and a >= `at_least` occurrences; equal rows count
    each.  Its score compares a with the occurrences l and r of its two parts, cut where that gives the lowest
    score.  A phrase is left out if a longer one that contains it occurs `within` percent as often or more.
    Ties go to the more frequent phrase, then to the first by its bytes.  n counts the language's words.
    """
    documents = documents.select("lang", "text")
    words = keep(word_counts(documents), "words")
    in_all = words.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, -(-in_all // BUCKET_SUFFIXES))
    # Fewer words than buckets can be so frequent.
    hot = [r["key"] for r in words.where(F.col("n") > in_all / buckets / 4).select("key").collect()]
    phrases = keep(phrase_counts(documents, at_least, np.array(hot, dtype=np.int64).view(np.uint64), buckets), "phrases")

    pairs, triples = phrases.where("w2 = 0").drop("w2"), phrases.where("w2 != 0")
    common = words.where(F.col("n") >= at_least)
    word = {i: common.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"s{i}"), F.col("n").alias(f"n{i}"))
            for i in range(LONGEST)}
    first = common.select(F.col("key").alias("w0"), "lang", F.col("word").alias("s0"), F.col("n").alias("n0"))
    longer = (triples.select("w0", "w1", "n").union(triples.select("w1", "w2", "n"))
              .groupBy("w0", "w1").agg(F.max("n").alias("longer")))
    two = (pairs.join(longer, ["w0", "w1"], "left").where(f"longer IS NULL OR 100 * longer < {within} * n")
           .join(first, "w0").join(word[1], "w1")
           .select("lang", F.concat_ws(" ", "s0", "s1").alias("phrase"), F.col("n").alias("a"),
                   F.col("n0").alias("l"), F.col("n1").alias("r"), F.lit(None).cast("long").alias("l2"), F.lit(None).cast("long").alias("r2")))
    three = (triples.join(pairs.select("w0", "w1", F.col("n").alias("n01")), ["w0", "w1"])
             .join(pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("n12")), ["w1", "w2"])
             .join(first, "w0").join(word[1], "w1").join(word[2], "w2")
             .select("lang", F.concat_ws(" ", "s0", "s1", "s2").alias("phrase"), F.col("n").alias("a"),
                     F.col("n0").alias("l"), F.col("n12").alias("r"), F.col("n01").alias("l2"), F.col("n2").alias("r2")))
    scored = two.union(three).withColumn("score", score("a", "l", "r")).withColumn("score2", score("a", "l2", "r2"))
    second = F.col("score2") < F.col("score")
    cut = scored.select("lang", "phrase", "a", *(F.when(second, F.col(f"{c}2")).otherwise(F.col(c)).alias(c) for c in ("l", "r", "score")))
    # Each of a language's parts is cut first, so that no task ranks more than `most` phrases from each.
    best = cut.withColumn(_KEY, F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", _KEY], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
