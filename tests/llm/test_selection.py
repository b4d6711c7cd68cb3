"""Shards, collocations and importance draws against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from innkeep.llm import collocations, importance, sharding
from innkeep.llm.words import LOWER, words_of

WORDS = [f"w{i}" for i in range(40)] + ["New", "York", "CITY", "é", "x" * 70]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with a phrase of three words, copies, nulls, empty ones, odd white space and a long text."""
    rng = np.random.default_rng(3)
    out = []
    for i in range(300):
        words = [WORDS[n] for n in rng.integers(0, len(WORDS), rng.integers(0, 60))]
        if i % 4 == 0:
            words[len(words) // 2:len(words) // 2] = ["New", "York", "City"]
        out.append((i, "".join(w + rng.choice([" ", "\t", "  ", ", ", ".\n"], p=[.7, .1, .1, .05, .05]) for w in words),
                    [None, "en", "de"][i % 3]))
    copies = [(1000 + i, "the same text again and again", "en") for i in range(150)]
    return out + copies + [(2000, None, "en"), (2001, "", None), (2002, "one", "und"), (2003, " ".join(WORDS * 3000), "en"),
                           (2002, "one", "und"), (None, "a text without an id", "en")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(*row, "kept", 1) for row in texts],
                                 "doc_id long, text string, lang string, Shard string, rank int")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrases_by_hand(texts, at_least: int, most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang = "und" if lang is None else lang
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        rows = []
        for p in often.keys() - inside:
            a = f[p]
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket", [1_000_000, 2_000])
def test_collocations(documents, texts, monkeypatch, bucket):
    """In one bucket, and in many with words that could overfill one."""
    monkeypatch.setattr(collocations, "BUCKET_SUFFIXES", bucket)
    found = collocations.collocations(documents, at_least=10, most=50)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(texts, 10, 50)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 4_000_000_011, 5_000_000_021
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations.score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)


def test_sorting_finds_what_counting_finds():
    rng = np.random.default_rng(1)
    words = np.minimum(rng.geometric(0.02, (3, 20_000)), 300).astype(np.uint64)
    words[2, rng.random(20_000) < 0.1] = 0
    n = rng.integers(1, 4, 20_000)
    found = {}
    for at, length, total in collocations.sorted_phrases(words, n, 12):
        for i, count in zip(at, total, strict=True):
            phrase = tuple(words[:length, i].tolist())
            assert phrase not in found
            found[phrase] = int(count)
    by_hand = Counter()
    for a, b, c, k in zip(*words.tolist(), n.tolist(), strict=True):
        by_hand[a, b] += k
        if c:
            by_hand[a, b, c] += k
    assert found == {p: k for p, k in by_hand.items() if k >= 12}


def test_draw(documents, texts, spark):
    target = spark.createDataFrame([("new york city w1",), (None,), ("the same text",)], "text string")

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    rows = [(i, *runs(text)) for i, text, _ in texts]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for (text,) in target.collect() for b in runs(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    expected = []
    for i, n, buckets in rows:
        weight = sum(gain[b] for b in buckets)
        u = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((i, n, len(buckets), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(u)))))
    fit = sorted((-score, i) for i, n, _, _, score in expected if n >= 20)
    place = {i: k for k, (_, i) in enumerate(fit[:len(fit) * 10 // 100], 1)}
    found = importance.draw(importance.weigh(documents, target), percent=10)
    assert sorted(map(str, map(tuple, found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()))) == \
        sorted(str((*row, place.get(row[0]))) for row in expected)


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(importance.weigh(empty, empty)).count() == 0


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 5_000, (3, 10_048)) * (rng.random((3, 10_048)) < 0.3)
    gain = rng.integers(-20_000, 20_000, 10_000)
    assert importance.summed_gains(counts, gain).tolist() == (counts[:, :10_000] @ gain).tolist()


def test_shards(documents, texts):
    found = sharding.assign(documents, shards=7).collect()
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found) == \
        sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in texts)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(7))


def test_shards_are_even_and_split_large_groups_only(spark):
    rows = [(i, "a text with very many copies " * 4 if i % 3 == 0 else f"text {i // 2} " * (i % 17 + 3)) for i in range(30_000)]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    sizes, shards = Counter(), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"]
        shards[r.text_crc32].add(r.shard)
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 10
    assert [crc for crc, held in shards.items() if len(held) > 1] == [zlib.crc32(rows[0][1].encode())]


def test_written_shards_hold_the_documents(documents, spark, scratch):
    sharding.write_shards(documents, f"{scratch}/shards", shards=5)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == documents.count()
    columns = ["doc_id", "text", "lang", "rank"]
    assert back.select(columns).exceptAll(documents.select(columns)).count() == 0
    assigned = Counter((r.doc_id, r.shard) for r in sharding.assign(documents, shards=5).collect())
    assert Counter((r.doc_id, r.shard) for r in back.select("doc_id", "shard").collect()) == assigned


def test_shards_of_nothing(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign(empty).count() == 0


def test_a_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(WORDS * 200)
    whole = words_of(pa.array([text, "end"]), LOWER)
    monkeypatch.setattr("innkeep.llm.words.CHUNK_BYTES", 100)
    parts = words_of(pa.array([text, "end"]), LOWER)
    assert whole.hashes.tolist() == parts.hashes.tolist() and whole.first.tolist() == parts.first.tolist()
