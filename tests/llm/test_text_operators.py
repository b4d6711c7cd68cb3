"""Text operators against brute force, on small rows made up here and on the tables.

The rows hold nulls, empty texts, ties, repeated rows and ids, and columns named like results.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from innkeep.llm import blocks, decontamination, language_id, language_model, minhash, packed, packing, queries, substring_dedup, tokens
from innkeep.llm import token_files
from innkeep.llm.words import AS_WRITTEN, LOWER, windows, words_of

PASSAGE = "the harbour lights went out one by one while the last ferry turned slowly for the open sea"
TEXTS = [
    (1, f"First page. {PASSAGE} and nobody saw it"), (2, f"{PASSAGE} again"), (3, None), (4, ""), (5, " \n\t "),
    (6, "short"), (6, "short"), (7, "SHORT"), (None, f"no id {PASSAGE}"), (8, "été là  x　y " + "long " * 3000),
    (9, f"First page. {PASSAGE} and nobody saw IT"), (2, f"same id as another row {PASSAGE}"),
]
ITEMS = [(1, PASSAGE), (2, "one two"), (3, None), (4, ""), (None, "short"), (1, PASSAGE)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts, with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "en", "kept") for i, t in TEXTS], "doc_id long, text string, N_Words string, block string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_words_match_a_pattern():
    texts = [t for _, t in TEXTS]
    for table, pattern in ((AS_WRITTEN, r"[^\x20\x09-\x0D]+"), (LOWER, r"[^\x20\x09-\x0D]+")):
        found = words_of(pa.array(texts), table)
        lower = (lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s)) if table is LOWER else str
        words = [re.findall(pattern, lower(t or "")) for t in texts]
        assert found.counts.tolist() == [len(w) for w in words]
        flat = [w for text in words for w in text]
        assert len(set(flat)) == len(set(found.hashes.tolist())) == len(set(zip(flat, found.hashes.tolist(), strict=True)))


def passages_by_hand(rows: list[tuple], size: int) -> list[tuple]:
    key = lambda i: substring_dedup.LAST if i is None else i
    first: dict[tuple, int] = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - size + 1):
            run = tuple(words[at:at + size])
            first[run] = min(first.get(run, key(i)), key(i))
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {k for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < key(i)
                for k in range(at, at + size)}
        kept = " ".join(w.decode() for k, w in enumerate(words) if k not in gone) if gone else text
        out.append((i, len(words), len(gone), kept))
    return sorted(out, key=lambda r: tuple((x is None, x) for x in r))


def test_repeated_passages(documents, empty, spark, sf0001):
    found = substring_dedup.remove_repeated_passages(documents, size=5)
    assert "block" in found.columns and found.columns.count("n_words") == 1
    assert rows_of(found.select("doc_id", "n_words", "n_removed", "text")) == passages_by_hand(TEXTS, 5)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = substring_dedup.remove_repeated_passages(table, size=13)
    assert rows_of(found.select("doc_id", "n_words", "n_removed", "text")) == passages_by_hand(
        [tuple(r) for r in table.collect()], 13)


def copies_by_hand(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    reached = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((reached[a], reached[b]))
            reached = [low if r == high else r for r in reached]
    least = {r: min((rows[i][0] for i in range(len(rows)) if reached[i] == r and rows[i][0] is not None), default=None)
             for r in set(reached)}
    return sorted(((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, reached, strict=True)),
                  key=lambda r: tuple((x is None, x) for x in r))


def test_near_duplicates(documents, empty, spark):
    found = minhash.near_duplicates(documents, 3, 80).select("doc_id", "n_shingles", "component_id", "kept")
    assert rows_of(found) == copies_by_hand(TEXTS, 3, 80)
    assert minhash.near_duplicates(empty).count() == 0
    stay = minhash.drop_near_duplicates(documents, 3, 80)
    assert set(stay.columns) == set(documents.columns)
    assert sorted(r.text for r in stay.select("text").where("text = 'short' OR text = 'SHORT'").collect()) == ["short"]


def test_near_duplicates_in_a_large_group(spark):
    """A group larger than a task compares at once: edited copies of one made-up text, and others."""
    rng = np.random.default_rng(5)
    base = [f"w{n}" for n in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 200):
        words = [w if rng.random() > (i % 4) / 90 else f"x{rng.integers(10**6)}" for w in base]
        rows.append((i, " ".join(words)))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert rows_of(found.select("doc_id", "n_shingles", "component_id", "kept")) == copies_by_hand(rows, 3, 85)


def test_benchmark_items(documents, empty, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.text): r for r in decontamination.find_items(documents, items, shingle=5, threshold=0.8).collect()}
    assert found[2, f"{PASSAGE} again"]["items"] == [1]
    assert found[2, f"{PASSAGE} again"]["spans"] == [(0, len(PASSAGE.split()))]
    assert found[6, "short"]["items"] == [] and found[6, "short"]["spans"] == [(0, 1)]  # an item without an id
    assert found[3, None]["items"] == [] and found[3, None]["n_words"] == 0
    half = " ".join(PASSAGE.split()[:9])
    some = spark.createDataFrame([(1, half), (2, f"x {PASSAGE}")], "doc_id long, text string")
    assert [r["items"] for r in decontamination.find_items(some, items).orderBy("doc_id").collect()] == [[], [1]]
    assert [r["items"] for r in decontamination.find_items(some, items, threshold=0).orderBy("doc_id").collect()] == [[1], [1]]
    assert decontamination.find_items(documents, items.limit(0)).count() == len(TEXTS)
    assert decontamination.find_items(empty, items).count() == 0


def test_model_is_a_distribution(spark):
    """After every context the known words, the end and one unknown word share a probability of 1."""
    rng = np.random.default_rng(3)
    known = ["a", "b", "c", "d"]
    rows = [(i, " ".join(rng.choice(known, 12, p=[0.5, 0.3, 0.15, 0.05]))) for i in range(60)]
    probes = [(1000 + i, text) for i, text in enumerate(["", "a", "b", "c", "d", "zz"])] + [
        (2000 + 10 * i + j, f"{a} {b}") for i, a in enumerate(known) for j, b in enumerate([*known, "zz"])]
    both = spark.createDataFrame(rows + probes, "doc_id long, text string")
    score = {r.doc_id: r for r in language_model.score_texts(both, F.col("doc_id") >= 1000, at_least=1).collect()}
    end = {w: None for w in known}
    assert score[1000].n_tokens == 1 and score[0].train_tokens == 60 * 13
    # P(a) = P(a, end) + sum of P(a, w, ...): compare two-word texts through their shared beginning.
    unit, counts = 60 * 13 + 0.5 * 6, Counter(w for _, t in rows for w in t.split())
    pairs = Counter(p for _, t in rows for p in zip(t.split(), [*t.split()[1:], "END"], strict=True))
    counts["END"] = 60
    alone = {w: (counts[w] + 0.5) / unit for w in [*known, "END", "zz"]}
    for a in end:
        kept = {w: n for (c, w), n in pairs.items() if c == a}
        rest = 1 - sum(n - 0.75 for n in kept.values()) / counts[a]
        after = {w: max(kept.get(w, 0) - 0.75, 0) / counts[a] + rest * alone[w] for w in alone}
        assert sum(after.values()) == pytest.approx(1)
        assert score[1001 + known.index(a)].score == pytest.approx(np.log10(alone[a] * after["END"]))
    assert score[1005].base_score == pytest.approx(np.log10(alone["zz"] * alone["END"]))


def test_scores_use_triples_seen_once(spark):
    rows = [(1, "red fox ran"), (2, "old fox sat"), (3, "red fox ran"), (4, "red fox sat")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 2)
    score = {r.doc_id: r.score for r in found.collect()}
    once, twice = 1.5 / 11.5, 2.5 / 11.5  # words alone, of 8 tokens and half a count for each of 7
    after_fox = 0.25 / 2 + 0.75 * once
    end = 0.25 + 0.75 * (0.25 + 0.75 * (2.5 / 11.5))
    begin = once * (0.25 + 0.75 * twice)
    assert score[3] == pytest.approx(np.log10(begin * (0.25 + 0.75 * after_fox) * end))
    assert score[4] == pytest.approx(np.log10(begin * 0.75 * after_fox * end))


def scores_by_hand(rows, held_out, order=3):
    """Log10 probabilities of texts by absolute discounting, straight from counts of all n-grams."""
    texts = {i: (*text.split(), None) for i, text in rows}
    grams = Counter(t[at:at + n] for i, t in texts.items() if i not in held_out
                    for n in range(1, order + 1) for at in range(len(t) - n + 1))
    words = [n for gram, n in grams.items() if len(gram) == 1]
    after = defaultdict(list)
    for gram, n in grams.items():
        after[gram[:-1]].append(n - 0.75)

    def chance(gram):
        if len(gram) == 1:
            return (grams[gram] + 0.5) / (sum(words) + 0.5 * (len(words) + 1))
        context = gram[:-1]
        if not after[context]:
            return chance(gram[1:])
        rest = 1 - sum(after[context]) / grams[context]
        return max(grams[gram] - 0.75, 0) / grams[context] + rest * chance(gram[1:])

    return {i: sum(np.log10(chance(t[max(0, at - order + 1):at + 1])) for at in range(len(t))) for i, t in texts.items()}


def test_scores_of_many_blocks_equal_those_by_hand(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_MEGABYTES", 0.002)
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.6, rng.integers(0, 40)) % 50)) for i in range(120)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 1)
    expected = scores_by_hand(rows, {i for i, _ in rows if i % 4 == 1})
    assert {r.doc_id: r.score for r in found.collect()} == pytest.approx(expected)


def test_scores_bear_pairs_that_share_a_fingerprint(spark):
    """The first two texts are made up of words whose pairs get the same fingerprint."""
    rows = [(1, "w1751 w2526"), (2, "w5732 w2605"), (3, "red fox"), (4, "red fox ran"), (5, "w5732 w2605")]
    pairs = [language_model.grams_of(words_of(pa.array([text])), 2).gram for _, text in rows[:2]]
    assert len(np.intersect1d(*pairs)) == 1
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 5)
    score, expected = {r.doc_id: r for r in found.collect()}, scores_by_hand(rows, {5})
    assert [score[i].score for i in (3, 4)] == pytest.approx([expected[i] for i in (3, 4)])
    assert [score[i].score for i in (1, 2, 5)] == pytest.approx([expected[i] for i in (1, 2, 5)], abs=1)
    assert all(r.base_score < r.score < 0 and r.train_tokens == 13 for r in score.values())


def test_packed_fingerprints_take_five_bytes():
    rng = np.random.default_rng(1)
    fingerprints = np.unique(rng.integers(0, 1 << packed.BITS, 2_000_000, dtype=np.uint64))
    edges = packed.edges(fingerprints, 7)
    parts = [packed.pack(fingerprints[a:b], key, 7) for key, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    assert sum(len(steps) + len(rest) for steps, rest in parts) < 5 * len(fingerprints)
    assert np.array_equal(np.concatenate([packed.unpack(*part, key, 7) for key, part in enumerate(parts)]), fingerprints)
    counts = np.array([0, 1, 254, 255, 256, 1 << 40])
    assert packed.unpack_counts(packed.pack_counts(counts), len(counts)).tolist() == counts.tolist()


def test_scores_of_held_out_texts_improve(spark, sf001, documents, empty):
    found = queries.text_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > found[1]
    assert language_model.score_texts(documents, F.lit(None).cast("boolean")).where("n_tokens = 1").count() == 3
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_languages(spark, sf001, documents, empty):
    held_out = queries.languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, total = held_out.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total
    assert language_id.learn(empty) is None
    unknown = language_id.identify(documents, None)
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    one = language_id.learn(spark.createDataFrame([("some words", "en"), (None, "fr"), ("12", "de")], "text string, lang string"))
    found = {r.text: r.lang_pred for r in language_id.identify(documents, one).collect()}
    assert found["short"] == "en" and found[None] == found[""] == "und"


def encoded_by_hand(texts: list[str | None]) -> list[list[int]]:
    tokenizer = tokens.tokenizer(queries.tokenizer_file())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


@needs_tokenizer
def test_token_files_round_trip(spark, documents, empty, scratch):
    token_files.write_tokens(documents, f"{scratch}/ids", queries.tokenizer_file(), end=2)
    found = token_files.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    want = sorted(((i is not None, i or 0), [*ids, 2]) for (i, _), ids in zip(TEXTS, encoded_by_hand([t for _, t in TEXTS]), strict=True))
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.tokens) for r in found) == want
    assert [r.doc_id or 0 for r in found] == sorted(i or 0 for i, _ in TEXTS)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    token_files.write_tokens(empty, f"{scratch}/none", queries.tokenizer_file(), end=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


@needs_tokenizer
def test_packing(spark, documents, empty):
    found = packing.pack(documents, queries.tokenizer_file(), size=64).collect()
    lengths = Counter((r.doc_id, r.piece, r.length) for r in found)
    want: Counter = Counter()
    for (i, _), ids in zip(TEXTS, encoded_by_hand([t for _, t in TEXTS]), strict=True):
        n = len(ids) + 1
        pieces = -(-n // 64)
        want.update((i, k, 64 if k else n - 64 * (pieces - 1)) for k in range(pieces))
    assert lengths == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(empty, queries.tokenizer_file()).count() == 0


def test_plans_leave_little_room():
    rng = np.random.default_rng(1)
    histogram = Counter(np.minimum(rng.lognormal(6, 1, 40_000).astype(int) + 1, 2048).tolist())
    places = packing.plan(histogram, 2048)
    total = sum(n * count for n, count in histogram.items())
    assert places.sequence.max() < total / 2048 * 1.01 + 1


def test_benchmark_passages(documents, spark):
    """Runs of four words against brute force; the items hold nulls, repeats and one of a single word."""
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    runs = defaultdict(set)
    for i, text in ITEMS:
        words = split(text)
        for at in range(max(1, len(words) - 3) if words else 0):
            runs[tuple(words[at:at + 4])].add(i)
    expected = []
    for i, text in TEXTS:
        words, hit, held = split(text), set(), set()
        for run, owners in runs.items():
            for at in range(len(words) - len(run) + 1):
                if tuple(words[at:at + len(run)]) == run:
                    hit.update(range(at, at + len(run)))
                    held |= owners - {None}
        expected.append((i, len(words), len(hit), tuple(sorted(held))))
    found = decontamination.find_passages(documents, items, size=4)
    assert sorted(map(str, ((r.doc_id, r.n_words, sum(s.stop - s.start for s in r.spans), tuple(r["items"])) for r in found.collect()))) == \
        sorted(map(str, expected))
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(documents, nothing).where(F.size("items") > 0).count() == 0
