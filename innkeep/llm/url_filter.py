"""Allows or blocks web addresses: by rules where one fits, else by the words in them.

Host names run words together.  A unigram model of the words that pages use splits each name into its
most likely words.  Naive Bayes over the words of host and path then judges an address.  It learns from
the addresses that rules judge, and from a list of words that mark unwanted sites.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import batch, keep, without
from innkeep.llm.words import ALPHANUMERIC, column, slices, words_of

ALLOW, BLOCK = "allow", "block"
#: Words in the names of gambling, adult, drug, advertising and fraud sites.
UNWANTED = ("ads adult bet bets betting casino cheap clickbait crypto dating doorway escort free gambling jackpot loans "
            "lottery nude payday pharmacy pills poker popunder porn prize sex slots spam tracker viagra warez win xxx").split()
#: The share of all words that each of these is taken to have at least, when names are split.
WORD_SHARE = 1e-4
#: The share of all words of blocked hosts that each of these is counted for besides, and the odds
#: from which an address is blocked.
LISTED_SHARE = 0.2
ODDS = 3.0
#: The longest word that a name is split into: as long as a part of a host name may be.
LONGEST = 63
#: Parts of names that are looked at together.
_PARTS_AT_ONCE = 50_000

_COUNTS = pa.schema([("word", pa.int64()), ("n", pa.int64())])
_PARTS = pa.schema([("name", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("word", pa.int64())])
_SPLIT = pa.schema([("label", pa.string()), ("words", pa.list_(pa.string()))])
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null or a text without `://`."""
    found = [F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return F.translate(F.coalesce(found[0], F.lit("")), _UPPER, _LOWER), F.coalesce(found[1], F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does.

    A rule is a verdict and a host with the start of a path, such as ("block", "example.com/shop/").
    It fits the host and all below it.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        below = (host == name) | host.endswith("." + name)
        fits.append(F.when(below & path.startswith(slash + start), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def best_split(label: str, counts: dict[tuple[int, int], float], total: int) -> list[str]:
    """The most likely words of a name: `counts` says how often its part from i to j is used as a word."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for stop in range(1, len(label) + 1):
        best.append(max(
            (best[start][0] + (math.log(counts[start, stop] / total) if (start, stop) in counts
                               else -math.log(total) - (stop - start) * math.log(10)), start)
            for start in range(max(0, stop - LONGEST), stop)))
    words, stop = [], len(label)
    while stop:
        start = best[stop][1]
        words.append(label[start:stop])
        stop = start
    return words[::-1]


def split_names(labels: DataFrame, texts: DataFrame, listed: Sequence[str]) -> DataFrame:
    """label and words: each distinct `label` split by how often `texts` (column text) use its parts.

    `listed` words count as known even if the texts never use them.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, label in zip(rows["name"].to_pylist(), rows["label"].to_pylist(), strict=True):
                spans = ((a, b) for a in range(len(label)) for b in range(a + 1, min(a + LONGEST, len(label)) + 1))
                while some := list(islice(spans, _PARTS_AT_ONCE)):
                    found = words_of(pa.array([label[a:b] for a, b in some]), ALPHANUMERIC)
                    one = found.counts == 1
                    yield batch(_PARTS, np.full(int(one.sum()), name), *np.array(some)[one].T,
                                found.hashes[found.first[:-1][one]].view(np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows):
                word, n = np.unique(words_of(column(part, "text"), ALPHANUMERIC).hashes, return_counts=True)
                yield batch(_COUNTS, word.view(np.int64), n)

    names = labels.where("label <> ''").distinct().withColumn("name", F.xxhash64("label"))  # may be very long
    wanted = keep(names.mapInArrow(parts, "name long, start int, stop int, word long"), "names")
    used = keep(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = used.agg(F.sum("n")).first()[0] or 1
    lattice = names.join(wanted.join(used, "word").groupBy("name").agg(
        F.collect_list(F.struct("start", "stop", "n")).alias("parts")), "name", "left")

    def counts(label: str, parts_: list[dict] | None) -> dict[tuple[int, int], float]:
        out = {(p["start"], p["stop"]): p["n"] for p in parts_ or ()}
        for word in listed:
            at = label.find(word)
            while at >= 0:
                out[at, at + len(word)] = max(out.get((at, at + len(word)), 0), total * WORD_SHARE)
                at = label.find(word, at + 1)
        return out

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words = [best_split(label, counts(label, found), total)
                     for label, found in zip(rows["label"].to_pylist(), rows["parts"].to_pylist(), strict=True)]
            yield batch(_SPLIT, rows["label"], pa.array(words, pa.list_(pa.string())))

    return lattice.mapInArrow(split, "label string, words array<string>")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """All rows and columns of `pages` (url, html), with host, path, rule and verdict behind them.

    An address that no rule fits is blocked if its words are ODDS times likelier in blocked addresses
    than in allowed ones.  A host counts once for each verdict, however many pages it has, and the parts
    that rules consist of don't count as words.  Columns of the four
    names, in any case, give way.
    """
    host, path = host_and_path(F.col("url"))
    rows = without(pages, ["host", "path", "rule", "verdict"]).withColumns({"host": host, "path": path})
    rows = rows.withColumn("__ruled", rule_for(F.col("host"), F.col("path"), rules))
    labels = F.filter(F.split("host", r"[.\-_0-9]+"), lambda label: label != "")
    hosts = rows.select("host").distinct().select("host", F.explode(labels).alias("label"))
    texts = pages.select(F.regexp_replace("html", r"<[^>]*>", " ").alias("text"))
    split = keep(split_names(hosts.select("label"), texts, unwanted), "names")
    named = keep(hosts.join(split, "label").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")), "hosts")

    of_rules = sorted({part for _, rule in rules for part in rule.replace("/", ".").split(".") if part})
    in_path = F.split(F.translate("path", _UPPER, _LOWER), r"[^a-z]+")
    addresses = rows.select("host", "path", F.col("__ruled.verdict").alias("verdict")).distinct()
    tokens = addresses.join(named, "host", "left").select(
        "host", "path", "verdict",
        F.explode(F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path)).alias("word")
    ).where((F.col("word") != "") & ~F.col("word").isin(of_rules))
    listed = pages.sparkSession.createDataFrame([(word, 0, BLOCK) for word in unwanted], "word string, n int, verdict string")
    by_verdict = [F.coalesce(F.sum(F.when(F.col("verdict") == v, F.col("n"))), F.lit(0)) for v in (BLOCK, ALLOW)]
    ruled = tokens.where("verdict IS NOT NULL").select("host", "word", "verdict").distinct()
    learned = keep(ruled.select("word", F.lit(1).alias("n"), "verdict").unionByName(listed)
                   .groupBy("word").agg(by_verdict[0].alias("block"), by_verdict[1].alias("allow")), "words")
    blocked, allowed, distinct = (n or 0 for n in learned.agg(F.sum("block"), F.sum("allow"), F.count("*")).first())
    each = max(1.0, blocked * LISTED_SHARE)
    listed_count = F.when(F.col("word").isin(list(unwanted)), F.lit(each)).otherwise(0)
    weight = (F.log((F.col("block") + listed_count + 1) / (blocked + each * len(unwanted) + distinct + 1))
              - F.log((F.col("allow") + 1) / F.lit(allowed + distinct + 1)))
    odds = (tokens.where("verdict IS NULL").join(learned.select("word", weight.alias("weight")), "word")
            .groupBy("host", "path").agg(F.sum("weight").alias("__odds")))
    verdict = F.coalesce("__ruled.verdict", F.when(F.col("__odds") >= math.log(ODDS), BLOCK).otherwise(ALLOW))
    others = [c for c in rows.columns if c not in ("host", "path", "__ruled")]
    return rows.join(odds, ["host", "path"], "left").select(
        *others, "host", "path", F.col("__ruled.rule").alias("rule"), verdict.alias("verdict"))
