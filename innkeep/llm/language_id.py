"""Tells the language of a text: its family first, then one of the close languages in that family.

Families come from the training texts: languages whose letter sequences are alike form one.  At both
levels linear support vector machines each separate two classes, and the class with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.tables import batch, keep, without
from innkeep.llm.words import column, slices, text_bytes

UNKNOWN = "und"
FEATURES_BITS = 11
#: Labelled texts to learn from, for each language.
SAMPLE = 400

#: ASCII letters in lower case and everything beyond ASCII count; all else is a space.
_LETTERS = bytes(b | 32 if b < 0x80 and chr(b).isalpha() else b if b >= 0x80 else 0x20 for b in range(256))
_LEARNED = pa.schema([("lang", pa.string()), ("features", pa.list_(pa.float32()))])


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of its hashed runs of three bytes."""
    data, offsets = text_bytes(texts)
    raw = np.frombuffer(b"  " + data.translate(_LETTERS), dtype=np.uint8).astype(np.uint32)
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(32 - FEATURES_BITS)
    code = code[raw[2:] + raw[1:-1] != 0x40]  # runs of spaces say nothing
    kept = np.r_[0, np.cumsum(raw[2:] + raw[1:-1] != 0x40)][offsets]
    n, width = len(texts), 1 << FEATURES_BITS
    text = np.repeat(np.arange(n), np.diff(kept))
    counts = np.bincount(text * width + code, minlength=n * width).reshape(n, width).astype(np.float32)
    return np.sqrt(counts / np.maximum(np.diff(kept), 1)[:, None].astype(np.float32))


@dataclass(frozen=True)
class Machines:
    """One machine for each two of the classes; positive values speak for the first of the two."""

    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's class, and from 0 to 1 how clearly the machines agree on it."""
        support = np.ones((len(rows), len(self.classes)))
        values = np.clip((rows @ self.weights.T + self.bias + 1) / 2, 0, 1)
        for value, (a, b) in zip(values.T, combinations(range(len(self.classes)), 2), strict=True):
            support[:, a] = np.minimum(support[:, a], value)
            support[:, b] = np.minimum(support[:, b], 1 - value)
        best = support.argmax(axis=1)
        return best, support[np.arange(len(rows)), best]


@dataclass(frozen=True)
class LanguageModel:
    """Machines between families, and within each family those between its languages."""

    families: Machines
    languages: tuple[Machines, ...]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language, and a score from 0 to 1."""
        rows = features(texts)
        family, score = self.families.choose(rows)
        lang = np.full(len(rows), UNKNOWN, dtype=object)
        for i, machines in enumerate(self.languages):
            here = np.flatnonzero(family == i)
            best, certain = machines.choose(rows[here])
            lang[here] = np.array(machines.classes, dtype=object)[best]
            score[here] = np.minimum(score[here], certain)
        return lang, score


def families_of(profiles: dict[str, np.ndarray]) -> list[tuple[str, ...]]:
    """Join the two groups of languages with the closest mean profiles until about sqrt(n) are left."""
    groups = [(lang,) for lang in sorted(profiles)]
    while len(groups) > max(1, round(len(profiles) ** 0.5)):
        mean = [np.mean([profiles[lang] for lang in group], axis=0) for group in groups]
        a, b = max(combinations(range(len(groups)), 2), key=lambda two: mean[two[0]] @ mean[two[1]])
        groups = [g for i, g in enumerate(groups) if i not in (a, b)] + [groups[a] + groups[b]]
    return sorted(tuple(sorted(group)) for group in groups)


def _separate(sample: DataFrame, classes: list[tuple[str, ...]]) -> Machines:
    """Fit a machine for each two classes, each a tuple of languages."""
    weights, bias = [np.zeros((0, 1 << FEATURES_BITS))], []
    for a, b in combinations(classes, 2):
        rows = sample.where(F.col("lang").isin(*a, *b)).select(
            "features", F.col("lang").isin(*a).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=12, regParam=0.001, standardization=False).fit(rows)
        weights.append(fitted.coefficients.toArray()[None])
        bias.append(fitted.intercept)
    return Machines(tuple(c[0] for c in classes), np.concatenate(weights), np.array(bias))


def learn(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel | None:
    """Learn from the text and lang of labelled rows; None if no row has both and a letter.

    About `per_language` texts of each language serve, chosen at random, and never more than twice
    as many for all languages together.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = dict(labelled.where("lang IS NOT NULL").groupBy("lang").count().collect())  # a row for each language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])[F.col("lang")]
    chosen = usable.where(F.rand(17) < share).limit(2 * per_language * len(sizes))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in slices(rows):
                found = features(part["text"])
                edges = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield batch(_LEARNED, part["lang"], pa.ListArray.from_arrays(edges, found.ravel()))

    sample = keep(chosen.mapInArrow(describe, "lang string, features array<float>"), "languages")
    vectors = sample.select("lang", array_to_vector("features").alias("features")).persist()
    means = vectors.groupBy("lang").agg(Summarizer.mean(F.col("features"))).collect()
    if not means:
        return None
    profiles = {lang: mean.toArray() / np.linalg.norm(mean.toArray()) for lang, mean in means}
    groups = families_of(profiles)
    model = LanguageModel(_separate(vectors, groups),
                          tuple(_separate(vectors, [(lang,) for lang in group]) for group in groups))
    vectors.unpersist()
    return model


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All rows and columns of `documents`, with lang_pred and lang_score behind them.

    A text that is null or has no letter is `und` with score 0, and so is every text without a model.
    Columns of these two names, in any case, give way to the results.
    """
    rows = without(documents, ["lang_pred", "lang_score"])
    rows = rows.withColumn("__has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    out = rows.drop("__has_letter").withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for part in slices(found):
                lang, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                if model is not None:
                    lang, score = model.predict(column(part, "text"))
                    empty = ~column(part, "__has_letter").to_numpy(zero_copy_only=False)
                    lang[empty], score[empty] = UNKNOWN, 0.0
                kept = part.drop_columns(["__has_letter"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                                 names=[*kept.schema.names, "lang_pred", "lang_score"])

    return rows.mapInArrow(predict, out)
