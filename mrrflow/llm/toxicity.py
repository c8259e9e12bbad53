"""A learned toxicity score: boosted trees over dense features of the text, calibrated.

The lexicon is learned too: words and word beginnings that stand in far more toxic
than clean labelled texts.  While the trees are fitted, each half of the examples
is measured with the lexicon of the other half, so they learn how far a lexicon can
be trusted on new texts.  An isotonic curve turns their output into a probability.

Defined results: a NULL text is scored as an empty one; without labelled rows
every score is 0.5; repeated rows get equal scores; an empty table gives an empty
result.  Only the text decides a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm import boosting
from mrrflow.llm.quality_classifier import character_counts

MAX_EXAMPLES = 20_000
MAX_ENTRIES = 5_000
STARTS = (4, 5)
NEAR = 5

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes".split()
)
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_]+[@$*0-9!]+[^\W\d_]+")
_READ_AS = str.maketrans("013457@$!", "oieastasi")


def units(word: str) -> list[str]:
    """What a lexicon may hold of a word: itself, and its beginnings marked with ``-``."""
    return [word, *(f"{word[:n]}-" for n in STARTS if len(word) > n)]


@dataclass(frozen=True)
class Lexicon:
    """``share`` of the toxic examples that hold an entry; ``heads`` are the first letters of all entries."""

    share: dict[str, float]
    heads: frozenset[str]

    def weight(self, word: str) -> float:
        return max(self.share.get(u, 0.0) for u in units(word))


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    text = text or ""
    words = _WORD.findall(text.lower())
    n = max(1, len(words))
    heads, short = lexicon.heads, STARTS[0]
    found = [(i, lexicon.weight(w)) for i, w in enumerate(words) if w[:short] in heads]
    hits = [(i, weight) for i, weight in found if weight > 0]
    close = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i, _ in hits)
    chars = character_counts(text.encode("utf-8", "replace"))
    size = max(1, int(chars.sum()))
    hidden = _OBFUSCATED.findall(text) if chars[[33, 36, 42, 64]].sum() + chars[48:58].sum() else []
    read = [w.lower().translate(_READ_AS) for w in hidden]
    return [
        max((weight for _, weight in hits), default=0.0),
        sum(weight for _, weight in hits),
        sum(weight for _, weight in hits) / n,
        sum(weight >= 0.02 for _, weight in hits),
        len(hits) / n,
        close,
        sum(w in SECOND_PERSON for w in words) / n,
        chars[65:91].sum() / size,
        chars[[33, 63]].sum() / n,
        len(hidden) / n,
        sum(lexicon.weight(w) > 0 for w in read),
    ]


def table_of(texts: Iterable[str | None], lexicon: Lexicon) -> np.ndarray:
    return np.array([features(t, lexicon) for t in texts], float).reshape(-1, len(features("", lexicon)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: boosting.BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        raw = self.trees.probability(table_of(texts, self.lexicon))
        if not len(self.steps[0]):
            return raw
        # A hundredth of the trees' own output keeps the order within the flat parts of the curve.
        return 0.99 * np.interp(raw, *self.steps) + 0.01 * raw


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to ``y`` by squares, as points to interpolate between (pooled neighbours)."""
    blocks: list[list[float]] = []  # sum of y, rows, least x, greatest x
    values, of = np.unique(x, return_inverse=True)
    for value, total, n in zip(values, np.bincount(of, y), np.bincount(of)):
        blocks.append([total, n, value, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2], last[3]]
    points = [(at, s / n) for s, n, low, high in blocks for at in dict.fromkeys((low, high))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Lexicons of the examples of half 0, of half 1 and of all; ``sample`` has text, label and half."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[int, int], Counter] = {(h, y): Counter() for h in (0, 1) for y in (0, 1)}
            for text, label, half in zip(batch["text"], batch["label"], batch["half"]):
                seen[half, label].update({u for w in set(_WORD.findall((text or "").lower())) for u in units(w)})
            for (half, label), counts in seen.items():
                yield pd.DataFrame({"unit": list(counts), "half": half, "label": label, "n": list(counts.values())})

    held = lambda half, label: F.sum(F.when((F.col("half") == half) & (F.col("label") == label), F.col("n")).otherwise(0))
    names = {(h, y): f"n{h}{y}" for h in (0, 1) for y in (0, 1)}
    totals = {(r["half"], r["label"]): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    counted = (
        sample.mapInPandas(count, "unit string, half int, label int, n long")
        .groupBy("unit")
        .agg(*[held(h, y).alias(name) for (h, y), name in names.items()])
        .where("n01 + n11 >= 3 AND n01 + n11 > n00 + n10")
        .orderBy(F.desc(F.expr("n01 + n11 - 3 * (n00 + n10)")), "unit")
        .limit(MAX_ENTRIES)
        .toPandas()
    )
    lexicons = []
    for halves in ((0,), (1,), (0, 1)):
        toxic = sum(counted[names[h, 1]] for h in halves)
        clean = sum(counted[names[h, 0]] for h in halves)
        all_toxic = max(1, sum(totals.get((h, 1), 0) for h in halves))
        all_clean = max(1, sum(totals.get((h, 0), 0) for h in halves))
        telling = (toxic >= (2 if len(halves) == 1 else 3)) & (toxic / all_toxic > 10 * (clean + 0.1) / all_clean)
        share = dict(zip(counted["unit"][telling], (toxic / all_toxic)[telling].astype(float)))
        lexicons.append(Lexicon(share, frozenset(u.rstrip("-")[: STARTS[0]] for u in share)))
    return lexicons


def fit_toxicity(docs: DataFrame, labels: DataFrame, teaches: Column, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn ``labels.toxic`` (0 or 1) from at most about ``max_examples`` labelled texts where ``teaches`` holds."""
    sample = boosting.labelled_sample(docs.select("doc_id", "text"), labels, "toxic", teaches, max_examples)
    # Copies of a text fall into the same half, so a lexicon is never tried on texts it was learned from.
    sample = sample.select("text", "label", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    lexicons = learn_lexicons(sample)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series, halves: pd.Series) -> pd.Series:
        return pd.Series([np.array(features(t, lexicons[1 - h])) for t, h in zip(texts, halves)])

    rows = sample.select("label", "half", measured("text", "half").alias("x")).toPandas()
    x = boosting.matrix(rows["x"])
    y, half = rows["label"].to_numpy(float), rows["half"].to_numpy()
    if len(np.unique(y)) < 2:
        return ToxicityModel(lexicons[2], boosting.fit(x, y), (np.array([]), np.array([])))
    held_out = np.zeros(len(y))
    for h in (0, 1):
        held_out[half == h] = boosting.fit(x[half != h], y[half != h]).probability(x[half == h])
    return ToxicityModel(lexicons[2], boosting.fit(x, y), isotonic(held_out, y))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return scored(text)
