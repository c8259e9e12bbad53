"""A learned quality score: boosted trees over statistics of the text.

Defined results: a NULL text is scored as an empty one; without labelled rows
every score is 0.5; repeated rows get equal scores; an empty table gives an empty
result.  Only the text decides a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm import boosting
from mrrflow.llm.quality_rules import FUNCTION_WORDS

MAX_EXAMPLES = 20_000
_FUNCTION_WORDS = {w.encode() for w in FUNCTION_WORDS}
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_STOPS = np.frombuffer(b".?!;:,", np.uint8)


def character_counts(raw: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(raw, np.uint8), minlength=256)


def statistics(text: str | None) -> list[float]:
    """The statistics of one text that the trees look at."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    seen = Counter(words)
    chars = character_counts(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    lengths = [len(w) for w in seen]
    passages = set(zip(words, words[1:], words[2:]))
    return [
        len(words),
        sum(lengths) / max(1, len(lengths)),
        max(lengths, default=0),
        len(seen) / n,
        max(seen.values(), default=0) / n,
        sum(map(seen.__getitem__, _FUNCTION_WORDS & seen.keys())) / n,
        len(lines),
        len(set(lines)) / max(1, len(lines)),
        len(raw) / max(1, len(lines)),
        len(passages) / max(1, len(words) - 2),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        chars[65:91].sum() / size,
        chars[48:58].sum() / size,
        chars[_SYMBOLS].sum() / n,
        chars[_STOPS].sum() / n,
        chars[ord("!")] / n,
        chars[ord("|")] / n,
        chars[128:].sum() / size,
    ]


def table_of(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, len(statistics("")))


def fit_quality(docs: DataFrame, labels: DataFrame, teaches: Column, max_examples: int = MAX_EXAMPLES) -> boosting.BoostedTrees:
    """Learn ``labels.quality`` (0 or 1) from at most about ``max_examples`` labelled texts where ``teaches`` holds."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(table_of(texts)))

    sample = boosting.labelled_sample(docs.select("doc_id", "text"), labels, "quality", teaches, max_examples)
    rows = sample.select("label", measured("text").alias("x")).toPandas()
    return boosting.fit(boosting.matrix(rows["x"]), rows["label"].to_numpy(float))


def quality_score(text: Column, trees: boosting.BoostedTrees) -> Column:
    """The probability that a text is of good quality."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(table_of(texts)))

    return scored(text)
