"""A hashed maximum-entropy language model over whole corpora.

A text is its words and one end token.  The probability of a token is that of its
class given the words before it, times its share of the class:

* *classes*: the most frequent words are classes of their own, all others are
  grouped by how they end;
* *class given context*: a softmax over hashed features, the previous word, the
  previous two together, and the one before the previous alone (a skip feature);
* *word within class*: discounted counts, whose discount is left to unknown words.

Training passes once over all training texts.  Every task updates its own copy of
the weights by gradient steps; the copies are then averaged, each row by how often a
task touched it.  Counts of all words stay in a Spark table: only the most frequent
words (at most ``FREQUENT``) are sent to tasks, the others are looked up by a join,
whose keys are rare by construction.

Defined results: a NULL or empty text is the end token alone; without training texts
every class is equally likely; repeated rows are scored one by one; an empty table
gives an empty result.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

FREQUENT = 131_072
OWN_CLASS = 12
ENDINGS = 16
CLASSES = 32  # OWN_CLASS frequent words, ENDINGS frequent endings, the other endings by hash
ROWS = 8_192  # weight rows per feature
STEP = 8_192  # tokens per gradient step
RATE = 0.3
END = xxhash.xxh64_intdigest(b"\n")  # no word holds a line end


@dataclass
class Tokens:
    """Tokens of a batch of texts: ``code`` of each token into ``word`` (hashes) and ``ending``, and its text's ``doc``."""

    code: np.ndarray
    doc: np.ndarray
    word: np.ndarray
    ending: np.ndarray

    def context(self) -> np.ndarray:
        """The weight rows of each token's three features."""
        word = self.word[self.code]
        first = np.r_[True, self.doc[1:] != self.doc[:-1]]
        before = np.r_[np.uint64(0), word[:-1]]
        before[first] = 0
        skipped = np.r_[np.uint64(0), before[:-1]]
        skipped[first] = 0
        mixed = before * np.uint64(0x9E3779B97F4A7C15) + (skipped >> np.uint64(7))
        return np.stack([(h >> np.uint64(40)) % np.uint64(ROWS) for h in (before, mixed, skipped)]).astype(np.uint16)


def tokenize(texts: pa.Array) -> Tokens:
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = lists.flatten().cast(pa.binary()).dictionary_encode()
    words = encoded.dictionary.to_pylist()
    code, doc = encoded.indices.to_numpy(zero_copy_only=False), pc.list_parent_indices(lists).to_numpy()
    if b"" in words:  # around leading and trailing white space
        real = code != words.index(b"")
        code, doc = code[real], doc[real]
    n = np.bincount(doc, minlength=len(texts))
    ends = np.cumsum(n + 1) - 1
    all_codes = np.full(len(code) + len(texts), len(words), np.int64)
    all_codes[np.arange(len(code)) + doc] = code
    digest = xxhash.xxh64_intdigest
    return Tokens(
        all_codes,
        np.repeat(np.arange(len(texts)), n + 1) if len(ends) else np.empty(0, np.int64),
        np.array([*map(digest, words), END], np.uint64),
        np.array([*(int.from_bytes(w[-2:], "big") for w in words), 0], np.int64),
    )


def batches_of(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``n`` and ``ending`` of every distinct token of ``texts.text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = tokenize(batch.column("text"))
            n = np.bincount(t.code, minlength=len(t.word))
            held = n > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(t.word[held].view(np.int64)), pa.array(n[held]), pa.array(t.ending[held].astype(np.int32))],
                ["word", "n", "ending"],
            )

    each = texts.select("text").mapInArrow(count, "word long, n long, ending int")
    return each.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))


@dataclass
class Vocabulary:
    """What tasks need to know of the word counts."""

    tokens: int
    distinct: int
    word: np.ndarray  # hashes of the frequent words, sorted
    count: np.ndarray
    own: np.ndarray  # of those, the ones that are classes of their own
    endings: np.ndarray
    discount: float
    class_tokens: np.ndarray
    class_words: np.ndarray

    def classes(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        found = OWN_CLASS + ENDINGS + ending % (CLASSES - OWN_CLASS - ENDINGS)
        for i, e in enumerate(self.endings):
            found[ending == e] = OWN_CLASS + i
        for i, w in enumerate(self.own):
            found[word == w] = i
        return found

    def counts(self, word: np.ndarray) -> np.ndarray:
        """The count of each frequent word, -1 for the others."""
        if not len(self.word):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, self.count[at], -1)


def survey(counts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """Summarise the word counts; at most ``frequent`` words and one row per ending reach the driver."""
    by_ending = counts.groupBy("ending").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), F.count_if(F.col("n") == 1).alias("n1"), F.count_if(F.col("n") == 2).alias("n2")
    ).toPandas()
    sizes = dict(counts.groupBy(F.floor(F.log2("n") * 4).alias("scale")).count().collect())
    held, least = 0, max(sizes, default=0) + 1
    for scale in sorted(sizes, reverse=True):
        held += sizes[scale]
        if held > frequent:
            break
        least = scale
    top = counts.where(F.floor(F.log2("n") * 4) >= least).select("word", "n", "ending").toPandas()
    word, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(word)
    own = np.lexsort((word, -n))[:OWN_CLASS]
    endings = by_ending.sort_values(["n", "ending"], ascending=[False, True])["ending"].to_numpy(np.int64)[:ENDINGS]
    n1, n2 = int(by_ending["n1"].sum()), int(by_ending["n2"].sum())
    v = Vocabulary(
        int(by_ending["n"].sum()), int(by_ending["v"].sum()), word[order], n[order], word[own], endings,
        min(0.95, max(0.05, n1 / max(1, n1 + 2 * n2))), np.zeros(CLASSES), np.zeros(CLASSES),
    )
    of = v.classes(np.zeros(len(by_ending), np.uint64), by_ending["ending"].to_numpy(np.int64))
    v.class_tokens += np.bincount(of, by_ending["n"].to_numpy(float), CLASSES)
    v.class_words += np.bincount(of, by_ending["v"].to_numpy(float), CLASSES)
    apart = v.classes(np.zeros(len(own), np.uint64), top["ending"].to_numpy(np.int64)[own])
    np.subtract.at(v.class_tokens, apart, n[own])
    np.subtract.at(v.class_words, apart, 1)
    return v


def log_share(count: np.ndarray, of: np.ndarray, v: Vocabulary) -> np.ndarray:
    """log10 of each word's share of its class; count 0 means unknown."""
    tokens = np.maximum(v.class_tokens, 1e-9)
    unknown = np.where(v.class_tokens > 0, np.log10(np.maximum(v.discount * v.class_words, 1e-9) / tokens), 0.0)
    known = np.log10(np.maximum(count - v.discount, 1e-9)) - np.log10(tokens[of])
    return np.where(of < OWN_CLASS, 0.0, np.where(count > 0, known, unknown[of]))


def class_odds(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The exponentials of the class scores, one row per token."""
    z = weights[0][context[0]]
    z += weights[1][context[1]]
    z += weights[2][context[2]]
    np.exp(z, out=z)
    return z


def train(texts: DataFrame, v: Vocabulary) -> np.ndarray:
    """Weights (feature, row, class) after one pass over ``texts.text``."""
    start = np.zeros((3, ROWS, CLASSES), np.float32)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, touched = start.copy(), np.full((3, ROWS), 1e-3, np.float32), np.zeros((3, ROWS))
        for batch in batches_of(batches):
            t = tokenize(batch.column("text"))
            target, context = v.classes(t.word, t.ending)[t.code], t.context()
            for at in range(0, len(target), STEP):
                y, rows = target[at : at + STEP], context[:, at : at + STEP]
                error = class_odds(weights, rows)
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(y)), y] -= 1
                for f in range(3):
                    order = np.argsort(rows[f], kind="stable")
                    sorted_ = rows[f][order]
                    first = np.flatnonzero(np.r_[True, sorted_[1:] != sorted_[:-1]])
                    gradient = np.add.reduceat(error[order], first, axis=0)
                    held = sorted_[first]
                    squares[f][held] += np.einsum("ij,ij->i", gradient, gradient) / CLASSES
                    weights[f][held] -= RATE * gradient / np.sqrt(squares[f][held])[:, None]
                    touched[f][held] += np.diff(np.r_[first, len(y)])
        feature, row = np.nonzero(touched)
        if len(row):
            n = touched[feature, row]
            scaled = weights[feature, row] * n[:, None]
            columns = [pa.array((feature * ROWS + row).astype(np.int32)), pa.array(n)]
            columns += [pa.array(scaled[:, c].astype(np.float32)) for c in range(CLASSES)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n", *(f"c{c}" for c in range(CLASSES))])

    schema = "row int, n double, " + ", ".join(f"c{c} float" for c in range(CLASSES))
    means = [(F.sum(f"c{c}") / F.sum("n")).cast("float").alias(f"c{c}") for c in range(CLASSES)]
    mixed = texts.select("text").mapInArrow(descend, schema).groupBy("row").agg(*means).toPandas()  # 3 * ROWS rows at most
    weights = start.reshape(-1, CLASSES).copy()
    weights[mixed["row"].to_numpy(np.int64)] = mixed[[f"c{c}" for c in range(CLASSES)]].to_numpy(np.float32)
    return weights.reshape(start.shape)


def score_texts(docs: DataFrame, teaches: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``teaches`` holds and score every row.

    Returns the id, ``teaches``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word frequencies alone) and ``score`` (under the model).
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).alias("id"), F.coalesce(teaches, F.lit(False)).alias("teaches"), F.col(text).alias("text"))
    training = plain.where("teaches").select("text")
    counts = publish_table(count_words(training), new_workspace(spark, "word-counts"))
    v = survey(counts)
    weights = train(training, v)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            t = tokenize(batch.column("text"))
            n_docs = batch.num_rows
            of, seen = v.classes(t.word, t.ending), v.counts(t.word)
            target, context = of[t.code], t.context()
            model = np.empty(len(target))
            for at in range(0, len(target), STEP):
                odds = class_odds(weights, context[:, at : at + STEP])
                y = target[at : at + STEP]
                model[at : at + STEP] = np.log10(odds[np.arange(len(y)), y] / odds.sum(1))
            frequent = seen >= 0
            share = np.where(frequent, log_share(seen, of, v), 0.0)
            base = np.where(frequent, np.log10(np.maximum(seen, 0) + 0.1), 0.0)
            total = lambda x: np.bincount(t.doc, x, n_docs)
            ids = batch.column("row").to_numpy()
            rare = ~frequent[t.code]
            pairs, n = np.unique(t.doc[rare] * len(t.word) + t.code[rare], return_counts=True)
            doc, code = pairs // len(t.word), pairs % len(t.word)
            none = np.zeros(len(pairs))
            columns = {
                "row": np.r_[ids, ids[doc]],
                "word": pa.array(np.r_[np.zeros(n_docs, np.int64), t.word[code].view(np.int64)], mask=np.r_[np.ones(n_docs, bool), none > 0]),
                "class": np.r_[np.zeros(n_docs, np.int32), of[code].astype(np.int32)],
                "n": np.r_[np.bincount(t.doc, minlength=n_docs), n],
                "known": np.r_[total(frequent[t.code].astype(float)), none].astype(np.int64),
                "base": np.r_[total(base[t.code]), none],
                "model": np.r_[total(model + share[t.code]), none],
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    # Row numbers are stored with what is computed from them, so later stages agree on them.
    numbered = plain.withColumn("row", F.monotonically_increasing_id())
    root = new_workspace(spark, "text-scores")
    ids = publish_table(numbered.select("row", "id", "teaches"), f"{root}/ids")
    parts = publish_table(
        numbered.select("row", "text").mapInArrow(score, "row long, word long, class int, n long, known long, base double, model double"),
        f"{root}/parts",
    )
    return _combine(ids, parts, counts, v).withColumnRenamed("id", doc_id)


def _combine(ids: DataFrame, parts: DataFrame, counts: DataFrame, v: Vocabulary) -> DataFrame:
    """Add what the rarer words contribute, by their counts, to what each text has so far."""
    whole = parts.where("word IS NULL").select("row", F.col("n").alias("tokens"), "known", "base", "model")
    rare = parts.where("word IS NOT NULL").select("row", "word", "class", "n")
    seen = rare.join(counts.select("word", F.col("n").alias("count")), "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    of_class = lambda values: F.get(F.array(*[F.lit(float(x)) for x in values]), F.col("class"))
    every = np.arange(CLASSES)
    unknown = log_share(np.zeros(CLASSES), every, v)
    tokens = np.log10(np.maximum(v.class_tokens, 1e-9))
    share = F.when(F.col("count") > 0, F.log10(F.col("count") - v.discount) - of_class(tokens)).otherwise(of_class(unknown))
    added = seen.select(
        "row",
        F.lit(0).cast("long").alias("tokens"),
        F.when(F.col("count") > 0, F.col("n")).otherwise(0).alias("known"),
        (F.col("n") * F.log10(F.col("count") + 0.1)).alias("base"),
        (F.col("n") * share).alias("model"),
    )
    summed = whole.union(added).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base", "model")])
    all_mass = float(np.log10(v.tokens + 0.1 * (v.distinct + 1)))
    return ids.join(summed, "row").select(
        "id",
        "teaches",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * all_mass).alias("base_score"),
        F.col("model").alias("score"),
    )
