"""The best documents for each query text, found exactly with a dual-tree search.

Scores are whole numbers in the manner of BM25: a term counts more the fewer documents hold it, and repeats count
less and less, the sooner the shorter the document.

Queries and documents are vectors over the queries' terms, and both sides get a hierarchy whose nodes hold the
greatest value of each coordinate below them.  The product of two nodes' maxima bounds the score of every query below
the one with every document below the other.  Where the bound is under the weakest k-th best score among those
queries, the pair of nodes is dropped with all that is below; nothing is lost, and nodes with an equal bound are kept,
since equal scores rank by id.

Spark reads the documents once, into counts of the queries' terms.  Every task then searches its own documents,
starting from the k-th best scores within a sample of them, which are lower bounds for all of them, and passes on at
most k documents a query.  Queries are taken in blocks of at most about ``BLOCK_CHARS`` characters, which bounds what
is sent to the tasks.

Defined results: NULL and empty texts have no terms and match nothing; repeated queries (id and text) count as one,
and queries that share only their id are ranked each; among equal scores a NULL document id comes last; repeated
documents are ranked each; empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

BLOCK_CHARS = 20_000_000
# Queries that share a hierarchy, and the cells of a table of documents by terms held at a time.
GROUP = 256
CELLS = 4_000_000
LEAF_QUERIES, LEAF_DOCS = 8, 16
SAMPLE = 0.02
EXACT = 1 << 53  # whole numbers up to here are exact as floats

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The ``k`` best documents of each query with a score above zero: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``; document ids are whole numbers.
    """
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = max(1, math.ceil((asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) / block_chars))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ranked = _rank_block(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")), part, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _rank_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.collect()  # at most about ``BLOCK_CHARS`` characters
    wanted = [Counter(terms(r["text"].encode())) for r in rows]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*wanted)))}
    id_type = docs.schema["doc_id"].dataType.simpleString()

    known = spark.sparkContext.broadcast(vocabulary)
    counted = docs.mapInArrow(
        lambda batches: _count_terms(batches, known.value), f"doc_id {id_type}, n_terms long, terms array<int>, counts array<int>"
    )
    counted = publish_table(counted, new_workspace(spark, "term-counts"))
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row per query term
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in holding:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

    groups = []
    for first in range(0, len(rows), GROUP):
        groups.append(QueryTree.over([{vocabulary[t]: n for t, n in w.items()} for w in wanted[first : first + GROUP]], first))
    search = Search(groups, weights, n_docs, n_terms, k, np.ones(len(rows), np.int64))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))

    def run(counted: DataFrame, search: Search) -> DataFrame:
        shared = spark.sparkContext.broadcast(search)
        found = counted.select("doc_id", "n_terms", "terms", "counts").mapInArrow(
            lambda batches: shared.value.run(batches), f"query int, doc_id {id_type}, score long"
        )
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    for query, score in run(counted.sample(SAMPLE, seed=1), search).where(F.col("rank") == k).select("query", "score").collect():
        search.least[query] = score
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return run(counted, search).join(names, "query").select("item_id", "rank", "doc_id", "score")


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, found, counts = [], [], []
        for text in batch.column("text").to_pylist():
            words = terms(text)
            held = Counter(map(vocabulary.get, words))
            held.pop(None, None)
            totals.append(len(words))
            found.append(list(held))
            counts.append(list(held.values()))
        lists = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(found, lists), pa.array(counts, lists)],
            ["doc_id", "n_terms", "terms", "counts"],
        )


def grow(vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order that puts similar rows together, and the coordinate maxima of a binary tree over it, root first.

    Rows are told apart by the coordinates that vary most.  The last level has a node per ``leaf`` rows.
    """
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(vectors) / leaf))))
    telling = np.argsort(-vectors.std(0))[: leaves.bit_length()]
    order = np.lexsort((vectors[:, telling] > vectors[:, telling].mean(0)).T[::-1])
    level = np.zeros((leaves, vectors.shape[1]), vectors.dtype)
    starts = np.arange(0, len(vectors), leaf)
    level[: len(starts)] = np.maximum.reduceat(vectors[order], starts)
    levels = [level]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
    return order, levels


@dataclass
class QueryTree:
    """Some queries as vectors over their own terms, in the order of their hierarchy."""

    numbers: np.ndarray  # of the queries
    columns: np.ndarray  # term numbers, ascending
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def over(cls, queries: list[dict[int, int]], first: int) -> QueryTree:
        columns = np.array(sorted(set().union(*queries)), np.int64)
        vectors = np.zeros((len(queries), len(columns)))
        for row, query in enumerate(queries):
            vectors[row, np.searchsorted(columns, list(query))] = list(query.values())
        if not len(columns):
            return cls(np.arange(0), columns, vectors[:0], [])
        order, levels = grow(vectors, LEAF_QUERIES)
        return cls(first + order, columns, vectors[order], levels)


@dataclass
class Search:
    """Searches documents for the best of every query; ``least`` is the score that a document needs at least."""

    groups: list[QueryTree]
    weights: np.ndarray
    n_docs: int
    n_terms: int
    k: int
    least: np.ndarray

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.weakest = self.least.copy()
        empty = np.zeros(0, np.int64)
        self.best = [(empty, empty, empty)] * len(self.least)  # scores, whether the id is missing, ids
        type_of_id = None
        for batch in batches:
            type_of_id = batch.column("doc_id").type
            self._search_batch(batch)
        if type_of_id is None:
            return
        for query, (scores, missing, ids) in enumerate(self.best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(scores), pa.int32()), pa.array(ids, type_of_id, mask=missing.astype(bool)), pa.array(scores)],
                    ["query", "doc_id", "score"],
                )

    def _search_batch(self, batch: pa.RecordBatch) -> None:
        lengths = batch.column("n_terms").to_numpy()
        held = batch.column("terms")
        sizes = np.diff(held.offsets.to_numpy())
        term, count = held.flatten().to_numpy().astype(np.int64), batch.column("counts").flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        # 75 n N div L, in steps that stay within 64 bits
        whole, rest = np.divmod(lengths * self.n_docs, max(self.n_terms, 1))
        norm = 25 + 75 * whole + 75 * rest // max(self.n_terms, 1)
        value = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
        missing = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        for group in self.groups:
            if not len(group.columns):
                continue
            column = np.minimum(np.searchsorted(group.columns, term), len(group.columns) - 1)
            mine = group.columns[column] == term
            r, c, v = row[mine], column[mine], value[mine]
            exact = float(group.vectors.sum(1).max()) * float(v.max(initial=0)) < EXACT
            size = max(1, CELLS // len(group.columns))
            for first in range(0, len(sizes), size):
                some = slice(*np.searchsorted(r, [first, first + size]))
                docs = np.zeros((min(size, len(sizes) - first), len(group.columns)), np.float64 if exact else np.int64)
                docs[r[some] - first, c[some]] = v[some]
                self._search_pair(group, docs, ids[first : first + size], missing[first : first + size])

    def _search_pair(self, group: QueryTree, docs: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        order, levels = grow(docs, LEAF_DOCS)
        docs, ids, missing = docs[order], ids[order], missing[order]
        vectors, maxima = group.vectors.astype(docs.dtype), [m.astype(docs.dtype) for m in group.levels]
        pairs = [(0, 0, 0, np.zeros(1, np.int64))]  # level and node of the queries, level and nodes of the documents
        while pairs:
            level, node, depth, nodes = pairs.pop()
            width = LEAF_QUERIES * len(maxima[-1]) // len(maxima[level])
            members = group.numbers[node * width : (node + 1) * width]
            if not len(members):
                continue
            nodes = nodes[levels[depth][nodes] @ maxima[level][node] >= self.weakest[members].min()]
            if not len(nodes):
                continue
            last, lowest = level == len(maxima) - 1, depth == len(levels) - 1
            if last and lowest:
                rows = (nodes[:, None] * LEAF_DOCS + np.arange(LEAF_DOCS)).ravel()
                rows = rows[rows < len(docs)]
                scores = vectors[node * width : (node + 1) * width] @ docs[rows].T
                for query, found in zip(members.tolist(), scores):
                    self._offer(query, found, rows, ids, missing)
                continue
            below = nodes if lowest else np.concatenate([2 * nodes, 2 * nodes + 1])
            for child in [node] if last else [2 * node, 2 * node + 1]:
                pairs.append((level + (not last), child, depth + (not lowest), below))

    def _offer(self, query: int, scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Keep the ``k`` best of a query's documents so far and these."""
        good = scores >= self.weakest[query]
        if not good.any():
            return
        new = scores[good].astype(np.int64), missing[rows[good]].astype(np.int64), ids[rows[good]]
        score, none, doc = (np.concatenate(both) for both in zip(self.best[query], new))
        kept = np.lexsort((doc, none, -score))[: self.k]
        self.best[query] = score[kept], none[kept], doc[kept]
        if len(kept) == self.k:
            self.weakest[query] = max(self.weakest[query], score[kept[-1]])
