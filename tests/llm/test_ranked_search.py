"""Ranked search compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from mrrflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_documents(docs, queries, k):
    held = [(i, Counter(TERM.findall((t or "").translate(FOLD)))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    n_docs, n_terms, holders = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    rows = []
    for item, text in set(queries):
        asked, scores = Counter(TERM.findall((text or "").translate(FOLD))), []
        for i, c, n in held:
            m = 100 - 75 + 75 * n * n_docs // n_terms
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in asked.items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "straße", "K", "42"]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(words[: rng.choice([8, 30, 65])]).title() for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(500)]
    docs += [(1000 + i, docs[3][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, "-- \n"), (None, docs[4][1]), docs[5], docs[5]]
    queries = [(i, text(rng.choice([1, 3, 12]))) for i in range(70)]
    return docs, [*queries, queries[0], (3, "W1 w2 other"), (900, None), (901, "unknown"), (None, "w5"), (902, docs[3][1])]


@pytest.mark.parametrize("block_chars", [10**6, 800])
def test_ranks_match_a_full_comparison(spark, corpus, monkeypatch, block_chars):
    docs, queries = corpus
    monkeypatch.setattr(ranked_search, "GROUP", 20)
    monkeypatch.setattr(ranked_search, "SAMPLE", 0.3)
    left = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, item_id int, score int").repartition(3)
    right = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.rank_documents(left, right, k=7, block_chars=block_chars)
    assert Counter(map(tuple, found.collect())) == best_documents(docs, queries, 7)


def test_empty_tables_rank_nothing(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    queries = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.limit(0)).count() == 0
