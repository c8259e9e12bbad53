"""Licence notices and benchmark items in long texts and number tables.  All texts are made up for these tests."""

import random

from mrrflow.llm import decontaminate, licenses

TEXTS = "doc_id long, text string, license string"


def best_shares(words):
    """Per notice, the greatest share of its words that any block holds, by looking at every block."""
    shares = []
    for label, notice in licenses.NOTICES:
        held, span = set(notice.split()), licenses.ROOM * len(notice.split())
        shares.append((label, len(held), max((len(held & set(words[i : i + span])) for i in range(len(words))), default=0)))
    return shares


def test_notices_in_texts_made_of_their_words(spark):
    rng = random.Random(1)
    vocabulary = sorted({w for _, notice in licenses.NOTICES for w in notice.split()})
    texts = [[rng.choice(vocabulary) for _ in range(n)] for n in (40, 600, 1500)]
    for i, (_, notice) in enumerate(licenses.NOTICES):
        words = [rng.choice(["river", "stone", *vocabulary[:9]]) for _ in range(700)]
        at = licenses.PIECE - 5 + i  # across the border of two pieces
        words[at:at] = [w for part in notice.split() for w in ([part, "*"] if i % 2 else [part])]
        texts.append(words)
    frame = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], TEXTS)
    for r in licenses.find_licenses(frame).collect():
        words = [w for w in texts[r.doc_id] if w != "*"]
        shares = best_shares(words)
        found = [(label, held, n) for label, held, n in shares if n >= licenses.THRESHOLD * held]
        assert set(r.license["labels"]) == set(r.license["phrase_labels"]) | {label for label, _, _ in found}, r.doc_id
        if not r.license["n_places"]:
            assert r.license["score"] == max((n / held for _, held, n in found), default=0.0)


def test_a_text_of_many_notice_words_needs_little_memory(spark):
    rng = random.Random(2)
    vocabulary = sorted({w for _, notice in licenses.NOTICES for w in notice.split()})
    text = " ".join(rng.choice(vocabulary) for _ in range(60_000))
    (row,) = licenses.find_licenses(spark.createDataFrame([(1, text, None)], TEXTS)).collect()
    assert row.license["n_words"] == 60_000


def test_names_outside_the_shared_passages_do_not_hide_a_leak(spark):
    first = "Yesterday morning Alice walked along the old river path and counted every boat that was moored there"
    second = "went back home over the stone bridge before the rain began and wrote all of the numbers down in a blue book"
    bench = spark.createDataFrame([(1, f"{first}, then Alice {second}.")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{first}, then she {second}.", ""), (2, "Alice and she went home.", "")], TEXTS)
    assert [tuple(r)[:2] for r in decontaminate.find_leaks(docs, bench).collect()] == [(1, 1)]


def test_number_tables_match_only_where_words_do(spark):
    rng = random.Random(3)
    table = " ".join(str(rng.randrange(1000)) for _ in range(5000))
    question = "Which of the columns in this table holds the greatest sum once all negative values are left out?"
    bench = spark.createDataFrame([(1, f"{question} {table}"), (2, table)], "item_id long, text string")
    docs = spark.createDataFrame([(1, table[::-1], ""), (2, f"{question} {table[::-1]}", ""), (3, f"{question}", "")], TEXTS)
    assert sorted(tuple(r)[:2] for r in decontaminate.find_leaks(docs, bench).collect()) == [(2, 1), (3, 1)]
