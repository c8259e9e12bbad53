"""The corpus operators against brute force, on small rows made up for these tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrflow.llm import (
    boosting,
    decontaminate,
    language_model,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row int, label string"
WORDS = "the of and in is that river stone market yellow quiet garden window paper seven under bridge morning letter".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) if rng.random() < 0.5 else rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    plain = [sentence(rng, 120) for _ in range(30)]
    odd = [None, "", " \n\t ", "one", "Two words", plain[0], plain[0].upper(), plain[0] + " extra", "a b c d e " * 40, sentence(rng, 30_000)]
    return plain + odd + ["same\nsame\nother\nsame\n \n", "É K K x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with NULLs in other columns, repeated rows and columns named like those the operators add."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, 0.5, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_rule_statistics_match_a_plain_count(docs, texts):
    for row in docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).collect():
        text, s = texts[row.doc_id] or "", row.s
        w = ascii_words(text)
        lines = [x for x in text.split("\n") if ascii_words(x)]
        seen = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert (s.n_words, s.word_chars, s.n_dup_lines, s.n_repeat_words) == expected


def test_rules_drop_junk_and_keep_prose(spark, docs, no_docs):
    rng = random.Random(5)
    prose = [(i, ". ".join(sentence(rng, 12).capitalize() for _ in range(8)) + ".") for i in range(60)]
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in sentence(rng, 60).split())) for i in range(6)]
    junk += [(200 + i, " ".join(w + "###$$" for w in sentence(rng, 60).split())) for i in range(6)]
    frame = spark.createDataFrame(prose + junk, "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good_documents(frame).collect()} == {i for i, _ in prose}
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_fingerprints_and_groups_match_brute_force(spark, docs, texts, no_docs):
    found = {r.doc_id: r for r in simhash.find_near_duplicates(docs).collect()}
    for i, text in enumerate(texts):
        w = [x.decode() for x in (text or "").encode().lower().split()]
        shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].print & (2**64 - 1) == bits
    group = {i: i for i in found}
    for _ in found:
        for a in found:
            for b in found:
                if ((found[a].print ^ found[b].print) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    assert {i: r.component_id for i, r in found.items()} == group
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_vantage_point_search_loses_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = np.concatenate([base[:400] ^ np.uint64(1 << 9), base[:300] ^ np.uint64((1 << 3) | (1 << 40)), base[:50] ^ np.uint64(7)])
    prints = np.unique(np.concatenate([base, near, np.arange(600, dtype=np.uint64)]))
    place = {int(v): i for i, v in enumerate(prints)}

    def classes(pairs):
        parent = list(range(len(prints)))

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
        return [top(i) for i in range(len(prints))]

    every = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    tree = simhash.build(prints[::4], 3, 2)
    links = [
        (place[int(a)], place[int(b)])
        for _, shard in simhash.deal(tree, prints, 2)
        for found in simhash.close_links(shard, 2)
        for a, b in found
    ]
    assert classes(links) == classes(every.tolist())


def test_language_model_counts_and_beats_word_frequencies(docs, texts, no_docs):
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 != 0)
    rows = scored.collect()
    tokens = [[*(w.lower() if w.isascii() else w for w in ascii_words(t)), "\n"] for t in texts]
    counts = collections.Counter()
    for i, t in enumerate(tokens):
        counts.update(t if i % 5 else [])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        t = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == docs.count()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_word_shares_of_a_class_add_up_to_one(docs):
    counts = language_model.count_words(docs.select("text"))
    v = language_model.survey(counts)
    of, seen = counts.toPandas(), np.zeros(language_model.CLASSES)
    classes = v.classes(of["word"].to_numpy().view(np.uint64), of["ending"].to_numpy())
    np.add.at(seen, classes, 10 ** language_model.log_share(of["n"].to_numpy(), classes, v))
    unknown = 10 ** language_model.log_share(np.zeros(language_model.CLASSES), np.arange(language_model.CLASSES), v)
    for c in range(language_model.CLASSES):
        total = seen[c] if c < language_model.OWN_CLASS else seen[c] + unknown[c]
        assert total == pytest.approx(1)


def test_trees_separate_what_one_cut_cannot():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = boosting.fit(x[:1000], y[:1000])
    assert ((trees.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    assert boosting.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_isotonic_curve_never_falls():
    x, y = np.array([0.1, 0.2, 0.2, 0.3, 0.4, 0.5]), np.array([0, 1, 0, 0, 1, 1.0])
    at, value = toxicity.isotonic(x, y)
    assert (np.diff(value) >= 0).all() and np.interp(0.25, at, value) == pytest.approx(1 / 3)


def test_classifiers_learn_on_held_out_rows(spark, docs, no_docs):
    rng = random.Random(8)
    rows = []
    for i in range(400):  # made-up texts: insults mark toxic ones, shouting marks bad ones
        words = sentence(rng, 80).split()
        if i % 4 == 0:
            words[10] = rng.choice(["blockhead", "nitwit", "dimwit"])
        if i % 5 == 0:
            words = [w.upper() + "!" for w in words]
        rows.append((i, " ".join(words), int(i % 4 == 0), int(i % 5 != 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels, held = frame.select("doc_id", "toxic", "quality"), F.col("doc_id") % 3 == 1
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), labels, ~held)
    trees = quality_classifier.fit_quality(frame.select("doc_id", "text"), labels, ~held)
    scores = [toxicity.toxicity_score(F.col("text"), model).alias("t"), quality_classifier.quality_score(F.col("text"), trees).alias("q")]
    tested = frame.where(held).select("toxic", "quality", *scores).collect()
    assert sum((r.t > 0.5) == r.toxic for r in tested) > 0.95 * len(tested)
    assert sum((r.q > 0.5) == r.quality for r in tested) > 0.95 * len(tested)
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in docs.select(*scores).collect())
    untaught = toxicity.fit_toxicity(no_docs, labels.limit(0), F.lit(True))
    assert untaught.score(["x", None]).tolist() == [0.5, 0.5]


def test_toxicity_is_learned_from_texts_with_one_header(spark):
    rng = random.Random(9)
    header = "Home News Contact Imprint " * 10
    rows = []
    for i in range(300):  # made-up texts: insults mark toxic ones
        words = sentence(rng, 60).split()
        if i % 4 == 0:
            words[10] = rng.choice(["blockhead", "nitwit", "dimwit"])
        rows.append((i, header + " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1)
    held = [(text, toxic) for i, text, toxic in rows if i % 3 == 1]
    scores = model.score([text for text, _ in held])
    assert sum((s > 0.7) == toxic for s, (_, toxic) in zip(scores, held)) > 0.95 * len(held)


def test_repeated_passages_count_at_any_distance():
    passage = [f"p{i}" for i in range(10)]
    for gap in range(5):
        text = " ".join([*passage, *(f"g{i}" for i in range(gap)), *passage])
        windows = 18 + gap
        assert quality_classifier.statistics(text)[9] == pytest.approx((windows - 8) / windows)


def test_flow_repeats_words_only_when_it_must():
    sent = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10, ("c",): 50}, {"a": 150, "b": 100, "c": 75}, 2)
    assert sent == {("a",): 100, ("a", "b"): 140, ("b",): 10, ("c",): 75}
    targets = mixing.capped_targets({"a": 10, "b": 1000, None: 10}, (5, 2, 1), 1.5, 2)
    assert targets["a"] == 20 and targets[None] == 20 and sum(targets.values()) == pytest.approx(1530)


def test_mix_meets_targets_and_repeats_itself(spark, no_docs):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randrange(5, 90)), None if i % 9 == 0 else f"s{i % 4}") for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    _, sizes, targets, _ = mixing.plan_by_source(frame)
    taken, again = mixing.take_mix(frame).collect(), mixing.take_mix(frame.repartition(5)).collect()
    assert sorted(r.doc_id for r in taken) == sorted(r.doc_id for r in again)
    assert max(collections.Counter(r.doc_id for r in taken).values()) <= 2
    for source, target in targets.items():
        assert sum(len(r.text.split()) for r in taken if r.source == source) == pytest.approx(target, rel=0.01)
    assert mixing.take_mix(no_docs).count() == 0


def test_shards_are_even_and_stable(docs, no_docs):
    names = [f"n{i}" for i in range(20)]
    before, after = sharding.fill_table(names, 5003), sharding.fill_table(names[:-1], 5003)
    counts = collections.Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.25 * 5003
    placed = sharding.place(docs).collect()
    assert len(placed) == docs.count() and len({r.shard for r in placed if r.doc_id == 0}) == 1
    assert sharding.place(no_docs).count() == 0


def test_licence_notices_are_found_where_brute_force_finds_them(spark, docs, no_docs):
    rows = [
        (1, "Released under the MIT License.\nmore text"),
        (2, "x\nThis work is licensed under the GNU\nGeneral Public License, version 3."),
        (3, "the license under this work"),
        (4, "CC BY-NC cc by nc and Apache License, Version 2.0"),
        (5, None),
    ]
    found = {r.doc_id: r.license for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["labels"] for i in range(1, 6)] == [["mit"], ["gpl-3"], [], ["apache-2", "cc-by-nc"], []]
    assert (found[4]["n_places"], found[4]["first_word"], found[4]["last_word"]) == (3, 0, 7)
    assert licenses.find_licenses(docs).count() == docs.count() and licenses.find_licenses(no_docs).count() == 0


def test_licence_notices_are_found_however_they_are_wrapped(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ).split()
    rows = [
        (width, "import os\n" + "\n".join("# " + " ".join(header[i : i + width]) for i in range(0, len(header), width)))
        for width in (1, 3, 12, 99)
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license["labels"], r.license["score"]) for r in found} == {w: (["gpl-3"], 1.0) for w, _ in rows}


def test_leaks_are_found_with_changed_names_and_numbers(spark, docs, no_docs):
    item = "Yesterday Alice bought 12 apples and 3 pears from the market near the river, and then Alice sold 5 km of rope."
    other = "Yesterday Bob bought 77 apples and 9 pears from the market near the river, and then {} sold 8 miles of rope."
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, f"Before. {item} After"), (2, other.format("Bob")), (3, other.format("Carol")), (4, "too short"), (5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, bench).collect()} == {(1, 1), (2, 1)}
    assert sorted(r.doc_id for r in decontaminate.drop_leaking_documents(frame, bench).collect()) == [3, 4, 5]
    assert decontaminate.drop_leaking_documents(docs, bench).count() == docs.count()
    assert decontaminate.find_leaks(no_docs, bench).count() == 0


def test_short_items_are_found_wherever_they_stand(spark):
    items = [  # made-up questions
        (1, "What gas do plants take in from the air around them?"),
        (2, "Maria walked to the old market with her brother before noon on Sunday."),
        (3, "Which river runs through Vienna?"),
        (4, "Who is Maria?"),
        (5, "Plants need light and water to grow well."),
    ]
    texts = [
        (1, 'The card said: "What gas do plants take in from the air around them?" Nobody knew.'),
        (2, "It rained. Joe walked to the old market with her brother before noon on Sunday. Then it stopped."),
        (3, "They were asked which river runs through Vienna and went home."),
        (4, "Nobody could say who is Joe."),
        (5, "We learned that plants need light and water to grow well."),
        (6, "Which river runs past Vienna?"),
        (7, "Ask her: who is Maria?"),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (5, 5), (7, 4)}


def test_numbers_of_a_leaked_item_change_independently(spark):
    question = "The shop on the corner sold {} pens and {} books today, so how many things did it sell?"
    schema = "{} long, text string"
    bench = spark.createDataFrame([(1, question.format(3, 5)), (2, question.format(2, 2).replace("pens", "cups"))], schema.format("item_id"))
    texts = [(1, question.format(4, 4)), (2, question.format(3, 5).replace("pens", "cups"))]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, schema.format("doc_id")), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 1), (2, 2)}


def test_urls_follow_the_longest_rule(spark):
    expected = {
        "http://a.Example.NET/en/1": ("example.net/en/", "allow"),
        "https://example.net/de/?x=1": ("net/", "block"),
        "http://example.com/de/1#y": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, None),
        "http://x.org/fr/": ("org/fr/", "allow"),
        "http://net": (None, None),
        "no url": (None, None),
        "": (None, None),
        None: (None, None),
    }
    pages = spark.createDataFrame([(u, "clash") for u in expected] * 2, "url string, decision string")
    judged = url_filter.judge_urls(pages).collect()
    assert len(judged) == 2 * len(expected)
    for r in judged:
        rule, verdict = expected[r.url]
        assert r.decision.rule == rule and r.decision.verdict in ({verdict} if verdict else {"allow", "block"})
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_find_urls_of_a_hidden_rule_and_spare_mixed_sites(spark):
    # Made-up sites: every host under "bad" should be blocked, but rules list only three of four;
    # of each host under "mixed" only one section in eight is listed.
    rows = [(f"https://s{h}.{end}/{'de' if i % 8 == 0 else 'en'}/{i * 37 % 1000}",) for end in ("bad", "mixed", "good") for h in range(40) for i in range(40)]
    listed = [("block", f"s{h}.bad/") for h in range(40) if h % 4] + [("block", "mixed/de/")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules=listed).select("url", "decision.*").collect()
    blocked = {end: [r.verdict == "block" for r in judged if r.rule is None and r.host.endswith(end)] for end in ("bad", "mixed", "good")}
    assert len(blocked["bad"]) == 400 and sum(blocked["bad"]) > 360
    assert sum(blocked["mixed"]) < 0.05 * len(blocked["mixed"]) and not any(blocked["good"])
