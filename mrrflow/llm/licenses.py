"""Finding licence notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A block of words in a row, ``ROOM`` times as long as a template, matches it when it holds at
least ``threshold`` of the template's distinct words.  Line breaks don't matter, and the room is for
comment signs and line numbers between the words.  The join finds every such block:

* *frequency order*: words are ranked by how many texts of the corpus hold them;
* *prefix filter*: a block with ``k`` of a template's ``n`` words holds one of the ``n - k + 1`` rarest, so only
  those are joined on;
* *length and position filters*: a pair is dropped when the words that remain after the joined one, on either side,
  are too few to reach ``k``;
* the survivors are checked in full.

The words of notices in a text are cut into overlapping pieces before blocks are formed, so the work grows with the
length of a text, not with its square.

Defined results: a NULL text is an empty text; an empty text has no words and no
labels; repeated rows get equal results; an empty table gives an empty result; a column
named ``license`` is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm.text import let, lower_ascii, text_or_empty
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.9
ROOM = 2
PIECE = 256  # blocks that start in one piece of a text

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening sentences of common licence notices, in lower case without punctuation.
NOTICES = [
    ("mit", "released under the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
    ),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    (
        "gpl-3",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation either version 3 of the license or at your option any later version",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def phrase_starts(items: Column, phrase: str) -> Column:
    """Every word position at which the phrase starts."""
    parts = phrase.split(" ")
    spaced = F.concat(F.lit(" "), F.concat_ws(" ", items), F.lit(" "))

    def here(w: Column, i: Column) -> Column:
        found = F.get(w, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(w, i + k) == part)
        return F.coalesce(found, F.lit(False))

    every = let(items, lambda w: F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: here(w, i)))
    return F.when(spaced.contains(f" {phrase} "), every).otherwise(F.array().cast("array<int>"))


def words_needed(held: list[str], threshold: float) -> int:
    return math.ceil(threshold * len(held) - 1e-9)


def notice_words(items: Column, templates: list, vocabulary: list[str], threshold: float) -> Column:
    """Place and word of everything in ``vocabulary``; empty for texts that hold too few words of every template."""
    known = F.array(*map(F.lit, vocabulary))

    def enough(held: Column) -> Column:
        found = F.lit(False)
        for _, words, _ in templates:
            shared = F.size(F.array_intersect(held, F.array(*map(F.lit, words))))
            found = found | (shared >= words_needed(words, threshold))
        return found

    placed = F.filter(
        F.transform(items, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x["word"].isin(vocabulary)
    )
    none = F.array().cast("array<struct<at: int, word: string>>")
    return F.when(let(F.array_intersect(items, known), enough), placed).otherwise(none)


def find_licenses(
    docs: DataFrame, text: str = "text", notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` without its text column, with one struct column ``license``.

    The struct holds ``n_words``, ``n_places`` of the fixed phrases, ``first_word`` and ``last_word`` (where the
    earliest and the latest of them start), ``phrase_labels`` and ``labels`` (sorted arrays; the second also has the
    labels of matching notices) and ``score`` (the greatest share of a notice's words found; 1 for a fixed phrase,
    0 without any match).
    """
    spark = docs.sparkSession
    templates = [(label, sorted(set(notice.split())), ROOM * len(notice.split())) for label, notice in notices]
    vocabulary = sorted({w for _, held, _ in templates for w in held})
    body = lower_ascii(text_or_empty(text))

    def summary(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            *[phrase_starts(w, phrase).alias(f"at{i}") for i, phrase in enumerate(PHRASES)],
            notice_words(w, templates, vocabulary, threshold).alias("placed"),
        )

    others = [c for c in docs.columns if c not in (text, "license")]
    scanned = publish_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(F.lit(0).alias("_"), *others).alias("kept"),
            let(F.array_remove(F.split(body, NOT_WORD), ""), summary).alias("found"),
        ),
        new_workspace(spark, "license-words"),
    )
    matches = _matching_notices(scanned, templates, vocabulary, threshold)

    starts = F.flatten(F.array(*[F.col(f"found.at{i}") for i in range(len(PHRASES))]))
    phrase_labels = F.array_compact(
        F.array(*[F.when(F.size(f"found.at{i}") > 0, label) for i, label in enumerate(PHRASES.values())])
    )
    joined = scanned.join(matches, "row", "left").withColumn("_starts", starts).withColumn("_phrases", phrase_labels)
    by_notice = F.coalesce("notice_labels", F.array().cast("array<string>"))
    result = F.struct(
        F.col("found.n_words").alias("n_words"),
        F.size("_starts").cast("long").alias("n_places"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("_phrases")).alias("phrase_labels"),
        F.array_sort(F.array_union("_phrases", by_notice)).alias("labels"),
        F.when(F.size("_starts") > 0, 1.0).otherwise(F.coalesce("notice_score", F.lit(0.0))).alias("score"),
    )
    return joined.select(*[F.col(f"kept.{c}") for c in others], result.alias("license"))


def _matching_notices(scanned: DataFrame, templates: list, vocabulary: list[str], threshold: float) -> DataFrame:
    """``row``, ``notice_labels`` and ``notice_score`` of every row with a matching block."""
    spark = scanned.sparkSession
    texts = scanned.select("row", F.col("found.placed").alias("placed")).where(F.size("placed") > 0)
    frequency = {
        r["word"]: r["count"]
        for r in texts.select(F.explode(F.array_distinct("placed.word")).alias("word")).groupBy("word").count().collect()
    }  # at most one row per word of the notices
    ranked = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i + 1 for i, w in enumerate(ranked)}

    prefixes = []
    for number, (label, held, span) in enumerate(templates):
        ranks = sorted(rank[w] for w in held)
        need = words_needed(held, threshold)
        prefixes += [
            F.struct(
                F.lit(r).alias("rank"), F.lit(number).alias("notice"), F.lit(label).alias("label"), F.lit(span).alias("span"),
                F.lit(need).alias("need"), F.array(*map(F.lit, ranks)).alias("notice_ranks"),
            )
            for r in ranks[: len(ranks) - need + 1]
        ]
    notices = spark.range(1).select(F.inline(F.array(*prefixes)))

    longest = max(span for _, _, span in templates)
    ranking = F.array(*map(F.lit, ranked))
    # A block starts at each word that a notice may hold.
    near = F.filter(F.slice("placed", F.col("start") + 1, longest), lambda x: x["at"] < F.get("placed", F.col("start"))["at"] + longest)
    froms = F.sequence(F.lit(0), F.size("placed") - 1, F.lit(PIECE))
    pieces = texts.select("row", F.explode(F.transform(froms, lambda i: F.slice("placed", i + 1, PIECE + longest))).alias("placed"))
    starts = F.sequence(F.lit(0), F.least(F.size("placed"), F.lit(PIECE)) - 1)
    blocks = pieces.select("row", "placed", F.explode(starts).alias("start")).select(
        "row",
        F.transform(
            near,
            lambda x: F.struct(
                (x["at"] - F.get("placed", F.col("start"))["at"]).alias("at"),
                F.array_position(ranking, x["word"]).cast("int").alias("rank"),
            ),
        ).alias("block"),
    )
    candidates = (
        blocks.withColumn("ranks", F.sort_array(F.array_distinct("block.rank")))
        .select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(F.broadcast(notices), "rank")  # as many rows as the notices have words, at most
        .where(F.size("ranks") - F.col("place") >= F.col("need"))
        .withColumn("within", F.filter("block", lambda x: x["at"] < F.col("span")))
        .withColumn("shared", F.size(F.array_intersect("within.rank", "notice_ranks")))
        .where("shared >= need")
    )
    return candidates.groupBy("row").agg(
        F.collect_set("label").alias("notice_labels"),
        F.max(F.col("shared") / F.size("notice_ranks")).alias("notice_score"),
    )
