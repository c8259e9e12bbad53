"""Finding benchmark items in training texts, also when their numbers, names or units were changed.

Texts are brought to a template: numbers, units after numbers and names become
typed placeholders, other words are lower-cased, punctuation goes.  A capital that
opens a sentence may begin a name or not, so windows with one are read both ways.
Windows of template words are hash-joined with those of the benchmark that hold more than placeholders; an item
shorter than a window is one window of its own length.  An item counts as
leaked when a text follows it, at one alignment, over as many windows as a
passage of ``PASSAGE`` words has (or the whole item, if shorter), and changed names
are consistent within the shared windows: one name always stands for the same other name.  Numbers may change
independently of each other, as equal ones often part when a question gets new values.

Defined results: NULL or empty texts and items match nothing; a passage with fewer
than ``SAME_WORDS`` words equal in text and item is no leak, since placeholders alone
match by chance, so items of fewer words match nothing; repeated items each match;
empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm.text import let, text_or_empty, windows
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

WINDOW = 8
PASSAGE = 13
SAME_WORDS = 3
# Tables of up to this many rows (of a few numbers each) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Units that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons ml l litre "
    "litres liter liters second seconds minute minutes hour hours day days week weeks month months year years dollar "
    "dollars euro euros cent cents percent degrees mph kmh"
).split()
OPENING, NAME, NUMBER, UNIT = "\x01", "\x02", "\x03", "\x04"
# Words that begin no name, with or without a capital.
NO_NAMES = (
    "an the this that these those and or but if when while after before because since although as at by for from in into of "
    "on to with is are was were do does did can could should would has have had he she it we they you his her its our their "
    "your my what which who whom whose where why how there here then each every all some no not"
).split()
NAME_START = rf"(?!(?:{'|'.join(w.capitalize() for w in NO_NAMES)})(?![\p{{L}}\p{{N}}]))\p{{Lu}}\p{{Ll}}"


def plain_words(text: Column) -> Column:
    """The words of a text joined by single spaces; ``OPENING`` marks a capital that may only start a sentence."""
    body = F.regexp_replace(text_or_empty(text), r"[\x01-\x04]", " ")
    start = r"(^\P{L}*+|[.!?:][^\p{L}\s]*+\s\P{L}*+|\n\P{L}*+)"
    marked = F.regexp_replace(body, rf"{start}({NAME_START})", f"$1{OPENING}$2")
    return F.trim(F.regexp_replace(marked, r"(?:[^\p{L}\p{N}\x01.,]|[.,](?!\p{N})|(?<!\p{N})[.,])+", " "))


def template(plain: Column) -> Column:
    """``plain_words`` with typed placeholders, word for word; words marked ``OPENING`` stay marked."""
    named = F.regexp_replace(plain, rf"(?<![^ ]){NAME_START}[^ ]*", NAME)
    measured = F.regexp_replace(named, rf"(?<![^ ])\p{{N}}[^ ]* (?:{'|'.join(UNITS)})(?![^ ])", f"{NUMBER} {UNIT}")
    return F.lower(F.regexp_replace(measured, r"(?<![^ ])\p{N}[^ ]*", NUMBER))


def window_hashes(templated: Column, size: int, with_words: bool = False) -> Column:
    """``at`` and a 64-bit ``hash`` of each window of ``size`` template words.

    Windows with words marked ``OPENING`` are there twice: with the words themselves, and with names in their place.
    ``with_words`` leaves out windows of placeholders alone, which match in any table of numbers.
    """
    placeholders = F.array(*[F.xxhash64(F.lit(p)) for p in (NAME, NUMBER, UNIT)])

    def telling(found: Column, h: Column) -> Column:
        if not with_words:
            return found
        return F.filter(found, lambda w: F.exists(F.slice(h, w["at"] + 1, size), lambda x: ~F.array_contains(placeholders, x)))

    def hashed(t: Column) -> Column:
        return F.transform(F.split(t, " "), lambda w: F.xxhash64(w))

    def window(h: Column, i: Column) -> Column:
        return F.struct(i.alias("at"), F.xxhash64(*[F.get(h, i + k) for k in range(size)]).alias("hash"))

    def with_names(names: Column, opening: Column) -> Column:
        last = F.size(names) - size
        near = F.transform(opening, lambda i: F.sequence(F.greatest(i - size + 1, F.lit(0)), F.least(i, last)))
        starts = F.when(last >= 0, F.array_distinct(F.flatten(near))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: window(names, i))

    def both(words: Column, names: Column) -> Column:
        opening = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) != F.get(names, i))
        return F.concat(telling(windows(words, size, lambda i: window(words, i)), words), telling(with_names(names, opening), names))

    as_words = hashed(F.replace(templated, F.lit(OPENING), F.lit("")))
    as_names = hashed(F.regexp_replace(templated, f"{OPENING}[^ ]*", NAME))
    return let(as_words, lambda w: let(as_names, lambda n: both(w, n)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text and benchmark item found in it: the text's id, ``item_id`` and ``n_windows``, the windows shared.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    plain = plain_words(F.col("text"))
    items = benchmark.select("item_id", plain.alias("item_plain")).withColumn("item_template", template(F.col("item_plain")))
    n_words = F.size(F.split("item_template", " "))
    by_size = F.lit(None)
    for size in range(SAME_WORDS, WINDOW + 1):
        by_size = F.when(F.least(n_words, F.lit(WINDOW)) == size, window_hashes(F.col("item_template"), size, with_words=True)).otherwise(by_size)
    found = items.select("item_id", F.least(n_words, F.lit(WINDOW)).alias("size"), by_size.alias("found"))
    item_windows = found.select(
        "item_id", "size", F.size(F.array_distinct("found.at")).alias("item_windows"), F.inline("found").alias("item_at", "hash")
    )
    item_windows = publish_table(item_windows, new_workspace(spark, "benchmark-windows"))
    sizes = [r["size"] for r in item_windows.select("size").distinct().collect()] or [WINDOW]

    templated = template(plain_words(F.col(text)))
    hashes = let(templated, lambda t: F.concat(*[window_hashes(t, size) for size in sizes]))
    doc_windows = docs.select(F.col(doc_id).alias("doc"), F.inline(hashes).alias("at", "hash"))
    shared = doc_windows.join(_broadcast_if_small(item_windows), "hash")
    aligned = (
        shared.groupBy("doc", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("matched"),
            F.max("size").alias("size"),
            F.max("item_windows").alias("item_windows"),
        )
        .withColumn("n_windows", F.size("matched").cast("long"))
        .where(F.col("n_windows") >= F.least(F.lit(PASSAGE - WINDOW + 1), F.col("item_windows")))
    )
    aligned = publish_table(aligned, new_workspace(spark, "benchmark-alignments"))

    suspects = _broadcast_if_small(aligned.select("doc").distinct())
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(suspects, "doc", "left_semi")
    texts = texts.select("doc", plain.alias("plain"))
    compared = (
        texts.join(_broadcast_if_small(aligned), "doc")
        .join(items, "item_id")
        .where(_consistent_names(F.col("plain"), F.col("item_plain"), F.col("item_template")))
    )
    return compared.groupBy(F.col("doc").alias(doc_id), "item_id").agg(F.max("n_windows").alias("n_windows"))


def _consistent_names(plain: Column, item_plain: Column, item_template: Column) -> Column:
    """Whether the item's names and the text's map one to one within the shared windows, and enough words are equal."""
    places = F.array_distinct(F.flatten(F.transform("matched", lambda at: F.sequence(at, at + F.col("size") - 1))))

    def pairs(doc: Column, item: Column, slots: Column) -> Column:
        return F.transform(
            places,
            lambda i: F.struct(
                F.get(slots, i).alias("slot"), F.get(item, i).alias("item"), F.get(doc, i + F.col("shift")).alias("doc")
            ),
        )

    def split(words: Column) -> Column:
        return F.split(F.lower(F.replace(words, F.lit(OPENING), F.lit(""))), " ")

    found = let(
        split(plain),
        lambda doc: let(split(item_plain), lambda item: let(F.split(item_template, " "), lambda t: pairs(doc, item, t))),
    )

    def one_to_one(p: Column) -> Column:
        both = F.size(F.array_distinct(p))
        return (F.size(F.array_distinct(F.transform(p, lambda x: x["item"]))) == both) & (
            F.size(F.array_distinct(F.transform(p, lambda x: x["doc"]))) == both
        )

    def consistent(p: Column) -> Column:
        names = F.filter(p, lambda x: (x["slot"] == NAME) | x["slot"].startswith(OPENING))
        same = F.size(F.filter(p, lambda x: x["item"] == x["doc"]))
        return (same >= SAME_WORDS) & let(F.transform(names, lambda x: F.struct(x["item"], x["doc"])), one_to_one)

    return let(found, consistent)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with their columns unchanged."""
    leaking = publish_table(
        find_leaks(docs, benchmark, doc_id, text).select(F.col(doc_id).alias("_leaking")).distinct(),
        new_workspace(docs.sparkSession, "leaking-documents"),
    )
    return docs.join(_broadcast_if_small(leaking), docs[doc_id] == F.col("_leaking"), "left_anti")
