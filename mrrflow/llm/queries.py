"""The corpus operators applied to whole tables of a corpus folder.

Each function takes ``(spark, corpus_dir)`` and returns one DataFrame; the
folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrflow.llm import decontaminate, language_model, licenses, mixing, packing, quality_classifier, ranked_search, sharding, simhash, toxicity, url_filter
from mrrflow.llm import quality_rules as rules
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def judge_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's rule statistics and whether the weighed votes keep it."""
    docs = table(spark, corpus_dir, "documents")
    measured = publish_table(
        docs.select("doc_id", rules.statistics(F.col("text")).alias("stats")), new_workspace(spark, "rule-statistics")
    )
    judged = rules.judge(measured, rules.estimate_reliability(measured))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"stats.{c}") for c in shown], "base_failed", "kept", "quality_probability")


def scan_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's licence phrases, their places, and the labels of all notices it carries."""
    found = licenses.find_licenses(table(spark, corpus_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "license.n_words",
        F.col("license.n_places").alias("n_base"),
        "license.first_word",
        "license.last_word",
        F.concat_ws(",", "license.phrase_labels").alias("base_labels"),
        F.concat_ws(",", "license.labels").alias("labels"),
        "license.score",
    )


def filter_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every page's host, path, fitting site rule and verdict."""
    judged = url_filter.judge_urls(table(spark, corpus_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "decision.*")


def find_benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of windows shared."""
    return decontaminate.find_leaks(table(spark, corpus_dir, "documents"), table(spark, corpus_dir, "benchmark"))


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def classify_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's toxicity score; fold 1 of 3 is held out from learning."""
    docs, labels = table(spark, corpus_dir, "documents"), table(spark, corpus_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, fold(3) != 1)
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def classify_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's quality score; fold 0 of 5 is held out from learning."""
    docs, labels = table(spark, corpus_dir, "documents"), table(spark, corpus_dir, "labels")
    trees = quality_classifier.fit_quality(docs, labels, fold(5) != 0)
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_classifier.quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mix_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's size and the words a weighted mix of all sources takes of it."""
    sized, sizes, targets, shares = mixing.plan_by_source(table(spark, corpus_dir, "documents"))
    rows = [(s, sizes[s], float(targets[s])) for s in sizes]
    known = F.broadcast(spark.createDataFrame(rows, "_source string, source_size long, target double"))  # a row per source
    taken = mixing.with_copies(sized, shares, F.col("sources"), F.col("place"))
    return taken.join(known, F.col("sources")[0].eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def place_on_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's slot and shard."""
    return sharding.place(table(spark, corpus_dir, "documents").select("doc_id"))


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.find_near_duplicates(table(spark, corpus_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def score_language_model(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's log10 probability; fold 0 of 10 is held out from learning."""
    scored = language_model.score_texts(table(spark, corpus_dir, "documents"), fold(10) != 0)
    return scored.select("doc_id", (~F.col("teaches")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every piece of every tokenized document, with its checksum and its place in a training sequence."""
    pieces = packing.cut_documents(table(spark, corpus_dir, "documents"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim)


def rank_for_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    return ranked_search.rank_documents(table(spark, corpus_dir, "documents"), table(spark, corpus_dir, "benchmark"))
