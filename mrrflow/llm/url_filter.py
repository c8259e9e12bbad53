"""Allowing or blocking URLs: site rules first, boosted trees on lexical features for the rest.

A rule names a host and a path start (``example.com/de/``); it covers the host
and its subdomains, and the longest fitting rule wins.  The rules also label the
examples from which gradient-boosted trees learn what blocked URLs look like:
length, depth, digit ratio, entropy, parameters and how often URLs with the same
host suffix are blocked.

Rules list only some of what should be blocked, so URLs without a rule are not taken for
allowed ones.  The trees tell listed URLs from those without a rule, and each half of the hosts is
judged by trees fitted on the other half.  A URL is blocked when they find it nearer to
listed URLs, which they have not seen either, than to the average URL.  So a site with one blocked
section is not blocked as a whole, and nothing is where listed URLs look like all others.  URLs that a
rule allows are exceptions to other rules and teach nothing.

Defined results: a NULL URL, or one without ``://``, has an empty host and path
and fits no rule; where either half of the hosts has no listed URL, or no other, every undecided URL is
allowed; an empty table gives an empty result; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm.text import let, lower_ascii, text_or_empty
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table

# Verdict and host with path start.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SUFFIX_BUCKETS = 1024
MAX_EXAMPLES = 50_000
LEAF_URLS = 20


def host_of(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits, or NULL."""
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    known = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        fields = {"rule": rule, "verdict": verdict, "site": site, "below": f".{site}", "start": slash + start}
        known.append(F.struct(*[F.lit(v).alias(k) for k, v in fields.items()]))

    def fits(r: Column) -> Column:
        return ((host == r["site"]) | host.endswith(r["below"])) & path.startswith(r["start"])

    first = F.get(F.filter(F.array(*known), fits), F.lit(0))
    return let(first, lambda r: F.when(r.isNotNull(), F.struct(r["rule"].alias("rule"), r["verdict"].alias("verdict"))))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is written."""
    length = F.greatest(F.char_length(url), F.lit(1))

    def entropy(u: Column) -> Column:
        share = lambda c: (F.char_length(u) - F.char_length(F.replace(u, c, F.lit("")))) / F.char_length(u)
        return F.aggregate(
            F.array_distinct(F.array_remove(F.split(u, ""), "")), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))
        )

    return {
        "url_length": F.char_length(url),
        "host_length": F.char_length(host),
        "path_depth": F.regexp_count(path, F.lit("/")),
        "host_depth": F.regexp_count(host, F.lit(r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "hyphens": F.regexp_count(host, F.lit("-")),
        "parameters": F.regexp_count(url, F.lit("[?&][^&#]*=")),
        "has_fragment": F.when(F.contains(url, F.lit("#")), 1).otherwise(0),
        "secure": F.when(F.startswith(url, F.lit("https")), 1).otherwise(0),
        "entropy": let(url, entropy),
    }


def judge_urls(
    pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = tuple(SITE_RULES), max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """``pages`` with one struct column ``decision``: host, path, rule, verdict and the trees' ``block_probability``.

    The trees are fitted on at most about ``max_examples`` URLs, picked by a hash of
    the URL; every URL is then scored.
    """
    parsed = pages.select(
        F.struct(*pages.columns).alias("row"), text_or_empty(url).alias("url"), host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
    ).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    described = parsed.select(
        "*",
        F.when(F.col("fit").isNull(), 0.0).when(F.col("fit.verdict") == "block", 1.0).alias("label"),
        F.pmod(F.xxhash64("host", F.lit("half")), F.lit(2)).cast("int").alias("half"),
        F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)).cast("int").alias("suffix"),
        *[c.cast("double").alias(k) for k, c in features.items()],
    )
    counts = described.groupBy("half", "suffix").agg(F.count("label").alias("n"), F.count_if(F.col("label") == 1).alias("listed"))
    by_suffix = {(r["half"], r["suffix"]): (r["n"], r["listed"]) for r in counts.collect()}  # 2 * SUFFIX_BUCKETS rows at most
    scored = _judge_by_trees(described, by_suffix, list(features), max_examples)
    guess = F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")
    decision = F.struct(
        "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", guess).alias("verdict"), "block_probability"
    )
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c != "decision"]
    return scored.select(*kept, decision.alias("decision"))


def _judge_by_trees(described: DataFrame, by_suffix: dict, features: list[str], max_examples: int) -> DataFrame:
    """``described`` with ``block_probability``, each half of the hosts judged by what the other half teaches."""
    total = sum(n for n, _ in by_suffix.values())
    taught = []  # per half: URLs and listed URLs of the other half
    rates = []
    for half in (0, 1):
        other = {suffix: v for (h, suffix), v in by_suffix.items() if h != half}
        taught.append((sum(n for n, _ in other.values()), sum(listed for _, listed in other.values())))
        known = [other.get(i, (0, 0)) for i in range(SUFFIX_BUCKETS)]
        rates += [F.lit(float(listed / (n + 5))) for n, listed in known]
    if any(not 0 < listed < n for n, listed in taught):
        return described.withColumn("block_probability", F.lit(0.0))

    rate = F.get(F.array(*rates), F.col("half") * SUFFIX_BUCKETS + F.col("suffix"))
    ready = VectorAssembler(inputCols=[*features, "suffix_rate"], outputCol="features").transform(described.withColumn("suffix_rate", rate))
    picked = F.pmod(F.xxhash64("url", F.lit("example")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_examples / total))
    examples = ready.where(picked & F.col("label").isNotNull()).select("features", "label", "half")
    examples = publish_table(examples, new_workspace(described.sparkSession, "url-examples"))
    trees = []
    for half in (0, 1):
        boosted = GBTClassifier(maxIter=12, maxDepth=4, maxBins=64, stepSize=0.3, seed=1, minInstancesPerNode=LEAF_URLS)
        boosted = boosted.setPredictionCol(f"guess{half}").setRawPredictionCol(f"raw{half}").setProbabilityCol(f"listed{half}")
        trees.append(boosted.fit(examples.where(F.col("half") != half)))

    def listed_by_other_half(urls: DataFrame) -> DataFrame:
        both = trees[1].transform(trees[0].transform(urls))
        chosen = F.when(F.col("half") == 0, F.col("listed0")).otherwise(F.col("listed1"))
        return both.withColumn("listed", vector_to_array(chosen)[1])

    judged = listed_by_other_half(examples).groupBy("half").agg(F.avg("listed"), F.avg(F.when(F.col("label") == 1, F.col("listed"))))
    average, of_listed = {}, {}
    for half, every, listed in judged.collect():
        average[half], of_listed[half] = every, listed if listed is not None else every

    def nearness(half: int) -> Column:
        if of_listed.get(half, 0.0) - average.get(half, 0.0) < 1e-6:
            return F.lit(0.0)
        return (F.col("listed") - F.lit(average[half])) / F.lit(of_listed[half] - average[half])

    near = F.when(F.col("half") == 0, nearness(0)).otherwise(nearness(1))
    return listed_by_other_half(ready).withColumn("block_probability", F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))
