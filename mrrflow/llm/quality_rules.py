"""Quality rules as weak supervision: rules vote, their reliability is estimated, a posterior decides.

Each rule looks at one statistic of a text and votes *good*, *bad* or abstains.
No rule is trusted outright.  Expectation-maximisation over all documents
estimates how often each vote occurs among good and among bad documents, and a
document stays when its posterior probability of being good is high enough.

The corpus is reduced to the number of documents per combination of votes
(at most 3 ** number of rules rows), so the iterations cost the same at any size.

Defined results: a NULL text is an empty text; an empty text has no words and
fails the length rule; an empty table gives an empty result; rows are judged one
by one, so repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrflow.llm.text import let, text_or_empty, windows, words

REPEAT_WINDOW = 5
# A document stays from this probability of being good; without any vote it has the share of good documents.
KEEP_FROM = 0.8

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for was with as be on are this by from at "
    "der die das und den von zu mit im nicht des auf ist ein eine "
    "de la le les et des en un une du que est pour qui dans "
    "el los las y del se por con una para como"
).split()


@dataclass(frozen=True)
class Rule:
    """``bad`` and ``good`` test the struct of measured statistics; when neither holds the rule abstains."""

    name: str
    bad: Callable[[Column], Column]
    good: Callable[[Column], Column]


RULES = (
    Rule(
        "repeated_passages",
        lambda s: s.n_repeat_words > 0.2 * s.n_words,
        lambda s: (s.n_words >= 50) & (s.n_repeat_words <= 0.02 * s.n_words),
    ),
    Rule("repeated_lines", lambda s: s.n_dup_lines > 0.3 * s.n_lines, lambda s: (s.n_lines >= 4) & (s.n_dup_lines == 0)),
    Rule(
        "symbols",
        lambda s: s.n_symbols > 0.1 * s.n_words,
        lambda s: (s.n_words >= 30) & (s.n_symbols <= 0.01 * s.n_words),
    ),
    Rule(
        "capitals",
        lambda s: s.n_capitals > 0.3 * s.word_chars,
        lambda s: (s.n_words >= 30) & (s.n_capitals < 0.1 * s.word_chars),
    ),
    Rule(
        "exclamations",
        lambda s: s.n_exclamations > 0.2 * s.n_words,
        lambda s: (s.n_words >= 30) & (s.n_exclamations <= 0.02 * s.n_words),
    ),
    Rule(
        "function_words",
        lambda s: (s.n_words >= 20) & (s.n_function_words < 2),
        lambda s: s.n_function_words >= 5,
    ),
    Rule(
        "word_length",
        lambda s: (s.word_chars > 12 * s.n_words) | (s.word_chars < 2 * s.n_words),
        lambda s: s.word_chars.between(3 * s.n_words, 9 * s.n_words),
    ),
)


def repeated_words(items: Column) -> Column:
    """How many words lie in a ``REPEAT_WINDOW``-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes.  Texts without a repeated window, the
    great majority, skip the sort that finds where repeated ones stand.
    """
    hashes = let(
        F.transform(items, lambda x: F.xxhash64(x)),
        lambda w: windows(w, REPEAT_WINDOW, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WINDOW)])),
    )

    def starts(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        repeated = let(placed, lambda s: F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x)))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        whole = F.lit(REPEAT_WINDOW)
        steps = F.transform(at, lambda x, k: F.least(whole, F.coalesce(F.get(at, k + 1) - x, whole)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(starts(h), covered)),
    )


def statistics(text: Column) -> Column:
    """A struct of the statistics of a text that the rules look at."""
    body = text_or_empty(text)
    with_a_word = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def collect(w: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.concat_ws("", w)),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(w),
            "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")),
            "n_exclamations": F.regexp_count(body, F.lit("!")),
            "n_function_words": F.size(F.array_intersect(w, F.array(*map(F.lit, FUNCTION_WORDS)))),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in found.items()])

    return let(words(text), lambda w: let(with_a_word, lambda lines: collect(w, lines)))


def vote(rule: Rule, stats: Column) -> Column:
    """-1 if the rule finds the text bad, 1 if good, 0 if it abstains."""
    return F.when(rule.bad(stats), -1).when(rule.good(stats), 1).otherwise(0)


@dataclass(frozen=True)
class Reliability:
    """``log_odds[rule][vote]`` is what a vote adds to the log-odds of a good document; abstaining adds nothing."""

    prior: float
    log_odds: dict[str, dict[int, float]]

    def posterior(self, vote_of: Callable[[str], Column]) -> Column:
        total = F.lit(self.prior)
        for name, weight in self.log_odds.items():
            total = total + F.when(vote_of(name) == -1, weight[-1]).when(vote_of(name) == 1, weight[1]).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


# Where estimation starts.  A rule hardly ever calls a good document bad, and one bad document seldom breaks
# most rules: the different kinds of junk have little in common.
START_GOOD = {-1: 0.002, 1: 0.998}
START_BAD = {-1: 0.30, 1: 0.70}
START_PRIOR = 0.85


def estimate_reliability(
    measured: DataFrame, stats: str = "stats", rules: Sequence[Rule] = RULES, rounds: int = 100
) -> Reliability:
    """Expectation-maximisation of how often each vote occurs among good and among bad documents.

    Every document counts, through the number of documents per combination of
    votes; only those few counts reach the driver.  A small constant count keeps
    votes that never occur from getting infinite weight.
    """
    names = [r.name for r in rules]
    counted = measured.select(*[vote(r, F.col(stats)).alias(r.name) for r in rules]).groupBy(*names).count()
    groups = [(row["count"], {name: row[name] for name in names}) for row in counted.collect()]
    total = sum(n for n, _ in groups)
    model = _reliability(START_PRIOR, {name: START_GOOD for name in names}, {name: START_BAD for name in names})
    for _ in range(rounds if total else 0):
        good = {name: dict(START_GOOD) for name in names}
        bad = {name: dict(START_BAD) for name in names}
        n_good = 0.0
        for n, cast in groups:
            odds = model.prior + sum(model.log_odds[name].get(cast[name], 0.0) for name in names)
            share = n / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            n_good += share
            for name in names:
                if cast[name]:
                    good[name][cast[name]] += share
                    bad[name][cast[name]] += n - share
        # Shares of all documents, not of the votes cast: a rule that can only complain still tells good from bad.
        for name in names:
            good[name] = {v: x / (n_good + 1) for v, x in good[name].items()}
            bad[name] = {v: x / (total - n_good + 1) for v, x in bad[name].items()}
        before, model = model, _reliability((n_good + START_PRIOR) / (total + 1), good, bad)
        if max(abs(model.log_odds[k][v] - before.log_odds[k][v]) for k in names for v in (-1, 1)) < 1e-3:
            break
    return model


def _reliability(prior: float, good: dict, bad: dict) -> Reliability:
    logs = {k: {v: math.log(max(good[k][v], 1e-9) / max(bad[k][v], 1e-9)) for v in (-1, 1)} for k in good}
    return Reliability(math.log(prior / (1 - prior)), logs)


def judge(measured: DataFrame, model: Reliability, stats: str = "stats", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``measured`` with ``quality_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts no other evidence can save: fewer than 10 words,
    or over a fifth of the words in repeated passages.
    """
    s = F.col(stats)
    by_name = {r.name: vote(r, s) for r in rules}
    failed = (s.n_words < 10) | (100 * s.n_repeat_words > 20 * s.n_words)
    return (
        measured.withColumn("quality_probability", model.posterior(by_name.get))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality_probability") >= KEEP_FROM))
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    measured = docs.select(F.struct(*docs.columns).alias("row"), statistics(F.col(text)).alias("stats"))
    judged = judge(measured, estimate_reliability(measured))
    return judged.where("kept").select("row.*")
