"""Quality rules by weak supervision: each rule votes for good or bad or abstains, and none can reject a text alone.

The accuracy of every rule is estimated without labels by expectation-maximisation
over the counts of vote patterns, of which there are at most ``3 ** rules`` whatever
the size of the corpus. The estimates become weights, and a text is kept if the
posterior probability of good quality is at least one half. Texts with under 20 words
or with over 30 % of their words in repeated passages fail beforehand.

All texts are measured with SQL functions in one pass. Null texts have no words, so
they fail; rows with equal ids are judged separately.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.texts import written

WINDOW_WORDS = 8
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of ``width`` words that occur at least twice in the text."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def positions(pairs: Column) -> Column:
        twice = F.filter(
            pairs, lambda p, k: p["h"].eqNullSafe(F.get(pairs, k - 1)["h"]) | p["h"].eqNullSafe(F.get(pairs, k + 1)["h"])
        )
        return F.array_sort(F.transform(twice, lambda p: p["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(pairs, positions), covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda k: F.xxhash64(F.slice(words, k, width)))
    return F.when(F.size(words) <= width, 0).otherwise(_let(windows, count))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules look at."""
    text = F.coalesce("text", F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("bigint").alias("n_distinct_words"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("bigint").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))

    words = F.filter(F.split(text, _WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _let(words, of_words).alias("w"),
        _let(lines, of_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[.!?]")).cast("bigint").alias("n_stops"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("bigint").alias("n_letters"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals", "n_stops", "n_letters")


def votes() -> dict[str, Column]:
    """The rules: -1 for bad, 1 for good, 0 to abstain. Most only notice faults.

    How often a rule is silent on good and on bad texts is estimated like its votes, so silence counts for what it is worth.
    """

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0))

    def fault(found: Column) -> Column:
        return F.when(found, -1).otherwise(0)

    letters, stops = per("n_letters", "word_chars"), per("n_stops", "n_words")
    return {
        "letters": F.when(letters < 0.75, -1).otherwise(1),
        "sentences": F.when(stops > 1, -1).otherwise(1),
        "symbols": fault(per("n_symbols", "n_words") > 0.2),
        "capitals": fault(per("n_capitals", "word_chars") > 0.4),
        "vocabulary": fault(per("n_distinct_words", "n_words") < 0.15),
        "repetition": fault(per("n_repeat_words", "n_words") > 0.2),
        "lines": fault(per("n_dup_lines", "n_lines") > 0.3),
        "word_length": fault(~per("word_chars", "n_words").between(2, 15)),
    }


def fit_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of good quality before any vote, and what each rule's vote adds to them.

    ``patterns`` are vote patterns with their number of texts. Starts from the guess that
    a text with any vote against it is bad, then alternates between posteriors and vote
    frequencies per class. A vote never counts against its own direction.
    """
    if not patterns:
        return 0.0, []
    rules = range(len(patterns[0][0]))
    good = [0.1 if -1 in p else 0.9 for p, _ in patterns]
    for _ in range(rounds):
        total = [1.0 + sum(n * (q if y else 1 - q) for (_, n), q in zip(patterns, good, strict=True)) for y in (0, 1)]
        weights = []
        for j in rules:
            share = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for (p, n), q in zip(patterns, good, strict=True):
                share[p[j]][0] += n * (1 - q)
                share[p[j]][1] += n * q
            found = {v: math.log(b / (total[1] + 2)) - math.log(a / (total[0] + 2)) for v, (a, b) in share.items()}
            weights.append({-1: min(found[-1], 0.0), 0: found[0] if share[0] != [1.0, 1.0] else 0.0, 1: max(found[1], 0.0)})
        prior = math.log(total[1] / total[0])
        good = [1 / (1 + math.exp(-max(-35.0, min(35.0, prior + sum(w[v] for w, v in zip(weights, p, strict=True)))))) for p, _ in patterns]
    return prior, weights


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed, kept and the posterior probability of good quality of every document."""
    measured = written(text_measures(docs), "text-measures")
    rules = votes()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Texts that fail anyway would only teach the rules what those look like.
    counts = measured.where(~failed).select(*[rule.alias(name) for name, rule in rules.items()]).groupBy(*rules).count().collect()
    prior, weights = fit_weights([(tuple(row)[:-1], row["count"]) for row in counts])
    odds = F.lit(prior)
    for rule, weight in zip(rules.values(), weights, strict=False):
        odds = odds + F.when(rule == 1, weight[1]).when(rule == -1, weight[-1]).otherwise(weight[0])
    posterior = 1 / (1 + F.exp(-odds))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (posterior >= 0.5)).alias("kept"), posterior.alias("probability"),
    )
