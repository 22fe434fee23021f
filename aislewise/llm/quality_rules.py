"""Weak supervision of document quality: rules vote or abstain, and their reliability is learned from their agreement.

Each rule looks at one measure of a text and votes good or bad, or abstains where the measure says little. Expectation
maximisation over the counts of vote patterns (at most 3 to the number of rules) estimates how often each rule
votes which way on good and on bad documents. A document's verdict is the posterior probability of being good, given
all its votes, instead of having to pass every rule.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.sources.raw import new_work_dir

SPACE = r"[ \x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_marks"]

#: For each rule its measure, and the ranges in which it votes good and bad; elsewhere, and on texts without words, it abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", (0.0, 0.02), (0.1, None)),
    "capitals": ("try_divide(n_capitals, word_chars)", (0.0, 0.15), (0.3, None)),
    "shouts": ("try_divide(n_shouts, n_words)", (0.0, 0.02), (0.1, None)),
    "marks": ("try_divide(n_marks, n_words)", (0.0, 0.3), (0.45, None)),
    "word_length": ("try_divide(word_chars, n_words)", (3.0, 10.0), (15.0, None)),
    "repetition": ("try_divide(n_repeat_words, n_words)", (0.0, 0.1), (0.4, None)),
}


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns ``MEASURES``; own columns of these names are replaced.

    Words are runs of characters other than space and \\t \\n \\v \\f \\r. ``n_repeat_words`` counts the words that lie in a
    three-word window found twice or more in the text, ``n_dup_lines`` the lines with a word that equal an earlier one,
    ``n_marks`` ASCII punctuation. Null and empty texts measure 0.
    """
    # Own columns go by their place until the end, so that their names can't clash with those in between.
    own = {c: f"own_{i}" for i, c in enumerate(documents.columns) if c not in MEASURES}
    documents = documents.select(*(F.col(f"`{c}`").alias(n) for c, n in own.items()))
    text = F.coalesce(F.col(own["text"]), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    split = documents.select("*", F.array_remove(F.split(text, SPACE), "").alias("_words"), lines.alias("_lines"))
    word = lambda i: F.get(F.col("_words"), i)
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)),
    )
    hashed = split.select("*", windows.alias("_windows"))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = hashed.select(
        "*", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered).alias("_ordered")
    )
    hash_at = lambda i: F.get(F.col("_ordered"), i)["h"]
    twice = F.filter(
        "_ordered", lambda x, i: x["h"].eqNullSafe(hash_at(i - 1)) | x["h"].eqNullSafe(hash_at(i + 1))
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    measured = repeated.select(
        *own.values(),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_ordered").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
    )
    return measured.select(*(F.col(n).alias(c) for c, n in own.items()), *MEASURES)


def votes(rules: dict = RULES) -> dict[str, Column]:
    """Each rule's vote on a measured row: 1 good, 0 bad, null where it abstains."""
    within = lambda m, low, high: (m >= low) & (m <= high) if high is not None else m >= low
    return {
        name: F.when(within(F.expr(measure), *bad), 0).when(within(F.expr(measure), *good), 1)
        for name, (measure, good, bad) in rules.items()
    }


def learn_rules(measured: DataFrame, rules: dict = RULES, rounds: int = 100) -> dict:
    """Estimate the share of good documents and each rule's vote rates on good and on bad ones, without labels.

    Spark counts the vote patterns; only those counts, at most 3 to the number of rules, come to the driver. The
    first round takes a document with one vote against it as undecided. An empty table gives even rates.
    """
    patterns = measured.groupBy(*(v.alias(k) for k, v in votes(rules).items())).agg(F.count(F.lit(1)).alias("n")).collect()
    against = [sum(p[k] == 0 for k in rules) for p in patterns]
    good = [0.95 if a == 0 else 0.5 if a == 1 else 0.05 for a in against]
    model: dict = {}
    for _ in range(rounds):
        total = [sum(p.n * x for p, x in zip(patterns, share, strict=True)) for share in (good, [1 - g for g in good])]
        rates = {}
        for k in rules:
            for c, share in enumerate((good, [1 - g for g in good])):
                cast = [sum(p.n * x for p, x in zip(patterns, share, strict=True) if p[k] == vote) for vote in (0, 1)]
                # An abstention says nothing either way.
                rates |= {(k, vote, c): (cast[vote] + 1) / (sum(cast) + 2) for vote in (0, 1)} | {(k, None, c): 1.0}
        before, model = model, {"odds": (total[0] + 1) / (total[1] + 1), "rates": rates}
        good = []
        for p in patterns:
            odds = log(model["odds"]) + sum(log(rates[k, p[k], 0] / rates[k, p[k], 1]) for k in rules)
            good.append(1 / (1 + exp(-max(min(odds, 500), -500))))
        if before and all(abs(r - before["rates"][k]) < 1e-6 for k, r in rates.items()):
            break
    return model


def probability_good(model: dict, cast: dict[str, Column]) -> Column:
    """The posterior probability that a document with these votes is good."""

    def evidence(k: str, vote: Column) -> Column:
        bad, good, none = (log(model["rates"][k, v, 0] / model["rates"][k, v, 1]) for v in (0, 1, None))
        return F.when(vote == 0, bad).when(vote == 1, good).otherwise(none)

    return 1 / (1 + F.exp(-reduce(Column.__add__, (evidence(k, v) for k, v in cast.items()), F.lit(log(model["odds"])))))


def judged(
    documents: DataFrame, least_words: int = 50, most_repeated_percent: int = 50, text: bool = True
) -> DataFrame:
    """``documents`` (without their texts if not ``text``) with ``MEASURES``, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    Texts of fewer than ``least_words`` words, null ones among them, or with more than ``most_repeated_percent`` percent of
    words in repeated windows fail outright; of the others, those more likely good than bad are kept. Own
    columns of the new names are replaced; every row stays.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "quality-rules")
    measured = text_measures(documents.drop("base_failed", "quality", "kept"))
    (measured if text else measured.drop("text")).write.parquet(work)
    measured = spark.read.parquet(work)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", probability_good(learn_rules(measured.where(~failed)), votes()))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )
