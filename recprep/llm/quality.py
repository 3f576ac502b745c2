"""Judge text quality by rules that vote, weighted by how often they are right.

Each rule votes good (1), bad (-1) or abstains (0). Expectation-maximisation
over the votes of the whole corpus estimates every rule's accuracy without
labels, and a document is kept if its posterior probability of being good is
at least one half. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.common import settle
from recprep.sources.tables import read_table

WORD = r"[^\\x20\\x09-\\x0D]+"
#: Votes by name; a rule abstains where neither share settles the matter.
RULES = {
    "symbols": "CASE WHEN n_symbols > 0.1 * n_words THEN -1 WHEN n_symbols <= 0.01 * n_words THEN 1 ELSE 0 END",
    "repeated_lines": "CASE WHEN n_dup_lines > 0.3 * n_lines THEN -1 WHEN n_dup_lines <= 0.1 * n_lines THEN 1 ELSE 0 END",
    "repeated_words": "CASE WHEN n_repeat_words > 0.3 * n_words THEN -1 WHEN n_repeat_words <= 0.1 * n_words THEN 1 ELSE 0 END",
    "word_length": "CASE WHEN word_chars < 3 * n_words OR word_chars > 10 * n_words THEN -1"
                   " WHEN word_chars BETWEEN 4 * n_words AND 7 * n_words THEN 1 ELSE 0 END",
}
#: Least share of good rows that a voting rule calls good.
LEAST_RIGHT = 0.99
#: Three-word windows in order of their fingerprint, with their places.
_SORTED = "sort_array(transform(windows, (h, i) -> struct(h, i)))"
_REPEATED = """sort_array(filter(transform(sorted, (x, j) -> IF(
    x.h <=> get(sorted, j - 1).h OR x.h <=> get(sorted, j + 1).h, x.i, NULL)), i -> i IS NOT NULL))"""
_COVERED = """aggregate(transform(repeated, (p, j) -> least(3, coalesce(get(repeated, j + 1), p + 3) - p)),
    0L, (total, n) -> total + n)"""


def measure(docs: DataFrame) -> DataFrame:
    """Counts over ``docs(doc_id, text)`` on which the rules vote.

    NULL and empty texts count nothing.
    """
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", F.expr(f"regexp_extract_all(text, '{WORD}', 0)"))
        .withColumn("lines", F.expr("filter(split(text, '\\n', -1), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
        .withColumn("windows", F.expr(
            "IF(size(words) < 3, array(), transform(sequence(0, size(words) - 3),"
            " i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))))"))
        .withColumn("sorted", F.expr(
            f"IF(size(array_distinct(windows)) = size(windows), array(), {_SORTED})"))
        .withColumn("repeated", F.expr(_REPEATED))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", " \t\n\v\f\r", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.expr("size(lines) - size(array_distinct(lines))").cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
        )
    )


def fit_accuracies(votes: DataFrame, rules: list[str], rounds: int = 50) -> dict[str, list[float]]:
    """Estimate from votes alone how common good rows are and how right each rule is.

    A rule has two accuracies: how often it says good of good rows and bad of
    bad rows, when it votes. There are at most 3 ** rules different vote
    patterns, so the corpus is first counted by pattern, and all rounds run in
    one expression over those. Rules are made to speak against a text only
    with good reason, so at most one good row in a hundred may be called bad;
    they start as finding half of the bad ones. An empty table gives these values.
    """
    patterns = votes.groupBy(*rules).agg(F.count("*").cast("double").alias("n"))
    state = ", ".join(["0.5D"] + [f"{LEAST_RIGHT}D, 0.5D"] * len(rules))
    odds = " + ".join(["ln(s[0] / (1 - s[0]))"] + [
        f"CASE p.{r} WHEN 1 THEN ln(s[{i}] / (1 - s[{i + 1}])) WHEN -1 THEN ln((1 - s[{i}]) / s[{i + 1}]) ELSE 0 END"
        for i, r in zip(range(1, 2 * len(rules), 2), rules, strict=True)])
    posterior = f"transform(patterns, p -> 1 / (1 + exp(-({odds}))))"
    summed = "aggregate(zip_with(patterns, good, (p, g) -> CAST({} AS DOUBLE)), 0D, (t, x) -> t + x)"
    # One imagined row of each kind keeps every share between 0 and 1.
    share = "(" + summed + " + 1) / (" + summed + " + 2)"
    shares = [share.format("p.n * g", "p.n")]
    for rule in rules:
        on_good = share.format(f"IF(p.{rule} = 1, p.n * g, 0)", f"abs(p.{rule}) * p.n * g")
        shares.append(f"greatest({LEAST_RIGHT}D, {on_good})")
        shares.append(share.format(f"IF(p.{rule} = -1, p.n * (1 - g), 0)", f"abs(p.{rule}) * p.n * (1 - g)"))
    update = f"transform(array({posterior}), good -> array({', '.join(shares)}))[0]"
    fitted = patterns.agg(F.collect_list(F.struct(*rules, "n")).alias("patterns")).select(
        F.expr(f"IF(size(patterns) = 0, array({state}),"
               f" aggregate(sequence(1, {rounds}), array({state}), (s, i) -> {update}))").alias("state"))
    values = fitted.first()["state"]
    return {"good": values[:1]} | {r: values[i:i + 2] for i, r in zip(range(1, len(values), 2), rules, strict=True)}


def posterior_log_odds(accuracies: dict[str, list[float]]) -> Column:
    """Log odds that a row is good, given its votes."""
    (good,) = accuracies["good"]
    odds = F.lit(math.log(good / (1 - good)))
    for rule, shares in accuracies.items():
        if rule != "good":
            on_good, on_bad = shares
            odds += F.when(F.col(rule) == 1, math.log(on_good / (1 - on_bad))).when(
                F.col(rule) == -1, math.log((1 - on_good) / on_bad)).otherwise(0.0)
    return odds


def judge(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures, votes and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed`` holds for texts under ``min_words`` words and for those
    with more than ``max_repeat_percent`` of their words in repeated
    three-word windows. ``kept`` is false for these, and otherwise says
    whether ``quality``, the posterior probability, reaches one half. NULL and
    empty texts fail. Other columns are ignored; repeated rows are judged
    alike. Accuracies are learnt from the texts that pass the two fixed limits,
    since those are the ones that votes decide.
    """
    votes = settle(measure(docs).select("*", *[F.expr(rule).alias(name) for name, rule in RULES.items()]))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    odds = posterior_log_odds(fit_accuracies(votes.filter(~failed), list(RULES)))
    return votes.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")
