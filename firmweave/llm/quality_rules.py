"""Filter documents using quality rules calibrated to bound the false rejection rate.

Two fixed base rules are applied first: a document must have at least 50 words, and at most half of them may be in
repeated word trigrams. The cutoffs for the other rules are calibrated on labels, following Learn then Test
(Angelopoulos et al., 2021):

1. A quarter of the labelled documents is used to fit one cutoff per rule that best separates bad from good.
2. The rest are the holdout set. In each stratum, the cutoffs are scaled by decreasing *slack* factors, and an exact
   binomial test checks whether their combined false rejection rate is within the limit.
3. Each stratum gets the smallest slack that passes. Fixed-sequence testing needs no multiple-testing correction, and
   the error probability is split equally across strata (Bonferroni), so the guarantee holds for all simultaneously.

Everything runs as built-in expressions. The texts are read once and never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    count_if,
    crc32,
    desc,
    exp,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lead,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from firmweave.operators.skew import skew_join
from firmweave.settings import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Step size between candidate cutoffs for each calibrated signal. Higher signal values mean lower quality.
RULE_STEPS = {
    "symbol_share": 0.005,
    "upper_case_share": 0.005,
    "dup_line_share": 0.005,
    "repeat_word_share": 0.005,
    "mean_word_length": 0.1,
}
# Cost of rejecting a good document when fitting cutoffs, relative to a gain of 1 for rejecting a bad one.
FALSE_REJECTION_COST = 20
# Candidate multipliers for relaxing the proposed cutoffs in each stratum.
SLACKS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0)
# Broadcast the slack table if it has at most this many strata.
MAX_BROADCAST_STRATA = 100_000


def risk_controlled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and filter result, calibrated to at most 5% false rejections per language."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_quality_rules(documents, labels).drop("text_crc")


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Apply the base rules and the rules calibrated on the labels.

    Returns one row per input row: ``doc_id``, the five base counts, ``base_failed``, ``kept``, ``failed_rules`` (the
    calibrated rules it violates), its stratum's ``slack``, and ``text_crc`` (the checksum of its text).

    A null text has no words, and null strata form a stratum of their own. A stratum with too few labels to pass a test
    gets a null slack, so only the base rules apply to it. Null labels are ignored, a document with multiple labels is
    good if any of them is good, and duplicate rows count once in calibration. Long texts are not truncated, empty
    input produces no rows, and extra columns are ignored.

    Args:
        documents: Rows with ``doc_id``, ``text`` and the stratum column.
        labels: Rows with ``doc_id`` and ``quality`` (1 means good) for a random sample of the documents.
        stratum_column: The column to stratify by. The guarantee holds within each stratum.
        max_false_rejection: Maximum rejection rate among good documents that pass the base rules.
        error_probability: Maximum probability, over the label sample, that any stratum exceeds that rate.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 1):
        raise ValueError(
            "max_false_rejection and error_probability must lie between 0 and 1"
        )
    ensure_checkpoint_dir(documents.sparkSession)

    # Wrap the stratum in a struct to make the join key null-safe.
    stratum = struct(col(stratum_column).alias("value"))
    signals = (
        with_quality_signals(
            documents.select("doc_id", "text", stratum.alias("stratum"))
        )
        .drop("text")
        .checkpoint()
    )

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("quality").cast("int") == 1).alias("good"))
        .dropna()
    )
    labelled = (
        signals.filter(~col("base_failed"))
        .select("doc_id", "stratum", *RULE_STEPS)
        .join(doc_labels, "doc_id")
        .distinct()
        .checkpoint()
    )
    is_train = pmod(xxhash64("doc_id"), lit(4)) == 0
    cutoffs = propose_cutoffs(labelled.filter(is_train))
    slacks = certify_slacks(
        labelled.filter(~is_train), cutoffs, max_false_rejection, error_probability
    ).checkpoint()
    if slacks.count() <= MAX_BROADCAST_STRATA:
        slacks = broadcast(slacks)

    violations = [
        when(col(rule) / cutoff > col("slack"), rule)
        for rule, cutoff in cutoffs.items()
    ]
    return (
        skew_join(signals, slacks, "stratum", "left")
        .withColumn("failed_rules", concat_ws(",", *violations))
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "failed_rules",
            "slack",
            "text_crc",
        )
    )


def with_quality_signals(documents: DataFrame) -> DataFrame:
    """Add the base counts, ``base_failed`` and the rule signals. Signals are null if ``text`` has no words."""
    text = coalesce("text", lit(""))

    # Sorting a text's word trigrams makes duplicates adjacent.
    def build_trigram(word, position):
        content = concat_ws(
            " ", word, get("words", position + 1), get("words", position + 2)
        )
        return struct(content.alias("content"), position.alias("place"))

    def has_adjacent_duplicate(trigram, index):
        previous = get("windows", index - 1)
        following = get("windows", index + 1)
        return (trigram["content"] == previous["content"]) | (
            trigram["content"] == following["content"]
        )

    trigram_starts = F.slice("words", 1, greatest(array_size("words") - 2, lit(0)))
    duplicates = F.filter("windows", has_adjacent_duplicate)
    dup_positions = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram["place"], trigram["place"] + 2)
        )
    )
    counts = {
        "n_words": array_size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_upper_case": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": array_size("lines"),
        "n_dup_lines": array_size("lines") - array_size(array_distinct("lines")),
        "n_repeat_words": array_size(array_distinct(dup_positions)),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        documents.withColumns(
            {
                "text_crc": crc32(text),
                "words": regexp_extract_all(text, lit(r"\S+"), 0),
                "lines": F.filter(
                    split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
                ),
            }
        )
        .withColumn("windows", sort_array(transform(trigram_starts, build_trigram)))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumns(
            {
                "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
                "symbol_share": try_divide("n_symbols", "word_chars"),
                "upper_case_share": try_divide("n_upper_case", "word_chars"),
                "dup_line_share": try_divide("n_dup_lines", "n_lines"),
                "repeat_word_share": try_divide("n_repeat_words", "n_words"),
                "mean_word_length": try_divide("word_chars", "n_words"),
            }
        )
        .drop("words", "lines", "windows", "n_upper_case", "n_lines")
    )


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the cutoff that maximizes each rule's gain, omitting rules with no positive gain.

    Cutoffs lie midway between adjacent non-empty bins. Ties go to the highest, which rejects the fewest documents.
    """
    bins = array(
        *[
            struct(
                lit(rule).alias("rule"),
                lit(step).alias("step"),
                floor(col(rule) / step).alias("level"),
            )
            for rule, step in RULE_STEPS.items()
        ]
    )
    level_desc_window = Window.partitionBy("rule").orderBy(desc("level"))
    best_cutoffs = (
        labelled.select("good", inline(bins))
        .groupBy("rule", "step", "level")
        .agg(F.sum(when(col("good"), -FALSE_REJECTION_COST).otherwise(1)).alias("gain"))
        .withColumns(
            {
                "gain": F.sum("gain").over(level_desc_window),
                "cutoff": (col("level") + lead("level").over(level_desc_window) + 1)
                / 2
                * col("step"),
            }
        )
        .filter((col("gain") > 0) & col("cutoff").isNotNull())
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"])
    )
    return dict(sorted(best_cutoffs.collect()))


def certify_slacks(
    holdout: DataFrame,
    cutoffs: dict[str, float],
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return the smallest ``slack`` that passes the binomial test per ``stratum``, omitting strata where none does."""
    max_ratio = array_max(
        array(lit(0.0), *[col(rule) / cutoff for rule, cutoff in cutoffs.items()])
    )
    trials = [
        struct(lit(slack).alias("slack"), count_if(max_ratio > slack).alias("rejected"))
        for slack in SLACKS
    ]
    strata = (
        holdout.filter(col("good"))
        .groupBy("stratum")
        .agg(F.count("*").alias("good_documents"), array(*trials).alias("trials"))
    )
    corrected_alpha = error_probability / max(1, strata.count())

    # Rejections never decrease as slack shrinks, so the minimum passing slack matches fixed-sequence testing.
    return (
        strata.select("stratum", "good_documents", inline("trials"))
        .filter(
            binomial_cdf(col("rejected"), col("good_documents"), max_false_rejection)
            <= corrected_alpha
        )
        .groupBy("stratum")
        .agg(F.min("slack").alias("slack"))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, ``P(X <= successes)``, summing in log space to avoid underflow."""
    log_odds = math.log(probability / (1 - probability))
    log_prob_zero = trials * math.log1p(-probability)

    def add_term(acc, k):
        log_term = acc["term"] + log((trials - k + 1) / k) + log_odds
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    success_counts = when(successes > 0, sequence(lit(1), successes)).otherwise(array())
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(success_counts, initial, add_term, lambda acc: exp(acc["total"]))
