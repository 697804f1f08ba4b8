"""Tests for the quality rules and language identification."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from firmweave.llm import language_id, quality_rules
from tests.llm.corpus import make_documents_df, sort_rows, make_random_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def test_base_counts_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n \n",
        "a",
        "a a a",
        "a a a a",
        "x\ny\nx\n\n\nx\r\nx ",
        "#*$%&|<>!",
        "é 😀\x1c b\x0bc\x85",
    ]
    texts += [
        make_random_text(1, 49),
        make_random_text(1, 50),
        make_random_text(2, 30_000),
    ]
    texts += [
        f"{make_random_text(3, 25)} {make_random_text(4, n_filler_words)} {make_random_text(3, 25)}"
        for n_filler_words in (49, 50)
    ]
    texts += ["".join(rng.choices("ab# \n\t", k=150)) for _ in range(30)]
    rows = [
        *enumerate(texts),
        (None, make_random_text(5, 60)),
        (3, "a"),
        (3, make_random_text(6, 60)),
    ]

    documents_df = make_documents_df(
        spark, rows, lang="en", words=1, kept="x", stratum=2, slack="x", n_words="x"
    )
    actual = (
        quality_rules.apply_quality_rules(documents_df, make_labels_df(spark, []))
        .select(*BASE_COLUMNS, ~col("kept"))
        .collect()
    )
    expected = [
        (doc_id, *reference_base_counts(text), reference_base_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 1),
        (0, 90),
        (3, 40),
        (40, 40),
        (20, 1_000),
        (60, 1_000),
        (700, 16_000),
    ]
    trials_df = spark.createDataFrame(pa.table(list(zip(*cases)), names=["k", "n"]))
    for k, n, probability in trials_df.withColumn(
        "p", quality_rules.binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert probability == pytest.approx(float(expected), rel=1e-9, abs=0)


def test_selects_smallest_certifiable_slack_per_stratum(spark):
    # With three strata, each test needs a p-value of at most 0.05 / 3, which takes 80 good documents with none rejected.
    symbol_shares = {
        "clear": [0.05] * 80,
        "few": [0.05] * 79,
        "noisy": [0.05] * 900 + [0.12] * 80 + [0.4] * 20,
    }
    rows = [
        {"stratum": stratum, "symbol_share": share, "good": True}
        for stratum in symbol_shares
        for share in symbol_shares[stratum]
    ]
    holdout_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    slacks_df = quality_rules.certify_slacks(
        holdout_df, {"symbol_share": 0.1}, 0.05, 0.05
    )
    assert dict(slacks_df.collect()) == {"clear": 1.0, "noisy": 1.25}


def test_proposed_cutoffs_maximize_score_and_break_ties_by_loosest_cutoff(spark):
    rng = random.Random(1)
    steps = quality_rules.RULE_STEPS
    random_rows = [(True, rng.randrange(30)) for _ in range(60)] + [
        (False, rng.randrange(20, 90)) for _ in range(400)
    ]
    tied_rows = [(True, 0), *[(False, 10)] * 20, (True, 20), (False, 30)]
    for rows in (random_rows, tied_rows):
        distinct_levels = sorted({level for _, level in rows})
        scored_cutoffs = [
            (
                sum(-20 if is_good else 1 for is_good, level in rows if level >= upper),
                (lower + upper + 1) / 2,
            )
            for lower, upper in zip(distinct_levels, distinct_levels[1:])
        ]
        labelled_rows = [
            {"good": is_good} | {rule: (level + 0.5) * steps[rule] for rule in steps}
            for is_good, level in rows
        ]
        cutoffs = quality_rules.propose_cutoffs(
            spark.createDataFrame(pa.Table.from_pylist(labelled_rows))
        )
        assert cutoffs == pytest.approx(
            {rule: max(scored_cutoffs)[1] * step for rule, step in steps.items()}
        )
    assert max(scored_cutoffs) == (1, 25.5) and (1, 5.5) in scored_cutoffs


def test_drops_low_quality_and_keeps_unlabelled_good_documents_per_stratum(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(9_000):
        lang, is_good = (
            rng.choices(["en", None, "math", "rare"], [60, 20, 19.5, 0.5])[0],
            rng.random() < 0.8,
        )
        n_symbols = (
            rng.randrange(60 if lang == "math" else 10)
            if is_good
            else rng.randrange(150, 300)
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": f"{make_random_text(doc_id, 60)} {'#' * n_symbols}",
                "lang": lang,
                "good": is_good,
            }
        )
    labels = [(row["doc_id"], int(row["good"])) for row in rows[::2]] + [
        (None, 1),
        (1, None),
        (0, 1),
        (-5, 0),
    ]
    result_df = quality_rules.apply_quality_rules(
        spark.createDataFrame(pa.Table.from_pylist(rows)), make_labels_df(spark, labels)
    )
    kept_by_id = dict(result_df["doc_id", "kept"].collect())

    def compute_retention_rate(lang, is_good):
        return np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in rows[1::2]
                if (row["lang"], row["good"]) == (lang, is_good)
            ]
        )

    assert all(
        compute_retention_rate(lang, True) >= 0.95
        and compute_retention_rate(lang, False) == 0
        for lang in ("en", None, "math")
    )
    assert (
        compute_retention_rate("rare", True)
        == compute_retention_rate("rare", False)
        == 1
    )


def test_quality_rules_return_no_rows_for_empty_input(spark):
    documents_df = make_documents_df(spark, [], lang="en")
    assert (
        quality_rules.apply_quality_rules(
            documents_df, make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 255, (6, language_id.READ_BYTES), dtype=np.uint8)
    labels = np.repeat([0, 1, 2], 2)
    network = language_id.fit(windows, labels, ["a", "b", "c"], steps=0)
    for name in network.gradients(windows, labels):
        setattr(network, name, getattr(network, name).astype(float))

    def compute_loss() -> float:
        return -np.log(
            network.classify(network.convolve(windows)[1])[1][np.arange(6), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        getattr(network, name)[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def reference_mean_probabilities(
    network: language_id.ByteNetwork, text: str
) -> np.ndarray:
    """Compute byte-weighted mean language probabilities with explicit loops over windows, filters and positions."""
    data, probabilities = text.encode(), 0
    widths = np.repeat(language_id.FILTER_WIDTHS, language_id.FILTERS_PER_WIDTH)
    for start in range(0, len(data), 128):
        embeddings = [
            network.embedding[byte]
            for byte in data[start : start + 131].ljust(131, b"\xff")
        ]
        features = []
        for filter_index, width in enumerate(widths):
            weights = network.filters[
                : width * language_id.EMBEDDING_SIZE, filter_index
            ]
            max_pooled = max(
                np.concatenate(embeddings[pos : pos + width]) @ weights
                for pos in range(128)
            )
            features.append(max(0, max_pooled + network.filter_bias[filter_index]))
        exp_logits = np.exp(np.array(features) @ network.output + network.output_bias)
        probabilities += (
            exp_logits / exp_logits.sum() * len(data[start : start + 128]) / len(data)
        )
    return probabilities


def test_predictions_match_reference_and_break_ties_by_first_language(spark):
    windows = np.random.default_rng(0).integers(
        97, 123, (6, language_id.READ_BYTES), dtype=np.uint8
    )
    network = language_id.fit(
        windows, np.repeat([0, 1, 2], 2), ["a", "b", "c"], steps=5
    )
    rows = list(enumerate(["x", "é" * 64, "y" * 129, make_random_text(1, 70)]))
    for row in language_id.with_language(
        make_documents_df(spark, rows), network
    ).collect():
        probabilities = reference_mean_probabilities(network, row.text)
        assert (row.lang_pred, row.score) == (
            "abc"[probabilities.argmax()],
            pytest.approx(probabilities.max(), rel=1e-4),
        )

    network.output[:], network.output_bias[:] = 0, [0, 1, 1]
    assert {
        row.lang_pred
        for row in language_id.with_language(
            make_documents_df(spark, rows), network
        ).collect()
    } == {"b"}
    assert (
        language_id.with_language(make_documents_df(spark, []), network).collect() == []
    )


def test_holdout_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    corrupted_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "false"
    ).otherwise(col("lang"))
    relabelled_df = spark.read.parquet(f"{small_tables}/documents.parquet").withColumn(
        "lang", corrupted_label
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        sorted(language_id.byte_cnn_language_id(spark, d).collect())
        for d in (tmp_path, small_tables)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-5
    )


def test_language_id_meets_target_accuracy_on_holdout(spark, medium_tables):
    true_labels = dict(
        spark.read.parquet(f"{medium_tables}/documents.parquet")[
            "doc_id", "lang"
        ].collect()
    )
    predictions = language_id.byte_cnn_language_id(spark, medium_tables).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.2 < len(is_correct) / len(true_labels) < 0.3
    )
    assert np.mean(is_correct) >= 0.95 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    alphabets = {"latin": "abcdefg", "greek": "αβγδεζη"}
    examples = [
        {"text": make_random_text(n, 40, alphabet), "lang": lang}
        for lang, alphabet in alphabets.items()
        for n in range(30)
    ]
    examples += [
        {"text": None, "lang": "none"},
        {"text": "123", "lang": "digits"},
        {"text": "abc", "lang": None},
    ]
    network = language_id.train_network(
        spark.createDataFrame(pa.Table.from_pylist(examples * 2)), 100, steps=100
    )
    assert network.languages == ["greek", "latin"]

    long_text = f"{make_random_text(1, 10_000, alphabets['latin'])} {make_random_text(2, 30_000, alphabets['greek'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 …"),
        (4, "αβγ δεζ"),
        (None, "abc defg"),
        (5, long_text),
        (5, long_text),
    ]
    predictions = language_id.with_language(
        make_documents_df(spark, rows, score="x", lang="latin"), network
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "greek"),
        (None, "latin"),
        (5, "greek"),
        (5, "greek"),
    ]
    assert sort_rows((row.doc_id, row.lang_pred) for row in predictions) == sort_rows(
        expected
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_learns_language_when_all_rows_are_duplicates(spark):
    duplicates_df = spark.range(20_000).select(
        lit("one short text").alias("text"), lit("en").alias("lang")
    )
    assert language_id.train_network(
        duplicates_df, max_windows=16, steps=1
    ).languages == ["en"]


def test_predicts_undetermined_without_training_data(spark):
    network = language_id.train_network(make_documents_df(spark, [], lang="en"))
    assert language_id.with_language(
        make_documents_df(spark, [(1, "abc")]), network
    ).collect() == [(1, "abc", "und", 0.0)]
