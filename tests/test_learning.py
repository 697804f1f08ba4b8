"""Tests that the trained models outperform naive baselines on held-out data."""

from collections import Counter

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from firmweave.plans import learning
from firmweave.plans.cleaning import clean_company_records, clean_records
from tests.support import assert_same_rows, read_report, write_tables


def compute_accuracy_and_baseline(
    predictions_df, prediction_col: str
) -> tuple[float, float]:
    held_out = predictions_df.filter(col("label").isNotNull()).collect()
    majority_count = Counter(row.label for row in held_out).most_common(1)[0][1]
    return sum(row.label == row[prediction_col] for row in held_out) / len(
        held_out
    ), majority_count / len(held_out)


def test_industry_classifier(spark, medium_tables, tmp_path):
    predictions_df = learning.learned_industry_classifier(
        spark, medium_tables, tmp_path
    )
    accuracy, baseline = compute_accuracy_and_baseline(
        predictions_df, "predicted_industry"
    )
    assert accuracy >= baseline + 0.2
    for row in predictions_df.collect():
        assert (
            row.label is None or row.record_id % 5 == 0
        ) and 0 <= row.confidence <= 1
    assert read_report(tmp_path, "industry_model_quality")[0]["accuracy"] == accuracy

    texts_df = spark.createDataFrame(
        [("Eye surgery and vaccines",), ("EYE SURGERY AND VACCINES",)], "text string"
    )
    classified_df = learning.predict_labels(
        texts_df.withColumn("terms", learning.extract_terms(["text"])),
        f"{tmp_path}/industry_model",
    )
    assert [row.predicted for row in classified_df.collect()] == ["Healthcare"] * 2


def test_naive_bayes_uses_all_informative_terms(spark, tmp_path):
    term_id = col("id") % 12_000
    label = when(term_id % 2 == 0, "even").otherwise("odd")
    terms = array(term_id.cast("string"))
    training_df = spark.range(24_000).withColumns({"label": label, "terms": terms})
    learning.train_naive_bayes(training_df, "none", str(tmp_path))
    predictions_df = learning.predict_labels(training_df, str(tmp_path))
    assert predictions_df.filter(col("predicted") == col("label")).count() == 24_000


def test_size_estimator(spark, medium_tables):
    accuracy, baseline = compute_accuracy_and_baseline(
        learning.learned_size_estimator(spark, medium_tables), "predicted_size"
    )
    assert accuracy >= baseline + 0.1


def test_duplicate_matcher(spark, medium_tables, tmp_path):
    predictions_df = learning.learned_duplicate_matcher(spark, medium_tables, tmp_path)
    reviews_df = spark.read.parquet(f"{medium_tables}/match_reviews.parquet")
    held_out = (
        predictions_df.filter(col("held_out")).join(reviews_df, "review_id").collect()
    )
    true_positives = sum(
        row.predicted_duplicate and row.is_duplicate for row in held_out
    )
    f1 = (
        2
        * true_positives
        / sum(row.predicted_duplicate + row.is_duplicate for row in held_out)
    )
    assert f1 >= 0.8
    assert read_report(tmp_path, "duplicate_model_quality")[0]["f1"] == f1
    assert LogisticRegressionModel.load(f"{tmp_path}/duplicate_model").numClasses == 2


def test_pair_features_are_symmetric(spark, odd_tables):
    pairs_df = spark.read.parquet(f"{odd_tables}/match_reviews.parquet")
    records_df = clean_records(
        spark.read.parquet(f"{odd_tables}/company_records.parquet"), keep_nameless=True
    )
    swapped_df = pairs_df.withColumns(
        {
            "left_record_id": col("right_record_id"),
            "right_record_id": col("left_record_id"),
        }
    )
    feature_dfs = [
        learning.add_pair_features(df, records_df).select("review_id", "evidence")
        for df in (pairs_df, swapped_df)
    ]
    assert_same_rows(*feature_dfs)


def test_extraction_recovers_held_out_keywords(spark, large_tables):
    records_df = clean_company_records(spark, large_tables)
    is_held_out = col("record_id") % 5 == 0
    masked_df = records_df.withColumn(
        "keywords", when(is_held_out, array()).otherwise(col("keywords"))
    )
    extracted_df, _ = learning.extract_missing_keywords(masked_df)
    rows = (
        extracted_df.withColumnRenamed("keywords", "picked")
        .join(records_df.filter(is_held_out), "record_id")
        .collect()
    )
    recovered_flags = [
        keyword.lower() in row.picked
        for row in rows
        for keyword in row.keywords
        if keyword.lower() in (row.website_content or "").lower()
    ]
    assert len(recovered_flags) > 100 and sum(recovered_flags) >= 0.8 * len(
        recovered_flags
    )


def test_extraction_skips_records_with_existing_keywords(spark, odd_tables):
    extracted_df = learning.learned_keyword_extraction(spark, odd_tables)
    assert extracted_df.join(
        clean_company_records(spark, odd_tables).filter(F.size("keywords") > 0),
        "record_id",
    ).isEmpty()
    sizes = [(len(set(row.keywords)), row.too_short) for row in extracted_df.collect()]
    assert sizes and all(
        size < 5 if too_short else 5 <= size <= 10 for size, too_short in sizes
    )


def test_extraction_pads_short_lists_with_phrases_and_reports_recall(spark, tmp_path):
    fields_by_id = {
        1: {"website_content": "We sell marine fuel.", "keywords": "marine fuel"},
        5: {
            "website_content": "Marine fuel for ships.",
            "keywords": "Marine Fuel, for ships, unmentioned",
        },
        2: {"team_content": "Fresh noodle bowls"},
        3: {"contact_content": "Noodles!"},
        4: {"website_content": "We are here."},
        6: {},
    }
    records = [
        {"record_id": record_id, "company_name": "Shop", **fields}
        for record_id, fields in fields_by_id.items()
    ]
    input_dir = write_tables(tmp_path / "input", company_records=records)
    extracted_df = learning.learned_keyword_extraction(spark, input_dir, tmp_path)
    actual = {
        row.record_id: (len(row.keywords), row.too_short)
        for row in extracted_df.collect()
    }
    assert actual == {2: (5, False), 3: (1, True), 4: (0, True)}
    assert read_report(tmp_path, "keyword_model_quality") == [
        {"held_out": 1, "recall": 0.5}
    ]
