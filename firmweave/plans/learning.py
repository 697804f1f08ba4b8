"""Models trained on company records to cover the cases that rules and the language model leave unresolved.

Each job trains on a subset of the records, saves its model, evaluates it on a holdout set and applies it to the rest.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    try_divide,
    when,
)

from firmweave.functions.text import NON_SPACE, WORD, trigrams
from firmweave.operators.skew import skew_join
from firmweave.plans.cleaning import URL_DOMAIN, clean_records
from firmweave.plans.similar_names import name_score
from firmweave.settings import (
    DEFAULTS,
    Settings,
    default_output_dir,
    ensure_checkpoint_dir,
)
from firmweave.sources import schemas
from firmweave.sources.schemas import OTHER_INDUSTRY, UNKNOWN_SIZE

# Labelled rows whose id is divisible by this are held out from training and used for evaluation.
HOLDOUT_MODULUS = 5
# Log-likelihoods are stored as fixed-point integers at this scale, so their sums don't depend on row order.
WEIGHT_SCALE = 10**9

# Fields that each give a pair a match feature and a mismatch feature. Both are 0 if either side is null.
COMPARED_FIELDS = (
    "uen",
    "domain",
    "contact_email",
    "contact_phone",
    "founding_year",
    "industry",
    "linkedin",
)

# English function words, excluded from extracted keywords.
STOP_WORDS = tuple(
    "a about after all also an and any are as at be been before but by can come comes do each every for from get gets "
    "had has have here how if in into is it its just more most no not now of on one or our out over same since so "
    "than that the their them then there these they this those to today too two up us very was we well were what when "
    "where which while who will with within you your".split()
)
MIN_KEYWORDS, MAX_KEYWORDS = 5, 10
# Prior keyphraseness for a phrase that never appears in the text of a record with keywords.
KEYPHRASE_PRIOR = 0.01


# Industry and size classification from website text


def learned_industry_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the industry of unlabelled and held-out records from their name and website text."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    examples = clean_records(
        raw.filter(col("website_content").rlike(NON_SPACE)), settings
    ).select(
        "record_id",
        col("industry").alias("label"),
        extract_terms(["company_name", "website_content", "description"]).alias(
            "terms"
        ),
    )
    predictions = _train_and_predict(
        examples, OTHER_INDUSTRY, output_dir, "industry_model"
    )
    return predictions.withColumnRenamed("predicted", "predicted_industry")


def learned_size_estimator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the size band of unlabelled and held-out records from their website text."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    examples = clean_records(
        raw.filter(col("website_content").rlike(NON_SPACE)), settings
    ).select(
        "record_id",
        nullif("company_size", lit(UNKNOWN_SIZE)).alias("label"),
        extract_terms(["website_content", "about_content", "team_content"]).alias(
            "terms"
        ),
    )
    predictions = _train_and_predict(examples, UNKNOWN_SIZE, output_dir, "size_model")
    return predictions.select(
        "record_id", "label", col("predicted").alias("predicted_size")
    )


def extract_terms(columns: Sequence[str]) -> Column:
    """Tokenize text columns into distinct terms. Numbers keep one significant digit: 230 and 270 both become 200."""
    text = regexp_replace(lower(concat_ws(" ", *columns)), "(?<=[0-9]),?[0-9]", "0")
    return array_distinct(regexp_extract_all(text, lit(WORD), 0))


def _train_and_predict(
    examples: DataFrame, default: str, output_dir: str, model_name: str
) -> DataFrame:
    """Train naive Bayes on the ``terms`` and ``label`` of the training rows, and predict labels for all other rows.

    Saves the model and its holdout accuracy. If the training set is empty, every prediction is ``default``.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.checkpoint()
    is_train = col("label").isNotNull() & (col("record_id") % HOLDOUT_MODULUS != 0)
    training = examples.filter(is_train)
    to_score = examples.filter(~is_train)

    train_naive_bayes(training, default, f"{output_dir}/{model_name}")
    predictions = predict_labels(to_score, f"{output_dir}/{model_name}").checkpoint()
    metrics = predictions.agg(
        F.count("label").alias("held_out"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
    )
    metrics.write.json(f"{output_dir}/reports/{model_name}_quality")
    return predictions


def train_naive_bayes(training: DataFrame, default: str, model_dir: str) -> None:
    """Train a model and save it as two tables: ``labels`` with their priors, and ``terms`` with per-label weights.

    A G-test selects the terms more associated with the label than expected by chance. Vocabulary size is unbounded.
    """
    # Safe to collect: cleaning leaves only the standard labels, so there are at most twenty.
    label_counts = dict(sorted(training.groupBy("label").count().collect())) or {
        default: 1
    }
    priors = [count / sum(label_counts.values()) for count in label_counts.values()]
    counts = [col("counts")[i] for i in range(len(priors))]

    occurrences = col("occurrences")
    g_terms = [
        when(n > 0, n * log(n / (occurrences * prior))).otherwise(0)
        for n, prior in zip(counts, priors)
    ]
    vocabulary = (
        training.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"),
            array(*[count_if(col("label") == label) for label in label_counts]).alias(
                "counts"
            ),
        )
        .filter((occurrences > 1) & (F.round(2 * sum(g_terms), 6) > len(priors) - 1))
        .checkpoint()
    )
    vocabulary_size, *totals = vocabulary.agg(
        F.count("*"), *[F.sum(count) for count in counts]
    ).first()
    weights = [
        log((count + 1) / max(1, (total or 0) + vocabulary_size))
        for count, total in zip(counts, totals)
    ]

    terms = vocabulary.select(
        "term",
        array(*[floor(weight * WEIGHT_SCALE) for weight in weights]).alias("weights"),
    )
    labels = pa.table(
        {
            "label": list(label_counts),
            "prior": [round(math.log(p) * WEIGHT_SCALE) for p in priors],
        }
    )
    terms.write.parquet(f"{model_dir}/terms.parquet")
    training.sparkSession.createDataFrame(labels).coalesce(1).write.parquet(
        f"{model_dir}/labels.parquet"
    )


def predict_labels(examples: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``terms`` with the ``predicted`` label and ``confidence``. Rows must be unique on the other columns."""
    spark = examples.sparkSession
    labels, log_priors = zip(
        *sorted(spark.read.parquet(f"{model_dir}/labels.parquet").collect())
    )
    terms = spark.read.parquet(f"{model_dir}/terms.parquet")

    key_cols = examples.drop("terms").columns
    scores = [
        coalesce(F.sum(col("weights")[i]), lit(0)) + log_prior
        for i, log_prior in enumerate(log_priors)
    ]
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores",
        lit(0.0),
        lambda acc, score: acc + exp((score - max_score) / WEIGHT_SCALE),
    )
    return (
        skew_join(
            examples.select(*key_cols, explode_outer("terms").alias("term")),
            terms,
            "term",
            "left",
        )
        .groupBy(*key_cols)
        .agg(array(*scores).alias("scores"))
        .select(
            *key_cols,
            element_at(
                lit(list(labels)), array_position("scores", max_score).cast("int")
            ).alias("predicted"),
            (1 / normalizer).alias("confidence"),
        )
    )


# Duplicate detection from manually labelled pairs


def learned_duplicate_matcher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score unlabelled and held-out record pairs as duplicates, using logistic regression trained on the rest."""
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )
    reviews = spark.read.schema(schemas.MATCH_REVIEWS).parquet(
        f"{data_dir}/match_reviews.parquet"
    )

    pairs = add_pair_features(
        reviews, clean_records(raw, settings, keep_nameless=True)
    ).checkpoint()
    pairs = pairs.withColumn("features", array_to_vector(col("evidence")))
    label = col("is_duplicate")
    predicted = col("predicted_duplicate")
    is_train = label.isNotNull() & (col("review_id") % HOLDOUT_MODULUS != 0)
    training = pairs.filter(is_train).withColumn("label", label.cast("double"))
    to_score = pairs.filter(~is_train)

    if training.select("label").distinct().count() == 2:
        LogisticRegression(maxIter=20, regParam=0.005, tol=1e-4).fit(training).save(
            f"{output_dir}/duplicate_model"
        )
        # Reload the model because the fitted instance references the session, which isn't always serializable.
        model = LogisticRegressionModel.load(f"{output_dir}/duplicate_model")
        scored = model.transform(to_score).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        # Training requires both classes, so fall back to the Jaccard similarity of the name trigrams.
        scored = to_score.withColumn("probability", col("evidence")[0])
    scored = scored.withColumn("predicted_duplicate", col("probability") >= 0.5)

    true_positives = count_if(predicted & label)
    metrics = scored.filter(label.isNotNull()).agg(
        F.count("*").alias("held_out"),
        try_divide(true_positives, count_if(predicted)).alias("precision"),
        try_divide(true_positives, count_if(label)).alias("recall"),
        try_divide(2 * true_positives, count_if(predicted) + count_if(label)).alias(
            "f1"
        ),
    )
    metrics.write.json(f"{output_dir}/reports/duplicate_model_quality")
    return scored.select(
        "review_id",
        label.isNotNull().alias("held_out"),
        "probability",
        "predicted_duplicate",
    )


def add_pair_features(reviews: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add ``evidence``, an array of symmetric features in [0, 1], to each pair. Drops pairs with a missing record."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    profiles = (
        cleaned.withColumn("domain", regexp_extract("website", URL_DOMAIN, 1))
        .select(
            "record_id",
            struct(col("company_name_normalized").alias("name"), *COMPARED_FIELDS),
        )
        .checkpoint()
    )
    pairs = reviews
    for side in ("left", "right"):
        join_key = f"{side}_record_id"
        pairs = skew_join(pairs, profiles.toDF(join_key, side), join_key)

    left = col("left")
    right = col("right")
    overlap = col("shared")
    pairs = pairs.withColumns(
        {
            "left_trigrams": trigrams(left["name"]),
            "right_trigrams": trigrams(right["name"]),
        }
    )
    pairs = pairs.withColumn(
        "shared", array_size(array_intersect("left_trigrams", "right_trigrams"))
    )
    only_left = array_size("left_trigrams") - overlap
    only_right = array_size("right_trigrams") - overlap
    features = [
        try_divide(overlap, overlap + only_left + only_right),
        name_score(left["name"], right["name"]) / 100,
        startswith(left["name"], right["name"])
        | startswith(right["name"], left["name"]),
        # Typos change few trigrams and extra words affect one side; sister companies have unique words on both sides.
        *[only_left + only_right <= threshold for threshold in (3, 6, 9, 12)],
        *[least(only_left, only_right) <= threshold for threshold in (2, 4, 6)],
        *[left[field] == right[field] for field in COMPARED_FIELDS],
        *[left[field] != right[field] for field in COMPARED_FIELDS],
    ]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return pairs.select(*reviews.columns, array(*numeric_features).alias("evidence"))


# Keyword extraction from website text


def learned_keyword_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write five to ten keywords for each record with website text but no keywords, along with the phrase weights.

    A record with fewer than five candidate phrases gets all of them and is flagged ``too_short``. The report gives
    recall on held-out records, counting only the original keywords that appear in their text.
    """
    output_dir = output_dir or default_output_dir(spark)
    raw = spark.read.schema(schemas.COMPANY_RECORDS).parquet(
        f"{data_dir}/company_records.parquet"
    )

    cleaned = clean_records(raw, settings)
    is_holdout = (size("keywords") > 0) & (col("record_id") % HOLDOUT_MODULUS == 0)
    masked = cleaned.withColumn(
        "keywords", when(is_holdout, array()).otherwise(col("keywords"))
    )
    extracted, weights = extract_missing_keywords(masked)

    text = lower(concat_ws(" ", *schemas.SITE_TEXT_COLUMNS))
    mentioned = F.filter(
        array_distinct(transform("keywords", lower)),
        lambda keyword: text.contains(keyword),
    )
    ground_truth = cleaned.filter(is_holdout).select(
        "record_id", mentioned.alias("mentioned")
    )
    extracted = extracted.join(ground_truth, "record_id", "left").checkpoint()
    matches = F.sum(array_size(array_intersect("mentioned", "keywords")))
    metrics = extracted.agg(
        F.count("mentioned").alias("held_out"),
        try_divide(matches, F.sum(array_size("mentioned"))).alias("recall"),
    )

    weights.write.parquet(f"{output_dir}/keyword_weights.parquet")
    metrics.write.json(f"{output_dir}/reports/keyword_model_quality")
    keywords = extracted.filter(col("mentioned").isNull()).drop("mentioned")
    keywords.write.parquet(f"{output_dir}/extracted_keywords.parquet")
    return spark.read.parquet(f"{output_dir}/extracted_keywords.parquet")


def extract_missing_keywords(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return keywords for records with text but no keywords, and the phrase weights learned from labelled records.

    A phrase's score is its *keyphraseness* times TF-IDF, which favours distinctive phrases. Keyphraseness is the
    fraction of labelled records containing the phrase that also list it as a keyword (Mihalcea and Csomai, 2007).
    Each record gets its top ten ``proven`` phrases, those that at least one record lists as a keyword. Shorter lists
    are padded to five with the top single words, then longer phrases, and finally words from the company name.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    phrases = _extract_candidate_phrases(cleaned).checkpoint()

    record_count = phrases.select("record_id").distinct().count()
    listed_count = count_if(col("listed") | col("part_of_listed"))
    weight = (
        (listed_count + KEYPHRASE_PRIOR)
        / (F.count("listed") + 1)
        * log1p(record_count / F.count("*"))
    )
    weights = phrases.groupBy("phrase").agg(
        weight.alias("weight"), (count_if("listed") > 0).alias("proven")
    )
    weights = weights.checkpoint()

    tier = (
        when(col("proven"), 0)
        .when(col("from_name"), 3)
        .when(col("phrase").contains(" "), 2)
        .otherwise(1)
    )
    sort_key = struct(
        tier.alias("tier"),
        (-col("weight") * (1 + log("mentions"))).alias("weakness"),
        "phrase",
    )
    num_keywords = greatest(
        least(count_if("proven"), lit(MAX_KEYWORDS)), lit(MIN_KEYWORDS)
    ).cast("int")
    top_phrases = (
        skew_join(phrases.filter(col("listed").isNull()), weights, "phrase")
        .groupBy("record_id")
        .agg(
            F.slice(
                sort_array(collect_list(sort_key))["phrase"], 1, num_keywords
            ).alias("keywords")
        )
    )
    keywords = (
        cleaned.filter(
            (size("keywords") == 0)
            & concat_ws("", *schemas.SITE_TEXT_COLUMNS).rlike(NON_SPACE)
        )
        .select("record_id")
        .join(top_phrases, "record_id", "left")
        .withColumn("keywords", coalesce("keywords", array()))
        .withColumn("too_short", size("keywords") < MIN_KEYWORDS)
    )
    return keywords, weights


def _extract_candidate_phrases(cleaned: DataFrame) -> DataFrame:
    """Count ``mentions`` per record and n-gram of up to three words. ``listed`` is null for records without keywords."""
    word = lit(WORD)
    known_keywords = transform(
        "keywords", lambda kw: array_join(regexp_extract_all(lower(kw), word, 0), " ")
    )

    # Replace punctuation and stop words with a "|" delimiter so that phrases can't span them.
    text = lower(concat_ws(". ", *schemas.SITE_TEXT_COLUMNS))
    tokens = regexp_extract_all(text, lit(rf"({WORD})|[^\p{{L}}\p{{N}} ]+"), 1)
    delimited_tokens = transform(
        tokens, lambda token: when(token.isin("", *STOP_WORDS), "|").otherwise(token)
    )
    # Each match consumes one word and captures the n-gram starting there in a lookahead, so n-grams can overlap.
    ngrams = [
        regexp_extract_all(
            "barred",
            lit(f"(?<![^ ])(?=([^| ]++(?: [^| ]++){{{extra_words}}}))[^ ]++"),
            1,
        )
        for extra_words in (0, 1, 2)
    ]

    phrase = col("phrase")
    return (
        cleaned.select(
            "record_id",
            when(size("keywords") > 0, known_keywords).alias("known"),
            regexp_extract_all(lower(array_join("keywords", " ")), word, 0).alias(
                "known_words"
            ),
            regexp_extract_all(lower("company_name"), word, 0).alias("name_words"),
            array_join(delimited_tokens, " ").alias("barred"),
        )
        .withColumn("phrase", explode(concat(*ngrams)))
        .filter((length(phrase) > 2) & phrase.rlike(r"\p{L}"))
        .groupBy(
            "record_id",
            "phrase",
            array_contains("known", phrase).alias("listed"),
            array_contains("known_words", phrase).alias("part_of_listed"),
            array_contains("name_words", phrase).alias("from_name"),
        )
        .agg(F.count("*").alias("mentions"))
    )
