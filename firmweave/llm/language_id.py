"""Identify each document's language with a small byte-level convolutional neural network (CNN).

The network embeds bytes, convolves filters of several widths over a fixed-length window, and applies max pooling and a
softmax classifier. It is trained in NumPy on a bounded sample of windows that Spark takes from the labelled documents,
stratified with an equal quota per language. At inference, tasks split each full text into windows, classify them in
batches, and average the probabilities weighted by window length. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    crc32,
    explode,
    length,
    lit,
    pmod,
    row_number,
    substring,
    transform,
    when,
    xxhash64,
)

from firmweave.llm.arrays import bounded_batches, expand_counts

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
# Windows overlap so that the widest filter is applied at every byte position.
READ_BYTES = WINDOW_BYTES + max(FILTER_WIDTHS) - 1
# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Minimum per-language quota of windows in the training sample.
MIN_QUOTA = 16
BATCH_WINDOWS = 64
BATCH_BYTES = 4 << 20


def byte_cnn_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 75% split and predict the language of every document, including the ``held_out`` split."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

    network = train_network(documents.filter(~is_held_out))
    return with_language(
        documents.select("doc_id", is_held_out.alias("held_out"), "text"), network
    ).drop("text")


@dataclass
class ByteNetwork:
    """Language labels and weights of a byte-level CNN classifier.

    ``filters`` has one column per filter and one row per embedding value in the widest receptive field. Narrower
    filters are zero-padded, so a single matrix multiplication handles all widths.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte n-grams and convolution feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0)
        feature_maps = (
            self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
            @ self.filters
        )
        return ngrams, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's max-pooled features and language probabilities."""
        features = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        ngrams, feature_maps = self.convolve(windows)
        features, probabilities = self.classify(feature_maps)
        grad_logits = (
            probabilities - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(windows)
        grad_features = grad_logits @ self.output.T * (features > 0)

        argmax_ngrams = ngrams[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        argmax_inputs = self.embedding[argmax_ngrams].reshape(*grad_features.shape, -1)
        grad_inputs = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return {
            "embedding": np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), grad, 256)
                    for grad in grad_inputs.T
                ],
                axis=1,
            ),
            "filters": np.einsum("wf,wfi->if", grad_features, argmax_inputs)
            * _filter_mask(),
            "filter_bias": grad_features.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }


def _filter_mask() -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that fall within each filter's width."""
    offsets = np.arange(max(FILTER_WIDTHS)).repeat(EMBEDDING_SIZE)
    return offsets[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


# Training


def train_network(
    documents: DataFrame, max_windows: int = 40_000, steps: int = 800
) -> ByteNetwork | None:
    """Train on ``text`` and ``lang``, or return None if no labelled row contains a letter.

    Duplicate texts, row order and other columns do not affect the sample. Raises ValueError if ``lang`` has too many
    distinct values for a quota of 16 windows each (more than 2,500 by default).

    Args:
        documents: Training data.
        max_windows: Maximum number of training windows collected to the driver, about 130 bytes each. Every window of
            every text is eligible for sampling.
        steps: Number of gradient steps, each on a mini-batch of 64 windows.
    """
    labelled = (
        documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select(col("lang").cast("string"), col("text").cast("binary"))
        .withColumn("n_windows", ceil(length("text") / WINDOW_BYTES))
    )
    distinct_texts = labelled.select("lang", xxhash64("text"), "n_windows").distinct()
    window_counts = dict(
        distinct_texts.groupBy("lang").sum("n_windows").take(max_windows)
    )
    if not window_counts:
        return None
    if len(window_counts) * MIN_QUOTA > max_windows:
        raise ValueError(
            f"A sample of {max_windows} windows can't hold all the values of lang."
        )

    # Sample deterministically: hash each window's text hash and index, and keep those below the language's threshold.
    quota = max_windows // len(window_counts)
    hash_range = 2**62
    thresholds = [
        min(hash_range, 2 * quota * hash_range // count)
        for count in window_counts.values()
    ]
    thresholds_df = documents.sparkSession.createDataFrame(
        pa.table({"lang": list(window_counts), "draw_limit": thresholds})
    )

    def extract_window_if_sampled(text_hash, window_idx):
        is_sampled = pmod(xxhash64(text_hash, window_idx), lit(hash_range)) < col(
            "draw_limit"
        )
        return when(
            is_sampled,
            substring("text", window_idx * WINDOW_BYTES + 1, lit(READ_BYTES)),
        )

    sampled_windows = transform(
        array_repeat(xxhash64("text"), col("n_windows").cast("int")),
        extract_window_if_sampled,
    )
    sample = (
        labelled.join(broadcast(thresholds_df), "lang")
        .select("lang", explode(array_compact(sampled_windows)).alias("window"))
        .distinct()
        .withColumn(
            "number",
            row_number().over(
                Window.partitionBy("lang").orderBy(xxhash64("window"), "window")
            ),
        )
        .filter(col("number") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    padded = b"".join(
        window.ljust(READ_BYTES, bytes([PADDING]))
        for window in sample["window"].to_pylist()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return fit(
        np.frombuffer(padded, np.uint8).reshape(-1, READ_BYTES),
        labels,
        languages.tolist(),
        steps,
    )


def fit(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int
) -> ByteNetwork:
    """Minimize cross-entropy with Adam, sampling languages uniformly. The windows must be sorted by label."""
    rng = np.random.default_rng(0)
    filter_mask = _filter_mask()
    network = ByteNetwork(
        languages,
        embedding=rng.normal(0, 0.3, (256, EMBEDDING_SIZE)).astype(np.float32),
        filters=(rng.normal(0, 0.2, filter_mask.shape) * filter_mask).astype(
            np.float32
        ),
        filter_bias=np.zeros(filter_mask.shape[1], np.float32),
        output=rng.normal(0, 0.1, (filter_mask.shape[1], len(languages))).astype(
            np.float32
        ),
        output_bias=np.zeros(len(languages), np.float32),
    )
    class_counts = np.bincount(labels)
    first_moments, second_moments = {}, {}
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(languages), size=BATCH_WINDOWS)
        batch = windows[
            (np.cumsum(class_counts) - class_counts)[batch_labels]
            + rng.integers(class_counts[batch_labels])
        ]
        # Randomly truncate about half of the windows so the network learns to classify short texts.
        lengths = np.where(
            rng.random(BATCH_WINDOWS) < 0.5,
            rng.integers(6, 48, BATCH_WINDOWS),
            READ_BYTES,
        )
        batch[np.arange(READ_BYTES) >= lengths[:, None]] = PADDING

        lr = 0.02 * (1 - step / (steps + 1))
        for name, gradient in network.gradients(batch, batch_labels).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * gradient
            second_moments[name] = (
                0.999 * second_moments.get(name, 0) + 0.001 * gradient**2
            )
            weights = getattr(network, name)
            weights -= (
                lr
                * first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
    return network


# Inference


def with_language(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if ``network`` is None.
    Ties are broken by language sort order. Very long texts are not truncated, and an empty input produces no rows.
    Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns are preserved.
    """
    if network is None:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = bounded_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
        probabilities = np.concatenate(
            [
                _predict_language_probabilities(network, batch["text"].to_pylist())
                for batch in batches
            ]
        )
        scores = probabilities.max(axis=1)
        languages = np.where(
            scores > 0,
            np.array(network.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores.clip(0, 1)],
            ["lang_pred", "score"],
        )

    prediction = predict(
        when(col("text").rlike(r"\p{L}"), col("text")).otherwise("").cast("binary")
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _predict_language_probabilities(
    network: ByteNetwork, texts: list[bytes]
) -> np.ndarray:
    """Return each text's language probabilities as a length-weighted mean over its windows, or zeros if it is empty."""
    lengths = np.array([len(text) for text in texts])
    padding = bytes([PADDING]) * READ_BYTES
    windows = sliding_window_view(
        np.frombuffer(padding.join([*texts, b""]), np.uint8), READ_BYTES
    )
    row_idx, window_idx = expand_counts(-(-lengths // WINDOW_BYTES))
    starts = (
        (np.cumsum(lengths) - lengths)[row_idx]
        + row_idx * READ_BYTES
        + window_idx * WINDOW_BYTES
    )

    probabilities = np.empty((len(starts), len(network.languages)))
    for batch_start in range(0, len(starts), BATCH_WINDOWS):
        _, feature_maps = network.convolve(
            windows[starts[batch_start : batch_start + BATCH_WINDOWS]]
        )
        probabilities[batch_start : batch_start + BATCH_WINDOWS] = network.classify(
            feature_maps
        )[1]
    weights = (
        np.minimum(lengths[row_idx] - window_idx * WINDOW_BYTES, WINDOW_BYTES)
        / lengths[row_idx]
    )
    return np.stack(
        [
            np.bincount(row_idx, column * weights, len(texts))
            for column in probabilities.T
        ],
        axis=1,
        dtype=float,
    )
