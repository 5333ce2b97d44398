"""Language identification with a byte-level convolutional network.

Training uses Spark to draw a bounded sample of labelled windows, balanced across languages, and
fits a small network on it. For inference, tasks split each full text into fixed-length windows,
classify them in batches and average the results. Inference needs no shuffle, and its memory usage
is independent of the number of documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.llm.batches import (
    byte_lengths,
    split_by_size,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from shelfcast.llm.byte_network import PADDING, ByteNetwork, pad_windows
from shelfcast.llm.frames import column, unique_column_name, materialise
from shelfcast.llm.skew import lookup_join

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 8192
_MAY_BE_LETTER = np.array(
    [bytes([b]).isalpha() or 0x80 <= b < PADDING for b in range(256)]
)


@dataclass(frozen=True, kw_only=True)
class Training:
    """Network architecture and training hyperparameters.

    ``max_examples`` caps the size of the training sample, which takes one window per document.
    Corpora with many languages need more ``filters`` and ``steps``.
    """

    max_examples: int = 40_000
    window_bytes: int = 64
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    steps: int = 1000
    learning_rate: float = 0.02
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if min(self.max_examples, self.filters, self.steps, *self.widths) < 1:
            raise ValueError(
                "The sample size, the steps and the filters must be positive."
            )
        if max(self.widths) > self.window_bytes:
            raise ValueError("No filter may be wider than the window.")


DEFAULT_TRAINING_CONFIG = Training()


def _sliding_windows(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return a view of the windows starting at each byte offset, zero-padded at the end."""
    return sliding_window_view(np.pad(data, (0, window_bytes)), window_bytes)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted network and its class labels. ``network`` is None if ``languages`` is empty."""

    languages: Sequence[str]
    network: ByteNetwork | None
    window_bytes: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean language probabilities over windows, weighted by letter count.

        Windows overlap just enough for every filter to cover every position in the text.
        """
        data, offsets = get_bytes_and_offsets(texts)
        overlap = max(map(len, self.network.kernels)) - 1
        stride = self.window_bytes - overlap
        window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx])
            * stride
        )

        window_view = _sliding_windows(data, self.window_bytes)
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch_text_idx, batch_starts = (
                arr[i : i + _WINDOWS_PER_BATCH] for arr in (text_idx, starts)
            )
            windows = pad_windows(
                window_view[batch_starts], offsets[batch_text_idx + 1] - batch_starts
            )
            letter_counts = _MAY_BE_LETTER[windows].sum(axis=1, keepdims=True)
            np.add.at(
                weighted_sums,
                batch_text_idx,
                self.network.probabilities(windows) * letter_counts,
            )
        return weighted_sums / np.maximum(weighted_sums.sum(axis=1, keepdims=True), 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` for each text, with its probability as ``score``."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows in split_by_size(byte_lengths(texts)) if self.languages else ():
            probs = self.shares(texts[rows])
            has_letters = np.asarray(
                pc.match_substring_regex(texts[rows], _LETTER_PATTERN).fill_null(False)
            )
            labels[rows] = np.where(
                has_letters, probs.argmax(axis=1), len(self.languages)
            )
            scores[rows] = np.where(has_letters, probs.max(axis=1).round(6), 0)
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["language", "score"]
        )

    def prediction(self, text: Column) -> Column:
        """Return a column expression that applies :meth:`predict` through an Arrow UDF."""

        @F.arrow_udf("language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        # Mark the UDF nondeterministic so Spark doesn't run it for both a filter and a projection.
        return predict_language.asNondeterministic()(text)


def _sample_training_windows(labelled: DataFrame, config: Training) -> pa.Table:
    """Take one window at a random offset from each sampled text. Duplicates get the same window."""
    language_counts = materialise(
        labelled.groupBy("language").count(), "language-sizes"
    )
    text_hash = F.xxhash64(F.lit(config.seed), "text")
    max_start = F.greatest(F.octet_length("text") - config.window_bytes, F.lit(0))
    start = F.pmod(F.col("lot"), max_start + 1).cast("int") + 1
    window = F.substring(F.col("text").cast("binary"), start, config.window_bytes)
    valid_texts = labelled.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "lot", text_hash
    )
    windows = valid_texts.select("language", "lot", window.alias("window"))
    # Approximate each text's random rank within its language, so any cutoff is class-balanced.
    approx_rank = F.shiftrightunsigned("lot", 11) / 2.0**53 * F.col("count")
    return (
        lookup_join(
            windows, language_counts, "language", "lot", entries=language_counts.count()
        )
        .select(approx_rank.alias("place"), "language", "window")
        .filter(F.col("place") < config.max_examples)
        .distinct()
        .orderBy("place", "language", "window")
        .limit(config.max_examples)
        .toArrow()
    )


def fit_language_model(
    docs: DataFrame,
    config: Training = DEFAULT_TRAINING_CONFIG,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the labelled rows whose text contains a letter.

    Only the text and label columns are read. Training is deterministic regardless of row order or
    partitioning. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(column(text_column), column(label_column).cast("string"))
    examples = _sample_training_windows(
        labelled.toDF("text", "language").dropna(subset="language"), config
    )
    if not len(examples):
        return LanguageModel((), None, config.window_bytes)
    languages, labels = np.unique(examples["language"].to_numpy(), return_inverse=True)
    data, offsets = get_bytes_and_offsets(examples["window"].combine_chunks())
    windows = pad_windows(
        _sliding_windows(data, config.window_bytes)[offsets[:-1]], np.diff(offsets)
    )

    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(config.widths, config.filters, len(languages), rng)
    network.train(windows, labels, config.steps, config.learning_rate, rng)
    return LanguageModel(tuple(languages), network, config.window_bytes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), overwriting any columns with those names.

    Each row is scored independently on its full text, so duplicates get identical results. Null
    texts and texts without letters are labelled 'und' with score 0, as are all texts if the model
    has no languages. Ties are broken alphabetically. Empty input produces an empty result.
    """
    prediction_column = unique_column_name(docs, "prediction")
    predictions = docs.withColumn(
        prediction_column, model.prediction(column(text_column))
    )
    output_columns = {
        "lang_pred": F.col(prediction_column)["language"],
        "score": F.col(prediction_column)["score"],
    }
    return predictions.withColumns(output_columns).drop(prediction_column)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. Texts of
    undetermined language are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction_column = unique_column_name(docs, "prediction")
    is_accepted = F.col(prediction_column)["language"].isin(allowed_languages) & (
        F.col(prediction_column)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_column, model.prediction(column(text_column)))
        .filter(is_accepted)
        .drop(prediction_column)
    )
