"""Language identification with a byte-level convolutional network trained on labelled texts."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlebook.llm.byte_network import PADDING, ByteNetwork
from settlebook.llm.common.arrays import (
    chunks,
    flatten_binary,
    lengths_to_offsets,
    expand_ranges,
)
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.tasks import where_computed, with_computed
from settlebook.sources.folders import Folder

UNDETERMINED = "und"

_MODEL_METADATA_FILE = "language_model.json"
_WINDOWS_PER_PASS = 32
_WINDOWS_PER_STEP = 96


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and model hyperparameters.

    The sample has at most ``max_texts`` texts, split evenly across languages. Each contributes one
    excerpt of at most ``excerpt_bytes`` from a random offset, which bounds training memory.
    """

    max_texts: int = 8000
    excerpt_bytes: int = 2048
    window_bytes: int = 128
    widths: Sequence[int] = (2, 3, 4)
    filters: int = 16
    steps: int = 400
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is None if there are no languages."""

    languages: Sequence[str]
    network: ByteNetwork | None
    window_bytes: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory so that later runs make identical predictions."""
        network = self.network and self.network.to_dict()
        Folder(spark, path).write_note(
            _MODEL_METADATA_FILE, vars(self) | {"network": network}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a previously saved model."""
        metadata = Folder(spark, path).read_note(_MODEL_METADATA_FILE)
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no language model")
        network = metadata.pop("network")
        return cls(**metadata, network=network and ByteNetwork.from_dict(network))

    def classify(self, texts: pa.Array, has_letter: pa.Array) -> list[pa.Array]:
        """Return the predicted language and score for each UTF-8 text."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.network:
            mask = has_letter.to_numpy(zero_copy_only=False)
            probabilities = self._probabilities(*flatten_binary(texts.filter(mask)))
            labels[mask], scores[mask] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return [
            pa.array([*self.languages, UNDETERMINED]).take(labels),
            pa.array(scores),
        ]

    def _probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Average predictions over each text's sliding windows, weighted by the bytes each adds."""
        stride = self.window_bytes - self.network.reach + 1
        lengths = np.diff(offsets)
        text_idx, window_idx = expand_ranges(
            np.zeros_like(lengths), -(-lengths // stride)
        )
        starts = offsets[text_idx] + window_idx * stride
        ends = offsets[text_idx + 1]
        sums = np.zeros((len(lengths), len(self.languages)))
        for chunk in chunks(len(text_idx), _WINDOWS_PER_PASS):
            windows = _extract_windows(
                data, starts[chunk], ends[chunk], self.window_bytes
            )
            weights = np.minimum(ends[chunk] - starts[chunk], stride)
            np.add.at(
                sums, text_idx[chunk], self.network.predict(windows) * weights[:, None]
            )
        return sums / sums.sum(axis=1, keepdims=True)


def train(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of the ``text`` and ``lang`` columns.

    Rows with no label or no letters are skipped; if none remain, the model has no languages.
    The result depends only on these two columns, not on row order or partitioning.
    """
    sample = _sample_excerpts(labelled_docs, config).sort_by(
        [("lang", "ascending"), ("excerpt", "ascending")]
    )
    if not sample.num_rows:
        return LanguageModel([], None, config.window_bytes)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork(len(labels.dictionary), rng, config.widths, config.filters)
    batches = _training_batches(
        sample["excerpt"].combine_chunks(), labels.indices.to_numpy(), config, rng
    )
    network.fit(
        batches, np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
    )
    return LanguageModel(labels.dictionary.to_pylist(), network, config.window_bytes)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Null texts and texts with no letters get "und" with score 0, as do all texts if the model has no
    languages. Ties are broken by language name. Rows are classified independently, and existing
    columns with either name are overwritten. Empty input gives empty output.
    """
    return with_computed(
        docs, _model_inputs(), "lang_pred string, score double", model.classify
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents that ``identify`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. By default, all of the model's languages are allowed. A model with
    no languages cannot classify, so it only drops texts with no letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(texts: pa.Array, has_letter: pa.Array) -> np.ndarray:
        language, score = model.classify(texts, has_letter)
        return np.isin(language.to_pylist(), allowed_languages) & (
            score.to_numpy() >= min_score
        )

    return where_computed(docs, _model_inputs(), is_accepted)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _model_inputs() -> list[Column]:
    return [utf8(), _has_letter()]


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample excerpts per language from the distinct texts with the lowest seeded hashes."""
    text_hash = F.xxhash64("text", F.lit(config.seed))
    n_offsets = F.greatest(F.octet_length("text") - config.excerpt_bytes + 1, F.lit(1))
    excerpt = F.substring(
        utf8(), F.pmod(text_hash, n_offsets).cast("int") + 1, config.excerpt_bytes
    )
    eligible = labelled_docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        (text_hash / 2.0**64 + 0.5).alias("lot"),
        excerpt.alias("excerpt"),
    )
    counts = (
        eligible.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(config.max_texts + 1)
    )
    if len(counts) > config.max_texts:
        raise ValueError("there are more languages than texts in the sample")
    quota = config.max_texts // max(len(counts), 1)

    # Pre-filter so that only texts with a realistic chance of being sampled are shuffled.
    fractions = (
        F.lit(value) for lang, n in counts for value in (lang, (2 * quota + 20) / n)
    )
    fraction = F.create_map(*fractions).cast("map<string, double>")[F.col("lang")]
    candidates = eligible.where(F.col("lot") <= fraction).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return candidates.withColumn("place", rank).where(F.col("place") <= quota).toArrow()


def _training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, sampling languages uniformly.

    ``excerpts`` must be sorted by label. A quarter of the windows are truncated, to mimic short
    texts and the last window of most longer ones.
    """
    data, offsets = flatten_binary(excerpts)
    label_offsets = lengths_to_offsets(np.bincount(labels))
    size = config.window_bytes
    while True:
        label = rng.integers(len(label_offsets) - 1, size=_WINDOWS_PER_STEP)
        row = rng.integers(label_offsets[label], label_offsets[label + 1])
        starts = rng.integers(
            offsets[row], np.maximum(offsets[row + 1] - size, offsets[row]) + 1
        )
        ends = np.minimum(
            starts + rng.integers(1, 4 * size, len(row)), offsets[row + 1]
        )
        yield _extract_windows(data, starts, ends, size), label


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    indices = starts[:, None] + np.arange(size)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.intp(PADDING)
    )
