"""A toxicity classifier: a bag of subword embeddings, averaged and fed to a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Features are
whole words and their character n-grams, so a misspelling not seen in training still shares most of
its embeddings with the correct spelling.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain, cycle, islice, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from offerrank.llm.arrays import (
    concat_ranges,
    find_equal_runs,
    run_offsets,
    run_indices,
    run_sums,
)
from offerrank.llm.runtime import (
    Batches,
    load_arrays,
    map_batches,
    save_arrays,
    score_texts,
    tidy_scratch,
)
from offerrank.llm.words import TokenizedTexts, letters_and_digits, iter_text_chunks
from offerrank.sources.storage import materialize, create_small_dataframe

TOXICITY_THRESHOLD = 0.7

_WEIGHT_NAMES = ("embeddings", "output", "bias")
# Only about 1% of words are predictive and averaging dilutes them, so embeddings need a much higher learning rate.
_EMBEDDING_LEARNING_RATE = 200.0
_OUTPUT_LEARNING_RATE = 0.2
_GRADIENT_DECAY = 0.95


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. Training uses at most `rows_per_class` whole texts per label and `sample_bytes` in total."""

    rows_per_class: int = 3_000
    sample_bytes: int = 24_000_000
    gram_sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 19
    dimensions: int = 8
    steps: int = 200
    seed: int = 0


class _SubwordBags:
    """Hashed subword features for a batch of texts, stored once per distinct word."""

    def __init__(self, texts: Sequence[str], settings: ToxicitySettings):
        words = TokenizedTexts(texts, letters_and_digits())
        hashes, positions, word_ids = words.distinct()
        features = [
            (hashes, np.ones_like(positions)),
            *(words.grams(positions, size) for size in settings.gram_sizes),
        ]
        self._buckets = settings.buckets
        self._parts = [
            ((values % self._buckets).astype(np.int32), counts.astype(np.int32))
            for values, counts in features
        ]
        self._kinds = word_ids.astype(np.int32)
        self._per_text = words.per_text
        self._sizes = np.maximum(
            run_sums(sum(counts for _, counts in features)[word_ids], words.per_text), 1
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_values` over each text's features."""
        word_sums = sum(
            run_sums(bucket_values[ids].astype(np.float64), counts)
            for ids, counts in self._parts
        )
        return run_sums(word_sums[self._kinds], self._per_text) / self._sizes

    def spread(self, text_grad: np.ndarray) -> np.ndarray:
        """Backpropagate a per-text gradient to the buckets. This is the transpose of `average`."""
        word_grad = np.bincount(
            self._kinds, np.repeat(text_grad / self._sizes, self._per_text)
        )
        feature_grad = np.concatenate(
            [np.repeat(word_grad, counts) for _, counts in self._parts]
        )
        return np.bincount(
            np.concatenate([ids for ids, _ in self._parts]), feature_grad, self._buckets
        )

    def texts_by_label(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each bucket, per label."""
        text_ids, word_ids = _distinct_pairs(run_indices(self._per_text), self._kinds)
        bucket_text_ids = np.concatenate(
            [np.repeat(text_ids, counts[word_ids]) for _, counts in self._parts]
        )
        buckets = [
            ids[concat_ranges(run_offsets(counts)[word_ids], counts[word_ids])]
            for ids, counts in self._parts
        ]
        bucket_text_ids, buckets = _distinct_pairs(
            bucket_text_ids, np.concatenate(buckets)
        )
        return np.bincount(
            labels[bucket_text_ids] * self._buckets + buckets,
            minlength=2 * self._buckets,
        ).reshape(2, -1)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[find_equal_runs(pairs)[0]], 1 << 32)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A binary classifier with one `embeddings` column per bucket, and one `output` row and `bias` per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: ToxicitySettings

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings | None = None,
    ) -> "ToxicityModel":
        """Train on a bounded sample of the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Rows with a null id, text or label are skipped, and examples are deduplicated by text and label.
        If either class is missing, the model stays untrained and every text scores 0.5.
        """
        settings = settings or ToxicitySettings()

        def fit_partition(batches: Batches) -> Batches:
            model = cls._untrained(settings)
            if sample_batches := list(batches):
                model._fit(pa.Table.from_batches(sample_batches))
            yield pa.record_batch(
                {name: [getattr(model, name).tobytes()] for name in _WEIGHT_NAMES}
            )

        # Train in a single partition on an executor, so only the weights are collected to the driver.
        sample = (
            _sample_training_texts(docs, labels, settings)
            .repartition(1)
            .sortWithinPartitions("place")
        )
        fitted = map_batches(
            sample, fit_partition, ", ".join(f"{name} binary" for name in _WEIGHT_NAMES)
        ).toArrow()
        model = cls._untrained(settings)
        for name in _WEIGHT_NAMES if len(fitted) else ():
            weights = getattr(model, name)
            weights.flat = np.frombuffer(fitted[name][0].as_buffer(), weights.dtype)
        return model

    def save(self, path: str) -> None:
        """Save the model to a single file, so it can be reused to score unlabelled corpora."""
        weights = {name: getattr(self, name) for name in _WEIGHT_NAMES}
        save_arrays(
            path, weights | {"settings": np.array(json.dumps(asdict(self.settings)))}
        )

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        arrays = load_arrays(path)
        fields = json.loads(arrays.pop("settings").item())
        return cls(
            **arrays,
            settings=ToxicitySettings(
                **fields | {"gram_sizes": tuple(fields["gram_sizes"])}
            ),
        )

    @classmethod
    def _untrained(cls, settings: ToxicitySettings) -> "ToxicityModel":
        output = (
            np.random.default_rng(settings.seed)
            .normal(0, 0.25, (2, settings.dimensions))
            .astype(np.float32)
        )
        return cls(
            np.zeros((settings.dimensions, settings.buckets), np.float32),
            output,
            np.zeros(2),
            settings,
        )

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that each whole text is toxic. Null texts and texts without words use the bias only."""
        settings = self.settings

        def predict_batch(
            log_odds: tuple[np.ndarray, float], texts: list[str]
        ) -> pa.Array:
            return pa.array(
                _predict_probabilities(_SubwordBags(texts, settings), *log_odds)
            )

        return score_texts(text_col, self._log_odds(), predict_batch, "double")

    def _log_odds(self) -> tuple[np.ndarray, float]:
        """Return per-bucket log-odds and the bias, which suffice to score as averaging and the output layer commute."""
        return (self.output[1] - self.output[0]) @ self.embeddings, float(
            self.bias[1] - self.bias[0]
        )

    def _fit(self, sample: pa.Table) -> None:
        """Jointly fit the embeddings, output layer and bias by minimising cross-entropy with RMSProp."""
        targets = sample["toxic"].to_numpy()
        if not 0 < targets.sum() < len(targets):
            return
        class_weights = len(targets) / (2 * np.bincount(targets))
        batches = [
            (_SubwordBags(texts, self.settings), targets[rows])
            for rows, texts in iter_text_chunks(sample["text"])
        ]
        relevance = _bucket_relevance(
            sum(bags.texts_by_label(labels) for bags, labels in batches)
        )
        class_signs = np.array([-1, 1], np.float32)
        embeddings = self.embeddings
        output = self.output
        bias = self.bias
        bucket_sq_grad = np.zeros_like(relevance)
        output_sq_grad = 0.0
        bias_sq_grad = 0.0

        for step, (bags, labels) in enumerate(
            islice(cycle(batches), self.settings.steps)
        ):
            errors = (
                (_predict_probabilities(bags, *self._log_odds()) - labels)
                * class_weights[labels]
                / len(labels)
            )
            bucket_grad = bags.spread(errors).astype(np.float32)
            output_grad = embeddings @ bucket_grad
            bias_grad = errors.sum()
            bucket_sq_grad = _GRADIENT_DECAY * bucket_sq_grad + bucket_grad**2 + 1e-22
            output_sq_grad = (
                _GRADIENT_DECAY * output_sq_grad + output_grad @ output_grad + 1e-14
            )
            bias_sq_grad = _GRADIENT_DECAY * bias_sq_grad + bias_grad**2 + 1e-14

            lr_scale = 1 - step / self.settings.steps
            direction = output[1] - output[0]
            updates = (
                lr_scale
                * _EMBEDDING_LEARNING_RATE
                * relevance
                * bucket_grad
                / np.sqrt(bucket_sq_grad)
            )
            embeddings -= np.outer(direction / np.linalg.norm(direction), updates)
            output -= np.outer(
                class_signs,
                lr_scale
                * _OUTPUT_LEARNING_RATE
                * output_grad
                / np.sqrt(output_sq_grad),
            )
            bias -= (
                class_signs
                * lr_scale
                * _OUTPUT_LEARNING_RATE
                * bias_grad
                / np.sqrt(bias_sq_grad)
            )


def _predict_probabilities(
    bags: _SubwordBags, bucket_log_odds: np.ndarray, bias: float
) -> np.ndarray:
    """Return each text's toxic probability, computing the two-class softmax from the logit difference."""
    return 0.5 + 0.5 * np.tanh((bags.average(bucket_log_odds) + bias) / 2)


def _bucket_relevance(counts: np.ndarray) -> np.ndarray:
    """Return a learning rate multiplier per bucket, near 1 if it is strongly and significantly tied to one label.

    Without it, the many rare n-grams overfit the sample before the predictive ones take effect.
    """
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean, toxic = counts / class_priors + 2
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    return (
        ((toxic - clean) / (toxic + clean)) ** 8
        * (g_statistic / (g_statistic + 20)) ** 2
    ).astype(np.float32)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample the lowest-hash texts per label and add a random sort key, `place`. Selection shuffles ids, not texts."""
    spark = docs.sparkSession
    texts = docs.where(col("text").isNotNull()).select(
        "doc_id", "text", xxhash64(lit(settings.seed), "text").alias("draw")
    )
    with tidy_scratch(spark):
        labelled = materialize(
            texts.select("doc_id", "draw", octet_length("text").alias("size"))
            .join(labels.select("doc_id", col("toxic").cast("bigint")), "doc_id")
            .groupBy("toxic", "draw", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        candidates = [
            labelled.where(col("toxic") == label)
            .sort("draw")
            .take(settings.rows_per_class)
            for label in (0, 1)
        ]

    selected = []
    remaining_bytes = settings.sample_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*candidates))):
        if row.size <= remaining_bytes:
            selected.append((row.doc_id, row.draw, row.toxic))
            remaining_bytes -= row.size
    keys_df = broadcast(
        create_small_dataframe(
            spark, selected, "doc_id bigint, draw bigint, toxic bigint"
        )
    )
    sample = texts.join(keys_df, ["doc_id", "draw"]).select(
        "text", "toxic", xxhash64("draw", "toxic").alias("place")
    )
    return sample.distinct()


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns. Rows are scored independently."""
    return docs.where(model.score() < threshold)
