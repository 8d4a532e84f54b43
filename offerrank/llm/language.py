"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its known n-grams, using the largest n that has a match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists

from offerrank.llm.arrays import concat_ranges, find_equal_runs, run_indices, run_sums
from offerrank.llm.rows import broadcast_or_shuffle_join
from offerrank.llm.runtime import (
    Batches,
    load_arrays,
    map_batches,
    save_arrays,
    score_texts,
    tidy_scratch,
)
from offerrank.llm.words import TokenizedTexts, letters, iter_text_chunks
from offerrank.sources.storage import materialize

UNDETERMINED = "und"
# Sentinel n-gram size for whole-word features.
_WORD_LEVEL = 0


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Features with a relative frequency below `min_share` for their language and size are pruned.

    This limits the model to 1 / `min_share` entries per language and n-gram size, regardless of corpus size.
    Out-of-vocabulary features are assigned a frequency of `min_share` / 10.
    """

    longest_gram: int = 5
    min_share: float = 2e-6
    max_entries: int = 20_000_000


class _FeatureTable(NamedTuple):
    """A sparse lookup table from each word or n-gram of one size to its languages and gains.

    A gain is the feature's log10 frequency minus that of an out-of-vocabulary feature.
    """

    features: pd.Index
    firsts: np.ndarray
    lengths: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, hashes: np.ndarray, counts: np.ndarray, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean gain of known features per (language, word), and a mask of words with any known feature.

        `counts` holds the number of feature hashes for each word.
        """
        feature_ids = self.features.get_indexer(hashes)
        word_ids = run_indices(counts)[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        entries = concat_ranges(self.firsts[feature_ids], self.lengths[feature_ids])
        flat_indices = self.languages[entries] * np.int64(len(counts)) + np.repeat(
            word_ids, self.lengths[feature_ids]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], n_languages * len(counts)
        ).reshape(n_languages, -1)
        n_known = np.bincount(word_ids, minlength=len(counts))
        return sums / np.maximum(n_known, 1), n_known > 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. `languages` is sorted by code point; `levels` is keyed by size, in backoff order."""

    languages: tuple[str, ...]
    levels: dict[int, _FeatureTable]

    @classmethod
    def train(
        cls, docs: DataFrame, settings: LanguageSettings | None = None
    ) -> "LanguageModel":
        """Train on word and n-gram counts from rows with non-null `text` and `lang`. Rows are not deduplicated."""
        settings = settings or LanguageSettings()
        sizes = (_WORD_LEVEL, *range(settings.longest_gram, 0, -1))
        with tidy_scratch(docs.sparkSession):
            pruned = materialize(
                _compute_feature_frequencies(docs, sizes).where(
                    col("share") >= settings.min_share
                )
            )
            if pruned.count() > settings.max_entries:
                raise ValueError(
                    f"the model would hold over {settings.max_entries} entries; raise min_share"
                )
            entries = pruned.toArrow().sort_by(
                [("feature", "ascending"), ("lang", "ascending")]
            )

        languages = pc.unique(entries["lang"]).sort()

        def build_level(size: int) -> _FeatureTable:
            level_entries = entries.filter(pc.field("size") == size)
            hashes = level_entries["feature"].to_numpy().view(np.uint64)
            starts, lengths = (
                array.astype(np.int32) for array in find_equal_runs(hashes)
            )
            gains = np.log10(
                level_entries["share"].to_numpy() * 10 / settings.min_share
            ).astype(np.float32)
            lang_ids = pc.index_in(level_entries["lang"], languages).to_numpy()
            return _FeatureTable(
                pd.Index(hashes[starts]), starts, lengths, lang_ids, gains
            )

        return cls(
            tuple(languages.to_pylist()), {size: build_level(size) for size in sizes}
        )

    def save(self, path: str) -> None:
        """Save the model to a single file so it can be applied to unlabelled corpora."""
        arrays = {
            "languages": np.array(self.languages, str),
            "sizes": np.array(list(self.levels)),
        }
        for size, level in self.levels.items():
            arrays |= {
                f"{name}_{size}": np.asarray(values)
                for name, values in level._asdict().items()
            }
        save_arrays(path, arrays)

    @classmethod
    def load(cls, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        arrays = load_arrays(path)

        def load_level(size: int) -> _FeatureTable:
            features, *other_fields = (
                arrays[f"{name}_{size}"] for name in _FeatureTable._fields
            )
            return _FeatureTable(pd.Index(features), *other_fields)

        return cls(
            tuple(arrays["languages"].tolist()),
            {size: load_level(size) for size in arrays["sizes"].tolist()},
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a struct of `lang_pred` and `score`.

        The score is the per-word likelihood, normalised across languages. Ties resolve to the first language.
        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return score_texts(
            text, self, LanguageModel._predictions, "lang_pred string, score double"
        )

    def _predictions(self, texts: Sequence[str]) -> pa.StructArray:
        langs, scores = (
            self._identify(texts)
            if self.languages
            else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _identify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, letters())
        hashes, indices, word_ids = words.distinct()
        gains = np.zeros((len(self.languages), len(indices)))
        unscored = np.arange(len(indices))
        for size, level in self.levels.items():
            features = (
                (hashes, np.ones_like(indices))
                if size == _WORD_LEVEL
                else words.grams(indices[unscored], size)
            )
            gains[:, unscored], has_match = level.mean_gains(
                *features, len(self.languages)
            )
            unscored = unscored[~has_match]

        means = np.array(
            [run_sums(row[word_ids], words.per_text) for row in gains]
        ) / np.maximum(words.per_text, 1)
        labels = np.array(self.languages, object)[means.argmax(axis=0)]
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return np.where(has_letter, labels, UNDETERMINED), has_letter / (
            10 ** (means - means.max(axis=0))
        ).sum(axis=0)


def _compute_feature_frequencies(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the relative frequency (`share`) of each `feature` within its `lang` and `size`.

    N-grams are extracted once per distinct word.
    """
    labelled = docs.select("lang", "text").dropna()
    vocabulary = (
        map_batches(labelled, _count_words, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(
        map_batches(
            vocabulary,
            partial(_count_features, sizes),
            "lang string, size bigint, feature bigint, n bigint",
        )
        .groupBy("lang", "size", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = materialize(counts.groupBy("lang", "size").agg(F.sum("n").alias("total")))
    share = (col("n") / col("total")).alias("share")
    return broadcast_or_shuffle_join(counts, totals, ["lang", "size"]).select(
        "lang", "size", "feature", share
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        partials = []
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(texts, letters())
            _, indices, word_ids = words.distinct()
            lang_ids = np.repeat(
                languages.indices[row_slice].to_numpy().astype(np.int64), words.per_text
            )
            packed_keys, counts = np.unique(
                lang_ids << 32 | word_ids, return_counts=True
            )
            lang_ids, word_ids = np.divmod(packed_keys, 1 << 32)
            partials.append(
                {
                    "lang": lang_ids,
                    "word": pa.array(words.spelled(indices[word_ids]), pa.string()),
                    "n": counts,
                }
            )
        yield from _sum_partial_counts(partials, languages.dictionary)


def _count_features(sizes: Sequence[int], batches: Batches) -> Batches:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        partials = []
        for row_slice, texts in iter_text_chunks(batch["word"]):
            words = TokenizedTexts(texts, letters())
            word_rows = run_indices(words.per_text) + row_slice.start
            indices = np.arange(len(word_rows))
            for size in sizes:
                hashes, features_per_word = (
                    (words.hashes(), 1)
                    if size == _WORD_LEVEL
                    else words.grams(indices, size)
                )
                feature_rows = np.repeat(word_rows, features_per_word)
                features = {
                    "size": np.full(len(hashes), size),
                    "feature": hashes.view(np.int64),
                }
                partials.append(
                    {
                        "lang": languages.indices.take(feature_rows),
                        **features,
                        "n": batch["n"].take(feature_rows),
                    }
                )
        yield from _sum_partial_counts(partials, languages.dictionary)


def _sum_partial_counts(partials: list[dict], languages: pa.Array) -> Batches:
    """Sum the last column grouped by the others, and decode the first column's ids using `languages`."""
    if partials:
        *keys, count_col = partials[0]
        sums = (
            pa.concat_tables(map(pa.table, partials))
            .group_by(keys, use_threads=False)
            .aggregate([(count_col, "sum")])
        )
        columns = [
            languages.take(sums[keys[0]]),
            *(sums[key] for key in keys[1:]),
            sums[f"{count_col}_sum"],
        ]
        yield from pa.table(columns, [*keys, count_col]).to_batches()


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is classified as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are classified independently and keep all
    their columns. Rows whose text is null or has no letters are dropped.
    """
    allowed_langs = list(model.languages if languages is None else languages)
    # A one-element array binds the prediction to a lambda variable, so it is evaluated once for both conditions.
    prediction = F.array(model.predict())
    return docs.where(
        exists(
            prediction,
            lambda pred: pred.lang_pred.isin(allowed_langs) & (pred.score >= min_score),
        )
    )
