"""Smoothed trigram probabilities, where each n-gram order is the Dirichlet prior of the next.

    P(w | context) = (count(context, w) + strength * P(w | shorter context)) / (count(context) + strength)

This is the hierarchical model of MacKay and Peto (1995). Here the prior strength grows with the expected
count of the context, as the number of distinct continuations does.

A bigram's backoff weight, strength / (count + strength), is a factor in the probability of any next token. It
is therefore applied to the token that completes the bigram, as in Heafield, Koehn and Lavie, "Language Model Rest
Costs and Space-Efficient Storage" (2012). A text's total score is unchanged, but each token's score then depends
only on n-grams ending in its own bigram, so the model can be partitioned into independent shards.
"""

from dataclasses import dataclass

import numpy as np

from offerrank.llm.vocabulary import BOUNDARY_ID, WordCounts

_DISCOUNT = 0.75
_BASE_PSEUDOCOUNT = 0.1
_STRENGTH = 5.0
_STRENGTH_GROWTH = 0.75


def base_log_probabilities(counts: np.ndarray, corpus: WordCounts) -> np.ndarray:
    """Return baseline log10 unigram probabilities for the given token `counts`, using additive smoothing."""
    return np.log10(
        (counts + _BASE_PSEUDOCOUNT)
        / (corpus.tokens + _BASE_PSEUDOCOUNT * (corpus.distinct + 1))
    )


def _prior_strength(expected_count: np.ndarray) -> np.ndarray:
    return _STRENGTH * (1 + expected_count) ** _STRENGTH_GROWTH


@dataclass(frozen=True)
class PairTerms:
    """Bigram probabilities and backoff weights, used to compute the log10 score of each bigram's last token."""

    corpus: WordCounts
    previous_counts: np.ndarray
    opens_text: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls,
        corpus: WordCounts,
        prev_ids: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray | int,
    ) -> "PairTerms":
        """Build from bigram word ids and `counts`. Mass discounted from known words is shared with the unknown word."""
        prev_counts = corpus.of_ids(prev_ids)
        word_counts = corpus.of_ids(word_ids)
        total = corpus.tokens + 1
        pseudocount = (_DISCOUNT * corpus.distinct + 1) / (corpus.distinct + 1)
        unigram_probs = (np.maximum(word_counts - _DISCOUNT, 0) + pseudocount) / total
        strength = _prior_strength(prev_counts)
        next_strength = _prior_strength(prev_counts * word_counts / total)
        bigram_probs = (counts + strength * unigram_probs) / (prev_counts + strength)
        backoffs = np.where(
            word_ids == BOUNDARY_ID, 1, next_strength / (counts + next_strength)
        )
        return cls(corpus, prev_counts, prev_ids == BOUNDARY_ID, bigram_probs, backoffs)

    def without_trigram(self) -> np.ndarray:
        """Return each bigram's log10 score when the trigram it ends is unseen."""
        return np.log10(self.probabilities * self.backoffs)

    def with_trigram(
        self, bigram_idx: np.ndarray, first_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return log10 scores of trigrams seen `counts` times: `first_ids` followed by the bigrams at `bigram_idx`."""
        strength = _prior_strength(
            self.corpus.of_ids(first_ids)
            * self.previous_counts[bigram_idx]
            / (self.corpus.tokens + 1)
        )
        scaled_counts = np.where(self.opens_text[bigram_idx], 0, counts / strength)
        return np.log10(
            (self.probabilities[bigram_idx] + scaled_counts) * self.backoffs[bigram_idx]
        )
