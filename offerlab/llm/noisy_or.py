"""A noisy-OR sentence classifier trained on document-level labels.

A sentence is toxic with probability ``sigmoid(bias + sum of its word feature weights)``, and a text is clean only
if all its sentences are. That has probability ``exp(-s)``, where ``s`` sums the softplus of the sentence logits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlab.llm.words import ALPHANUMERIC, Words, hash_strings

# A word's features are the word itself and its character prefixes, which generalize to inflected forms.
_WORD_FEATURE_SLICES = ((0, None), (0, 3), (0, 5), (0, 7))
_IS_SENTENCE_END = np.array([byte in b".!?\n" for byte in range(256)])

_INITIAL_BIAS = -6.0
_LEARNING_RATE = 0.3
_ADAM_BETAS = 0.8, 0.95


class Sentences:
    """The sentences in a batch of texts, as sets of words. Sentences end at ``.``, ``!``, ``?`` and line feeds."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, ALPHANUMERIC, lower_ascii=True)
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(_IS_SENTENCE_END[words.data]))
        ] = True
        is_boundary[words.firsts] = is_boundary[-1] = True
        bounds = np.flatnonzero(is_boundary)
        self.n_texts = len(texts)
        self.rows = np.searchsorted(words.firsts, bounds[:-1], "right") - 1
        self.starts = words.starts[bounds[:-1]]
        self.ends = words.ends[bounds[1:] - 1]

        encoded_words = words.strings().dictionary_encode()
        del words
        vocabulary = pc.utf8_lower(encoded_words.dictionary.view(pa.large_string()))
        self.features = np.stack(
            [
                hash_strings(pc.utf8_slice_codeunits(vocabulary, *char_range), seed)
                for seed, char_range in enumerate(_WORD_FEATURE_SLICES)
            ]
        )
        pairs = (
            np.cumsum(is_boundary[:-1]) - 1
        ) << 32 | encoded_words.indices.to_numpy()
        pairs.sort()
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        self.sentence_of = (pairs >> 32).astype(np.int32)
        self.word_of = pairs.astype(np.int32)

    def logits(self, word_weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.sentence_of, word_weights[self.word_of], len(self.rows)
        )

    def evidence(self, logits: np.ndarray) -> np.ndarray:
        """Return, for each text, the negative log probability that none of its sentences is toxic."""
        return np.bincount(self.rows, np.logaddexp(0, logits), self.n_texts).astype(
            np.float64
        )


@dataclass(frozen=True)
class NoisyOrModel:
    """A fitted model: hashes of the features that indicate toxicity, their positive weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, sentences: Sentences) -> np.ndarray:
        feature_indices = _lookup_feature_indices(sentences.features, self.features)
        return sentences.logits(
            np.append(self.weights, 0.0)[feature_indices].sum(axis=0), self.bias
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_noisy_or(
    texts: pa.Array,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    steps: int,
) -> NoisyOrModel:
    """Minimize the weighted log loss plus ``l1_penalty`` times the sum of feature weights, using projected Adam.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones. The penalty keeps them sparse.
    """
    if not is_positive.any():
        return NoisyOrModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    sentences = Sentences(texts)
    positive_word_ids = np.unique(
        sentences.word_of[is_positive[sentences.rows][sentences.sentence_of]]
    )
    # Only features that occur in positive examples can get a nonzero weight.
    features = np.unique(sentences.features[:, positive_word_ids])
    feature_indices = _lookup_feature_indices(sentences.features, features)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = sentences.logits(
            np.append(parameters[:-1], 0.0)[feature_indices].sum(axis=0), parameters[-1]
        )
        text_grad = np.where(
            is_positive,
            -1 / np.expm1(np.clip(sentences.evidence(logits), 1e-12, 500)),
            1.0,
        )
        sentence_grad = (text_grad * sample_weights)[sentences.rows] * sigmoid(logits)
        word_grad = np.bincount(
            sentences.word_of,
            sentence_grad[sentences.sentence_of],
            feature_indices.shape[1],
        )
        feature_grad = np.bincount(
            feature_indices.ravel(),
            np.tile(word_grad, len(feature_indices)),
            len(parameters),
        )
        return np.append(feature_grad[:-1] + l1_penalty, sentence_grad.sum())

    parameters = np.append(np.zeros(len(features)), _INITIAL_BIAS)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        grad = compute_gradient(parameters)
        first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (grad**2 - second_moment)
        # Adding the penalty to the denominator damps updates to features supported by few examples.
        scale = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + l1_penalty
        parameters -= (
            _LEARNING_RATE
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * first_moment
            / scale
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    is_nonzero = parameters[:-1] > 0
    return NoisyOrModel(
        features[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )


def _lookup_feature_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or ``len(known_hashes)`` if it is missing."""
    return (
        pc.index_in(hashes.ravel(), pa.array(known_hashes))
        .fill_null(len(known_hashes))
        .to_numpy()
        .reshape(hashes.shape)
    )
