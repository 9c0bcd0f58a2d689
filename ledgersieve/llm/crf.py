"""Linear-chain conditional random field (CRF) over words, vectorized across batches of sequences."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersieve.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    decode_code_points,
    offsets_to_segment_ids,
    ranges,
    utf8_bytes,
)

# Longer texts are split into equal-length chains so that all chains can be processed in lockstep.
CHAIN_WORDS = 256

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
# Odd multipliers that hash the same characters to different n-gram, prefix and suffix features.
_GRAM = 0x9E3779B1
_PREFIX = 0x85EBCA77
_SUFFIX = 0xC2B2AE3D


class Features(NamedTuple):
    """Sparse features as parallel arrays of feature indices (``numbers``) and vocabulary indices (``owners``)."""

    numbers: np.ndarray
    owners: np.ndarray


class Inference(NamedTuple):
    """Marginal probabilities with shape (labels, words), and expected label transition counts."""

    marginals: np.ndarray
    transition_counts: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """A CRF with per-label feature ``weights`` and a label-to-label ``transitions`` matrix.

    The features of a word are its hashed character n-grams, prefixes and suffixes, and its ``lexicon`` entry.
    """

    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, lexicon: pa.Array, num_labels: int) -> "ChainModel":
        """Create a zero-initialized model, under which all label sequences are equally likely."""
        return cls(
            lexicon,
            np.zeros((num_labels, 2**_FEATURE_BITS + len(lexicon)), np.float32),
            np.zeros((num_labels, num_labels)),
        )

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return marginal probabilities with shape (labels, words)."""
        return self._infer(tokens, self._features(tokens.vocabulary)).marginals

    def gradients(
        self, tokens: TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and the transitions."""
        features = self._features(tokens.vocabulary)
        expected = self._infer(tokens, features)
        observed = (labels == np.arange(len(self.weights))[:, None]).astype(float)
        vocab_grads = (
            np.bincount(tokens.ids, row, len(tokens.vocabulary))
            for row in observed - expected.marginals
        )
        weight_grads = [
            np.bincount(features.numbers, row[features.owners], self.weights.shape[1])
            for row in vocab_grads
        ]
        successors = np.setdiff1d(np.arange(len(labels)), chain_bounds(tokens.bounds))
        return (
            np.array(weight_grads),
            observed[:, successors - 1] @ observed[:, successors].T
            - expected.transition_counts,
        )

    def _infer(self, tokens: TokenizedTexts, features: Features) -> Inference:
        scores = [
            np.bincount(features.owners, row[features.numbers], len(tokens.vocabulary))
            for row in self.weights
        ]
        return forward_backward(
            np.array(scores).take(tokens.ids, axis=1),
            self.transitions,
            chain_bounds(tokens.bounds),
        )

    def _features(self, vocabulary: pa.Array) -> Features:
        code_points = decode_code_points(utf8_bytes(vocabulary)[0])
        lengths = pc.utf8_length(vocabulary).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_ids = offsets_to_segment_ids(offsets)
        remaining_chars = offsets[1:][word_ids] - np.arange(len(code_points))

        def hash_features(values: np.ndarray, multiplier: int) -> np.ndarray:
            return values * np.uint32(multiplier) >> (32 - _FEATURE_BITS)

        lexicon_ids = (
            pc.index_in(vocabulary, self.lexicon)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)
        )
        feature_groups = [
            (
                2**_FEATURE_BITS + lexicon_ids[lexicon_ids >= 0],
                np.flatnonzero(lexicon_ids >= 0),
            )
        ]
        ngrams = np.ones(len(code_points), np.uint32)
        for size in range(1, _MAX_AFFIX_LENGTH + 1):
            ngrams = ngrams * np.uint32(_GRAM) + np.roll(code_points, 1 - size)
            if size <= _MAX_NGRAM_LENGTH:
                within_word = remaining_chars >= size
                feature_groups.append(
                    (hash_features(ngrams[within_word], _GRAM), word_ids[within_word])
                )
            eligible_ids = np.flatnonzero(lengths >= size)
            feature_groups.append(
                (hash_features(ngrams[offsets[eligible_ids]], _PREFIX), eligible_ids)
            )
            feature_groups.append(
                (
                    hash_features(ngrams[offsets[eligible_ids + 1] - size], _SUFFIX),
                    eligible_ids,
                )
            )
        return Features(*map(np.concatenate, zip(*feature_groups)))


def chain_bounds(text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split texts into chains. No chain is empty or spans two texts."""
    lengths = np.diff(text_offsets)
    counts = -(-lengths // CHAIN_WORDS)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    chain_indices = ranges(np.zeros_like(counts), counts)
    return np.append(
        text_offsets[text_ids] + chain_indices * lengths[text_ids] // counts[text_ids],
        text_offsets[-1],
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Inference:
    """Run exact inference on the chains delimited by ``offsets``, given emission scores of shape (labels, words)."""
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions - transitions.max())
    lengths = np.diff(offsets)
    # Sort longest first, so the chains active at each step are a prefix of those active at the previous step.
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    step_positions = [
        starts[: np.count_nonzero(lengths > step)] + step
        for step in range(lengths.max(initial=0))
    ]
    step_emissions = [emissions.take(positions, axis=1) for positions in step_positions]

    alphas: list[np.ndarray] = []
    for emission in step_emissions:
        alpha = (
            emission * (exp_transitions.T @ alphas[-1][:, : emission.shape[1]])
            if alphas
            else emission
        )
        alphas.append(alpha / alpha.sum(axis=0))

    marginals = np.empty_like(emissions)
    counts = np.zeros_like(exp_transitions)
    next_message = emissions[:, :0]
    for positions, emission, alpha in zip(
        reversed(step_positions), reversed(step_emissions), reversed(alphas)
    ):
        num_active = next_message.shape[1]
        beta = np.ones_like(emission)
        beta[:, :num_active] = exp_transitions @ next_message
        alpha = alpha / (alpha * beta).sum(axis=0)
        marginals[:, positions] = alpha * beta
        counts += alpha[:, :num_active] @ next_message.T
        next_message = emission * beta
        next_message /= next_message.sum(axis=0)
    return Inference(marginals, counts * exp_transitions)
