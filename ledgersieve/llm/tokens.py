"""Tokenize texts into token ids, stored as little-endian uint32 values in a binary column."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from ledgersieve.llm.arrays import (
    NON_WHITESPACE_PATTERN,
    WordSplitter,
    lengths_to_offsets,
    ranges,
    utf8_bytes,
)
from ledgersieve.llm.frames import map_texts

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 50
# Word normalization can neither create nor split an added token that matches this pattern.
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[][\w|/]+[>\]]")
_PROBE_TEXT = " It's  a\tSmall test,\n\nof 12 345\x0bcafés\x0c(and\r\nwords) . "


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Tokenize a non-null text without adding special tokens, then append ``end_id``.

    ``tokenizer_file`` is a ``tokenizers`` definition. It is read on the driver and shipped with the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = (
        _WordEncoder if _supports_word_encoding(tokenizer_json) else _TextEncoder
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, so a tokenizer thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_cls(tokenizer_json)
        for texts in batches:
            ids, offsets = encoder.encode(texts)
            byte_offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.insert(ids, offsets[1:], end_id)),
            ]
            yield pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            )

    return map_texts(text, encode_batches, "binary")


class _TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def added_tokens(self) -> list[str]:
        """Return the tokenizer's added tokens, which are matched before normalization."""
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def ids_of(self, text: str) -> list[int]:
        """Return the token ids for a single text."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = [np.array(self.ids_of(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _WordEncoder(_TextEncoder):
    """Caches token ids per distinct word, for tokenizers that ignore case and whitespace and split on punctuation."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Words never contain a newline, so a newline token can delimit the words in one tokenizer call.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._split = WordSplitter(NON_WHITESPACE_PATTERN)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        words = self._split(_normalize_words(texts))
        # Build the hash table on the small batch vocabulary and probe it with the much larger cache.
        vocab_indices = (
            pc.index_in(self._known, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))

        starts = self._bounds[cache_indices][words.ids]
        lengths = np.diff(self._bounds)[cache_indices][words.ids]
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, words: pa.Array) -> None:
        word_batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], words
        )
        batch_texts = pc.binary_join(
            word_batches, pa.scalar("\n", words.type)
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self.ids_of(f"{text}\n") for text in batch_texts),
            ID_TYPE,
        )
        end_offsets = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        self._bounds = np.concatenate([self._bounds, len(self._ids) + end_offsets])
        self._ids = np.concatenate([self._ids, ids[ids != self._separator]])
        self._known = pa.concat_arrays([self._known, words])

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.empty(0, ID_TYPE),
            lengths_to_offsets([]),
        )


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``, reducing distinct words by a third. Only ASCII is affected."""
    data, offsets = utf8_bytes(texts)
    is_lower = data - ord("a") < 26
    capital_indices = (
        np.flatnonzero(
            (data[:-2] <= ord(" ")) & (data[1:-1] - ord("A") < 26) & is_lower[2:]
        )
        + 1
    )
    punct_indices = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        )
        + 1
    )
    normalized = np.insert(data, punct_indices, ord(" "))
    normalized[capital_indices + punct_indices.searchsorted(capital_indices)] += ord(
        "a"
    ) - ord("A")
    offsets = offsets + punct_indices.searchsorted(offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
    )


def _supports_word_encoding(tokenizer_json: str) -> bool:
    """Check whether encoding normalized words one by one gives the same ids as encoding the whole text."""
    encoder, (normalized,) = (
        _TextEncoder(tokenizer_json),
        _normalize_words(pa.array([_PROBE_TEXT])).to_pylist(),
    )
    per_word_ids = [
        token_id for word in normalized.split() for token_id in encoder.ids_of(word)
    ]
    return encoder.ids_of(_PROBE_TEXT) == per_word_ids and all(
        map(_BRACKETED_TOKEN_PATTERN.fullmatch, encoder.added_tokens())
    )
