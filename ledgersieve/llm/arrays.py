"""NumPy and Arrow helpers shared by the tasks of several operators."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Target amount of text a task processes at a time. A single longer text is never split.
BYTES_PER_BATCH = 1 << 20

_NUM_CODE_POINTS = 0x110000


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split non-null texts into consecutive, non-empty batches of about ``BYTES_PER_BATCH`` bytes."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // BYTES_PER_BATCH
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """A vectorized tokenizer that extracts runs of a character class, such as ``\\p{L}``."""

    def __init__(self, character_class: str):
        all_characters = (
            np.arange(_NUM_CODE_POINTS, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._is_member = np.zeros(_NUM_CODE_POINTS, bool)
        for match in regex.finditer(f"{character_class}+", all_characters):
            self._is_member[match.start() : match.end()] = True

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = utf8_bytes(texts)
        is_word_byte = self._is_member.take(data)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        code_points = decode_code_points(data[non_ascii_indices])
        is_word_byte[non_ascii_indices] = np.repeat(
            self._is_member[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )

        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[text_offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.flatnonzero(is_word_start).searchsorted(text_offsets),
        )
