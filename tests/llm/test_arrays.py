from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm.arrays import (
    BYTES_PER_BATCH,
    NON_WHITESPACE_PATTERN,
    WordSplitter,
    iter_text_batches,
)

SPLITTERS = {
    pattern: WordSplitter(pattern) for pattern in (NON_WHITESPACE_PATTERN, r"\p{L}")
}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab \t\n\x0b\x1c\x00.é\xa0日—😀𝒜"), max_size=12),
        max_size=6,
    )
)
def test_word_splitter_matches_regex_findall(texts):
    for pattern, splitter in SPLITTERS.items():
        words = splitter(pa.array(["cut off", *texts], pa.string())[1:])
        decoded_words = words.vocabulary.take(words.ids).to_pylist()
        assert [decoded_words[start:end] for start, end in pairwise(words.bounds)] == [
            regex.findall(f"{pattern}+", t) for t in texts
        ]


def test_batches_cover_all_texts_in_order():
    texts = ["", "a" * (3 * BYTES_PER_BATCH), "b", "c" * BYTES_PER_BATCH, ""]
    batches = [batch.to_pylist() for batch in iter_text_batches(pa.array(texts))]
    assert len(batches) == 3 and sum(batches, []) == texts
    assert not list(iter_text_batches(pa.array([], pa.string())))
