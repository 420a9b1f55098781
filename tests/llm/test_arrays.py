import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import RollingHash, Words, slices_by_size
from tests.llm.brute_force import windows, split_words

TEXTS = st.lists(
    st.none() | st.text("aab \n\té\x00 ", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_ngram_hashes_match_iff_values_match(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for width in (1, 3):
        ngrams = [
            ngram for text in texts for ngram in windows(split_words(text), width)
        ]
        hashes = RollingHash(words.hashes()).at(words.windows(width)[1], width).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_slices_cover_all_rows_and_split_after_oversized_row():
    slices = list(slices_by_size(np.array([3, 3, 50, 0, 1, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 6)]
