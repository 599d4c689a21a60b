import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.llm.arrays import row_ranges
from estatelake.llm.words import NOT_ALPHANUMERIC, WordTokens

texts = st.lists(st.text("aAbbbbbbbb0_ -\x00é\n", max_size=60), max_size=6)


@settings(deadline=None)
@given(texts, st.integers(1, 3))
def test_shingle_hashes_match_iff_phrases_match(batch, shingle_size):
    encoded = [text.encode() for text in batch]
    expected_tokens = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.lower()) for text in encoded
    ]
    words = WordTokens(pa.array(encoded, pa.binary()), NOT_ALPHANUMERIC)
    starts, hashes = words.shingles(shingle_size)
    phrases = [words.phrase(start, start + shingle_size) for start in starts]

    assert words.counts.tolist() == [len(tokens) for tokens in expected_tokens]
    assert phrases == [
        b" ".join(tokens[i : i + shingle_size])
        for tokens in expected_tokens
        for i in range(len(tokens) - shingle_size + 1)
    ]
    assert len(set(zip(phrases, hashes))) == len(set(phrases)) == len(set(hashes))


def test_row_ranges_cover_all_rows_without_extra_splits_after_oversized_row():
    column = pa.array([b"a", b"b" * 5000, b"", b"c"])
    assert list(row_ranges(column, 1000)) == [slice(0, 2), slice(2, 4)]
    assert list(row_ranges(column[:0])) == []
