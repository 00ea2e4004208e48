"""Test hashed words and shingles against their plain-text equivalents."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmart.llm.batches import split_batches, split
from dealmart.llm.words import ALPHANUMERIC, NON_SPACE, find_words
from tests.llm.corpus import ascii_lower

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "-",
    "7",
    "abcdefgh",
    "z" * 47,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)
TOKEN_PATTERNS = [
    (NON_SPACE, r"[^\x20\x09-\x0D]+"),
    (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@settings(deadline=None)
@given(TEXTS, st.sampled_from(TOKEN_PATTERNS))
def test_hashes_are_equal_iff_words_are_equal(texts, token_pattern):
    words = find_words(
        pa.array(["skipped", *texts], pa.string()).slice(1), token_pattern[0]
    )
    expected = [re.findall(token_pattern[1], ascii_lower(text)) for text in texts]
    assert list(map(len, split(words.hashes, words.bounds))) == list(map(len, expected))
    expected_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def test_split_batches_preserves_all_rows_without_truncation():
    batch = pa.record_batch({"text": [None, "x" * 5_000_000, "", *["y" * 900_000] * 6]})
    sub_batches = list(split_batches([batch.slice(0, 0), batch]))
    assert len(sub_batches) > 2
    assert pa.Table.from_batches(sub_batches) == pa.Table.from_batches([batch])
