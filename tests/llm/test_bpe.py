"""Chunked encoding and decoding against the tokenizers library on whole texts."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealmart.llm import bpe_chunks
from dealmart.llm.bpe import decode_ids, encode_texts, build_chunk_cache
from dealmart.llm.batches import split
from dealmart.llm.queries import WORD_TOKENIZER, token_round_trip
from dealmart.llm.vocabularies import broadcast_file, vocabulary_path
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "a",
    "The",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\0",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
]
TEXT_FRAGMENTS += [
    "e\u0301",
    "\u0301",
    "İ",
    "ΟΣ",
    "漢字",
    "가",
    "😀",
    "12",
    "...",
    "<|endoftext|>",
    "<|",
    "x" * 30,
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


def encode_full_text(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([WORD_TOKENIZER, BYTE_TOKENIZER_FILE]),
    st.integers(1, 4),
)
def test_joins_are_repaired_wherever_they_fall(texts, name, cut_bits):
    with mock.patch.multiple(bpe_chunks, _CUT_BITS=cut_bits, _MIN_CHUNK_BYTES=1):
        encoded = bpe_chunks.ChunkEncoder(tokenizer(name), {}).encode(
            pa.array(texts, pa.string())
        )
    assert [ids.tolist() for ids in split(*encoded)] == [
        encode_full_text(name, text) for text in texts
    ]


def texts_with_a_shared_passage():
    return [
        f"{generate_text(seed, seed)} {generate_text(0, 2000)} {generate_text(-seed, 9)}"
        for seed in range(1, 13)
    ]


@pytest.mark.parametrize(
    ("name", "reuse_bytes"),
    [(WORD_TOKENIZER, 10**7), (WORD_TOKENIZER, 0), (BYTE_TOKENIZER_FILE, 6000)],
)
def test_ids_and_decoded_texts_are_the_librarys(spark, name, reuse_bytes):
    unspaced = "".join(random.Random(1).choices("漢字かなabc", k=3000))
    texts = [
        *texts_with_a_shared_passage(),
        generate_text(20, 60_000),
        unspaced,
        unspaced,
        *EDGE_CASE_TEXTS,
    ]
    found = collect_by_id(
        encode_texts(documents(spark, texts), vocabulary_path(name), True, reuse_bytes)
    )
    for doc_id, text in enumerate(texts):
        ids = encode_full_text(name, text)
        assert found[doc_id][1:] == (
            ids,
            tokenizer(name).decode(ids, skip_special_tokens=False),
        )


def test_a_shared_passage_is_encoded_once_at_any_offset(spark):
    texts = texts_with_a_shared_passage()
    file = broadcast_file(spark, vocabulary_path(WORD_TOKENIZER))
    known = build_chunk_cache(documents(spark, texts), file, 10**7)
    assert 0.8 < sum(map(len, known)) / len(generate_text(0, 2000)) <= 1
    assert (
        0
        < sum(map(len, build_chunk_cache(documents(spark, texts), file, 6000)))
        <= 6000
    )
    watched = mock.Mock(wraps=tokenizer(WORD_TOKENIZER))
    bpe_chunks.ChunkEncoder(watched, known).encode(pa.array(texts[:1]))
    assert (
        sum(
            text.count(" ")
            for call in watched.encode_batch_fast.call_args_list
            for text in call.args[0]
        )
        < 500
    )


def test_forgetting_words_between_batches_changes_nothing():
    encoder = bpe_chunks.ChunkEncoder(tokenizer(WORD_TOKENIZER), {})
    with mock.patch.object(bpe_chunks, "_MEMO_BYTES", 500):
        for text in (generate_text(1, 100), generate_text(2, 5), generate_text(1, 200)):
            assert encoder.encode(pa.array([text])).ids.tolist() == encode_full_text(
                WORD_TOKENIZER, text
            )


def test_byte_level_ids_decode_to_the_very_text(spark):
    path = vocabulary_path(BYTE_TOKENIZER_FILE)
    rows = frame(
        spark,
        [(None, text, "x") for text in EDGE_CASE_TEXTS * 2],
        "doc_id bigint, text string, ids string",
    )
    assert to_sorted_tuples(decode_ids(encode_texts(rows, path), path)) == sorted(
        (None, text or "") for text in EDGE_CASE_TEXTS * 2
    )


def test_decoding_skips_what_is_no_token(spark):
    rows = frame(
        spark,
        [(1, None), (2, []), (3, [320, None, -1, 10**6, 10**12, 320])],
        "doc_id bigint, ids array<bigint>",
    )
    assert to_sorted_tuples(decode_ids(rows, vocabulary_path(WORD_TOKENIZER))) == [
        (1, ""),
        (2, ""),
        (3, "a</w> a</w>"),
    ]


def test_a_tokenizer_that_depends_on_context_is_refused(spark, tmp_path):
    settings = json.loads(Path(vocabulary_path(BYTE_TOKENIZER_FILE)).read_bytes())
    settings["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match="independently"):
        encode_texts(documents(spark, []), str(tmp_path / "spaced.json"))


def test_the_report_on_sample_documents(spark, small_dir):
    found = collect_by_id(token_round_trip(spark, small_dir))
    for document in read_sample_table(small_dir):
        ids = encode_full_text(WORD_TOKENIZER, document["text"])
        spelled = (
            " ".join(map(str, ids)),
            tokenizer(WORD_TOKENIZER).decode(ids, skip_special_tokens=False),
        )
        assert found[document["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in spelled),
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER_FILE])
def test_a_word_is_encoded_once_whatever_mark_follows_it(name):
    encoder = bpe_chunks.ChunkEncoder(tokenizer(name), {})
    text = " lantern lantern, lantern. lantern?"
    with mock.patch.object(
        encoder, "_encode_words", wraps=encoder._encode_words
    ) as encode_words:
        assert encoder.encode_apart([text.encode()]).ids.tolist() == encode_full_text(
            name, text
        )
    encode_words.assert_called_once_with([" lantern", ",", ".", "?"])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from("sZ,.;:!?)"), max_size=40
    ).map("".join),
    st.sampled_from([WORD_TOKENIZER, BYTE_TOKENIZER_FILE]),
)
def test_parting_marks_from_words_changes_no_token(text, name):
    assert bpe_chunks.ChunkEncoder(tokenizer(name), {}).encode(
        pa.array([text])
    ).ids.tolist() == encode_full_text(name, text)


def test_marks_stay_on_their_words_if_the_tokenizer_keeps_them_there():
    described = json.loads(tokenizer(WORD_TOKENIZER).to_str()) | {
        "pre_tokenizer": {"type": "WhitespaceSplit"}
    }
    by_spaces = Tokenizer.from_str(json.dumps(described))
    text = "one, two. three"
    encoded = bpe_chunks.ChunkEncoder(by_spaces, {}).encode(pa.array([text]))
    assert encoded.ids.tolist() == by_spaces.encode(text, add_special_tokens=False).ids
