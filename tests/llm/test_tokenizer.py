from itertools import pairwise

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.arrays import slice_batches
from stayline.llm.tokenizer import Tokenizer, vocabulary_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "語",
    "1",
    ".",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def encode_texts(tokenizer, texts):
    encoded_batches = tokenizer.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encoded_batches
        for start, stop in pairwise(offsets)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=60))
def test_distinct_word_encoding_matches_reference_tokenizer(
    tokenizer, plain_ids, texts
):
    assert encode_texts(tokenizer, texts) == list(map(plain_ids, texts))


def test_whitespace_and_word_combinations_match_reference_tokenizer(
    tokenizer, plain_ids
):
    texts = [
        first + second + third
        for first in FRAGMENTS
        for second in FRAGMENTS
        for third in FRAGMENTS
    ]
    assert encode_texts(tokenizer, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["Two  WORDS, naïvely", ""]
    reference = tokenizers.Tokenizer.from_file(path)
    assert encode_texts(Tokenizer(path), texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_missing_tokenizer_dir_env_var_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")


def test_slice_batches_yields_each_row_once():
    texts = ["a" * 5000, None, "", *["b" * 300] * 20]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=1000)
    ]
    assert len(slices) > 5 and sum(slices, []) == texts
