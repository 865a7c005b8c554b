"""Encode text as token ids using a pretrained tokenizer file."""

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from stayline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    texts_to_bytes,
    bytes_to_texts,
)

_SLICE_BYTES = 1 << 20
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 16 << 20

# UTF-8 leading bytes that can never start a whitespace character.
_STARTS_SOLID = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Tokenizer:
    """Wrapper for a ``tokenizers`` definition file, which is read on the driver and serialized with each task.

    Special tokens are not added, and any that appear in the input are encoded as ordinary text. ``version``
    combines the file name with a digest of its contents.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _is_plain_byte_level(json.loads(self._definition))
        self.version = f"{Path(path).stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:8]}"
        self.size = self._load().get_vocab_size()

    def encode(
        self, batches: Iterable[pa.RecordBatch], eos_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding (batch slice, token ids, row offsets). Append ``eos_id`` to each text if given."""
        encoder = self._load()
        encode = (
            _CachedWordEncoder(encoder).encode
            if self._by_words
            else partial(_encode, encoder)
        )
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encode(batch["text"].fill_null(""))
            if eos_id is not None:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            yield batch, ids, offsets

    def _load(self) -> tokenizers.Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core.
        encoder = tokenizers.Tokenizer.from_str(self._definition)
        encoder.encode_special_tokens = True
        encoder.no_truncation()
        encoder.no_padding()
        return encoder


class _CachedWordEncoder:
    """Caches token ids per word to produce the same output as ``_encode`` several times faster."""

    def __init__(self, encoder: tokenizers.Tokenizer):
        self._encoder = encoder
        self._widths = np.array(
            [
                len(encoder.id_to_token(token_id) or "")
                for token_id in range(encoder.get_vocab_size())
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = texts_to_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = bytes_to_texts(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        offsets = self._offsets
        lengths = offsets[cache_indices + 1] - offsets[cache_indices]
        return (
            self._ids[concat_ranges(offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return the cache index of each distinct word."""
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        # Batch many words per tokenizer call. Start a new call at any word that could merge with the previous one.
        data, offsets = texts_to_bytes(words := words.take(misses))
        is_call_start = ~_word_start_mask(data, offsets)[offsets]
        is_call_start[::_WORDS_PER_CALL] = True
        ids, _ = _encode(self._encoder, bytes_to_texts(data, offsets[is_call_start]))
        ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._widths[ids]), offsets[1:]
        )
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, ends
        )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether tokens reproduce the input bytes and never cross a boundary from ``_find_word_boundaries``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in definition["model"]["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _encode(
    encoder: tokenizers.Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        encoder.encode_batch_fast([text], add_special_tokens=False)
        for text in texts.to_pylist()
    )
    ids = [np.array(encoding.ids, "<u4") for encoding in chain.from_iterable(encodings)]
    return np.concatenate([np.empty(0, "<u4"), *ids]), lengths_to_offsets(
        np.array(list(map(len, ids)))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, word starts and ASCII non-letters that follow an ASCII letter."""
    is_boundary = _word_start_mask(data, offsets)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces followed in the same text by a known non-whitespace character. The mask includes the end offset."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_indices] = _STARTS_SOLID[data[space_indices + 1]]
    is_word_start[offsets - 1] = False
    return is_word_start
