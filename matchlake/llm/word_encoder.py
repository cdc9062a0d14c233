"""Batch text encoding with the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
)

register_pickle_by_value(__name__)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 1 << 26
_TEXTS_PER_CALL = 256
_SEPARATOR = " ^ "
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, which is serialised to the executors with each task.

    Set `drops_white_space` if the tokenizer splits on whitespace and discards it, and treats punctuation as a word
    boundary. A text's token ids are then the concatenated ids of its words, so each distinct word is encoded only
    once, which is many times faster.
    """

    definition: str
    drops_white_space: bool = False

    @classmethod
    def read(cls, path: str, drops_white_space: bool = False) -> "TokenizerFile":
        """Read a tokenizer definition. Raise ValueError if `drops_white_space` is set but fails on a sample text."""
        tokenizer_file = cls(Path(path).read_text("utf-8"), drops_white_space)
        sample_texts = pa.array([" It's  two\twords,\r\n\v\f42 Ärger \u0301e "])
        if not np.array_equal(
            tokenizer_file.encoder()(sample_texts)[0],
            _encode_full_texts(tokenizer_file._load(), sample_texts)[0],
        ):
            raise ValueError(f"The tokenizer in {path} does not drop white space")
        return tokenizer_file

    @property
    def highest_id(self) -> int:
        return max(self._load().get_vocab().values())

    def encoder(self) -> Encoder:
        """Return a function that encodes texts to flattened token ids and per-text offsets, adding no special tokens."""
        return (
            _WordEncoder(self._load())
            if self.drops_white_space
            else partial(_encode_full_texts, self._load())
        )

    def _load(self) -> Tokenizer:
        # Spark already runs one task per core, and each tokenizer thread would add its own heap and cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordEncoder:
    """Encodes texts word by word, caching token ids until the cache reaches `_MAX_CACHE_BYTES` (no eviction)."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []
        special_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = np.isin(
            np.arange(256),
            list(map(ord, set(string.punctuation) - set(special_token_chars))),
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(self._with_marks_set_off(texts))
        encoded = words.flatten().dictionary_encode()
        ids, word_offsets = unpack_list_array(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _with_marks_set_off(self, texts: pa.Array) -> pa.Array:
        """Insert a space before punctuation that follows a letter, so a word always has the same cache key."""
        data, offsets = unpack_binary_array(texts)
        punct_indices = np.flatnonzero(self._ends_word[data])
        punct_indices = punct_indices[_IS_LETTER[data[punct_indices - 1]]]
        return to_binary_array(
            np.insert(data, punct_indices, ord(" ")),
            offsets + np.searchsorted(punct_indices, offsets),
        ).view(pa.string())

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        hit_indices, hit_ids = [], []
        is_new = np.ones(len(distinct_words), bool)
        for words, ids in self._remembered:
            match_indices = pc.index_in(words, distinct_words)
            hit_indices.append(match_indices.drop_null().to_numpy())
            hit_ids.append(ids.filter(match_indices.is_valid()))
            is_new[hit_indices[-1]] = False
        new_words = distinct_words.filter(is_new)
        new_ids = _encode_in_batches(
            partial(_encode_joined, self._tokenizer), new_words
        )
        if (
            sum(words.nbytes + ids.nbytes for words, ids in self._remembered)
            < _MAX_CACHE_BYTES
        ):
            self._remembered.append((new_words, new_ids))
        return pa.concat_arrays([*hit_ids, new_ids]).take(
            np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_new)]))
        )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return unpack_list_array(
        _encode_in_batches(partial(_encode_each, tokenizer), texts)
    )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    batches = (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    return pa.chunked_array(list(map(encode, batches)), _ID_LIST_TYPE).combine_chunks()


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _encode_joined(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words as one joined text to avoid per-text overhead, or separately if any contains the separator token."""
    encoded = _encode_each(tokenizer, [_SEPARATOR, _SEPARATOR.join(["", *words, ""])])
    separator_ids, ids = (row.values.to_numpy() for row in encoded)
    boundaries = np.flatnonzero(np.isin(ids, separator_ids))
    if len(boundaries) != len(words) + 1:
        return _encode_each(tokenizer, words)
    return to_list_array(
        np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
    )
