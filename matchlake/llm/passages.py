"""Split texts into passages and extract language-independent features from each."""

import string

import numpy as np
import pyarrow as pa

from matchlake.functions.shipping import register_pickle_by_value
from matchlake.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

register_pickle_by_value(__name__)

# Bytes are counted by character class, with one class per punctuation mark and a catch-all for unlisted bytes.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\v\f\r",
    *string.punctuation,
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SYMBOL_CLASSES = [
    class_id
    for class_id, chars in enumerate(_CHAR_CLASSES)
    if chars in set(string.punctuation) - set(".,")
]
_NUM_WORD_FEATURES = 6

NUM_FEATURES = len(_CHAR_CLASSES) + 2 + _NUM_WORD_FEATURES


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `NUM_FEATURES` values per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most `passage_words` words, which together cover the full text.
    A text with no words yields one passage.
    """
    data, text_starts = unpack_binary_array(texts)
    word_starts, word_lengths = _find_word_spans(data, text_starts)
    word_offsets = np.searchsorted(word_starts, text_starts)
    words_per_text = np.diff(word_offsets)
    text_ids = offsets_to_segment_ids(word_offsets)
    passages_per_text = np.maximum(-(-words_per_text // passage_words), 1)
    offsets = sizes_to_offsets(passages_per_text)
    word_positions = np.arange(len(word_starts)) - word_offsets[text_ids]
    passage_ids = (
        offsets[text_ids]
        + word_positions * passages_per_text[text_ids] // words_per_text[text_ids]
    )
    word_counts = np.bincount(passage_ids, minlength=offsets[-1])

    passage_starts = np.append(word_starts, len(data))[sizes_to_offsets(word_counts)]
    passage_starts[offsets] = text_starts
    char_ratios = _compute_char_class_ratios(data, passage_starts)

    word_ids = (
        to_binary_array(data[data > 32], sizes_to_offsets(word_lengths))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        + 1
    )
    prev_word_ids = np.where(word_positions > 0, np.roll(word_ids, 1), 0)
    bigram_ids = _factorize(prev_word_ids << 32 | word_ids)

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    features = [
        np.sqrt(char_ratios),
        np.sqrt(char_ratios[:, _SYMBOL_CLASSES].sum(axis=1)),
        np.log1p(word_counts),
        np.log1p(mean_per_passage(word_lengths)),
        mean_per_passage(word_lengths <= 3),
        mean_per_passage(word_ids == prev_word_ids),
        mean_per_passage(_flag_duplicates(passage_ids << 32 | word_ids)),
        mean_per_passage(_flag_duplicates(text_ids << 32 | bigram_ids)),
    ]
    return np.column_stack(features).astype(np.float32), offsets


def _find_word_spans(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = np.append(data > 32, False)
    is_continuation = is_word_byte & np.roll(is_word_byte, 1)
    is_continuation[text_starts] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation)
    return starts, np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1 - starts


def _compute_char_class_ratios(
    data: np.ndarray, passage_starts: np.ndarray
) -> np.ndarray:
    sizes = np.diff(passage_starts)
    num_classes = len(_CHAR_CLASSES) + 1
    bin_ids = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_ids += _BYTE_TO_CHAR_CLASS[data]
    return (
        np.bincount(bin_ids, minlength=len(sizes) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(_factorize(keys)), prepend=-1) == 0
