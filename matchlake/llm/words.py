"""Words and word shingles, as built-in expressions. A null text counts as empty."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    concat_ws,
    greatest,
    inline_outer,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    size,
    split,
    translate,
    when,
)

ASCII_WHITE_SPACE = r"[\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """The text, or an empty one for null."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """A text that Python can decode: empty for null, with U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(null_to_empty(text))


def split_words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space."""
    return array_remove(split(null_to_empty(text), ASCII_WHITE_SPACE), "")


def count_words(text: Column | str) -> Column:
    """The number of `words`."""
    return size(split_words(text)).cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else, so that the result is the same under every Unicode version."""
    letter_by_letter = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        letter_by_letter
    )


def explode_shingles(docs: DataFrame, keys: list[str], length: int) -> DataFrame:
    """One row (*keys, term) per run of `length` lower-cased words, joined by spaces, repeats included.

    A shorter text gives its whole sequence of words, which is the empty term if it has none.
    """
    if length < 1:
        raise ValueError("A shingle needs at least one word")
    count = greatest(size("_words") - (length - 1), lit(1))
    shifted = {
        f"_word_{place}": F.slice("_words", place + 1, count) for place in range(length)
    }
    return (
        docs.select(*keys, split_words(ascii_lower("text")).alias("_words"))
        .select(*keys, inline_outer(arrays_zip(*shifted.values())).alias(*shifted))
        .select(*keys, concat_ws(" ", *shifted).alias("term"))
    )
