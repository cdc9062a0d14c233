"""Expressions over string columns, referenced by name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

# SQL list of the tokens that represent a missing value in a document: backslash-n, "null" and "".
MISSING_TOKENS = r"(r'\n', 'null', '')"

MAX_BIGINT = 2**63 - 1

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens with null."""
    return expr(f"if({column} IN {MISSING_TOKENS}, NULL, {column})")


def parse_signed_integer(column: Column | str, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional leading minus as `sql_type`; null if invalid or out of range."""
    column = col(column) if isinstance(column, str) else column
    return when(btrim(column, lit("-0123456789")) == "", column.try_cast(sql_type))


def parse_unsigned_integer(column: str) -> Column:
    """Parse a string of only ASCII digits as a bigint; null if invalid or out of range."""
    return expr(
        f"if({column} != '' AND btrim({column}, '0123456789') = '', try_cast({column} AS bigint), NULL)"
    )


def parse_saturating_integer(column: str) -> Column:
    """Parse like `parse_unsigned_integer`, but clamp to `MAX_BIGINT` on overflow so oversized values stay detectable."""
    return coalesce(
        parse_unsigned_integer(column),
        when(col(column).rlike(r"\A[0-9]+\z"), MAX_BIGINT),
    )


def parse_runs_or_zero(column: str) -> Column:
    """Parse a run count stored as a string, defaulting to 0 if it is missing or invalid."""
    return coalesce(parse_unsigned_integer(column), lit(0))


def shorten_venue_name(column: str) -> Column:
    """Return the venue name up to its first comma, dropping the location suffix."""
    return substring_index(column, ",", 1)


def normalize_name(column: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and removing accents, punctuation and extra whitespace."""
    folded = regexp_replace(
        translate(lower(column), _ACCENTED, _UNACCENTED), r"['’.\p{M}]", ""
    )
    return trim(regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))
