"""String normalization for comparisons and joins. The two source systems differ in case, padding and punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    nullif,
    replace,
    rtrim,
    trim,
    try_element_at,
    upper,
)


def normalize_code(text: Column | str) -> Column:
    """Upper-case a code and trim trailing spaces."""
    return upper(rtrim(text))


def normalize_name(text: Column | str) -> Column:
    """Upper-case a name and trim leading and trailing spaces. Accents are preserved."""
    return upper(trim(text))


def normalize_identifier(text: Column | str) -> Column:
    """Upper-case an identifier and remove all hyphens and spaces."""
    return upper(replace(replace(text, lit("-")), lit(" ")))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null so that empty join keys never match."""
    return nullif(text, lit(""))


def is_one_of(text: Column | str, *values: str) -> Column:
    """Check whether a code is in ``values``, ignoring case and trailing spaces. Null input returns null."""
    return normalize_code(text).isin([value.upper() for value in values])


def to_canonical_value(text: Column | str, *values: str) -> Column:
    """Map a code to its canonical form in ``values``, or to null if there is no match."""
    map_entries = [lit(item) for value in values for item in (value.upper(), value)]
    return try_element_at(create_map(*map_entries), normalize_code(text))


def joined(left: Column | str, separator: str, right: Column | str) -> Column:
    """Concatenate two strings with a separator, returning null if either is null."""
    return concat(left, lit(separator), right)


def link_key(state: Column | str, mrn: Column | str) -> Column:
    """Build the order-to-claim join key from the state and the medical record number (MRN)."""
    return normalize_code(joined(state, "_", mrn))
