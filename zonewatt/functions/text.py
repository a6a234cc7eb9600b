"""Validation and conversion of zone codes, ids and numbers in string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches `pattern`. Unlike `^...$`, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty after trimming spaces."""
    return F.isnotnull(text) & (F.trim(text) != "")


def fold_code(text: Column | str) -> Column:
    """Normalize a zone code by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def is_uuid(text: Column | str) -> Column:
    """Return whether the text is a UUID in 8-4-4-4-12 hex format, ignoring case; false for null."""
    return F.isnotnull(text) & full_match(text, _UUID)


def to_uuid(text: Column | str) -> Column:
    """Return the lowercase UUID, or null if the text is not a valid UUID."""
    return F.when(is_uuid(text), F.lower(text))


def derived_uuid(*parts: Column) -> Column:
    """Derive a deterministic version 8 UUID from `parts`, so that it is stable across task and batch retries."""
    digest = F.sha2(F.concat_ws("/", *parts), 256)
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def to_int(text: Column, pattern: str = "-?[0-9]+") -> Column:
    """Parse the text as a 32-bit integer, returning null if it overflows or does not match `pattern`."""
    return F.when(full_match(text, pattern), text.try_cast("int"))
