"""Tokenization, feature hashing and author name parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.vectors import bind_once

# Only these characters delimit tokens; non-breaking and thin spaces are part of a token.
ASCII_SPACES = "\t\n\v\f\r "


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(f"[^{ASCII_SPACES}]")


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on each whitespace character, matching MLlib's Tokenizer.

    Null text yields one empty token and whitespace-only text yields none. Punctuation is preserved.
    """
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return _split_drop_trailing_empty(
        F.regexp_replace(lowercased, f"[{ASCII_SPACES.rstrip(' ')}]", " "), " "
    )


def token_hashes(text: Column) -> Column:
    """Return the 32-bit Murmur3 hash of each token in the text."""
    return F.transform(tokens(text), lambda token: F.hash(token))


def hash_buckets(hashes: Column, width: int) -> Column:
    """Map token hashes to bucket indices from 0 to ``width - 1``."""
    return F.transform(hashes, lambda token_hash: F.pmod(token_hash, F.lit(width)))


def listed_authors(authors: Column) -> Column:
    """Split comma-separated names verbatim, keeping duplicates. Null yields an empty array."""
    return F.coalesce(_split_drop_trailing_empty(authors, ","), F.array())


def cleaned_authors(authors: Column) -> Column:
    """Return the distinct non-empty names, trimmed and lowercased. Null yields an empty array."""
    raw_names = F.split(F.coalesce(authors, F.lit("")), ",")
    names = F.transform(
        raw_names, lambda name: F.lower(F.btrim(name, F.lit(ASCII_SPACES)))
    )
    return F.array_remove(F.array_distinct(names), "")


def _split_drop_trailing_empty(text: Column, separator: str) -> Column:
    """Split on ``separator`` and drop trailing empty strings. Empty text yields one empty string."""

    def trim_and_split(value: Column) -> Column:
        trimmed = F.rtrim(value, F.lit(separator))
        return F.when((trimmed == "") & (value != ""), F.array()).otherwise(
            F.split(trimmed, separator)
        )

    return bind_once(text, trim_and_split)
