"""Normalized matching keys for free text."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
)

# Accents on Latin letters, apostrophes and invisible characters.
_IGNORED_MARKS = r"(?<=\p{IsLatin})\p{M}+|['`‘’\p{Cf}]"
# Word separators. Signs and decimal points are preserved so that HER2- and HER2+ stay distinct.
_SEPARATORS = r'[\s,;:/()\[\]"_]|\p{Pd}(?=[\p{L}\p{N}])|\.(?!\d)'


def title_key(title: Column) -> Column:
    """Trim and lowercase a title, returning null if the result is empty."""
    return nullif(lower(trim(title)), lit(""))


def normalize_ascii_case(text: Column) -> Column:
    """Trim a string and lowercase only its ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def spelling_key(name: Column) -> Column:
    """Build a matching key by normalizing case, Unicode form, accents, punctuation and spacing."""

    # Spark has no Unicode normalization. Nested so that it is serialized to executors by value.
    def normalize_unicode(names: pa.Array) -> pa.Array:
        casefolded = [
            text and unicodedata.normalize("NFKD", text).casefold()
            for text in names.to_pylist()
        ]
        return pa.array(casefolded, pa.string())

    normalized = regexp_replace(
        arrow_udf(normalize_unicode, "string")(name), _IGNORED_MARKS, ""
    )
    return trim(regexp_replace(regexp_replace(normalized, _SEPARATORS, " "), " +", " "))
