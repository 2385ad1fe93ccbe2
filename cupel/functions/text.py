"""Text normalization, format patterns, row signatures and row hashes."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator and null marker for human-readable row signatures.
SIGNATURE_SEPARATOR = "||"
SIGNATURE_NULL = "<<NULL>>"


def lower_trim(text: Column) -> Column:
    """Lowercase ``text`` and trim surrounding spaces."""
    return F.lower(F.trim(text))


def normalize_text(text: Column) -> Column:
    """Normalize the case, Unicode form and spacing of ``text``, and strip its accents.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct values.
    """

    @F.pandas_udf("string")
    def lower_and_decompose(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: unicodedata.normalize("NFD", value.lower()),
            na_action="ignore",
        )

    unaccented = F.regexp_replace(lower_and_decompose(text), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(unaccented, " +", " "))


def shape(text: Column) -> Column:
    """Return the format pattern of ``text``: runs of ASCII digits become ``9`` and runs of ASCII letters ``A``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")


def signature(values: Sequence[Column]) -> Column:
    """Concatenate the values for display. Different rows can collide, so use ``fingerprint`` for comparisons."""
    fields = [F.ifnull(value.cast("string"), F.lit(SIGNATURE_NULL)) for value in values]
    return F.concat_ws(SIGNATURE_SEPARATOR, *fields)


def fingerprint(values: Sequence[Column]) -> Column:
    """Return a SHA-256 hash of the values. Each is length-prefixed so field boundaries and nulls are unambiguous."""
    string_values = [value.cast("string") for value in values]
    fields = [
        F.ifnull(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in string_values
    ]
    return F.sha2(F.concat(*fields), 256)
