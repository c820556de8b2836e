"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(value: Column) -> Column:
    """Return true unless the value is null, empty or only spaces."""
    return value.isNotNull() & (F.trim(value) != "")


def fill_unknown(col_name: str) -> Column:
    """Replace nulls in the named column with ``UNKNOWN``."""
    return F.coalesce(col_name, F.lit("UNKNOWN")).alias(col_name)


def remove_prefix(value: Column, prefix: Column) -> Column:
    """Strip one leading ``prefix``, leaving ``value`` unchanged if the prefix is null or absent."""
    remainder = F.substr(value, F.length(prefix) + 1)
    return F.when(value.startswith(prefix), remainder).otherwise(value)


def decompose_unicode(value: Column, compatibility: bool = False) -> Column:
    """Normalize to Unicode NFD, or NFKD if ``compatibility`` is set.

    Spark has no SQL function for this, so call its bundled ICU library to stay in the JVM.
    """
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        value,
        F.lit(compatibility),
    )
    return F.when(F.octet_length(value) > F.length(value), normalized).otherwise(value)


def folded(value: Column) -> Column:
    """Lowercase, strip accents and keep only letters and digits; return null if none remain.

    Greek final sigma is mapped to regular sigma, since removing spaces changes word boundaries.
    """
    lowercased = F.replace(F.lower(decompose_unicode(value)), F.lit("ς"), F.lit("σ"))
    return F.regexp_substr(
        F.regexp_replace(lowercased, r"[^\p{L}\p{Nd}]+", ""), F.lit(".+")
    )
