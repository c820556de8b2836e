"""Cleansing of email addresses and landline numbers. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid email format. Allows an empty top-level domain and one trailing newline.
EMAIL_PATTERN = r"\A[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\.[A-Za-z]*\n?\z"

# Expected length of a landline number after removing hyphens.
LANDLINE_LENGTH = 10


def clean_email(email: Column) -> Column:
    """Return the email address unchanged if it is well formed, otherwise null."""
    return F.when(email.rlike(EMAIL_PATTERN), email)


def clean_landline(landline: Column) -> Column:
    """Remove hyphens from the number, returning null if the resulting length is invalid."""
    normalized = F.replace(landline, F.lit("-"))
    return F.when(F.length(normalized) == LANDLINE_LENGTH, normalized)
