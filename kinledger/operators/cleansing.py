"""Deduplicate and cleanse raw feed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.contacts import clean_email, clean_landline
from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.text import remove_prefix
from kinledger.schema import RECORD_KEY, USER_FIELDS

CONTACT_FIELDS = ["email", "landline", "mobilephone"]

# Values with fewer national digits than this are not treated as phone numbers.
MIN_NATIONAL_DIGITS = 2


def deduplicate_records(
    feed: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Deduplicate the feed, pruning unrequested fields first so they are not read or shuffled."""
    return feed.select("id", *fields, "batch").distinct()


def prepare_for_cleansing(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply ``deduplicate_records``, including ``country`` if mobile number cleansing needs it."""
    needs_country = "mobilephone" in fields and "country" not in fields
    return deduplicate_records(feed, [*fields, "country"] if needs_country else fields)


def with_clean_mobile(rows: DataFrame, plans: DialPlans) -> DataFrame:
    """Add ``mobile_clean`` (calling code plus national number) and ``mobile_valid`` (Y or N).

    If a plus sign precedes the digits, the dial plan is looked up by calling code; otherwise
    it is looked up by the row's ``country``. Numbers that are too long are truncated and count
    as valid. Numbers that are too short are kept and flagged as invalid.
    """
    digits = F.col("_digits")
    plan = F.col("_plan")
    national = F.col("_national")
    is_international = F.col("_is_international")
    dial_prefix = F.when(is_international, plan.calling_code).otherwise(
        plan.trunk_prefix
    )
    significant_digits = F.ltrim(remove_prefix(digits, dial_prefix), F.lit("0"))
    return (
        rows.withColumns(
            {
                "_digits": F.regexp_replace("mobilephone", "[^0-9]+", ""),
                "_is_international": F.col("mobilephone").rlike(r"\A[^0-9+]*\+"),
            }
        )
        .withColumn(
            "_plan",
            F.when(is_international, plans.for_number(digits)).otherwise(
                plans.for_country(F.col("country"))
            ),
        )
        .withColumn("_national", F.left(significant_digits, plan.max_length))
        .withColumns(
            {
                "mobile_clean": F.when(
                    F.length(national) >= MIN_NATIONAL_DIGITS,
                    F.concat(plan.calling_code, national),
                ),
                "mobile_valid": F.when(
                    F.length(national)
                    >= F.greatest(plan.min_length, F.lit(MIN_NATIONAL_DIGITS)),
                    "Y",
                ).otherwise("N"),
            }
        )
        .drop("_digits", "_is_international", "_plan", "_national")
    )


def cleanse(rows: DataFrame, plans: DialPlans) -> DataFrame:
    """Replace the contact fields present in ``rows`` with their cleansed values.

    Not idempotent, so apply it only once: cleansing strips the plus sign from mobile numbers.
    """
    input_cols = rows.columns
    if "mobilephone" in input_cols:
        rows = with_clean_mobile(rows, plans)
    clean_exprs = {
        "email": clean_email(F.col("email")),
        "landline": clean_landline(F.col("landline")),
        "mobilephone": F.col("mobile_clean"),
    }
    return rows.select(
        *[clean_exprs[c].alias(c) if c in clean_exprs else c for c in input_cols]
    )


def clean_records(
    feed: DataFrame, plans: DialPlans, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return one cleansed row per feed record, with ``id``, the requested fields and ``batch``."""
    return cleanse(prepare_for_cleansing(feed, fields), plans).select(
        "id", *fields, "batch"
    )


def build_cleansing_report(feed: DataFrame, plans: DialPlans) -> DataFrame:
    """Return each record's raw contact fields alongside ``<field>_clean`` and ``mobile_valid``."""
    records = with_clean_mobile(
        deduplicate_records(feed, [*CONTACT_FIELDS, "country"]), plans
    )
    return records.select(
        *RECORD_KEY,
        "country",
        *CONTACT_FIELDS,
        clean_email(F.col("email")).alias("email_clean"),
        clean_landline(F.col("landline")).alias("landline_clean"),
        F.col("mobile_clean").alias("mobilephone_clean"),
        "mobile_valid",
    )
