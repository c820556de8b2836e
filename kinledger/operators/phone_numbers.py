"""Parse and validate mobile numbers when length-based cleansing is not enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.literals import collection_literal
from kinledger.functions.text import decompose_unicode, remove_prefix
from kinledger.operators.cleansing import MIN_NATIONAL_DIGITS
from kinledger.operators.skew import lookup_join
from kinledger.sources.settings import read_settings

# The letters on a telephone keypad and their digits.
KEYPAD_LETTERS = "abcdefghijklmnopqrstuvwxyz"
KEYPAD_DIGITS = "22233344455566677778889999"

_LABEL_PATTERN = r"\s(?:\([a-z ]+\)|cell|ext|home|mobile|work)\s*+\z"
_EXTENSION_PATTERN = r"(?<=[0-9\s,;)])(?:extension|ext|x|#)[.:=]?\s*([0-9]{1,7})#?\s*\z"
_SECOND_NUMBER_PATTERN = r"(?s)\s(?:/|or)\s(?=(?:[^0-9]*+[0-9]){8}).*"


def parse_mobiles(
    records: DataFrame, plans: DialPlans, exit_codes: DataFrame
) -> DataFrame:
    """Add ``dial_form``, the applicable ``plan``, the ``national`` digits and any ``extension``.

    Full-width digits are normalized, and letters inside the number are mapped to keypad digits.
    Leading text, a trailing label and a second number are ignored. ``dial_form`` indicates how
    the country was specified: by ``plus``, by an ``exit_code`` that ``exit_codes`` lists for the
    record's country, by a ``foreign_exit_code``, by a ``bare_code``, or not at all (``national``).
    """
    code_rows = sorted(set(read_settings(exit_codes.select("country", "exit_code"))))
    code_rows.sort(key=lambda row: -len(row.exit_code))
    codes_by_country = {
        c: [code for country, code in code_rows if country == c] for c, _ in code_rows
    }
    text, dialled, digits, home_plan, home_exit_codes, exit_code, intl_number = map(
        F.col,
        [
            "_text",
            "_dialled",
            "_digits",
            "_home",
            "_own_codes",
            "_exit_code",
            "_abroad",
        ],
    )
    dial_form = F.col("dial_form")
    plan = F.col("plan")
    has_plus = dialled.startswith("+")
    national_length = F.length(remove_prefix(digits, home_plan.trunk_prefix))
    fits_home_plan = (national_length <= home_plan.max_length).eqNullSafe(True)

    def is_exit_prefix(code: Column) -> Column:
        return (
            digits.startswith(code)
            & plans.for_number(remove_prefix(digits, code)).isNotNull()
        )

    candidate_codes = F.concat(
        home_exit_codes,
        collection_literal([code for _, code in code_rows], "array<string>"),
    )
    first_number = F.regexp_replace(
        F.regexp_replace(text, _EXTENSION_PATTERN, ""), _SECOND_NUMBER_PATTERN, ""
    )
    is_domestic = (dial_form == "national") | intl_number.startswith(
        home_plan.calling_code
    )
    national_number = remove_prefix(
        intl_number, F.when(dial_form != "national", plan.calling_code)
    )
    steps = {
        "_text": F.regexp_replace(
            F.lower(decompose_unicode(F.col("mobilephone"), True)), _LABEL_PATTERN, ""
        ),
        "_home": plans.for_country(F.upper(F.trim("country"))),
        "_own_codes": F.coalesce(
            collection_literal(codes_by_country, "map<string, array<string>>")[
                home_plan.country
            ],
            F.array(),
        ),
        "extension": F.nullif(F.regexp_extract(text, _EXTENSION_PATTERN, 1), F.lit("")),
        "_dialled": F.regexp_extract(first_number, "(?s)[+0-9].*", 0),
        "_digits": F.regexp_replace(
            F.translate(dialled, KEYPAD_LETTERS, KEYPAD_DIGITS), r"\D", ""
        ),
        "_exit_code": F.when(
            ~has_plus & ~fits_home_plan,
            F.get(F.filter(candidate_codes, is_exit_prefix), 0),
        ),
        "_abroad": remove_prefix(digits, exit_code),
        "dial_form": (
            F.when(has_plus, "plus")
            .when(F.array_contains(home_exit_codes, exit_code), "exit_code")
            .when(exit_code.isNotNull(), "foreign_exit_code")
            .when(
                ~fits_home_plan & digits.startswith(home_plan.calling_code), "bare_code"
            )
            .when(digits != "", "national")
        ),
        "plan": F.when(is_domestic, home_plan).otherwise(
            F.when(dial_form != "national", plans.for_number(intl_number))
        ),
        "national": F.ltrim(
            _strip_trunk_prefix(national_number, plan, dial_form), F.lit("0")
        ),
    }
    for name, value in steps.items():
        records = records.withColumn(name, value)
    return records.drop(*[name for name in steps if name.startswith("_")])


def _strip_trunk_prefix(number: Column, plan: Column, dial_form: Column) -> Column:
    """Strip the trunk prefix from a number.

    A trunk prefix after a calling code is an input error, assumed only if the number is too long.
    """
    has_trunk = (dial_form == "national") | (F.length(number) > plan.max_length)
    return remove_prefix(number, F.when(has_trunk, plan.trunk_prefix))


def validate_mobiles(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Validate parsed numbers by length and allocated ``calling_code, prefix``, adding ``verdict``.

    A number that is too long but starts in an allocated range is ``truncated``. If ``ranges``
    has no row for the calling code, a number of valid length is ``range_unknown`` and
    ``is_valid`` is null. The result depends only on the number and these lookup tables.
    """
    plan, national = F.col("plan"), F.col("national")
    min_prefix_length = ranges.agg(F.min(F.length("prefix"))).first()[0] or 0
    # Bucket ranges by leading digits so that each number is checked against only a few candidates.
    buckets = ranges.groupBy(
        "calling_code", F.substring("prefix", 1, min_prefix_length).alias("lead")
    )
    calling_codes = ranges.groupBy("calling_code").agg(F.lit(True).alias("has_ranges"))
    join_keys = {
        "calling_code": plan.calling_code,
        "lead": F.substring(national, 1, min_prefix_length),
    }
    joined = lookup_join(
        parsed.withColumns(join_keys),
        calling_codes,
        ["calling_code"],
        parsed.columns,
        "left",
    )
    buckets = buckets.agg(F.collect_set("prefix").alias("prefixes"))
    joined = lookup_join(joined, buckets, list(join_keys), parsed.columns, "left")

    length = F.length(national)
    has_no_ranges = F.isnull("has_ranges")
    in_range = F.exists("prefixes", lambda prefix: national.startswith(prefix))
    verdict = (
        F.when(F.isnull("mobilephone"), "missing")
        .when(F.isnull("dial_form") | (length < MIN_NATIONAL_DIGITS), "not_a_number")
        .when(plan.isNull(), "unknown_country")
        .when(length < plan.min_length, "too_short")
        .when(has_no_ranges & (length > plan.max_length), "too_long")
        .when(has_no_ranges, "range_unknown")
        .when(~in_range.eqNullSafe(True), "unallocated")
        .when(length > plan.max_length, "truncated")
        .otherwise("valid")
    )
    is_valid = F.expr("nullif(verdict, 'range_unknown') IN ('valid', 'truncated')")
    e164_number = F.concat(
        F.lit("+"), plan.calling_code, F.left(national, plan.max_length)
    )
    return joined.withColumn("verdict", verdict).select(
        *parsed.drop("plan", "national").columns,
        "verdict",
        plan.country.alias("region"),
        F.when(~is_valid.eqNullSafe(False), e164_number).alias("e164"),
        is_valid.alias("is_valid"),
    )
