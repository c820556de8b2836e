"""Tests for mobile number cleansing and validation. All numbers and numbering plans are synthetic."""

from kinledger.operators.cleansing import with_clean_mobile
from kinledger.operators.phone_numbers import validate_mobiles, parse_mobiles
from kinledger.plans.quality import validate_mobile_ranges
from kinledger.sources.inputs import SCHEMAS
from tests.made_up import make_df, make_record, write_tables
from tests.support import collect_rows

PHONE_SCHEMA = "mobilephone string, country string"


def test_cleansing_normalizes_to_calling_code_and_national_number(spark, plans):
    expected = {
        ("07700 900123", "XA"): ("287700900123", "Y"),
        ("tel: +28 (0)7700-900123", "XB"): ("287700900123", "Y"),
        ("07700900123456", "XA"): ("287700900123", "Y"),
        ("07700900123", "XG"): ("287700900", "Y"),
        ("+834 1234 5678", None): ("83412345678", "Y"),
        ("06 1234 5678", "XL"): ("83412345678", "Y"),
        ("1234+5678", "XH"): ("69312345678", "Y"),
        ("077", "XA"): ("2877", "N"),
        ("007", "XA"): (None, "N"),
        ("+1 555 0100", "XA"): (None, "N"),
        ("07700900123", "xa"): (None, "N"),
        ("０７７００", "XA"): (None, "N"),
        (None, "XA"): (None, "N"),
    }
    cleansed_rows = collect_rows(
        with_clean_mobile(make_df(spark, PHONE_SCHEMA, expected), plans)
    )
    assert {row[:2]: row[2:] for row in cleansed_rows} == expected


def test_full_parsing_returns_verdict_and_parsed_fields(spark, plans):
    number = "+287700900123"
    expected = {
        ("07700 900123", " xa"): ("national", None, "valid", number),
        ("+28 (0)7700 900123", None): ("plus", None, "valid", number),
        ("00 28 7700 900123", "XB"): ("exit_code", None, "valid", number),
        ("011 28 7700 900123", "XH"): ("exit_code", None, "valid", number),
        ("011 28 7700 900123", "XB"): ("foreign_exit_code", None, "valid", number),
        ("002 83 123456789", "XH"): ("exit_code", None, "valid", "+83123456789"),
        ("07700 900123 / 07700 900999 #7", "XA"): ("national", "7", "valid", number),
        ("07700 9001AD (work)", "XA"): ("national", None, "valid", number),
        ("1234 5678", "XH"): ("national", None, "range_unknown", "+69312345678"),
        ("1234 56789", "XH"): ("national", None, "too_long", None),
        ("287700900123", "XA"): ("bare_code", None, "valid", number),
        ("０７７００９００１２３", "XA"): ("national", None, "valid", number),
        ("Mobile 07700 900123 ext. 45", "XA"): ("national", "45", "valid", number),
        ("0770 FLOWERS", "XA"): ("national", None, "valid", "+287703569377"),
        ("+28 7700 900123 99", "XA"): ("plus", None, "truncated", number),
        ("01200 900123", "XA"): ("national", None, "unallocated", None),
        ("07700", "XA"): ("national", None, "too_short", None),
        ("+1 555 0100", "XA"): ("plus", None, "unknown_country", None),
        ("ask at desk", "XA"): (None, None, "not_a_number", None),
        (None, "XA"): (None, None, "missing", None),
    }
    ranges_df = make_df(
        spark, "calling_code string, prefix string", [("28", "770"), ("83", "1")]
    )
    exit_codes_df = make_df(
        spark, SCHEMAS["exit_codes"], [("XB", "00"), ("XH", "011"), ("XH", "002")]
    )
    validated_df = validate_mobiles(
        parse_mobiles(make_df(spark, PHONE_SCHEMA, expected), plans, exit_codes_df),
        ranges_df,
    )
    rows = collect_rows(
        validated_df,
        "mobilephone",
        "country",
        "dial_form",
        "extension",
        "verdict",
        "e164",
    )
    assert {row[:2]: row[2:] for row in rows} == expected


def test_verdict_is_independent_of_record_count_per_range(spark, tmp_path):
    numbers = [f"07700 900{n:03}" for n in range(300)] + [
        f"01111 111{n:03}" for n in range(150)
    ]
    numbers.append("05555 500000")
    feed = [
        make_record(0, n, mobilephone=number, country="XA")
        for n, number in enumerate(numbers)
    ]
    ranges = [
        {"calling_code": "28", "prefix": prefix}
        for prefix in ("77", "77", "7700", "55555")
    ]
    data_dir = write_tables(tmp_path, user_feed=feed + feed[:5], mobile_ranges=ranges)
    counts_df = validate_mobile_ranges(spark, data_dir).groupBy("verdict").count()
    assert dict(collect_rows(counts_df)) == {"valid": 301, "unallocated": 150}
