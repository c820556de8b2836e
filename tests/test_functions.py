"""Unit tests for column expressions. All addresses and numbers are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from kinledger.functions import dates
from kinledger.functions.contacts import clean_email, clean_landline
from kinledger.functions.delimited import split_fields, parse_field
from kinledger.functions.keys import build_match_key
from kinledger.functions.minhash import trigrams
from kinledger.functions.text import folded
from tests.made_up import make_df
from tests.support import collect_rows


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", column_fn(F.col("text"))))) == expected


def test_clean_email_keeps_valid_and_nulls_invalid_values(spark):
    valid = ["a.b+c_d-e@mail-1.example", "A@B.CO", "a@b.", "a@b.co\n"]
    invalid = [
        None,
        "",
        "a@b",
        "a b@c.de",
        " a@b.co",
        "a@b.c0",
        "é@b.co",
        "a@b.co\n\n",
        "a@b.co\r",
    ]
    assert_maps(
        spark, clean_email, {text: text for text in valid} | dict.fromkeys(invalid)
    )


def test_landline_requires_ten_characters_after_removing_hyphens(spark):
    expected = {
        "020-555-0199": "0205550199",
        "(020) 1234": "(020) 1234",
        "😀" * 10: "😀" * 10,
        "020 555 0199": None,
        "-" * 10: None,
        None: None,
    }
    assert_maps(spark, clean_landline, expected)


def test_feed_timestamps_are_parsed_strictly_as_utc(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2/3/1900": datetime(1900, 2, 3),
        "12/31/9999": datetime(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "1899-12-31",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
    ]
    invalid += [
        "13/1/2020",
        "2024-01-01 24:00:00",
        "2016-12-31 23:59:60",
        "２０２４-01-01",
    ]
    assert_maps(spark, dates.feed_time, valid | dict.fromkeys(invalid))


def test_batch_labels_round_trip(spark):
    labels = ["2024_03_10_02_30_00", "1969_12_31_23_59_59", "9999_12_31_23_59_59"]
    invalid = ["2024_02_30_00_00_00", "2024_12_31_12_00", "2024_1_01_00_00_00"]
    expected = {label: label for label in labels} | dict.fromkeys(invalid)
    assert_maps(
        spark,
        lambda label: dates.format_batch_label(dates.parse_batch_timestamp(label)),
        expected,
    )


def test_load_dates_use_month_first_format(spark):
    now = dates.load_date_now()
    expected = {
        "02-03-2024 04:05:06": datetime(2024, 2, 3, 4, 5, 6),
        now: datetime.strptime(now, "%m-%d-%Y %H:%M:%S"),
        "13-01-2024 00:00:00": None,
    }
    assert_maps(spark, dates.load_time, expected)


def test_unparseable_exclusion_end_defaults_to_max_date(spark):
    expected = {
        "1/2/2025": date(2025, 1, 2),
        "indefinite": dates.MAX_DATE,
        "  ": None,
        None: None,
    }
    assert_maps(spark, dates.exclusion_end, expected)


def test_lines_split_at_commas_outside_quotes(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'back\\,"slash\\",in"side': ["back\\", "slash\\", 'in"side'],
        ' "a,b"': [' "a', 'b"'],
        'a,"cut, here': ["a", "cut, here"],
        'a,"': ["a", ""],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    assert_maps(spark, split_fields, expected)


def test_ids_are_plain_64_bit_integers(spark):
    expected = {"+007": 7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([str(2**63), "1.0", " 1", "1e3", "１", "", "-"])
    assert_maps(spark, lambda text: parse_field(F.array(text), 0, "id"), expected)


def test_text_normalization_keeps_only_letters_and_digits(spark):
    expected = {
        "Zoë-Ann 2": "zoeann2",
        "ZOË": "zoe",
        "Пётр": "петр",
        " .-": None,
        None: None,
    }
    assert_maps(spark, folded, expected)


def test_trigrams_use_code_points_and_do_not_truncate_long_strings(spark):
    expected = {
        "a😀\n😀😀": ["a😀\n", "😀\n😀", "\n😀😀"],
        "😀😀": [],
        "é" * 500_000 + "z": ["ééé", "ééz"],
    }
    assert_maps(spark, trigrams, expected)


def test_match_keys_do_not_collide(spark):
    pairs = [("a_b", "c"), ("a", "b_c"), ("", "1:a"), ("1:a", ""), ("a", ""), ("", "a")]
    df = make_df(spark, "one string, other string", [*pairs, ("a", None), (None, "a")])
    *keys, right_null_key, left_null_key = collect_rows(
        df.select(build_match_key(["one", "other"]))
    )
    assert len(set(keys)) == len(pairs)
    assert right_null_key == left_null_key == (None,)
