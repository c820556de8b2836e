"""Test data builders. All names, addresses and numbers are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinledger.functions.dial_plans import DialPlan
from kinledger.schema import (
    COMPOSITE_COLUMNS,
    FEED_COLUMNS,
    FEED_SCHEMA,
    MASTER_SCHEMA,
    ORIGINAL_COLUMNS,
    PAYLOAD_COLUMNS,
    TEXT_FIELDS,
    USER_FIELDS,
)
from kinledger.sources.inputs import SCHEMAS

NOON = datetime(2024, 12, 31, 12, tzinfo=timezone.utc)
LOAD_DATE = "06-15-2024 08:00:00"

DIAL_PLANS = [
    DialPlan("XA", "28", "0", 10, 10)._asdict(),
    DialPlan("XG", "28", "0", 6, 7)._asdict(),
    DialPlan("XB", "83", "0", 9, 9)._asdict(),
    DialPlan("XL", "834", "06", 8, 10)._asdict(),
    DialPlan("XH", "693", None, 8, 8)._asdict(),
]

# Edge-case strings: blanks, delimiters, composed and decomposed accents, and characters that
# sort differently in UTF-16 and code point order.
EDGE_CASE_TEXT = [
    None,
    None,
    "",
    " ",
    "a_b",
    'x,"y"\\',
    " pad ",
    "Zoë",
    "Zoë",
    "Ａ",
    "😀",
]
EDGE_CASE_VALUES = {
    "email": ["a@b.", "A@B.CO", "no-at.example", "a@b", "a b@c.example", "é@c.example"],
    "landline": ["020-123-4567", "(020) 1234", "123", "-" * 10, "😀" * 10],
    "mobilephone": [
        "+28 7700 900123",
        "07700900123",
        "tel +834 0612",
        "+1 5550100",
        "0",
        "１２３",
    ],
    "country": ["XA", "XG", "XL", "XH", "xa", "Nowhere"],
    "dob": ["1990-02-30", "2/3/1990", "1899-12-31", "1990-1-1"],
    "regdate": ["2024-02-29", "12/31/2024", "2024-12-31 24:00:00", "junk"],
}
EXCLUSION_END_DATES = [
    "2024-01-31",
    "2024-12-31",
    "1/1/2026",
    "9999-12-31",
    "indefinite",
    " ",
]
LOAD_DATES = [
    "11-30-2023 23:59:59",
    "12-01-2023 00:00:00",
    "03-10-2024 02:30:00",
    LOAD_DATE,
    "12-31-2024 12:00:20",
    "02-30-2024 10:00:00",
    "unreadable",
]


def batch(seconds: int) -> str:
    """Return the label of the batch polled the given number of seconds after ``NOON``."""
    return (NOON + timedelta(seconds=seconds)).strftime("%Y_%m_%d_%H_%M_%S")


def make_record(seconds: int, record_id: int, **fields) -> dict:
    """Build a feed row, defaulting unspecified fields to null."""
    return (
        dict.fromkeys(FEED_COLUMNS)
        | {"batch": batch(seconds), "id": record_id}
        | fields
    )


def make_base_row(entityid: int, **fields) -> dict:
    """Build a valid base row. ``fields`` can also override master-only columns."""
    user = dict.fromkeys(USER_FIELDS) | fields
    composite_parts = {
        name: [user[field] for field in parts]
        for name, parts in COMPOSITE_COLUMNS.items()
    }
    return {
        **{name: user[field] for name, field in ORIGINAL_COLUMNS.items()},
        **{
            name: None if None in parts else "_".join(parts)
            for name, parts in composite_parts.items()
        },
        "id": entityid,
        "entityid": entityid,
        "relatedid": -1,
        "load_date": LOAD_DATE,
        "lastmodifieddate": fields.get("load_date", LOAD_DATE),
        "comparestatus": None,
        **user,
    }


def make_version_row(base: dict, **fields) -> dict:
    """Build a version row from ``base``, applying ``fields`` as overrides."""
    return base | {"relatedid": base["entityid"], "comparestatus": "0"} | fields


def to_csv_line(values: Iterable) -> str:
    """Serialize values as one well-formed CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def feed_line(row: dict) -> str:
    """Serialize a feed row as a CSV line for a landing file."""
    return to_csv_line(row[name] for name in FEED_COLUMNS)


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the feed schema."""
    return spark.createDataFrame(_to_arrow(rows, FEED_SCHEMA))


def make_master_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the master schema."""
    return spark.createDataFrame(_to_arrow(rows, MASTER_SCHEMA))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python workers are needed."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow([dict(zip(columns, row)) for row in rows], schema)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Dial plans default to ``DIAL_PLANS``; other omitted tables are empty."""
    tables.setdefault("dial_plans", DIAL_PLANS)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def add_feed_files(folder: Path, *files: list[dict]) -> str:
    """Append feed files, creating the edge-case master, dial plans and ledger on first use."""
    feed_dir = folder / "user_feed.parquet"
    if not feed_dir.exists():
        feed_dir.mkdir(parents=True)
        write_table(
            folder / "user_master.parquet",
            "user_master",
            generate_edge_case_tables()["user_master"],
        )
        write_table(folder / "dial_plans.parquet", "dial_plans", DIAL_PLANS)
        write_table(
            folder / "batch_ledger.parquet", "batch_ledger", [{"batch": batch(0)}]
        )
    for file_index, rows in enumerate(files, len(list(feed_dir.iterdir()))):
        write_table(feed_dir / f"{file_index}.parquet", "user_feed", rows)
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file using the schema of the named input table."""
    pq.write_table(_to_arrow(rows, SCHEMAS[table_name]), path)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables of edge cases that still satisfy the input data contracts."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    rules = [
        ("by_name", ["last_name", "first_name", "last_name"], True),
        ("by_email", ["email"], True),
        ("by_phones", ["mobilephone", "landline"], True),
        ("switched_off", ["city"], False),
        ("undecided", ["city"], None),
        ("misspelt", ["First_Name"], True),
        ("holed", ["dob", None], True),
        ("hollow", [], True),
        ("absent", None, True),
    ]
    ledger = [
        batch(0),
        batch(0),
        batch(60),
        "2023_12_01_00_00_00",
        "2024_03_01_00_00_00",
        "junk",
    ]
    return {
        "user_feed": feed,
        "user_master": _generate_master(rng),
        "batch_ledger": [{"batch": label} for label in ledger],
        "landing_lines": _generate_landing_lines(rng, feed),
        "api_polls": _generate_polls(rng, feed),
        "pair_reviews": _generate_reviews(rng, feed),
        "match_rules": [
            dict(zip(["rule_name", "field_names", "enabled"], rule)) for rule in rules
        ],
    }


def _to_arrow(rows: list[dict], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def _generate_user_fields(rng: random.Random) -> dict:
    """Generate user fields for one of 90 people, replacing some values with edge cases."""
    person_id = rng.randrange(90)
    household_id = person_id // 2
    fields = dict.fromkeys(TEXT_FIELDS) | {
        "userid": rng.choice([person_id, person_id, person_id + 100, 7, 7, None]),
        "skinid": rng.choice(["skin1", "skin1", "skin2", "skin3", "UNKNOWN", "ALL"]),
        "username": f"user{person_id}",
        "first_name": rng.choice(["Name", "Name", "Name", "NAME", "Náme"])
        + str(person_id % 40),
        "last_name": f"Family{household_id}",
        "email": f"user{person_id}@mail.example",
        "ip_address": f"10.0.0.{rng.randrange(12)}",
        "regdate": f"2024-{rng.choice(['01', '07'])}-31 1{person_id % 4}:{rng.choice('0134')}0:00",
        "regip": f"10.0.0.{rng.choice([0, 0, person_id % 9])}",
        "lastip": f"10.0.0.{person_id}",
        "dob": f"19{70 + person_id % 25}-01-15",
        "postcode": f"Q{rng.choice([household_id, household_id, household_id, rng.randrange(45)])} 1AA",
        "mobilephone": f"07700 9001{person_id:02}",
        "landline": f"020-555-01{household_id:02}",
        "address1": f"{household_id} Invented Road",
        "city": f"Town{household_id % 3}",
        "country": "XA",
        "selfexcludeduntil": (
            rng.choice(EXCLUSION_END_DATES) if rng.random() < 0.2 else None
        ),
        "status": rng.choice(["Active", "Active", "Closed"]),
    }
    if rng.random() < 0.15:
        fields |= {"first_name": "Scripted", "ip_address": "10.9.9.9", "address1": None}
    for name in rng.sample(TEXT_FIELDS, rng.choice([0, 2, 6, 12])):
        fields[name] = rng.choice(EDGE_CASE_VALUES.get(name, []) + EDGE_CASE_TEXT)
    return fields


def _generate_feed(rng: random.Random) -> list[dict]:
    batch_sizes = {
        batch(0): 20,
        batch(20): 70,
        batch(40): 20,
        batch(60): 20,
        batch(140): 20,
    }
    batch_sizes |= {batch(86_400): 20, "2024_13_01_00_00_00": 5, "no/label": 5}
    rows = [
        {"batch": label, "id": record_id, **_generate_user_fields(rng)}
        for label, size in batch_sizes.items()
        for record_id in [-(2**63), *range(size - 2), 2**63 - 1]
    ]
    # Add a transitive match chain in which each record matches only its immediate neighbours.
    for i in range(7):
        shared_fields = {
            "username": f"link{i // 2}",
            "ip_address": f"10.7.0.{(i + 1) // 2}",
        }
        rows.append(
            make_record(
                20 * i, 500, first_name="Chained", userid=300 + i, **shared_fields
            )
        )
    rows[-1]["selfexcludeduntil"] = "indefinite"
    rows += [make_record(20, 900), *rng.sample(rows, 15), *[rows[30]] * 90]
    return rng.sample(rows, len(rows))


def _generate_master(rng: random.Random) -> list[dict]:
    def generate_fields() -> dict:
        return {"load_date": rng.choice(LOAD_DATES), **_generate_user_fields(rng)}

    base_rows = [
        make_base_row(entityid, **generate_fields())
        for entityid in [-5, *range(58), 2**40]
    ]
    rows = [
        make_version_row(rng.choice(base_rows), **generate_fields()) for _ in range(15)
    ]
    rows += [
        make_version_row(base, load_date=rng.choice(LOAD_DATES))
        for base in base_rows[:20]
    ]
    for i in range(50):
        overrides = {"status": rng.choice(["Active", "Closed", None]), "userid": i % 3}
        overrides["selfexcludeduntil"] = rng.choice([None, f"2024-{i % 12 + 1:02}-28"])
        load_date = f"{i % 12 + 1:02}-0{i % 5 + 1}-2024 09:00:00"
        rows.append(make_version_row(base_rows[9], load_date=load_date, **overrides))
    rows += [
        make_base_row(11, **generate_fields()),
        make_version_row(base_rows[13], id=2**62),
        make_version_row(base_rows[14], relatedid=-7, originalcity=None),
        make_base_row(
            99, first_name="Chained", username="link0", originalfirstname="Stale"
        ),
    ]
    rows += base_rows[3:] + rng.sample(rows, 10)
    return rng.sample(rows, len(rows))


def _generate_landing_lines(rng: random.Random, feed: list[dict]) -> list[dict]:
    """Generate landing file lines, including deliberately malformed ones."""
    header, files = to_csv_line(FEED_COLUMNS), {}
    for name in ["a.csv", "b c%2F.csv", "_hidden.csv", "é/ü=1.txt"]:
        lines = [feed_line(row) for row in rng.sample(feed, 30)]
        lines += [
            "",
            "   ",
            header,
            lines[0][:40],
            lines[1] + ",surplus",
            '1,2,"cut',
            "\t",
            ",",
        ]
        for invalid_fields in [
            {"id": "1.0"},
            {"id": 2**63},
            {"id": "+77", "userid": " 5"},
            {"batch": "2024"},
        ]:
            lines.append(feed_line(rng.choice(feed) | invalid_fields))
        files[name] = ["", header, *rng.sample(lines, len(lines))]
    files |= {"again.csv": files["a.csv"], "header.csv": [header], "blank.csv": [" "]}
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "landed_at": NOON + timedelta(seconds=90.5 * (len(name) % 3)),
            "line": line,
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_polls(rng: random.Random, feed: list[dict]) -> list[dict]:
    def make_body(columns: list[str], newline: str = "\n") -> str:
        rows = [
            to_csv_line(row.get(name.lower()) for name in columns)
            for row in rng.sample(feed, 25)
        ]
        return newline.join(
            ["", to_csv_line(columns), *rows, "", "  ", "x,y", rows[0], ""]
        )

    bodies = [
        None,
        "",
        "Too many requests",
        to_csv_line(PAYLOAD_COLUMNS),
        make_body(USER_FIELDS),
    ]
    bodies += [
        make_body(PAYLOAD_COLUMNS),
        make_body([name.upper() for name in PAYLOAD_COLUMNS], "\r\n"),
    ]
    bodies += [
        make_body(PAYLOAD_COLUMNS[::-1]),
        make_body([*PAYLOAD_COLUMNS[:-2], " status", ""]),
    ]
    bodies += [make_body([*PAYLOAD_COLUMNS, "email", "note"])]
    return [
        {
            "poll_id": poll_id,
            "endpoint": f"https://feed{poll_id % 2}.example/users",
            "polled_at": NOON + timedelta(seconds=20 * (poll_id % 3) + 0.9),
            "body": body,
        }
        for poll_id, body in enumerate(bodies)
    ]


def _generate_reviews(rng: random.Random, feed: list[dict]) -> list[dict]:
    pairs = [(feed[0], make_record(999, 999))]
    for field in ("last_name", "lastip"):
        pairs += pairwise(
            sorted((row for row in feed if row[field]), key=itemgetter(field))
        )
    pairs += [pair[::-1] for pair in rng.sample(pairs, 60)]
    return [
        {
            "review_id": review_id,
            "left_batch": left["batch"],
            "left_id": left["id"],
            "right_batch": right["batch"],
            "right_id": right["id"],
            "same_person": rng.choice(
                [*[left["lastip"] == right["lastip"]] * 8, False, None]
            ),
            "reviewed_at": NOON + timedelta(days=rng.randrange(2)),
        }
        for review_id, (left, right) in enumerate(pairs)
    ]
