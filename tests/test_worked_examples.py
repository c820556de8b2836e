"""Small test cases with manually calculated results, covering ties, nulls and boundary values.

All names, addresses and numbers are synthetic.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from kinledger.plans.catalog import JOBS
from kinledger.schema import PAYLOAD_COLUMNS
from kinledger.sources.landing import HEADER
from tests.made_up import (
    NOON,
    make_base_row,
    batch,
    feed_line,
    make_record,
    make_version_row,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


class Example(NamedTuple):
    """A job's input tables and the expected rows for a subset of its output columns."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def on(month: int, day: int = 1) -> str:
    return f"{month:02}-{day:02}-2024 00:00:00"


def make_batch_rows(*labels: str) -> list[dict]:
    return [{"batch": label} for label in labels]


def make_review_row(
    review_id: int, left_id: int, right_id: int, same_person: bool | None
) -> dict:
    pair = {
        "left_batch": B0,
        "left_id": left_id,
        "right_batch": B0,
        "right_id": right_id,
    }
    return pair | {
        "review_id": review_id,
        "same_person": same_person,
        "reviewed_at": NOON,
    }


def make_landing_rows(file_name: str, offset_seconds: float, *lines: str) -> list[dict]:
    file_metadata = {
        "file_name": file_name,
        "landed_at": NOON + timedelta(seconds=offset_seconds),
    }
    return [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


B0, B20 = batch(0), batch(20)
# Field values that satisfy match rules M1, M2, M5 and M6, respectively.
DEVICE_FIELDS = {"first_name": "Ada", "ip_address": "10.0.0.1"}
LOGIN_FIELDS = {"first_name": "Ada", "username": "ada"}
DOB_FIELDS = {"dob": "1990-01-01", "postcode": "Q1"}
ADDRESS_FIELDS = {"address1": "1 Invented Road", "postcode": "Q1"}

# Entity 1's status goes from Active to null and back. Two rows tie on its second load date.
INITIAL_VERSION = make_base_row(
    1, status="Active", skinid="a", load_date="12-31-2023 23:59:59"
)
VERSION_HISTORY = [
    INITIAL_VERSION,
    make_version_row(INITIAL_VERSION, status=None, load_date=on(1)),
    make_version_row(INITIAL_VERSION, load_date=on(1)),
    make_version_row(INITIAL_VERSION, status=None, load_date=on(1, 31)),
    make_version_row(INITIAL_VERSION, load_date=on(3)),
    make_version_row(INITIAL_VERSION, status="Closed", load_date="02-30-2024 00:00:00"),
    make_base_row(2, status="Active", skinid="a", load_date=on(3)),
]
NEW_YEARS_EVE = datetime(2023, 12, 31, 23, 59, 59)

# Records linked in a chain 1 - 2 - 3 - 4 - 5, plus one isolated record.
CHAINED_RECORDS = [
    make_record(
        0, 1, **DEVICE_FIELDS, selfexcludeduntil="long ago", email="a@x.example"
    ),
    make_record(
        0, 2, **DEVICE_FIELDS | LOGIN_FIELDS, dob="", email="a@x.example", userid=1
    ),
    make_record(
        0,
        3,
        **LOGIN_FIELDS,
        mobilephone="+28 7700 900123",
        email="b@x.example",
        userid=1,
    ),
    make_record(
        0,
        4,
        **DOB_FIELDS,
        first_name="Ada",
        mobilephone="+287700900123",
        email="b@x.example",
    ),
    make_record(0, 5, **DOB_FIELDS, selfexcludeduntil="2020-01-01", email="broken"),
    make_record(0, 6, selfexcludeduntil=" "),
]

# Record 1 matches entity 1 by two rules, on separate rows, and entities 2 and 3 by one rule each.
# Record 2 has the first name of one of entity 1's rows and the postcode of another.
MATCHING_TABLES = {
    "user_master": [
        make_base_row(1, **DEVICE_FIELDS),
        *[
            make_version_row(
                make_base_row(1, **DEVICE_FIELDS), ip_address=None, username="ada"
            )
        ]
        * 2,
        make_version_row(
            make_base_row(1, **DEVICE_FIELDS), first_name="ada", postcode="Q2"
        ),
        make_base_row(2, **DOB_FIELDS),
        make_base_row(3, **LOGIN_FIELDS),
        make_base_row(4),
    ],
    "user_feed": [
        *[make_record(0, 1, **DEVICE_FIELDS | LOGIN_FIELDS | DOB_FIELDS)] * 2,
        make_record(0, 2, first_name="Ada", postcode="Q2"),
        make_record(0, 3, **LOGIN_FIELDS),
    ],
}
RECONCILIATION_TABLES = {
    "user_feed": [
        make_record(0, 2),
        make_record(0, 2),
        make_record(20, 1),
        make_record(60, 10),
        make_record(60, 9),
    ],
    "batch_ledger": make_batch_rows(B20, B20, batch(40)),
    "user_master": [make_base_row(7, id=5), make_version_row(make_base_row(7), id=6)],
}
SELF_EXCLUDED_ROW = make_base_row(
    1, **LOGIN_FIELDS, userid=1, selfexcludeduntil="12/31/2024", load_date=on(2)
)
CONTACT_RECORDS = [
    make_record(
        0, 1, email="a@b.", landline="(020) 1234", mobilephone="077", country="XA"
    ),
    make_record(0, 2, email="", landline="020-123-4567"),
]
UNDONE = "2024_05_07_16_06_38"
EARLIER = make_base_row(1, **LOGIN_FIELDS, load_date=on(1))

EXAMPLES = {
    "entity_history": Example(
        {"user_master": VERSION_HISTORY},
        "entityid version_no status valid_from valid_to",
        [
            (1, 1, "Active", NEW_YEARS_EVE, datetime(2024, 1, 31)),
            (1, 2, None, datetime(2024, 1, 31), datetime(2024, 3, 1)),
            (1, 3, "Active", datetime(2024, 3, 1), None),
            (2, 1, "Active", datetime(2024, 3, 1), None),
        ],
    ),
    "entity_monthly_snapshot": Example(
        {"user_master": VERSION_HISTORY},
        "load_month status entities new_entities",
        [
            ("2023-12", "Active", 1, 1),
            ("2024-01", "UNKNOWN", 1, 0),
            ("2024-02", "UNKNOWN", 1, 0),
            ("2024-03", "Active", 2, 1),
        ],
    ),
    "entity_current_view": Example(
        {"user_master": VERSION_HISTORY[:3]},
        "status first_loaded last_loaded loads",
        [("Active", NEW_YEARS_EVE, datetime(2024, 1, 1), 2)],
    ),
    "entity_golden_record": Example(
        {
            "user_master": [
                make_base_row(
                    1,
                    **ADDRESS_FIELDS,
                    city="Old",
                    email="old",
                    first_name="Zed",
                    load_date=on(1),
                ),
                make_base_row(
                    1, address1="2 Lane", postcode=" ", city="New", first_name="Ada"
                ),
                make_base_row(1, email="  ", first_name="Bo"),
                make_base_row(2, city="Alone"),
            ]
        },
        "entityid first_name email address1 city",
        [(1, "Bo", "old", "1 Invented Road", "Old"), (2, None, None, None, None)],
    ),
    "customer_profiles": Example(
        {
            "user_master": [
                make_base_row(
                    5,
                    **LOGIN_FIELDS,
                    userid=1,
                    skinid="a",
                    email="old",
                    load_date=on(1),
                ),
                make_base_row(
                    3,
                    **LOGIN_FIELDS | DOB_FIELDS,
                    userid=1,
                    selfexcludeduntil="indefinite",
                    email="",
                ),
                make_base_row(
                    4,
                    **DOB_FIELDS,
                    userid=2,
                    skinid="b",
                    selfexcludeduntil="2020-01-01",
                ),
                make_base_row(9, load_date="unreadable"),
            ]
        },
        "survivor_id entities accounts brands excluded_until email",
        [(3, 3, 2, 2, date(9999, 12, 31), "old"), (9, 1, 0, 0, None, None)],
    ),
    "original_value_drift": Example(
        {
            "user_master": [
                make_version_row(make_base_row(1, city="A"), city=c, dob=c)
                for c in (*"BB", None)
            ]
        },
        "field_name changed_rows filled_rows lost_rows other_values",
        [("city", 1, 0, 1, 1), ("dob", 0, 1, 0, 1)],
    ),
    "master_audit": Example(
        {
            "user_master": [
                *[make_base_row(1)] * 2,
                make_version_row(make_base_row(2), id=9, relatedid=9),
                make_base_row(3, originalcity="Elsewhere"),
                make_version_row(make_base_row(3)),
            ]
        },
        "entityid problem bad_rows",
        [
            (1, "several_base_rows", 2),
            (2, "no_base_row", 1),
            (2, "id_mismatch", 1),
            (2, "bad_related_id", 1),
            (3, "copies_differ", 2),
            (3, "stale_copy", 1),
        ],
    ),
    "brand_overlap": Example(
        {
            "user_master": [
                make_base_row(n // 4, skinid=s)
                for n, s in enumerate([*"aaB", None, "a"])
            ]
        },
        "left_skinid right_skinid shared_entities left_entities right_entities jaccard",
        [("B", "a", 1, 1, 2, 0.5)],
    ),
    "signups_while_excluded": Example(
        {
            "user_master": [SELF_EXCLUDED_ROW],
            "user_feed": [
                make_record(
                    0, 1, **LOGIN_FIELDS, userid=2, regdate="2024-01-31 23:59:59"
                ),
                make_record(0, 2, **LOGIN_FIELDS, userid=2, regdate="2024-02-01"),
                make_record(
                    0, 3, **LOGIN_FIELDS, userid=2, regdate="2024-12-31 23:59:59"
                ),
                make_record(0, 4, **LOGIN_FIELDS, userid=2, regdate="1/1/2025"),
                make_record(0, 5, **LOGIN_FIELDS, userid=1, regdate="2024-06-01"),
                make_record(0, 6, **LOGIN_FIELDS, regdate="2024-06-01"),
            ],
        },
        "id excluded_until",
        [(2, date(2024, 12, 31)), (3, date(2024, 12, 31))],
    ),
    "stream_exclusion_alerts": Example(
        {
            "user_master": [SELF_EXCLUDED_ROW],
            "user_feed": [
                make_record(43_199, 1, **LOGIN_FIELDS, selfexcludeduntil="2024-12-30"),
                make_record(43_199, 2, **LOGIN_FIELDS, selfexcludeduntil="indefinite"),
                make_record(43_200, 3, **LOGIN_FIELDS),
            ],
        },
        "id excluded_until",
        [(1, date(2024, 12, 31))],
    ),
    "exclusion_suppression_list": Example(
        {
            "user_master": [
                make_base_row(1, email="shared", selfexcludeduntil="2024-06-15"),
                make_base_row(
                    2, email="shared", landline="", selfexcludeduntil="indefinite"
                ),
                make_base_row(3, email="over", selfexcludeduntil="2024-06-14"),
                make_base_row(4, email="never", selfexcludeduntil=" "),
            ]
        },
        "channel contact entities excluded_until",
        [
            ("email", "shared", 2, date(9999, 12, 31)),
            ("landline", "", 1, date(9999, 12, 31)),
        ],
    ),
    "cluster_feed_records": Example(
        {"user_feed": CHAINED_RECORDS * 2},
        "root_id cluster_size",
        [(1, 5)] * 5 + [(6, 1)],
    ),
    "cluster_chain_audit": Example(
        {"user_feed": CHAINED_RECORDS},
        "root_id records links density max_hops birth_dates",
        [(1, 5, 4, 0.4, 4, 2)],
    ),
    "cluster_golden_records": Example(
        {"user_feed": CHAINED_RECORDS + CHAINED_RECORDS[:1]},
        "root_id records accounts email dob",
        [(1, 5, 1, "b@x.example", "1990-01-01"), (6, 1, 0, None, None)],
    ),
    "exclusion_link_distance": Example(
        {"user_feed": CHAINED_RECORDS},
        "id hops source_id",
        [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 1, 5), (5, 0, 5)],
    ),
    "within_batch_duplicates": Example(
        {
            "user_feed": [
                *CHAINED_RECORDS,
                CHAINED_RECORDS[0],
                make_record(20, 7, **LOGIN_FIELDS),
            ]
        },
        "left_id right_id rule_list",
        [(1, 2, "M1"), (2, 3, "M2"), (3, 4, "M8"), (4, 5, "M5")],
    ),
    "apply_steward_verdicts": Example(
        {
            "user_feed": [
                *[
                    make_record(0, n, **LOGIN_FIELDS | DEVICE_FIELDS)
                    for n in (1, 2, 3, 4)
                ],
                make_record(0, 5),
            ],
            "pair_reviews": [
                *[make_review_row(n, n, 1, False) for n in (2, 3, 4)],
                make_review_row(5, 2, 3, False),
                make_review_row(6, 5, 1, False),
                make_review_row(7, 1, 5, True),
                make_review_row(8, 1, 5, None),
                make_review_row(9, 2, 99, True),
            ],
        },
        "id root_id customer_size conflicts",
        [(1, 1, 2, 0), (2, 2, 3, 1), (3, 2, 3, 1), (4, 2, 3, 0), (5, 1, 2, 0)],
    ),
    "merge_master_entities": Example(
        MATCHING_TABLES,
        "entityid survivor_id group_size",
        [(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)],
    ),
    "match_any_rule": Example(
        MATCHING_TABLES,
        "id entityid rule_list",
        [(1, 1, "M1,M2"), (1, 2, "M5"), (1, 3, "M2"), (3, 1, "M2"), (3, 3, "M2")],
    ),
    "match_minimal_rules": Example(
        MATCHING_TABLES,
        "id entityid by_ip matched_rows",
        [(1, 1, True, 3), (1, 3, False, 1), (3, 1, False, 2), (3, 3, False, 1)],
    ),
    "entity_merge_candidates": Example(
        MATCHING_TABLES,
        "left_entityid right_entityid shared_records strength",
        [(1, 2, 1, 1), (1, 3, 2, 1), (2, 3, 1, 1)],
    ),
    "rule_overlap": Example(
        MATCHING_TABLES,
        "rule_list pairs records entities pair_share",
        [("M1,M2", 1, 1, 1, 0.2), ("M2", 3, 2, 2, 0.6), ("M5", 1, 1, 1, 0.2)],
    ),
    "match_key_hotspots": Example(
        MATCHING_TABLES,
        "rule_name value2 value3 records entities pairs",
        [
            ("M1", "10.0.0.1", "", 1, 1, 1),
            ("M2", "ada", "", 2, 2, 4),
            ("M5", "Q1", "", 1, 1, 1),
        ],
    ),
    "score_matches_by_rarity": Example(
        MATCHING_TABLES,
        "id entityid agreeing_fields score",
        [
            (1, 1, 3, 4.0),
            (1, 2, 2, 4.0),
            (1, 3, 2, 2.0),
            (3, 1, 2, 2.0),
            (3, 3, 2, 2.0),
        ],
    ),
    "match_stored_keys": Example(
        {
            "user_master": [make_base_row(1, first_name="a_b", postcode="c")],
            "user_feed": [
                make_record(0, 1, first_name="a", postcode="b_c"),
                make_record(0, 2, postcode="c"),
            ],
        },
        "id key_list",
        [(1, "firstname_postcode")],
    ),
    "match_four_of_five": Example(
        {
            "user_master": [
                make_base_row(
                    1, **DOB_FIELDS, first_name="Ada", last_name="", email="broken"
                )
            ],
            "user_feed": [
                make_record(
                    0, 1, **DOB_FIELDS, first_name="Ada", last_name="", email="broken"
                )
            ],
        },
        "rule_list",
        [("D5",)],
    ),
    "match_normalized": Example(
        {
            "user_master": [
                make_base_row(1, first_name="Νίκος Α", username="groß", postcode="-")
            ],
            "user_feed": [
                make_record(0, 1, first_name="ΝΙΚΟΣΑ", username="Groß!"),
                make_record(0, 2, first_name="ΝΙΚΟΣΑ", username="gross", postcode="."),
            ],
        },
        "id rule_list is_gained",
        [(1, "M2", True)],
    ),
    "records_missing_from_master": Example(
        {
            "user_feed": [
                make_record(0, n, userid=n, email="broken") for n in (1, 2, 3)
            ]
            + [make_record(20, 4, userid=4)],
            "batch_ledger": make_batch_rows(B0),
            "user_master": [make_base_row(1, userid=1)],
            "master_recent": [make_base_row(2, userid=2)],
        },
        "id",
        [(3,)],
    ),
    "ledger_master_reconciliation": Example(
        {
            "user_master": VERSION_HISTORY,
            "batch_ledger": make_batch_rows(
                *["2024_01_01_00_00_00"] * 2, "2024_03_01_00_00_01", "junk"
            ),
        },
        "batch base_rows version_rows lag_seconds is_lost",
        [
            ("2024_01_01_00_00_00", 1, 4, 60 * 86_400, False),
            ("2024_03_01_00_00_01", 0, 0, None, True),
            ("junk", 0, 0, None, True),
        ],
    ),
    "rollback_master_load": Example(
        {
            "batch_ledger": make_batch_rows(
                UNDONE, *[f"2024_0{n}_01_00_00_00" for n in (1, 6, 7, 8)]
            ),
            "user_master": [
                EARLIER,
                *[
                    make_version_row(
                        EARLIER, **DOB_FIELDS, load_date="05-07-2024 16:06:38"
                    )
                ]
                * 2,
                make_version_row(
                    make_base_row(1), **DOB_FIELDS | ADDRESS_FIELDS, load_date=on(6)
                ),
                make_version_row(make_base_row(1), **ADDRESS_FIELDS, load_date=on(7)),
                make_version_row(
                    make_base_row(1), **ADDRESS_FIELDS, load_date="unreadable"
                ),
                make_version_row(EARLIER, **DEVICE_FIELDS, load_date=on(7)),
                make_version_row(make_base_row(1), **DEVICE_FIELDS, load_date=on(7, 2)),
                make_version_row(make_base_row(1), **DEVICE_FIELDS, load_date=on(8)),
                make_version_row(make_base_row(2), load_date=on(8)),
            ],
        },
        "entityid batch reason removed_rows",
        [
            (1, UNDONE, "undone", 2),
            (1, "2024_06_01_00_00_00", "unsupported", 1),
            (1, "2024_07_01_00_00_00", "unsupported", 2),
        ],
    ),
    "ledger_batch_status": Example(
        RECONCILIATION_TABLES,
        "batch feed_rows feed_records ledger_entries batch_state is_late",
        [
            (B0, 2, 1, 0, "new", True),
            (B20, 1, 1, 2, "seen", False),
            (batch(40), 0, 0, 1, "ledger_only", False),
            (batch(60), 2, 2, 0, "new", False),
        ],
    ),
    "assign_entity_ids": Example(
        RECONCILIATION_TABLES, "id entityid", [(2, 8), (9, 9), (10, 10)]
    ),
    "table_totals": Example(
        RECONCILIATION_TABLES,
        "master_rows entities max_id feed_records ledger_batches",
        [(2, 1, 6, 4, 2)],
    ),
    "upsert_accounts": Example(
        {
            "user_master": [
                make_base_row(n, userid=n, city="Old", load_date="12-31-2024 12:00:20")
                for n in range(4)
            ],
            "user_feed": [
                make_record(19, 1, userid=1, city="New"),
                make_record(20, 2, userid=2),
                make_record(20, 3, userid=3, city="Old", email="broken"),
                make_record(20, 4, userid=4, city="New"),
            ],
        },
        "userid city outcome",
        [
            (0, "Old", "kept"),
            (1, "Old", "stale"),
            (2, None, "updated"),
            (3, "Old", "unchanged"),
            (4, "New", "inserted"),
        ],
    ),
    "account_field_changes": Example(
        {
            "user_feed": [
                make_record(20, 1, userid=1, landline="0201234567"),
                make_record(0, 9, userid=1, landline="020-123-4567", status="Active"),
            ]
        },
        "id field_name old_value new_value",
        [(1, "status", "Active", None)],
    ),
    "shared_households": Example(
        {
            "user_master": [
                make_base_row(
                    1,
                    **ADDRESS_FIELDS,
                    first_name="Ada",
                    last_name="A",
                    dob="",
                    userid=1,
                )
            ],
            "user_feed": [
                make_record(
                    0,
                    1,
                    **ADDRESS_FIELDS,
                    first_name="ada",
                    last_name="A",
                    dob="",
                    userid=1,
                ),
                make_record(0, 2, **ADDRESS_FIELDS, last_name="B", userid=2),
            ],
        },
        "persons surnames accounts entities",
        [(2, 2, 2, 1)],
    ),
    "shared_identifiers": Example(
        {
            "user_feed": [
                make_record(20, 1, userid=1, ip_address="x", regip="x"),
                make_record(0, 2, userid=2, lastip="x"),
                make_record(0, 1, lastip="x"),
            ]
        },
        "userid kind other_accounts first_userid",
        [(1, "ip", 1, 2), (2, "ip", 1, 2)],
    ),
    "cleansing_change_log": Example(
        {"user_feed": CONTACT_RECORDS},
        "id field_name clean_value outcome",
        [
            (1, "mobilephone", "2877", "rewritten"),
            (2, "email", None, "dropped"),
            (2, "landline", "0201234567", "rewritten"),
        ],
    ),
    "cleansing_loss_report": Example(
        {"user_feed": CONTACT_RECORDS[1:] * 2},
        "batch country records email_raw email_clean landline_clean",
        [
            (label, country, 1, 1, 0, 1)
            for label in (B0, "ALL")
            for country in ("UNKNOWN", "ALL")
        ],
    ),
    "parse_feed_dates": Example(
        {
            "user_feed": [
                make_record(
                    0, 1, regdate="2/29/2024", dob="1899-12-31", selfexcludeduntil=""
                )
            ]
        },
        "registered_at birth_date unreadable",
        [(datetime(2024, 2, 29), None, "dob,selfexcludeduntil")],
    ),
    "poll_header_drift": Example(
        {
            "api_polls": [
                {"poll_id": 1, "body": "\r\n" + ",".join(PAYLOAD_COLUMNS).upper()},
                {"poll_id": 2, "body": ",".join(reversed(PAYLOAD_COLUMNS))},
                {"poll_id": 3, "body": ",".join(PAYLOAD_COLUMNS) + " "},
                {"poll_id": 4, "body": None},
            ]
        },
        "poll_id problem missing_names unknown_names",
        [
            (2, "reordered", "", ""),
            (3, "missing", "status", "status "),
            (4, "failed", None, None),
        ],
    ),
    "landing_file_audit": Example(
        {
            "landing_lines": [
                *make_landing_rows(
                    "b", 5.9, HEADER, feed_line(make_record(0, 1)), " ", "cut"
                ),
                *make_landing_rows(
                    "a", 7, HEADER, feed_line(make_record(0, 1)), " ", "cut"
                ),
                *make_landing_rows("c", 0, HEADER),
            ]
        },
        "file_name data_lines short_lines null_ids delay_seconds copy_of",
        [("a", 2, 1, 1, 7, "b"), ("b", 2, 1, 1, 5, None), ("c", 0, 0, 0, None, None)],
    ),
    "stream_repeat_signups": Example(
        {
            "user_feed": [
                make_record(second, 1, **LOGIN_FIELDS, userid=second)
                for second in (0, 120, 241)
            ]
        },
        "left_batch seconds_apart",
        [(B0, 120)],
    ),
    "stream_ip_velocity": Example(
        {
            "user_feed": [
                make_record(n, 1, **DEVICE_FIELDS, userid=n or None)
                for n in (0, 19, 20, 59, 80)
            ]
        },
        "window_start accounts records first_names",
        [(NOON.replace(tzinfo=None), 3, 4, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single small job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    tmp_dirs = {
        item.callspec.params["name"]: tmp_path_factory.mktemp("case")
        for item in selected_tests
    }

    def run_example(name: str) -> list[tuple]:
        data_dir = write_tables(tmp_dirs[name], **EXAMPLES[name].tables)
        return collect_rows(
            JOBS[name](spark.newSession(), data_dir), *EXAMPLES[name].columns.split()
        )

    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield {name: pool.submit(run_example, name) for name in tmp_dirs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
