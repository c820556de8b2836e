"""Column names, column order and schemas for the feed, master and ledger tables."""

from collections.abc import Iterable

from pyspark.sql.types import LongType, StringType, StructField, StructType

# The text fields of an account record, in file order.
TEXT_FIELDS = [
    "skinid",
    "username",
    "first_name",
    "last_name",
    "email",
    "gender",
    "ip_address",
    "regdate",
    "regip",
    "lastip",
    "dob",
    "postcode",
    "mobilephone",
    "landline",
    "address1",
    "city",
    "county",
    "country",
    "selfexcludeduntil",
    "status",
]
USER_FIELDS = ["userid", *TEXT_FIELDS]
PAYLOAD_COLUMNS = ["id", *USER_FIELDS]
FEED_COLUMNS = [*PAYLOAD_COLUMNS, "batch"]

# Deduplication key: feed rows with the same values in these columns are duplicates.
RECORD_KEY = ["batch", "id"]

# Master columns that preserve the base record's values, mapped to their source fields.
ORIGINAL_COLUMNS = {
    "originalemail": "email",
    "originalfirstname": "first_name",
    "originallastname": "last_name",
    "originalregdate": "regdate",
    "originaldob": "dob",
    "originalpostcode": "postcode",
    "originalmobilephone": "mobilephone",
    "originaladdress1": "address1",
    "originalcity": "city",
}

# Master columns that concatenate fields of the base record with underscores.
COMPOSITE_COLUMNS = {
    "firstname_lastname_regip": ["first_name", "last_name", "regip"],
    "firstname_lastname_lastip": ["first_name", "last_name", "lastip"],
    "firstname_lastname_username": ["first_name", "last_name", "username"],
    "firstname_dob_city": ["first_name", "dob", "city"],
    "firstname_postcode": ["first_name", "postcode"],
    "firstname_mobilephone": ["first_name", "mobilephone"],
    "dob_postcode": ["dob", "postcode"],
    "address1_postcode": ["address1", "postcode"],
    "firstname_lastname_address1_city": ["first_name", "last_name", "address1", "city"],
}
BASE_RECORD_COLUMNS = [*ORIGINAL_COLUMNS, *COMPOSITE_COLUMNS]
AUDIT_COLUMNS = ["load_date", "lastmodifieddate", "comparestatus"]
MASTER_COLUMNS = [
    *PAYLOAD_COLUMNS,
    "relatedid",
    "entityid",
    *BASE_RECORD_COLUMNS,
    *AUDIT_COLUMNS,
]

# Sentinel values for a base row's relatedid and a version row's comparestatus.
BASE_ROW = -1
VERSION_STATUS = "0"

# Fields that help identify a person.
IDENTITY_FIELDS = [
    "first_name",
    "last_name",
    "dob",
    "email",
    "postcode",
    "address1",
    "city",
    "mobilephone",
    "username",
    "ip_address",
]

INTEGER_COLUMNS = {"id", "userid", "relatedid", "entityid", "source_id", "ordinal"}


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given columns: ``INTEGER_COLUMNS`` are longs, the rest are strings."""
    return StructType(
        [
            StructField(c, LongType() if c in INTEGER_COLUMNS else StringType())
            for c in columns
        ]
    )


FEED_SCHEMA = build_schema(FEED_COLUMNS)
MASTER_SCHEMA = build_schema(MASTER_COLUMNS)
LEDGER_SCHEMA = build_schema(["batch"])
