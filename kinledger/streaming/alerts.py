"""Streaming queries that append each alert once, as soon as its source rows have arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinledger.functions.dates import parse_batch_timestamp, exclusion_end, to_utc_date
from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.pairs import PAIR_KEY, canonicalize_pair
from kinledger.operators.cleansing import clean_records
from kinledger.operators.exclusions import get_excluded_entity_rows
from kinledger.operators.increments import not_yet_stored
from kinledger.operators.matching import MATCH_KEY, find_rule_hits, build_rule_keys
from kinledger.operators.skew import prefix_columns, skew_join, with_group_totals
from kinledger.rules import MINIMAL_RULES, STANDARD_RULES, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize
from kinledger.sources.tables import AppendTable
from kinledger.streaming.triggers import for_each_trigger

_SCREENED_FIELDS = [
    "userid",
    "skinid",
    "selfexcludeduntil",
    "country",
    *get_rule_fields(STANDARD_RULES),
]

EXCLUSION_ALERT_INPUT = [*RECORD_KEY, *_SCREENED_FIELDS]
EXCLUSION_ALERT_SCHEMA = "batch string, id bigint, entityid bigint, userid bigint, skinid string, excluded_until date"

REPEAT_SIGNUP_INPUT = [*RECORD_KEY, "userid", *get_rule_fields(MINIMAL_RULES)]
REPEAT_SIGNUP_SCHEMA = "left_batch string, left_id bigint, right_batch string, right_id bigint, seconds_apart bigint"
REPEAT_SECONDS = 120

_ARRIVAL_SCHEMA = "batch string, id bigint, userid bigint, second bigint, key_hash int, rule_no int, key string"
_VISIT_KEY = ["batch", "second", "userid"]


def alert_on_exclusions(
    feed: DataFrame,
    master: DataFrame,
    plans: DialPlans,
    alerts: AppendTable,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on each record that is not excluded on its batch date but matches an entity that is.

    The master is read once at startup and reduced to the match keys of entities that have ever
    self-excluded. Each trigger matches against that small lookup table only.
    """
    excluded_df = get_excluded_entity_rows(master, get_rule_fields(STANDARD_RULES))
    watchlist_df = build_rule_keys(
        excluded_df, STANDARD_RULES, ["entityid", "excluded_until"]
    )
    watchlist_df = materialize(watchlist_df.distinct())

    def append_alerts(rows: DataFrame, trigger_no: int) -> None:
        self_exclusion_end = exclusion_end(F.col("selfexcludeduntil"))
        non_excluded_df = (
            clean_records(rows, plans, _SCREENED_FIELDS)
            .withColumn("day", to_utc_date(parse_batch_timestamp(F.col("batch"))))
            .filter(F.coalesce(self_exclusion_end < F.col("day"), F.lit(True)))
        )
        keys_df = build_rule_keys(
            non_excluded_df, STANDARD_RULES, [*RECORD_KEY, "userid", "skinid", "day"]
        )
        hits_df = find_rule_hits(keys_df, watchlist_df).filter("excluded_until >= day")
        alerts_df = materialize(hits_df.select(alerts.schema.names).distinct())
        existing_df = alerts.read_before(trigger_no)
        alerts.append(
            not_yet_stored(alerts_df, existing_df, [*RECORD_KEY, "entityid"]),
            trigger_no,
        )

    return for_each_trigger(feed, append_alerts, f"{folder}/checkpoint", every)


def alert_on_repeat_signups(
    feed: DataFrame, pairs: AppendTable, folder: str, every: str | None = None
) -> StreamingQuery:
    """Pair records of different accounts that match on a minimal rule within ``REPEAT_SECONDS``.

    A stream-stream join would have to drop late rows to bound its state, and would send a hot
    key to one task. Instead, all match keys are stored in ``folder/arrivals``, and each trigger
    joins its new keys to the stored keys in the surrounding time window. A pair is emitted only
    by the trigger that delivers the second of its records.
    """
    arrivals = AppendTable(feed.sparkSession, f"{folder}/arrivals", _ARRIVAL_SCHEMA)
    timestamped_df = feed.withColumn(
        "second", F.unix_seconds(parse_batch_timestamp(F.col("batch")))
    )
    keys_df = build_rule_keys(
        timestamped_df.dropna(subset=_VISIT_KEY), MINIMAL_RULES, [*_VISIT_KEY, "id"]
    )

    def append_pairs(rows: DataFrame, trigger_no: int) -> None:
        arrivals.append(
            not_yet_stored(rows, arrivals.read_before(trigger_no)), trigger_no
        )
        new_df = arrivals.read([trigger_no])
        min_second, max_second = new_df.agg(F.min("second"), F.max("second")).first()
        if min_second is not None:
            in_window = F.col("second").between(
                min_second - REPEAT_SECONDS, max_second + REPEAT_SECONDS
            )
            candidates_df = _filter_candidate_arrivals(
                new_df, arrivals.read_before(trigger_no).filter(in_window)
            )
            pairs.append(
                _find_repeat_signups(candidates_df.filter("is_fresh"), candidates_df),
                trigger_no,
            )

    return for_each_trigger(keys_df, append_pairs, f"{folder}/checkpoint", every)


def _filter_candidate_arrivals(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep arrivals that can form a new pair: their key has multiple accounts and a new row."""
    arrivals_df = new_df.withColumn("is_fresh", F.lit(True)).union(
        existing_df.select("*", F.lit(False))
    )
    aggregates = {
        "least": F.min("userid"),
        "most": F.max("userid"),
        "has_fresh": F.max("is_fresh"),
    }
    with_totals_df = with_group_totals(arrivals_df, MATCH_KEY, RECORD_KEY, aggregates)
    return materialize(
        with_totals_df.filter("least < most AND has_fresh").drop(*aggregates)
    )


def _find_repeat_signups(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Pair accounts, then expand to records, to avoid self-joining a high-volume account's rows."""
    left = prefix_columns(new_df, "left", keep=MATCH_KEY)
    right = prefix_columns(stored_df, "right", keep=MATCH_KEY)
    left_visit_key, right_visit_key = (
        [f"{side}_{name}" for name in _VISIT_KEY] for side in ("left", "right")
    )
    left_slot = F.floor(F.col("left_second") / REPEAT_SECONDS)
    right_slot = F.floor(F.col("right_second") / REPEAT_SECONDS)
    candidate_slots = F.explode(F.sequence(left_slot - 1, left_slot + 1))
    visit_pairs_df = skew_join(
        left.select(*MATCH_KEY, *left_visit_key)
        .distinct()
        .withColumn("slot", candidate_slots),
        right.select(*MATCH_KEY, *right_visit_key)
        .distinct()
        .withColumn("slot", right_slot),
        [*MATCH_KEY, "slot"],
        left_visit_key,
        right_visit_key,
    ).withColumn("seconds_apart", F.abs(F.col("left_second") - F.col("right_second")))
    in_window_df = materialize(
        visit_pairs_df.filter(F.col("seconds_apart") <= REPEAT_SECONDS).filter(
            "left_userid != right_userid"
        )
    )
    pairs_df = skew_join(
        in_window_df, left, [*MATCH_KEY, *left_visit_key], right_visit_key, ["left_id"]
    )
    pairs_df = skew_join(
        pairs_df, right, [*MATCH_KEY, *right_visit_key], ["left_id"], ["right_id"]
    )
    return (
        pairs_df.withColumns(canonicalize_pair())
        .select(*PAIR_KEY, "seconds_apart")
        .distinct()
    )
