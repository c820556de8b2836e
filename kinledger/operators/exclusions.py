"""Look up self-exclusions in the master and detect sign-ups that bypassed them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import (
    exclusion_end,
    feed_day,
    feed_time,
    load_time,
    to_utc_date,
)
from kinledger.operators.matching import find_rule_hits, build_rule_keys
from kinledger.operators.ordered import MAX, WindowOps, apply_to_ordered_groups
from kinledger.operators.skew import lookup_join
from kinledger.rules import STANDARD_RULES, Rules, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize


def get_excluded_entity_rows(master: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the distinct ``fields`` of each self-excluded entity, with ``excluded_until``."""
    exclusion_ends = (
        master.filter(F.trim("selfexcludeduntil") != "")
        .groupBy("entityid")
        .agg(F.max(exclusion_end(F.col("selfexcludeduntil"))).alias("excluded_until"))
    )
    return _get_entity_rows(exclusion_ends, master, fields)


def _get_entity_rows(
    entities: DataFrame, master: DataFrame, fields: Sequence[str]
) -> DataFrame:
    return lookup_join(
        master.select("entityid", *fields).distinct(), entities, ["entityid"], fields
    )


def find_excluded_signups(
    records: DataFrame, master: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find sign-ups made while another account of the matched entity had a known exclusion.

    Each entity's exclusions and matched sign-ups are unioned into one timeline, so the cost
    scales with the sum of their row counts rather than the product.
    """
    exclusions = materialize(
        master.dropna(subset=["userid", "selfexcludeduntil"])
        .select(
            "entityid",
            "userid",
            load_time(F.col("load_date")).alias("at"),
            feed_day(F.col("selfexcludeduntil")).alias("until"),
        )
        .distinct()
    ).dropna()
    periods = exclusions.groupBy("entityid").agg(
        F.min("at").alias("since"), F.max("until").alias("end")
    )
    stored_keys = build_rule_keys(
        _get_entity_rows(periods, master, get_rule_fields(rules)),
        rules,
        periods.columns,
    )
    registrations = records.withColumn("at", feed_time(F.col("regdate")))
    record_keys = build_rule_keys(
        registrations.dropna(subset="userid"), rules, [*RECORD_KEY, "userid", "at"]
    )
    signups = materialize(
        find_rule_hits(record_keys, stored_keys.distinct())
        .filter(
            (F.col("at") >= F.col("since")) & (to_utc_date(F.col("at")) <= F.col("end"))
        )
        .select("entityid", "userid", "at", *RECORD_KEY)
        .distinct()
    )
    # Exclusions have a null batch, so they sort before sign-ups with the same timestamp.
    timeline = exclusions.unionByName(signups, allowMissingColumns=True)
    sort_columns = ["at", *RECORD_KEY, "userid", "until"]
    return (
        apply_to_ordered_groups(
            timeline, ["entityid"], sort_columns, _with_other_account_exclusion
        )
        .filter(
            F.col("batch").isNotNull()
            & (F.col("excluded_until") >= to_utc_date(F.col("at")))
        )
        .withColumnRenamed("at", "registered_at")
        .select(*RECORD_KEY, "entityid", "userid", "registered_at", "excluded_until")
    )


def _with_other_account_exclusion(
    timeline: DataFrame, ordering: WindowOps
) -> DataFrame:
    """Add ``excluded_until``, the running maximum exclusion end over the entity's other accounts.

    This is the latest end date so far, or the runner-up if the latest belongs to the row's own
    account. An exclusion is a runner-up candidate when another account has one that ends later,
    regardless of which was loaded first.
    """
    until = F.col("until")
    userid = F.col("userid")
    leader = F.col("leader")
    timeline = ordering.running(timeline, "best", F.struct("until", "userid"), MAX)
    timeline = ordering.lag(timeline, "leader", F.col("best"))
    is_other_account_exclusion = (
        until.isNotNull() & leader.until.isNotNull() & (userid != leader.userid)
    )
    earlier_end = F.when(is_other_account_exclusion, F.least(until, leader.until))
    timeline = ordering.running(timeline, "runner_up", earlier_end, MAX)
    excluded_until = F.when(userid != leader.userid, leader.until).otherwise(
        F.col("runner_up")
    )
    return timeline.withColumn("excluded_until", excluded_until)
