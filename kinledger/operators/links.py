"""The graph of links between rows, stored as groups instead of pairs.

Rows that share a key form a clique. Storing group membership takes one row per member, whereas
storing pairwise edges would be quadratic in the group size.

Inputs must have a numeric ``node`` column and be unique by node, rule and key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import bit_at
from kinledger.operators.matching import MATCH_KEY
from kinledger.operators.shared_keys import with_key_totals
from kinledger.operators.skew import with_group_totals
from kinledger.rules import Rules

# Rule bitmasks are 64 bits wide, so a node can be the hub of at most this many groups.
_GROUPS_PER_HUB = 64


def build_star_edges(rows: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Build ``node, hub`` edges to each key's smallest node, preserving connected components.

    ``rows`` must contain the fields that ``rules`` compare, or match keys if ``rules`` is None.
    """
    hub_agg = {"hub": F.min("node")}
    if rules is None:
        with_hub = with_group_totals(rows, MATCH_KEY, ["node"], hub_agg)
    else:
        with_hub = with_key_totals(rows, rules, ["node"], hub_agg)
    return with_hub.filter("node != hub").select("node", "hub").distinct()


def build_link_groups(
    rows: DataFrame,
    rules: Rules,
    keep: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per member ``node`` of each ``group`` of two or more, with ``keep`` columns.

    Each group has a ``size``, its smallest node as ``hub``, and any ``extra_aggs``. Keys with
    identical members, as with true duplicates, merge into one group with a ``rules`` bitmask.
    """
    group_aggs = {
        "hub": F.min("node"),
        "size": F.count("*"),
        "member_digest": F.bit_xor(F.xxhash64("node")),
        **(extra_aggs or {}),
    }
    shared_keys = with_key_totals(rows, rules, ["node", *keep], group_aggs).filter(
        "size > 1"
    )
    return (
        shared_keys.groupBy(
            [name for name in shared_keys.columns if name not in MATCH_KEY]
        )
        .agg(
            F.bit_or(bit_at("rule_no")).alias("rules"),
            (F.col("hub") * _GROUPS_PER_HUB + F.min("rule_no")).alias("group"),
        )
        .drop("member_digest")
    )
