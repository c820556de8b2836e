"""Indexes of match keys and base record values that let a load avoid a full scan of the master.

Both are stored in sorted tables alongside the master, so a load reads only the files, or even
pages, that may contain its keys and entities. The latest master parts are read directly until
they no longer fit in one task, and are then indexed together under the last part's number. Index
parts are derived from committed master parts and written atomically, so an interrupted run
cannot corrupt them.

A load that is large relative to the master would read the whole index anyway, so it scans the
master instead and defers indexing to the next small load.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinledger.operators.master_rows import founding_rows, get_stored_base_values
from kinledger.operators.matching import find_rule_hits, build_rule_keys
from kinledger.operators.shared_keys import find_rule_hits_bulk
from kinledger.operators.skew import prefilter_by_keys, prefilter_by_ids
from kinledger.rules import Rules
from kinledger.schema import BASE_RECORD_COLUMNS, build_schema
from kinledger.sources.inputs import with_row_ids
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import fits_one_task
from kinledger.sources.sorted_table import SortedTable
from kinledger.sources.tables import AppendTable

# A load is small if it has at most this many records, or at most this fraction of the master's rows.
SMALL_LOAD_RECORDS = 1_000
SMALL_LOAD_SHARE = 0.01


class MasterIndex:
    """An index over a warehouse's master table. Each rule set has a separate key table."""

    def __init__(self, master: AppendTable, rules: Rules):
        self._master, self._rules = master, rules
        rules_digest = hashlib.sha256(
            repr([*map(list, rules.values())]).encode()
        ).hexdigest()
        self.keys = SortedTable(
            master.spark,
            f"{master.path}_index/keys-{rules_digest[:16]}",
            "key_hash int, rule_no int, key string, entityid bigint",
            ["key_hash", "entityid"],
        )
        self.founders = SortedTable(
            master.spark,
            f"{master.path}_index/founders",
            build_schema(["entityid", "relatedid", *BASE_RECORD_COLUMNS, "entity_ref"]),
            ["entityid"],
        )

    def matches(self, records: DataFrame) -> DataFrame:
        """Return ``node, entityid`` for each match between a record and a stored entity."""
        master = self._master.read()
        record_count = records.count()
        if (
            record_count <= SMALL_LOAD_RECORDS
            or record_count <= SMALL_LOAD_SHARE * master.count()
        ):
            self.catch_up()
            record_keys = build_rule_keys(records, self._rules, ["node"])
            hits = find_rule_hits(record_keys, self.stored_keys(record_keys), ["node"])
        else:
            hits = find_rule_hits_bulk(
                records, with_row_ids(master), self._rules, ["node"], ["entityid"]
            )
        return hits.select("node", "entityid").distinct()

    def catch_up(self) -> None:
        """Index the unindexed master parts once they are too large to scan on every load."""
        self._extend(
            self.keys,
            lambda df: build_rule_keys(df, self._rules, ["entityid"]).distinct(),
        )
        self._extend(self.founders, founding_rows)

    def stored_keys(self, record_keys: DataFrame) -> DataFrame:
        """Return the master's distinct key-entity pairs, covering at least ``record_keys``."""
        unindexed_keys = build_rule_keys(
            self._not_in(self.keys), self._rules, ["entityid"]
        )
        if not self.keys.parts():
            return unindexed_keys.distinct()
        key_hashes = materialize(record_keys.select("key_hash").distinct())
        return materialize(
            prefilter_by_keys(
                self.keys.around(key_hashes).unionByName(unindexed_keys), key_hashes
            ).distinct()
        )

    def founding_values(self, entities: DataFrame) -> DataFrame:
        """Return ``get_stored_base_values`` for at least each ``entityid`` in ``entities``."""
        stored = self._not_in(self.founders).select(self.founders.schema.names)
        if self.founders.parts():
            stored = prefilter_by_keys(
                self.founders.around(entities).union(stored), entities
            )
        else:
            stored = prefilter_by_ids(stored, entities)
        return get_stored_base_values(stored)

    def _not_in(self, index: SortedTable) -> DataFrame:
        return self._master.read_from(index.next_part())

    def _extend(
        self, index: SortedTable, build_entries: Callable[[DataFrame], DataFrame]
    ) -> None:
        last_part = self._master.next_part() - 1
        if last_part >= index.next_part() and not fits_one_task(
            unindexed_rows := self._not_in(index)
        ):
            index.append(build_entries(unindexed_rows), last_part)
