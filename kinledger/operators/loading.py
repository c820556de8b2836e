"""Load the feed into the master with exactly-once semantics.

A load has three steps. Each appends one part, identified by the load number, to one table:

1. ``stage`` writes the cleansed records of batches that are not yet in the ledger.
2. ``append_to_master`` derives base and version rows from the staged records alone.
3. ``enter_in_ledger`` records the staged batches as processed.

Parts are written atomically, so the tables themselves show how far an interrupted load got, and
the next run completes it before ingesting new rows. All tables are append-only.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kinledger.functions.dates import load_date_now
from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.packing import pack_columns, unpack_columns
from kinledger.operators.chained_versions import build_chained_versions
from kinledger.operators.cleansing import cleanse
from kinledger.operators.increments import (
    MAX_LABELS_IN_FILTER,
    filter_unprocessed_batches,
)
from kinledger.operators.master_index import MasterIndex
from kinledger.operators.master_rows import (
    to_base_rows,
    to_version_rows,
    get_max_id,
    is_base_row,
)
from kinledger.operators.numbering import (
    distinct_with_ordinal,
    with_contiguous_position,
)
from kinledger.operators.skew import lookup_join, prefilter_by_ids, exclude_ids
from kinledger.operators.succession import Succession
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.schema import TEXT_FIELDS
from kinledger.sources.scratch import materialize, scratch_scope
from kinledger.sources.tables import empty_frame
from kinledger.sources.warehouse import IMPORTED_PART, Warehouse

log = logging.getLogger(__name__)

ROWS_PER_STEP = 200_000_000


@dataclass(frozen=True)
class MasterLoader:
    """A stateless loader that writes feed rows to a warehouse.

    batch_by_batch: also match records against rows added by earlier batches of the same load.
        Otherwise records are matched only against the existing master, never against each other.
    only_unmatched_found: create a new entity only for records that match none. Otherwise every
        record creates one.
    rows_per_step: with ``batch_by_batch``, commit a backlog in chunks of whole batches with at
        most this many rows. A larger batch gets its own chunk. The resulting master is the same.
    publish: callback to refresh downstream outputs, invoked whenever the tables are complete.
    """

    warehouse: Warehouse
    plans: DialPlans
    rules: Rules = field(default_factory=lambda: STANDARD_RULES)
    batch_by_batch: bool = False
    only_unmatched_found: bool = False
    clock: Callable[[], str] = load_date_now
    rows_per_step: int = ROWS_PER_STEP
    publish: Callable[[], None] | None = None

    def load(self, feed: DataFrame, order: Sequence[str] = ("batch",)) -> None:
        """Resume any interrupted load, then load the unprocessed batches of ``feed``.

        Batches are sorted by the ``order`` columns, the last of which must be ``batch``.
        """
        self.finish_staged()
        for chunk in self._runs(feed, order):
            if self.stage(chunk, order) is not None:
                self.finish_staged()

    def finish_staged(self) -> None:
        """Complete every staged load that is not yet committed to the ledger."""
        committed_loads = set(self.warehouse.ledger.parts())
        for load_no in self.warehouse.staging.parts():
            if load_no not in committed_loads:
                self.append_to_master(load_no)
                self.enter_in_ledger(load_no)
        if self.publish:
            self.publish()

    def stage(self, feed: DataFrame, order: Sequence[str] = ("batch",)) -> int | None:
        """Stage the new batches and return the load number, or None if there is nothing to load.

        The initial load runs even with an empty feed, in order to create the tables.
        """
        ledger = self.warehouse.ledger
        pending_rows = (
            filter_unprocessed_batches(feed, ledger.read()) if ledger.parts() else feed
        )
        if ledger.parts() and pending_rows.isEmpty():
            log.info("No new batch has arrived")
            return None
        load_no = max(ledger.next_part(), IMPORTED_PART + 1)
        records = distinct_with_ordinal(pending_rows, [*order, "id"])
        self.warehouse.staging.append(cleanse(records, self.plans), load_no)
        return load_no

    def append_to_master(self, load_no: int) -> None:
        """Match a staged load against the existing master and append the resulting rows."""
        master = self.warehouse.master
        if load_no in master.parts():
            return
        records = with_contiguous_position(
            self.warehouse.staging.read([load_no]), "node"
        )
        with scratch_scope(master.spark):
            master.append(self._new_rows(records), load_no)

    def enter_in_ledger(self, load_no: int) -> None:
        """Record a load's distinct batches. Call only after its rows are written to the master."""
        batches = self.warehouse.staging.read([load_no]).select("batch").distinct()
        self.warehouse.ledger.append(batches, load_no)
        log.info("Load %d is complete", load_no)

    def _runs(self, feed: DataFrame, order: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the feed in chunks. Commit each to the ledger before requesting the next."""
        if not self.batch_by_batch or feed.count() <= self.rows_per_step:
            yield feed
            return
        ledger = self.warehouse.ledger
        pending_rows = materialize(
            filter_unprocessed_batches(feed, ledger.read()).sortWithinPartitions(*order)
        )
        batch_sizes = materialize(
            pending_rows.groupBy(*order).agg(F.count("*").alias("rows"))
        )

        def get_pending_batches() -> list[Row]:
            unprocessed = batch_sizes.join(ledger.read(), "batch", "left_anti")
            return unprocessed.sort(*order).take(MAX_LABELS_IN_FILTER)

        while pending_batches := get_pending_batches():
            running_totals = accumulate(batch.rows for batch in pending_batches)
            num_batches = sum(total <= self.rows_per_step for total in running_totals)
            yield pending_rows.filter(
                F.col("batch").isin(
                    [row.batch for row in pending_batches[: max(num_batches, 1)]]
                )
            )

    def _last_id(self) -> int:
        """Return the highest assigned id.

        Ids increase monotonically, so it is in the latest load that created an entity.
        """
        master = self.warehouse.master
        for part in reversed(master.parts()):
            rows = master.read([part])
            if max_id := get_max_id(
                rows if part == IMPORTED_PART else rows.filter(is_base_row())
            ):
                return max(max_id, 0)
        return 0

    def _new_rows(self, records: DataFrame) -> DataFrame:
        """Build base and version rows from records whose ``node`` is their position in the load."""
        load_date = self.clock()
        index = MasterIndex(self.warehouse.master, self.rules)
        last_id = self._last_id()
        base_records = records.withColumn("entityid", F.col("node") + last_id)
        matches = self._match_stored(records, index)
        base_values = index.founding_values(matches.select("entityid"))
        if self.only_unmatched_found:
            base_records = exclude_ids(base_records, matches.select("node"))

        succession = (
            Succession.among(records, self.rules) if self.batch_by_batch else None
        )
        if succession is not None:
            if self.only_unmatched_found:
                base_records = exclude_ids(base_records, succession.successors())
            inherited_matches = succession.inherited(
                matches.union(base_records.select(matches.columns))
            )
            matches = matches.union(inherited_matches).distinct()
            versions = build_chained_versions(matches, records, base_values, last_id)
        else:
            matched_records = pack_columns(
                prefilter_by_ids(records, matches.select("node")), "record", TEXT_FIELDS
            )
            versions = lookup_join(matches, matched_records, ["node"], ["entityid"])
            versions = lookup_join(versions, base_values, ["entityid"], ["node"])
            versions = unpack_columns(versions, "record", TEXT_FIELDS)
        return to_base_rows(base_records, load_date).unionByName(
            to_version_rows(versions, F.col("entityid"), load_date)
        )

    def _match_stored(self, records: DataFrame, index: MasterIndex) -> DataFrame:
        """Return ``node, entityid`` for each match between a record and a stored entity."""
        if not self.warehouse.master.parts():
            return empty_frame(records.sparkSession, "node bigint, entityid bigint")
        return materialize(index.matches(records))
