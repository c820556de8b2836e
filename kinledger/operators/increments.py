"""Incremental load filters that skip batches and rows that are already stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.operators.skew import filter_by_keys
from kinledger.schema import RECORD_KEY
from kinledger.sources.sizes import fits_one_task

# Maximum number of batch labels to push down as a filter so the scan can skip other batches.
MAX_LABELS_IN_FILTER = 1_000


def filter_unprocessed_batches(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the feed rows whose batch is not in the ledger, including late-arriving batches."""
    return filter_by_keys(feed, ledger.select("batch"), ["id"], listed=False)


def not_yet_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return the distinct ``rows`` whose key is not in ``stored``. The key must include ``batch``.

    Only the key columns of the incoming batches are read, so the cost scales with the size of
    the increment rather than the full history.
    """
    if not fits_one_task(stored):
        batches = rows.select("batch").distinct().take(MAX_LABELS_IN_FILTER + 1)
        if len(batches) <= MAX_LABELS_IN_FILTER:
            stored = stored.filter(F.col("batch").isin([row.batch for row in batches]))
    return (
        rows.distinct()
        .join(stored.select(*key), list(key), "left_anti")
        .select(rows.columns)
    )
