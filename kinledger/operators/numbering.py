"""Assign consecutive row numbers in a given order using a single distributed sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.literals import collection_literal
from kinledger.functions.packing import shuffle_packed
from kinledger.operators.skew import find_oversized_keys
from kinledger.sources.scratch import materialize

ORDINAL = "ordinal"

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add a row number as ``output_col``, sorted by ``order_by`` and starting at ``after + 1``."""
    return with_contiguous_position(
        materialize(with_ordinal(rows, order_by)), output_col, after
    )


def with_ordinal(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and add an increasing ordinal with gaps, stable only once materialized."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_rows.withColumn(ORDINAL, F.monotonically_increasing_id())


def distinct_with_ordinal(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate the rows and add an ordinal like ``with_ordinal``, in one shuffle.

    Rows with equal ``order_by`` values are assumed to be duplicates. They are removed during
    the sort; only hot keys are deduplicated beforehand.
    """
    sort_keys = rows.select(*order_by, F.monotonically_increasing_id().alias(ORDINAL))
    if hot_keys := find_oversized_keys(sort_keys, order_by, [ORDINAL]):
        rows = hot_keys.without(rows).unionByName(hot_keys.only(rows).distinct())

    def deduplicate_and_sort(df: DataFrame) -> DataFrame:
        return (
            df.repartitionByRange(*order_by).distinct().sortWithinPartitions(*order_by)
        )

    return shuffle_packed(rows, order_by, deduplicate_and_sort).withColumn(
        ORDINAL, F.monotonically_increasing_id()
    )


def with_contiguous_position(
    materialized: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Make materialized ordinals consecutive, collecting only a row count per sorted partition."""
    partition_id = F.shiftright(ORDINAL, _ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offsets = collection_literal(
        list(accumulate(preceding_counts, initial=after + 1)), "array<bigint>"
    )
    row_in_partition = F.col(ORDINAL).bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized.withColumn(
        output_col, F.get(offsets, partition_id) + row_in_partition
    ).drop(ORDINAL)
