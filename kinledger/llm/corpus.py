"""DataFrame helpers shared by several operators. None of them shuffles the whole corpus."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.llm.arrays import (
    SLICE_BYTES,
    byte_lengths,
    release_memory,
    slice_by_weight,
)
from kinledger.sources.scratch import materialize

# Maximum size, in 64-bit words, of the bitmap that prefilters rows before a join.
SIEVE_WORDS = 2**19

ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"


def id_column(rows: DataFrame, name: str = "doc_id") -> Column:
    """Return an id column cast to bigint."""
    return rows[name].cast("bigint").alias(name)


def text_column(rows: DataFrame, name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(rows[name].cast("string"), F.lit(""))).alias(
        name
    )


def row_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a key of id and content hash to distinguish documents with null or duplicate ids."""
    content_hash = F.xxhash64(
        *[docs[name].cast("string") for name in ("text", *extra_cols)]
    )
    return F.struct(id_column(docs).alias("id"), content_hash.alias("content"))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``slice_bytes`` of text at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_by_weight(byte_lengths(texts), slice_bytes)
        results = pa.concat_arrays([func(texts[span]) for span in slices])
        release_memory()
        return results

    return F.arrow_udf(apply_in_slices, data_type)


def with_group_totals(
    rows: DataFrame, on: str | list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``on`` and join the results back to each row.

    The aggregates are combined map-side and materialized first, so that adaptive query execution
    can split a skewed join key.
    """
    return rows.join(materialize(rows.groupBy(on).agg(*agg_exprs)), on)


def only(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on ``key`` with ``keys``, a materialized single-column DataFrame.

    A fixed-size bitmap filters out most non-matching rows before the shuffle.
    """
    return _prefilter_by_bitmap(rows, key, keys, "left_semi").join(
        keys, key == keys[0], "left_semi"
    )


def without(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key`` with ``keys``, returning the complement of ``only``.

    Rows that miss the bitmap are not shuffled.
    """
    candidates = _prefilter_by_bitmap(rows, key, keys, "left_semi")
    unmatched = _prefilter_by_bitmap(rows, key, keys, "left_anti")
    return unmatched.union(candidates.join(keys, key == keys[0], "left_anti"))


def sample_by_hash(rows: DataFrame, unique_id: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest id hashes, ordered by hash.

    Only hashes below a cutoff are ranked, so the cost does not grow with the number of tasks.
    """
    id_hash = F.xxhash64(unique_id)
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(limit)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text, label`` for at most ``max_rows`` documents, sampled by id hash.

    ``labels`` has columns ``doc_id, label``. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels. Duplicate ids are deduplicated by taking the minimum text.
    """
    valid_labels = (
        labels.select(id_column(labels), labels["label"].cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(
            docs.groupBy(id_column(docs)).agg((F.count("*") > 1).alias("repeats")),
            "doc_id",
        )
    )
    sampled_labels = materialize(sample_by_hash(valid_labels, "doc_id", max_rows))

    def join_texts(condition: str) -> DataFrame:
        filtered_labels = F.broadcast(sampled_labels.filter(condition))
        return docs.select(id_column(docs), text_column(docs)).join(
            filtered_labels, "doc_id"
        )

    sample = join_texts("NOT repeats").select("text", "label")
    if sampled_labels.filter("repeats").isEmpty():
        return sample
    deduplicated = (
        join_texts("repeats").groupBy("doc_id").agg(F.min("text"), F.min("label"))
    )
    return sample.union(deduplicated.drop("doc_id"))


def _prefilter_by_bitmap(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(SIEVE_WORDS))

    def bit_mask(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(value))

    bitmap = keys.groupBy(word_index(keys[0]).alias("word")).agg(
        F.bit_or(bit_mask(keys[0])).alias("bits")
    )
    is_set = (word_index(key) == bitmap["word"]) & (
        bitmap["bits"].bitwiseAND(bit_mask(key)) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, how)
