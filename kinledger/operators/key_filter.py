"""A Bloom filter of the master's match keys, stored as a table so it need not fit on one machine.

The filter is split into blocks of four 64-bit words. A key sets two bits in each word of a
single block, so building is one ``bit_or`` aggregation and probing is one equi-join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import has_all_bits
from kinledger.operators.matching import MATCH_KEY, build_rule_keys
from kinledger.operators.skew import lookup_join
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.schema import RECORD_KEY

# About 21 bits per key. False positive rate: 1 in 3,000 keys, or 1 in 400 records with eight keys.
KEYS_PER_BLOCK = 12

_WORDS = ["word0", "word1", "word2", "word3"]


def build_key_filter(master: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Build one row per non-empty block: ``block``, the total count ``blocks``, and its words."""
    hashes = build_rule_keys(master, rules, []).select(
        F.xxhash64(*MATCH_KEY).alias("hash")
    )
    num_blocks = (
        hashes.agg(F.approx_count_distinct("hash")).first()[0] // KEYS_PER_BLOCK + 1
    )
    words = [
        F.bit_or(_word_mask(index)).alias(word) for index, word in enumerate(_WORDS)
    ]
    return hashes.groupBy(_block_index(num_blocks)).agg(
        F.lit(num_blocks).cast("bigint").alias("blocks"), *words
    )


def filter_possible_matches(
    records: DataFrame, key_filter: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return ``batch, id, userid`` of all records matching the master, plus a few false positives."""
    first_row = key_filter.select("blocks").first()
    output_columns = [*RECORD_KEY, "userid"]
    probes = (
        build_rule_keys(records, rules, output_columns)
        .select(*output_columns, F.xxhash64(*MATCH_KEY).alias("hash"))
        .select("*", _block_index(first_row.blocks if first_row else 1))
    )
    bit_checks = [
        has_all_bits(F.col(word), _word_mask(index))
        for index, word in enumerate(_WORDS)
    ]
    candidates = lookup_join(probes, key_filter, ["block"], RECORD_KEY).filter(
        reduce(and_, bit_checks)
    )
    return candidates.select(output_columns).distinct()


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("hash"), F.lit(num_blocks)).alias("block")


def _word_mask(word_index: int) -> Column:
    """Return the key's two-bit mask for a word. Each bit position comes from six hash bits."""
    first_bit, second_bit = (
        f"int(shiftright(hash, {12 * word_index + offset}) & 63)" for offset in (0, 6)
    )
    return F.expr(f"shiftleft(1L, {first_bit}) | shiftleft(1L, {second_bit})")
