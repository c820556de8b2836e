"""MinHash LSH banding over character trigrams.

Two texts whose trigram sets have Jaccard similarity ``s`` share a band with probability
``1 - (1 - s ** ROWS_PER_BAND) ** BANDS``: 98.8% at 0.8, 9% at 0.5 and 0.2% at 0.3.
Identical sets always share a band.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS = 24
ROWS_PER_BAND = 8

_CODE_POINT_BITS = np.uint64(21)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trigrams(text: Column) -> Column:
    """Extract the distinct code point trigrams of a string in a single pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...)).")))


def band_keys(text: Column) -> Column:
    """Return an array of ``BANDS`` LSH bucket keys. Requires at least three code points."""
    return F.arrow_udf(_compute_band_keys, "array<bigint>")(text)


def _compute_band_keys(texts: pa.Array) -> pa.Array:
    values = texts.to_pylist()
    code_points = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    packed = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]

    # The batch is hashed as one string, so drop the two trigrams that span each text boundary.
    boundaries = np.cumsum([len(value) for value in values])[:-1]
    shingles = np.delete(packed, np.concatenate([boundaries - 2, boundaries - 1]))
    starts = np.concatenate([[0], boundaries]) - 2 * np.arange(len(values))

    multipliers = np.random.PCG64(0).random_raw((BANDS, ROWS_PER_BAND)) | np.uint64(1)
    shingles *= multipliers[0, 0]
    shingles ^= shingles >> np.uint64(32)
    keys = np.zeros((BANDS, len(values)), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        for multiplier in band_multipliers:
            keys[band] ^= np.minimum.reduceat(shingles * multiplier, starts)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))
