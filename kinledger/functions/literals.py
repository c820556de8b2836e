"""Literal columns built from nested Python values."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from one JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
