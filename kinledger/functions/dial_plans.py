"""Telephone numbering plan lookups that use map literals to avoid a join."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.literals import collection_literal
from kinledger.sources.settings import read_settings


class DialPlan(NamedTuple):
    """A country's dialling prefixes and valid phone number lengths."""

    country: str
    calling_code: str
    trunk_prefix: str | None
    min_length: int
    max_length: int


_PLAN_MAP_TYPE = (
    "map<string, struct<country: string, calling_code: string, trunk_prefix: string, "
    "min_length: int, max_length: int>>"
)


class DialPlans:
    """Dial plans indexed by country and calling code."""

    def __init__(self, plans: Iterable[DialPlan]):
        self._by_country = {plan.country: plan._asdict() for plan in plans}
        self._by_code: dict[str, dict] = {}
        for _, plan in sorted(self._by_country.items()):
            self._by_code.setdefault(plan["calling_code"], plan)

    @classmethod
    def from_table(cls, df: DataFrame) -> "DialPlans":
        """Read a table with one row per country and the columns of ``DialPlan``."""
        return cls(
            DialPlan(*row) for row in read_settings(df.select(*DialPlan._fields))
        )

    def for_country(self, country: Column) -> Column:
        """Return the plan for a region code as a struct, or null if the code is unknown."""
        return F.try_element_at(
            collection_literal(self._by_country, _PLAN_MAP_TYPE), country
        )

    def for_number(self, digits: Column) -> Column:
        """Return the plan whose calling code is the longest prefix of ``digits``, or null.

        If countries share a calling code, the first country in code point order is used.
        """
        codes = sorted(self._by_code, key=len, reverse=True)
        calling_code = F.regexp_extract(
            digits, f"^({'|'.join(map(re.escape, codes))})", 1
        )
        return F.try_element_at(
            collection_literal(self._by_code, _PLAN_MAP_TYPE), calling_code
        )
