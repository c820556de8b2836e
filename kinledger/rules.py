"""Match rules. Each rule lists the fields that must all be present and equal in two rows.

The set of matched rules is encoded as a bitmask, where bit ``n`` represents the ``n``-th rule
in the rule set. Masks are merged with ``bit_or``, which partially aggregates before a shuffle.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from kinledger.schema import TEXT_FIELDS
from kinledger.sources.settings import read_settings

log = logging.getLogger(__name__)

Rules = Mapping[str, Sequence[str]]

# Rules used by a regular load. Any one of them is enough for a match.
STANDARD_RULES: Rules = {
    "M1": ["first_name", "ip_address"],
    "M2": ["first_name", "username"],
    "M3": ["first_name", "dob", "city"],
    "M4": ["first_name", "postcode"],
    "M5": ["dob", "postcode"],
    "M6": ["address1", "postcode"],
    "M7": ["first_name", "last_name", "address1", "city"],
    "M8": ["first_name", "mobilephone"],
}

# Two rules that can run on raw records without cleansing.
MINIMAL_RULES: Rules = {name: STANDARD_RULES[name] for name in ("M1", "M2")}

# Match on all five core fields (D1) or on any four of them (D2 to D6).
FOUR_OF_FIVE_RULES: Rules = {
    "D1": ["first_name", "last_name", "dob", "email", "postcode"],
    "D2": ["last_name", "dob", "email", "postcode"],
    "D3": ["first_name", "dob", "email", "postcode"],
    "D4": ["first_name", "last_name", "email", "postcode"],
    "D5": ["first_name", "last_name", "dob", "postcode"],
    "D6": ["first_name", "last_name", "dob", "email"],
}

ALL_RULES: Rules = {**FOUR_OF_FIVE_RULES, **STANDARD_RULES}


def get_rule_fields(rules: Rules) -> list[str]:
    """Return the distinct fields that the rules compare."""
    return list(dict.fromkeys(field for fields in rules.values() for field in fields))


def mask_of(selected: Iterable[str], names: Iterable[str]) -> int:
    """Return a bitmask with a bit set for each position in ``names`` that is ``selected``."""
    selected_names = set(selected)
    return sum(
        1 << position for position, name in enumerate(names) if name in selected_names
    )


def parse_configured_rules(match_rules: DataFrame) -> tuple[Rules, dict[str, str]]:
    """Split the enabled rows of a rule table into valid rules and ``{name: error}``.

    Invalid rules are logged and skipped so that a single typo cannot fail a load.
    """
    enabled = match_rules.filter("enabled").select("rule_name", "field_names")
    valid_rules, errors = {}, {}
    for name, fields in sorted(read_settings(enabled), key=lambda row: row.rule_name):
        if not fields:
            errors[name] = "it names no field"
        elif unknown_fields := [field for field in fields if field not in TEXT_FIELDS]:
            errors[name] = f"it names unknown fields {unknown_fields}"
        else:
            valid_rules[name] = list(dict.fromkeys(fields))
    for name, error in errors.items():
        log.warning("Match rule %s is enabled but ignored: %s", name, error)
    return valid_rules, errors
