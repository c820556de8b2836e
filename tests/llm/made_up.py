"""Synthetic text data for tests. All words, languages and toxic terms are fictional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

SYLLABLES = {
    "de": "ach ung sch ein keit ü pf ber".split(),
    "en": "th ing er an wh ly ea tion".split(),
    "fr": "eau ou é ment ç oi que elle".split(),
}
TOXIC_WORDS = ["zorbag", "quuxhead", "vrumkin", "skolp"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "bits count key label list member node own part range rank row score shard size slot word a.b"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate sentences of random words, four sentences per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = ".\n" if position % 32 == 0 else ". " if position % 8 == 0 else " "
        parts.append((word.capitalize() if position % 8 == 1 else word) + separator)
    return "".join(parts).rstrip(".\n ") + "."


def replace_words(
    text: str, seed: int, num_changes: int, replacements: list[str] | None = None
) -> str:
    """Replace ``num_changes`` randomly chosen words, by default with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = (
            rng.choice(replacements) if replacements else f"x{seed}y{position}"
        )
    return " ".join(words)


# Null, empty, blank and very long texts, a duplicate row, a null id and an id with two texts.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, "?"),
    (5, "😀 \x00 梦  é"),
    (6, generate_text(6, 200_000)),
    (7, generate_text(7, 50)),
    (7, generate_text(7, 50)),
    (None, generate_text(8, 50)),
    (9, generate_text(9, 50)),
    (9, generate_text(10, 50)),
    (-(2**63), "th" * 40_000),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with a null ``source`` and the clashing columns."""
    docs_df = make_df(spark, "doc_id bigint, text string", list(rows))
    return with_clashing_columns(
        docs_df.withColumn("source", F.lit(None).cast("string"))
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CLASHING_COLUMNS``."""
    return rows.select("*", *[F.lit("other").alias(name) for name in CLASHING_COLUMNS])


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    """Build a ``doc_id, label`` DataFrame."""
    return make_df(spark, "doc_id bigint, label int", list(rows))
