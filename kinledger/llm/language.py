"""Bayesian language identification from a text, its declared language and its host.

    posterior  ~  P(text | language) x P(declared language | language) x P(language | host)

The text likelihood comes from byte trigram counts. The host prior is estimated from the host's other
texts by grouped aggregation and smoothed hierarchically: host towards domain, domain towards
top-level domain (TLD), and TLD towards the whole corpus and the main language of the TLD's country.
The likelihood dominates for long texts, while the markup and the host prior decide short ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.literals import collection_literal
from kinledger.llm.arrays import segment_sums, slice_text_batches
from kinledger.llm.corpus import id_column, row_key, make_text_udf, text_column, without
from kinledger.llm.words import SPACE_BYTE, normalize_text_bytes
from kinledger.operators.skew import lookup_join
from kinledger.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 250
BUCKET_BITS = 16
# Fraction of a text that may be in another language, such as names and quotations.
FOREIGN_SHARE = 0.05
# Probability that a declared language is correct.
MARKUP_RELIABILITY = 0.9
# Smoothing pseudo-count: a host level with this many texts has the same weight as its parent.
PRIOR_TEXTS = 10.0
# Prior fraction of a country's sites that are in its main language.
COUNTRY_SHARE = 0.7

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_NUM_BUCKETS = 2**BUCKET_BITS + 1
_HOST_LEVELS = ["suffix", "domain", "host"]
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,8};"
_LANG_DECLARATION_PATTERNS = [
    r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
    r"(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log ratio of each trigram bucket's probability to the uniform probability."""

    languages: list[str]
    log_ratios: np.ndarray


def fit_languages(docs: DataFrame, max_rows: int = 50_000) -> LanguageModel:
    """Fit a trigram model on a sample of about ``max_rows`` rows of ``doc_id, text, lang``.

    Unlabelled rows are ignored. If no rows are labelled, every text will be undetermined.
    """
    labelled = docs.select(
        id_column(docs),
        text_column(docs),
        F.lower(text_column(docs, "lang")).alias("lang"),
    )
    labelled = labelled.filter(~F.col("lang").isin("", UNDETERMINED))
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sample_moduli = {
        language: -(-count * len(doc_counts) // max_rows)
        for language, count in doc_counts.items()
    }
    is_sampled = (
        F.xxhash64("doc_id")
        % collection_literal(sample_moduli, "map<string, bigint>")[F.col("lang")]
        == 0
    )
    language_idx = (
        F.array_position(
            collection_literal(list(doc_counts), "array<string>"), F.col("lang")
        )
        - 1
    )
    cell_counts = (
        labelled.filter(is_sampled)
        .select("text", language_idx.alias("language"))
        .mapInArrow(
            partial(_count_trigrams, len(doc_counts)), "cell bigint, count bigint"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), _NUM_BUCKETS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    ratios = (
        counts * _NUM_BUCKETS / np.maximum(counts[:, 1:].sum(axis=1, keepdims=True), 1)
    )
    log_ratios = np.log((1 - FOREIGN_SHARE) * ratios + FOREIGN_SHARE)
    log_ratios[:, 0] = 0
    return LanguageModel(list(doc_counts), log_ratios)


def identify_pages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``page_id, host, declared, text_language, language, confidence`` for each web page.

    ``pages`` has ``page_id, url, html``. ``text_language`` is predicted from the visible text alone,
    and ``confidence`` is the posterior of ``language``. Text matching no known language is ``und``.

    A page without letters, such as a null or empty one, is ``und`` with confidence 0. Pages without
    a URL share one host, and a missing or unknown declaration has no effect. Ties are broken
    alphabetically. Pages are never truncated. Duplicate rows and rows with null ids are preserved,
    empty input gives an empty result, and other columns are ignored.
    """
    pages = pages.select(
        id_column(pages, "page_id"),
        text_column(pages, "url"),
        text_column(pages, "html"),
    )
    declared = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    texts = pages.select(
        F.col("page_id").alias("key"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.col("url").alias("address"),
        F.lower(F.coalesce(*declared)).alias("declared"),
    )
    return _identify(texts, model).withColumnRenamed("key", "page_id")


def identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Like ``identify_pages``, but for ``doc_id, text, source``, using the source as the host."""
    predictions = _identify_documents(docs, model)
    return predictions.select(
        F.col("key.id").alias("doc_id"), *predictions.drop("key", "declared").columns
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Filter to rows identified as one of ``languages`` (default: any known), keeping all columns."""
    is_target_language = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = is_target_language & (F.col("confidence") >= min_confidence)
    rejected_keys = materialize(
        _identify_documents(docs, model).filter(~is_accepted).select("key")
    )
    return without(docs, row_key(docs, "source"), rejected_keys)


def _identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    texts = docs.select(
        row_key(docs, "source").alias("key"),
        text_column(docs),
        text_column(docs, "source").alias("address"),
        F.lit(None).cast("string").alias("declared"),
    )
    return _identify(texts, model)


def _identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages from ``key, text, address, declared``. Only narrow rows are shuffled."""
    num_classes = len(model.languages) + 1
    labels = collection_literal([*model.languages, UNDETERMINED], "array<string>")
    evidence = materialize(_compute_row_evidence(texts, model, labels))
    hosts, corpus_counts = _count_languages_by_host_level(evidence, num_classes)

    language_by_tld = {
        tld: lang
        for lang in model.languages
        for tld in COUNTRY_SUFFIXES.get(lang, "").split()
    }
    tld_language = collection_literal(language_by_tld, "map<string, string>")[
        F.col("suffix")
    ]
    prior = F.zip_with(
        labels,
        collection_literal(
            [
                (count + 1) / (sum(corpus_counts) + num_classes)
                for count in corpus_counts
            ],
            "array<double>",
        ),
        lambda label, p: F.coalesce(
            p + COUNTRY_SHARE * ((label == tld_language).cast("int") - p), p
        ),
    )
    df = lookup_join(evidence, hosts, ["host"], ["key"]).withColumn("belief", prior)
    for level in _HOST_LEVELS:
        leave_one_out = F.zip_with(
            f"{level}_counts", "own", lambda n, own: F.greatest(n - own, F.lit(0))
        )
        smoothed = F.zip_with(
            leave_one_out, "belief", lambda n, parent: n + PRIOR_TEXTS * parent
        )
        df = _with_normalized(df, "belief", smoothed)
    df = _with_normalized(df, "belief", F.zip_with("own", "belief", lambda a, b: a * b))
    return df.select(
        "key",
        "host",
        "declared",
        "text_language",
        _most_likely_language(F.col("belief"), labels).alias("language"),
        F.array_max("belief").alias("confidence"),
    )


def _compute_row_evidence(
    texts: DataFrame, model: LanguageModel, labels: Column
) -> DataFrame:
    """Compute each row's host and ``own``, its language distribution given text and declaration."""
    likelihood_udf = make_text_udf(partial(_text_likelihoods, model), "array<double>")
    host = F.rtrim(F.regexp_extract(F.lower("address"), _HOST_PATTERN, 1), F.lit("."))
    df = texts.select(
        "key", host.alias("host"), "declared", likelihood_udf("text").alias("own")
    )
    odds = MARKUP_RELIABILITY / (1 - MARKUP_RELIABILITY) * max(len(model.languages), 1)
    weights = F.zip_with(
        labels,
        "own",
        lambda label, p: F.when(label == F.col("declared"), p * odds).otherwise(p),
    )
    df = df.withColumn("text_language", _most_likely_language(F.col("own"), labels))
    df = df.withColumn("suffix", F.regexp_extract("host", r"\.([^.]++)$", 1))
    return _with_normalized(df, "own", weights)


def _count_languages_by_host_level(
    evidence: DataFrame, num_classes: int
) -> tuple[DataFrame, list[float]]:
    """Return expected text counts per language for each host, its domain and TLD, and the corpus."""

    def elementwise_sum(column: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.get(column, i)), F.lit(0.0))
                for i in range(num_classes)
            ]
        )

    per_host = evidence.groupBy("suffix", "host").agg(
        elementwise_sum("own").alias("host_counts")
    )
    hosts = materialize(
        per_host.withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 1))
    )
    joined = hosts
    for level in ("domain", "suffix"):
        counts = hosts.groupBy(level).agg(
            elementwise_sum("host_counts").alias(f"{level}_counts")
        )
        joined = lookup_join(joined, materialize(counts), [level], ["host"])
    return (
        materialize(joined.drop("domain", "suffix")),
        hosts.agg(elementwise_sum("host_counts")).first()[0],
    )


def _with_normalized(rows: DataFrame, column: str, weights: Column) -> DataFrame:
    """Set ``column`` to ``weights`` divided by their sum. All-zero weights stay zero."""
    normalized = F.aggregate(
        column,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(
            column, lambda w: F.when(total > 0, w / total).otherwise(0.0)
        ),
    )
    # The explode stops the optimizer from inlining the whole expression at every reference.
    return rows.withColumn(column, weights).withColumn(
        column, F.explode(F.array(normalized))
    )


def _most_likely_language(weights: Column, labels: Column) -> Column:
    max_weight = F.array_max(weights)
    top_label = F.element_at(labels, F.array_position(weights, max_weight).cast("int"))
    return F.when(max_weight > 0, top_label).otherwise(UNDETERMINED)


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte to a bucket. Other bytes get bucket 0."""
    data, offsets = normalize_text_bytes(texts)
    is_letter = data > ord("9")
    padded = np.full(len(data) + 3, SPACE_BYTE, np.uint8)
    padded[1:-2] = np.maximum(data * is_letter, SPACE_BYTE)
    buckets = np.ndarray(len(data), "<u4", padded, strides=1) & np.uint32(0xFFFFFF)
    buckets *= np.uint32(0x9E3779B1)
    buckets >>= np.uint32(32 - BUCKET_BITS)
    return ((buckets + np.uint32(1)) * is_letter).astype(np.intp), offsets


def _count_trigrams(
    languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _NUM_BUCKETS, np.int64)
    for batch in slice_text_batches(batches):
        buckets, offsets = _trigram_buckets(batch["text"])
        buckets += np.repeat(
            batch["language"].to_numpy() * _NUM_BUCKETS, np.diff(offsets)
        )
        np.add.at(counts, buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _text_likelihoods(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Return relative likelihoods per language, with ``und`` last. Texts without letters get zeros."""
    buckets, offsets = _trigram_buckets(texts)
    log_scores = np.zeros((len(texts), len(model.languages) + 1))
    for language_idx, log_ratios in enumerate(model.log_ratios):
        # Each byte appears in three trigrams, so divide by 3 to count it only once.
        log_scores[:, language_idx] = (
            segment_sums(log_ratios.take(buckets), offsets, np.float32) / 3
        )
    has_letters = segment_sums(buckets, offsets, np.intp) > 0
    likelihoods = (
        np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        * has_letters[:, None]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * log_scores.shape[1], likelihoods.ravel()
    )
