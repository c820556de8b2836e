"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary documents.

For a class c, with discount D and backoff weights g that redistribute the remaining mass:

    P_c(w | v) = max(N_c(. v w) - D, 0) / N_c(. v .)  +  g_c(v) P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c(. .)      +  g_c P_shared(w)

All N are continuation counts (the number of distinct words that precede a term), so duplicate
documents and repeated phrases count once. A term keeps its per-class counts only if they differ
significantly. A word that fails this test is grouped by stem and tested again. All remaining terms,
including rare ones, are pooled in ``P_shared``, which both classes back off to. Pooled terms
therefore favour neither class, even though the classes are highly imbalanced.

A document's margin is the difference between its two per-word log-likelihoods. A logistic
regression fitted on the training documents converts the margin to a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.llm.arrays import (
    SortedKeys,
    distinct,
    mix64,
    run_offsets,
    segment_sums,
    slice_text_batches,
)
from kinledger.llm.corpus import (
    id_column,
    sample_labelled_docs,
    make_text_udf,
    text_column,
)
from kinledger.llm.optimize import minimize
from kinledger.llm.words import HashedWords, tokenize_alphanumeric
from kinledger.sources.scratch import materialize, scratch_scope

DISCOUNT = 0.75
# Minimum G statistic and ratio of class rates for a term to count as discriminative.
MIN_EVIDENCE = 15.0
MIN_RATE_RATIO = 4.0
# Length in bytes of the prefix used as a word's stem.
STEM_BYTES = 5
# Upper bound on the log-odds of a text with no discriminative terms.
NEUTRAL_LOG_ODDS = -1.0
# Bytes of text whose trigrams a task pre-aggregates before the shuffle, and salt buckets per word.
COUNTED_BYTES = 6 * 2**20
SALT_BUCKETS = 8

_CLASSES = ["ordinary", "toxic"]
_LIST_KEY = ["word", "stem", "lane"]
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1
_STEM_FLAG = 2**_WORD_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models as backoff tables of log-probabilities, with one row per class.

    ``words`` is the vocabulary of words and stems. The last column of ``unigrams`` and ``backoffs``
    is the out-of-vocabulary bucket.
    """

    words: SortedKeys
    unigrams: np.ndarray
    backoffs: np.ndarray
    pairs: SortedKeys
    bigrams: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def log_likelihoods(self, words: HashedWords) -> np.ndarray:
        """Return the mean log-probability of each text's words under each class."""
        word_ids = _word_ids(words)
        oov_idx = len(self.words.keys)
        current_idx = np.full(len(word_ids), oov_idx)
        for keys in (_stem_ids(words) | np.uint64(_STEM_FLAG), word_ids):
            vocab_hits, vocab_idx = self.words.find(keys)
            current_idx[vocab_hits] = vocab_idx
        previous_idx = _lag_within_text(current_idx, words, oov_idx)
        bigram_hits, bigram_idx = self.pairs.find(
            _bigram_keys(word_ids, words)[vocab_hits]
        )
        means = []
        for class_idx in range(len(_CLASSES)):
            log_probs = (
                self.backoffs[class_idx][previous_idx]
                + self.unigrams[class_idx][current_idx]
            )
            log_probs[vocab_hits[bigram_hits]] = self.bigrams[class_idx][bigram_idx]
            means.append(
                segment_sums(log_probs, words.offsets) / np.maximum(words.counts, 1)
            )
        return np.array(means)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_entries: int = 250_000,
) -> ToxicityModel:
    """Fit both language models on ``labels`` (``doc_id, label``), where 1 means toxic.

    Spark counts n-grams over the full text of a sample of ``max_rows`` labelled documents. Words,
    stems and bigrams each keep per-class counts for their ``max_entries`` most discriminative
    entries; the rest back off like rare terms. See ``sample_labelled_docs`` for label edge cases.
    If there are no toxic labels, every score is below 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(sample_labelled_docs(docs, labels, max_rows))
        model = _estimate_model(
            materialize(_count_bigram_continuations(sample)), max_entries
        )
        scored = sample.select(
            "label", _score_column(model, F.col("text")).alias("found")
        )
        scored = (
            scored.select("label", "found.margin", "found.n_words")
            .toArrow()
            .sort_by("margin")
        )
    scored = scored.filter(scored["n_words"].to_numpy() > 0)
    slope, intercept = _calibrate(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    neutral_margin = float(np.diff(model.unigrams[:, -1])[0])
    return replace(
        model,
        slope=slope,
        intercept=min(intercept, NEUTRAL_LOG_ODDS - slope * neutral_margin),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, margin, n_words`` for each row of ``docs``, without a shuffle.

    Texts with no words, including null and empty ones, score 0. Long texts are not truncated.
    Duplicate rows and null ids are preserved, empty input gives an empty result, and other
    columns are ignored.
    """
    score_struct = _score_column(model, text_column(docs)).alias("found")
    return docs.select(id_column(docs), score_struct).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_score_column(model, text_column(docs))["score"] < threshold)


def _word_ids(words: HashedWords) -> np.ndarray:
    return words.hashes >> np.uint64(64 - _WORD_BITS)


def _stem_ids(words: HashedWords) -> np.ndarray:
    return mix64(words.heads & np.uint64(256**STEM_BYTES - 1)) >> np.uint64(
        65 - _WORD_BITS
    )


def _lag_within_text(
    values: np.ndarray, words: HashedWords, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one word within each text, using ``fill_value`` for the first word."""
    shifted = np.roll(values, 1)
    shifted[words.offsets[:-1][words.counts > 0]] = fill_value
    return shifted


def _bigram_keys(word_ids: np.ndarray, words: HashedWords) -> np.ndarray:
    return _lag_within_text(word_ids, words, 0) << np.uint64(_WORD_BITS) | word_ids


def _build_word_histories(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word with its distinct two-word histories. A history's top bit holds the label.

    ``lane`` is a salt derived from the history's last word, to spread frequent words across tasks.
    """
    for batch in slice_text_batches(batches, COUNTED_BYTES):
        trigram_chunks = map(_trigrams, slice_text_batches([batch]))
        yield _to_history_batch(*map(np.concatenate, zip(*trigram_chunks, strict=True)))


def _trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the salted key, stem id and history of each word in the batch."""
    words = tokenize_alphanumeric(batch["text"])
    word_ids = _word_ids(words)
    histories = _bigram_keys(_lag_within_text(word_ids, words, 0), words).view(
        np.int64
    ) & (2**63 - 1)
    histories |= batch["label"].to_numpy().astype(np.int64).repeat(words.counts) << 63
    salted_keys = word_ids.view(np.int64) * SALT_BUCKETS + histories % SALT_BUCKETS
    return salted_keys, _stem_ids(words).astype(np.int32), histories


def _to_history_batch(
    salted_keys: np.ndarray, stems: np.ndarray, histories: np.ndarray
) -> pa.RecordBatch:
    # Sort by history hash within each salted key so that duplicates are adjacent.
    order = np.argsort(
        salted_keys << 24 | (mix64(histories) >> np.uint64(40)).view(np.int64)
    )
    order = order[run_offsets(salted_keys[order], histories[order])[:-1]]
    offsets = run_offsets(salted_keys[order])
    first_idx = order[offsets[:-1]]
    word_ids, salts = np.divmod(salted_keys[first_idx], SALT_BUCKETS)
    history_lists = pa.ListArray.from_arrays(offsets, histories[order])
    return pa.record_batch(
        [word_ids, stems[first_idx], salts, history_lists], [*_LIST_KEY, "histories"]
    )


def _count_bigram_continuations(sample: DataFrame) -> DataFrame:
    """Count each bigram's distinct preceding words per class, as ``key, stem, ordinary, toxic``."""
    schema = "word bigint, stem int, lane bigint, histories array<bigint>"
    word_histories = sample.mapInArrow(_build_word_histories, schema).repartition(
        "word", "lane"
    )
    key_cols, history = _LIST_KEY, F.col("history")
    trigrams = word_histories.select(*key_cols, F.explode("histories").alias("history"))
    bigram_key = F.shiftleft(history, _WORD_BITS).bitwiseOR(F.col("word")).alias("key")
    counts = F.count_if(history >= 0).alias("ordinary"), F.count_if(history < 0).alias(
        "toxic"
    )
    return (
        trigrams.distinct()
        .groupBy(*key_cols, bigram_key)
        .agg(*counts)
        .drop("word", "lane")
    )


def _estimate_model(bigrams: DataFrame, max_entries: int) -> ToxicityModel:
    """Estimate the backoff tables from discriminative term counts and their normalizing totals."""
    last_word = F.col("key").bitwiseAND(_WORD_MASK).alias("key")
    continuation_counts = [F.count_if(F.col(c) > 0).alias(c) for c in _CLASSES]
    words = materialize(bigrams.groupBy(last_word, "stem").agg(*continuation_counts))
    bigram_keys, bigram_counts = _select_discriminative_terms(
        bigrams, _class_totals(bigrams), max_entries
    )
    totals = _class_totals(words)
    selected_words, _ = _select_discriminative_terms(words, totals, max_entries)

    contexts, targets = np.divmod(bigram_keys, np.uint64(2**_WORD_BITS))
    vocab = distinct(np.concatenate([selected_words, contexts, targets]))
    vocab_df = F.broadcast(
        bigrams.sparkSession.createDataFrame(pa.table({"key": vocab.view("i8")}))
    )
    by_stem = _sum_counts_by_key(
        words.join(vocab_df, "key", "left_anti"), F.col("stem") + _STEM_FLAG
    )
    stems, stem_counts = _select_discriminative_terms(by_stem, totals, max_entries)
    vocab = np.append(vocab, stems)

    def collect_vocab_counts(counts: DataFrame) -> np.ndarray:
        keys, values = _collect_counts(
            _sum_counts_by_key(counts.join(vocab_df, "key"), F.col("key"))
        )
        table = np.zeros((2, len(vocab) + 1))
        table[:, np.searchsorted(vocab, keys)] = values
        return table

    word_counts = collect_vocab_counts(words)
    word_counts[:, np.searchsorted(vocab, stems)] = stem_counts
    word_counts[:, -1] = totals - word_counts.sum(axis=1)
    unigram_probs = _unigram_probabilities(
        word_counts, np.append(np.isin(vocab, np.append(selected_words, stems)), False)
    )

    context_counts = collect_vocab_counts(
        bigrams.withColumn("key", F.shiftrightunsigned("key", _WORD_BITS))
    )
    contexts, targets = np.searchsorted(vocab, contexts), np.searchsorted(
        vocab, targets
    )
    discounted_probs = np.maximum(bigram_counts - DISCOUNT, 0) / np.maximum(
        context_counts[:, contexts], 1
    )
    backoffs = 1 - np.array(
        [np.bincount(contexts, row, len(vocab) + 1) for row in discounted_probs]
    )
    bigram_log_probs = np.log(
        discounted_probs + backoffs[:, contexts] * unigram_probs[:, targets]
    )
    return ToxicityModel(
        SortedKeys(vocab),
        np.log(unigram_probs),
        np.log(backoffs),
        SortedKeys(bigram_keys),
        bigram_log_probs,
    )


def _sum_counts_by_key(counts: DataFrame, key: Column) -> DataFrame:
    return counts.groupBy(key.alias("key")).agg(
        *[F.sum(name).alias(name) for name in _CLASSES]
    )


def _unigram_probabilities(
    counts: np.ndarray, is_discriminative: np.ndarray
) -> np.ndarray:
    """Compute ``P_c(w)``, pooling discounts and non-discriminative counts in ``P_shared``."""
    discounted_counts = np.maximum(counts - DISCOUNT, 0) * is_discriminative
    shared_counts = (counts - discounted_counts).sum(axis=0) + 1
    class_probs = discounted_counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (
        class_probs
        + (1 - class_probs.sum(axis=1, keepdims=True))
        * shared_counts
        / shared_counts.sum()
    )


def _class_totals(counts: DataFrame) -> np.ndarray:
    return np.array(
        [total or 0 for total in counts.agg(*map(F.sum, _CLASSES)).first()], float
    )


def _select_discriminative_terms(
    counts: DataFrame, totals: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts of the top ``limit`` terms whose class rates differ significantly."""
    ordinary, toxic = map(F.col, _CLASSES)
    class_priors = ((totals + 1) / (totals + 1).sum()).tolist()
    rates = [ordinary / class_priors[0], toxic / class_priors[1]]
    g_statistic = 2 * sum(
        F.when(count > 0, count * F.log(rate / (ordinary + toxic))).otherwise(0)
        for count, rate in zip((ordinary, toxic), rates, strict=True)
    )
    is_discriminative = (g_statistic >= MIN_EVIDENCE) & (
        F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates)
    )
    return _collect_counts(
        counts.filter(is_discriminative).orderBy(g_statistic.desc(), "key").limit(limit)
    )


def _collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([table[name].to_numpy()[order] for name in _CLASSES])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept, adding one ordinary pseudo-observation."""
    center, scale = (
        (np.median(margins), margins.std() + 1e-3) if len(margins) else (0.0, 1.0)
    )
    features = np.stack(
        [np.append((margins - center) / scale, 0), np.ones(len(margins) + 1)]
    )
    signs = np.append(2.0 * labels - 1, -1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -signs * (parameters @ features))
        l2_gradient = 0.01 * parameters
        gradient = l2_gradient + features @ (signs * np.expm1(-losses))
        return (losses.sum() + l2_gradient @ parameters / 2) / len(
            signs
        ), gradient / len(signs)

    slope, intercept = minimize(loss_and_gradient, 2, tolerance=1e-8)
    return float(slope / scale), float(intercept - slope * center / scale)


def _score_column(model: ToxicityModel, text: Column) -> Column:
    schema = "score double, margin double, n_words bigint"
    return make_text_udf(partial(_score_texts, model), schema)(text)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    ordinary, toxic = model.log_likelihoods(words)
    margins = toxic - ordinary
    scores = np.exp(-np.logaddexp(0, -model.slope * margins - model.intercept)) * (
        words.counts > 0
    )
    columns = {"score": scores, "margin": margins, "n_words": words.counts}
    return pa.record_batch(columns).to_struct_array()
