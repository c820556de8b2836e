"""Queries that run each operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.llm.chat_format import format_conversations, parse_to_digests
from kinledger.llm.decontamination import contamination_report
from kinledger.llm.language import fit_languages, identify_pages
from kinledger.llm.near_duplicates import near_duplicate_groups
from kinledger.llm.neighbours import build_index, search
from kinledger.llm.quality import fit_quality, score_quality
from kinledger.llm.sentence_pieces import encode_documents
from kinledger.llm.sharding import assign_shards, record_size
from kinledger.llm.token_counts import count_tokens
from kinledger.llm.toxicity import fit_toxicity, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1_024
SHARDS = 24

# DuckDB reference query for ``near_duplicates``. Compares all document pairs that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[n], words[n + 1]) FOR n IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` from one column of ``labels``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~_is_held_out())


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of assistant responses."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse them back into digests of their turns and loss masks."""
    return parse_to_digests(format_conversations(turns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-bigram Jaccard similarity >= 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected fraction of good text; scores >= 0.3 are predicted good."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic; scores >= 0.5 are predicted toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(score_toxicity(docs, model), 0.5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using text models trained on ``documents``."""
    model = fit_languages(read_table(spark, data_dir, "documents"))
    return identify_pages(read_table(spark, data_dir, "pages"), model)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, and add a checksum of each text."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce(docs["text"].cast("string"), F.lit("")))
    docs_with_metadata = docs.select(
        "doc_id", "text", record_size(docs).alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(docs_with_metadata, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    """Flag a 20% holdout set by id hash. Null ids have no usable label, so they are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
