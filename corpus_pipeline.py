"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage reads the previous stage's output. All but the last only filter rows, so null and empty
texts, duplicate rows and extra columns are handled as documented by each operator. Models are
trained on the source tables in the input folder, not on the filtered output.
"""

from pyspark.sql import DataFrame, SparkSession

from kinledger.llm.decontamination import drop_contaminated
from kinledger.llm.language import fit_languages, keep_languages
from kinledger.llm.near_duplicates import drop_near_duplicates
from kinledger.llm.queries import (
    PIECE_MODEL,
    read_table,
    tokenizer_path,
    training_labels,
)
from kinledger.llm.sentence_pieces import encode_documents
from kinledger.llm.toxicity import drop_toxic, fit_toxicity
from kinledger.sources.scratch import scratch_scope, create_scratch_folder

_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6_000_000


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    _limit_arrow_batch_size(spark)
    labels = training_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a corpus language."""
    _limit_arrow_batch_size(spark)
    return keep_languages(docs, fit_languages(read_table(spark, sf_dir, "documents")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (word 5-grams, similarity threshold 0.8)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document's full text with SentencePiece and return ``doc_id, ids``."""
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the scratch folder as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it.

    Batches are held off-heap in both the JVM and Python, and can reach 64 MB by default.
    """
    if spark.conf.get(_ARROW_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_SIZE_CONF, ARROW_BATCH_BYTES)
