"""Evaluate and improve matching, either supervised by review labels or unsupervised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.keys import min_row_struct, bitmask_to_names
from kinledger.functions.pairs import PAIR_KEY, agreement_mask
from kinledger.learning.field_weights import (
    estimate_supervised_weights,
    estimate_em_weights,
)
from kinledger.learning.labels import build_labelled_pairs, prefilter_reviewed_records
from kinledger.learning.match_model import (
    MatchModel,
    normalize_for_comparison,
    cross_fit,
    train,
)
from kinledger.learning.rule_search import choose_rules, evaluate_rules
from kinledger.operators.cleansing import clean_records
from kinledger.operators.links import build_star_edges
from kinledger.operators.master_rows import (
    BASE_RECORD_ORDER,
    base_record_fields,
    is_base_row,
)
from kinledger.operators.record_graph import RecordGraph
from kinledger.operators.skew import prefix_columns, lookup_join
from kinledger.schema import IDENTITY_FIELDS
from kinledger.sources.inputs import Inputs
from kinledger.sources.scratch import materialize, create_scratch_folder
from kinledger.sources.tables import literal_frame, replace_table


def rule_review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of each match rule on the labelled pairs."""
    return evaluate_rules(_load_exact_pairs(Inputs(spark, data_dir)))


def learn_field_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each field's agreement and disagreement weights, estimated from labelled pairs."""
    weights = estimate_supervised_weights(_load_exact_pairs(Inputs(spark, data_dir)))
    return replace_table(
        weights, f"{out_dir or create_scratch_folder(spark)}/field_weights"
    )


def learn_weights_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's m and u probabilities and the true match rate by EM, without labels."""
    inputs = Inputs(spark, data_dir)
    graph = RecordGraph(inputs.feed, inputs.plans, IDENTITY_FIELDS)
    return literal_frame(
        spark,
        estimate_em_weights(graph.linked_pairs(IDENTITY_FIELDS)),
        "field_name string, m_prob double, u_prob double, match_share double",
    )


def learn_match_rules(
    spark: SparkSession, data_dir: str, max_rules: int = 8
) -> DataFrame:
    """Select up to ``max_rules`` two-field rules that reproduce the review labels, best first."""
    return literal_frame(
        spark,
        choose_rules(_load_exact_pairs(Inputs(spark, data_dir)), max_rules),
        "step_no int, field_a string, field_b string, new_same bigint, new_different bigint",
    )


def learn_match_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the match model, save it in ``out_dir/model``, and score each pair out of sample."""
    scored, model = cross_fit(_load_model_pairs(Inputs(spark, data_dir)))
    model.save(spark, f"{out_dir or create_scratch_folder(spark)}/model")
    return scored.select(*PAIR_KEY, "same_person", "match_prob")


def learned_customer_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Split each rule-based cluster into persons to separate housemates and proxy users.

    Two records in a cluster are the same person if the model matches them directly or
    transitively. The model is applied as rules, so it covers every pair in a cluster of any size.
    It is loaded from ``model_dir`` if given and trained otherwise.
    """
    inputs = Inputs(spark, data_dir)
    learned_rules = _model(inputs, model_dir).as_rules()
    graph = RecordGraph(inputs.feed, inputs.plans, IDENTITY_FIELDS)
    linked_nodes = graph.clusters.filter("cluster_size > 1").selectExpr(
        "node", "string(root) AS cluster"
    )
    records = materialize(
        normalize_for_comparison(graph.records.join(linked_nodes, "node"))
    )
    intra_cluster_rules = {
        name: ["cluster", *fields] for name, fields in learned_rules.items()
    }
    persons = graph.cluster_by(
        build_star_edges(records, intra_cluster_rules)
    ).selectExpr(
        "node",
        "root_batch AS person_batch",
        "root_id AS person_id",
        "cluster_size AS person_size",
    )
    assignment = graph.clusters.join(persons, "node").drop(
        "node", "root", "cluster_size"
    )
    return replace_table(
        assignment, f"{out_dir or create_scratch_folder(spark)}/persons"
    )


def score_stored_versions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each distinct version in the master against its entity's base record.

    A version is keyed by ``entityid``, ``userid``, ``load_date`` and the ten identity fields.
    ``is_suspect`` flags versions with a match probability below 0.5. The base record is selected
    the same way as during a load, falling back to the original columns if the base row is missing.
    """
    inputs = Inputs(spark, data_dir)
    model = _model(inputs, model_dir)
    base_records = (
        inputs.master.withColumns(base_record_fields())
        .groupBy("entityid")
        .agg(min_row_struct([*BASE_RECORD_ORDER, *IDENTITY_FIELDS]).alias("founder"))
        .select("entityid", "founder.*")
        .select("entityid", is_base_row().alias("has_base_row"), *IDENTITY_FIELDS)
    )
    version_cols = ["userid", "load_date", *IDENTITY_FIELDS]
    versions = (
        inputs.master.filter(~is_base_row())
        .groupBy("entityid", *version_cols)
        .agg(F.count("*").alias("master_rows"))
        .withColumn("shown", F.struct(*version_cols, "master_rows"))
    )
    pairs = lookup_join(
        prefix_columns(
            normalize_for_comparison(versions), "left", keep=["entityid", "shown"]
        ),
        prefix_columns(
            normalize_for_comparison(base_records),
            "right",
            keep=["entityid", "has_base_row"],
        ),
        ["entityid"],
        ["shown"],
    ).select("entityid", "shown.*", "has_base_row", agreement_mask(IDENTITY_FIELDS))
    agreement_bits = F.col("agreeing")
    return (
        pairs.withColumn(
            "agreeing_fields", bitmask_to_names(agreement_bits, IDENTITY_FIELDS)
        )
        .withColumn("match_prob", model.probability(agreement_bits))
        .withColumn("is_suspect", F.col("match_prob") < 0.5)
        .drop("agreeing")
    )


def _load_reviewed_records(inputs: Inputs) -> DataFrame:
    rows = prefilter_reviewed_records(inputs.feed, inputs.table("pair_reviews"))
    return clean_records(rows, inputs.plans, IDENTITY_FIELDS)


def _load_exact_pairs(inputs: Inputs) -> DataFrame:
    return build_labelled_pairs(
        inputs.table("pair_reviews"), _load_reviewed_records(inputs)
    )


def _load_model_pairs(inputs: Inputs) -> DataFrame:
    return build_labelled_pairs(
        inputs.table("pair_reviews"),
        normalize_for_comparison(_load_reviewed_records(inputs)),
    )


def _model(inputs: Inputs, model_dir: str | None) -> MatchModel:
    return (
        MatchModel.load(inputs.spark, model_dir)
        if model_dir
        else train(_load_model_pairs(inputs))
    )
