"""Queries that run each operator with production settings on all documents in a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from reelmart.llm.corpus import in_fold, read_corpus
from reelmart.llm.decontamination import with_contamination
from reelmart.llm.fingerprints import with_merkle_tree
from reelmart.llm.fixity import audit_replicas, build_fixity_trees
from reelmart.llm.language import fit_language_classifier, with_language
from reelmart.llm.licenses import with_licenses
from reelmart.llm.mixing import assign_cyclic_weights, plan_mix
from reelmart.llm.quality import fit_quality_model, with_quality_score
from reelmart.llm.secrets import BASE_RULES, open_ledger, with_secrets
from reelmart.llm.simhash import find_near_duplicate_groups
from reelmart.llm.toxicity import fit_toxicity_model, with_toxicity_score
from reelmart.llm.warc import hash_records
from reelmart.operators.joins import lookup_join

SOURCE_WEIGHTS = (5, 2, 1)


def score_toxicity(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    model = fit_toxicity_model(docs, _read_training_labels(spark, source, "toxic"))
    return with_toxicity_score(docs, model).select(
        *_prediction_columns(threshold), "log_ratio"
    )


def score_quality(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    model = fit_quality_model(docs, _read_training_labels(spark, source, "quality"))
    return with_quality_score(docs, model).select(*_prediction_columns(threshold))


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, source)
    held_out = in_fold(4, 2)
    predictions = with_language(docs, fit_language_classifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources by weight to the corpus's total word count, and count words sampled per document."""
    docs = read_corpus(spark, source)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    spans = plan.blocks().select(inline("spans"))
    sampled_counts = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (
        lookup_join(plan.documents, plan.sources, ["source_no"])
        .join(sampled_counts, "row", "left")
        .select("doc_id", "size", "source_size", "target", "taken", "source")
        .fillna({"taken": 0})
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, source), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Merkle tree for comparison with later versions."""
    return with_merkle_tree(read_corpus(spark, source)).select(
        "doc_id", "fingerprint", "tree"
    )


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's detected licenses, highest template coverage and match spans."""
    scanned = with_licenses(read_corpus(spark, source).select("doc_id", "text"))
    matches = col("licenses")
    return scanned.select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "license_ids"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def find_benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    return with_contamination(
        docs, read_corpus(spark, source, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def scan_secrets(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate each document's secrets, skipping scans already recorded in ``ledger``."""
    docs = read_corpus(spark, source).select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return with_secrets(docs, open_ledger(spark, ledger)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def audit_archive(
    spark: SparkSession, archive: str, *, copies: Sequence[str] = ()
) -> DataFrame:
    """Find corrupted records in a directory of WARC files and its replicas."""
    replica_dirs = [archive, *copies]
    return audit_replicas(
        {path: build_fixity_trees(hash_records(spark, path)) for path in replica_dirs}
    )


def _read_training_labels(
    spark: SparkSession, source: str, label_col: str
) -> DataFrame:
    labels = read_corpus(spark, source, "labels").filter(~in_fold(3, 1))
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), in_fold(3, 1).alias("held_out"), col("score"), predicted]


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
