"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but
the last preserve the input schema, including extra columns. Empty input produces empty output, and
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.cli import build_parser, main
from reelmart.llm.corpus import read_corpus
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.language import fit_language_classifier, keep_languages
from reelmart.llm.mixing import assign_cyclic_weights, plan_mix
from reelmart.llm.queries import SOURCE_WEIGHTS
from reelmart.llm.secrets import open_ledger, redact_secrets
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are below 40% for every corpus language.

    The classifier is trained on rows with a ``lang`` label and applied to all rows.
    """
    return keep_languages(docs, fit_language_classifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group.

    Null texts and texts without words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, open_ledger(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into shuffled blocks, each with its ``text`` and originating ``doc_ids``.

    Null and blank texts contribute nothing, a null source is treated as its own source, and
    duplicate rows are counted separately.
    """
    blocks = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).blocks(docs)
    return blocks.withColumn("doc_ids", col("spans.doc_id")).drop("spans")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(parser=build_parser({"Pipeline": [run]}, "corpus_pipeline.py", __doc__))
