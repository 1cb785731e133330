"""Five-stage pipeline from raw documents to training tokens; each stage reads the previous output.

Every stage takes a SparkSession, the documents, and the directory of the other input tables. All
but the last preserve the input schema. See `rooftop.llm` and its operators for the handling of
null, empty, duplicate and very long texts, null ids and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftop.llm import bpe, decontamination, line_templates, quality, simhash
from rooftop.llm.corpus import read_table
from rooftop.sources.datasets import publish
from rooftop.sources.workspace import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or unlike those labelled as good."""
    trusted_docs = quality.filter_trusted_documents(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.fit_quality_model(docs, trusted_docs).keep(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all texts but the first, without dropping rows.

    Keeping the first preserves one full text in a large near-duplicate group, where all lines recur.
    """
    return line_templates.drop_template_lines(docs, keep_first=True)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates using SimHash, keeping the smallest `doc_id` per group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed `ids` (empty if null), with checksums of ids and decoded text."""
    return bpe.round_trip(docs, bpe.Vocabulary.load(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, publishing each result as Parquet.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
