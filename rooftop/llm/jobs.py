"""Corpus jobs. Each takes a Spark session and a data directory, and processes all documents.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of the documents, and `benchmark` (item_id, text) with the test items.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from rooftop.llm import (
    decontamination,
    line_templates,
    repeats,
    secret_scan,
    sharding,
    simhash,
)
from rooftop.llm.bpe import Vocabulary, round_trip
from rooftop.llm.corpus import read_table, text_bytes
from rooftop.llm.language_model import fit_language_model
from rooftop.llm.quality import fit_quality_model, filter_trusted_documents

N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "size")
N_FOLDS = 10

# DuckDB reference implementation of `strip_template_lines`, written for clarity.
WITHOUT_TEMPLATE_LINES_SQL = (
    resources.files("rooftop.llm") / "sql" / "without_template_lines.sql"
).read_text(encoding="utf-8")


def strip_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and count the lines dropped."""
    docs = read_table(spark, data_dir, "documents")
    return line_templates.drop_template_lines(docs, count_as="n_dropped_lines")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, Vocabulary.load(spark, ranks_path)).drop("ids")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a checksum of the remainder."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def recurrent_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the corpus and return each document's GRU and unigram log10 probabilities.

    A document with a null id is in neither the training nor the holdout set; `held_out` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum coverage and leaked benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias(
            "leaked_items"
        ),
    )


def kd_tree_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal bytes, clustered by language, source and size.

    `law` names the balancing metric. `grown_shard` is null because adding a shard needs a new tree.
    """
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        metadata,
        SHARD_DIMENSIONS,
        n_shards=n_shards,
        tie_breakers=["doc_id", "text_crc32"],
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to trusted documents and keep decision."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return fit_quality_model(docs, trusted_docs).assess(docs)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of pattern-based findings."""
    docs = read_table(spark, data_dir, "documents")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.stop))
        return array_join(spans, ",")

    pattern_kinds = list(secret_scan.SECRET_PATTERNS)
    return secret_scan.find_secrets(
        docs, secret_scan.build_ranked_dictionary(docs)
    ).select(
        "doc_id",
        *(
            array_size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_findings(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
