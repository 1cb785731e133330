"""Parallel parser for CSV dumps of any size with multiline quoted fields.

A dump consists of chunks `(dump_id, piece_id, content)` split at arbitrary offsets. The parity of
a running quote count determines whether a chunk starts inside a quoted field. Each chunk can then
be split into lines independently, and only lines that span chunk boundaries (indexed by the `seam`
column) are shuffled. Quotes must be balanced, as the CSV format requires.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rooftop.functions.reuse import compute_once
from rooftop.operators.ordering import with_running_totals
from rooftop.operators.staging import broadcast_if_small, lookup, materialize
from rooftop.schema import LISTING_FIELDS
from rooftop.sources import csv_lines

LINES_PER_CHUNK = 1000

_CHUNK_KEYS = ["dump_id", "piece_id"]
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+)*+'
_NON_BLANK_PATTERN = "[^ \t]"


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as chunks, using each file's path as its `dump_id`."""
    chunk_index = expr(f"serial div {LINES_PER_CHUNK}").alias("run")
    chunk_id = struct("_metadata.file_block_start", chunk_index)
    ordered_lines = sort_array(collect_list(struct("serial", "value")))["value"]
    return materialize(
        spark.read.text(str(path), lineSep="\n")
        .select("value", "_metadata", monotonically_increasing_id().alias("serial"))
        .groupBy(
            col("_metadata.file_path").alias("dump_id"), chunk_id.alias("piece_id")
        )
        .agg(concat(array_join(ordered_lines, "\n"), lit("\n")).alias("content"))
    )


def parse_dumps(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw listings from dumps with a valid header, and the rejected dumps.

    The first non-blank line is the header, and columns are resolved by name. Each rejected dump
    is reported with its `dump_id` and its `missing` and `repeated` column names.
    """
    split_chunks = chunks.join(
        lookup(_compute_chunk_start_states(chunks)), _CHUNK_KEYS
    ).select(
        *_CHUNK_KEYS,
        "seam",
        "in_quotes",
        compute_once(lines=_split_lines(col("in_quotes"))),
    )
    interior_lines = F.slice("lines", 2, greatest(size("lines") - 2, lit(0)))
    interior_df = split_chunks.select(
        "dump_id", "seam", posexplode(interior_lines).alias("line_no", "line")
    )
    boundary_df, first_interior_df = _merge_chunk_boundaries(
        split_chunks, interior_lines
    )
    headers = materialize(_extract_headers(boundary_df.union(first_interior_df)))
    is_valid_header = size("missing") + size("repeated") == 0
    records = (
        interior_df.union(boundary_df)
        .filter(col("line").rlike(_NON_BLANK_PATTERN))
        .join(broadcast_if_small(headers).filter(is_valid_header), "dump_id")
        .filter(struct("seam", "line_no") != col("position"))
        .select("places", compute_once(fields=csv_lines.split_fields(col("line"))))
        .select(compute_once(**csv_lines.map_fields_to_columns()))
    )
    rejected_dumps = headers.filter(~is_valid_header).select(
        "dump_id", "missing", "repeated"
    )
    return records.select(_hash_listing_id().alias("listing_id"), "*"), rejected_dumps


def _compute_chunk_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's starting quote state (`in_quotes`) and boundary line index (`seam`)."""
    has_break = (
        _reopen_quote(lit(state)).rlike(rf"^{_RECORD_PATTERN}[\r\n]")
        for state in (False, True)
    )
    quote_counts = materialize(
        chunks.select(
            *_CHUNK_KEYS,
            regexp_count("content", lit('"')).cast("bigint").alias("own"),
            array(*has_break).alias("has_break"),
        )
    )

    def with_exclusive_prefix_sum(df: DataFrame) -> DataFrame:
        df = df.withColumn("earlier", col("own"))
        totals = with_running_totals(df, ["piece_id"], ["dump_id"], {"earlier": F.sum})
        return totals.withColumn("earlier", col("earlier") - col("own"))

    quote_states = with_exclusive_prefix_sum(quote_counts).withColumn(
        "in_quotes", col("earlier") % 2 == 1
    )
    break_flags = materialize(
        quote_states.withColumn("own", expr("bigint(has_break[int(in_quotes)])"))
    )
    return with_exclusive_prefix_sum(break_flags).select(
        *_CHUNK_KEYS, "in_quotes", col("earlier").alias("seam")
    )


def _merge_chunk_boundaries(
    split_chunks: DataFrame, interior_lines: Column
) -> tuple[DataFrame, DataFrame]:
    """Reassemble the lines that span chunk boundaries.

    Also returns each chunk's first non-blank interior line, which may be the header.
    """
    first_line_no = (
        array_position(
            transform(interior_lines, lambda line: line.rlike(_NON_BLANK_PATTERN)), True
        )
        - 1
    )
    fragments = materialize(
        split_chunks.withColumn("line_no", first_line_no.cast("int")).select(
            *_CHUNK_KEYS,
            "seam",
            expr("substring(lines[0], 1 + int(in_quotes)) AS head"),
            when(size("lines") > 1, element_at("lines", -1)).alias("tail"),
            "line_no",
            get(interior_lines, "line_no").alias("line"),
        )
    )
    heads = fragments.select(*_CHUNK_KEYS, "seam", col("head").alias("text"))
    tails = fragments.select(*_CHUNK_KEYS, col("seam") + 1, "tail").dropna()
    line = array_join(sort_array(collect_list(struct("piece_id", "text")))["text"], "")
    line = when(col("seam") == 0, csv_lines.strip_byte_order_mark(line)).otherwise(line)
    grouped_fragments = heads.union(tails).groupBy(
        "dump_id", "seam", lit(-1).alias("line_no")
    )
    first_interior_df = fragments.select("dump_id", "seam", "line_no", "line")
    return materialize(grouped_fragments.agg(line.alias("line"))), first_interior_df


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_line = F.min(
        struct(struct("seam", "line_no").alias("position"), "line")
    ).alias("first")
    return (
        lines.filter(col("line").rlike(_NON_BLANK_PATTERN))
        .groupBy("dump_id")
        .agg(first_line)
        .withColumn("header", csv_lines.split_fields(col("first.line")))
        .select(
            "dump_id",
            "first.position",
            csv_lines.column_positions("header").alias("places"),
            csv_lines.missing_column_names("header").alias("missing"),
            csv_lines.duplicate_column_names("header").alias("repeated"),
        )
    )


def _reopen_quote(in_quotes: Column) -> Column:
    """Prepend a quote to a chunk's content if it starts inside a quoted field."""
    return concat(when(in_quotes, '"').otherwise(""), "content")


def _split_lines(in_quotes: Column) -> Column:
    """Split a chunk on line breaks outside quotes, preserving empty strings."""
    text = concat(lit("\n"), _reopen_quote(in_quotes))
    return regexp_extract_all(text, lit(rf"[\r\n]({_RECORD_PATTERN})"))


def _hash_listing_id() -> Column:
    """Return a 63-bit hash of the URL, or a negative hash of the other fields if it is null."""
    url_hash = shiftrightunsigned(xxhash64("url"), 1)
    fields_hash = shiftrightunsigned(xxhash64(to_json(struct(*LISTING_FIELDS))), 1)
    return when(col("url").isNotNull(), url_hash).otherwise(-1 - fields_hash)
