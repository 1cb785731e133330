"""Arrow-based word tokenization and exact word counts for a corpus."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from rooftop.llm.batches import iter_slices
from rooftop.llm.corpus import sanitized_text

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
MAX_COMMON_WORD_BYTES = 64

_COUNTING_BATCH_BYTES = 16 * 1024**2


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append `END_TOKEN`."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def count_words(docs: DataFrame, ignoring: str | None = None) -> DataFrame:
    """Return the corpus count `n` of each `word`, excluding text matching the `ignoring` regex."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch.column(0), _COUNTING_BATCH_BYTES):
                cleaned = (
                    pc.replace_substring_regex(texts, ignoring, " ")
                    if ignoring
                    else texts
                )
                counts = pc.value_counts(tokenize(cleaned).flatten())
                yield pa.record_batch(counts.flatten(), ["word", "n"])

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def get_most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` top short words from materialized `counts`, most frequent first.

    The frequency cutoff comes from a histogram of counts, so no task sorts the vocabulary. Words
    with equal counts are either all included or all excluded.
    """
    short_words = counts.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    histogram = (
        short_words.groupBy("n").count().orderBy(desc("n")).limit(limit + 1).toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    top_words = (
        short_words.filter(col("n") > int(excluded_counts.max(initial=0)))
        .select("word", "n")
        .toArrow()
    )
    return top_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).combine_chunks()
