"""Score document quality by similarity to trusted texts relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, and the bucket counts of the trusted texts and of the
whole corpus give two multinomials (Xie et al., "Data selection via importance resampling", 2023).
A document's score is its mean log-likelihood ratio per n-gram. Only built-in Spark functions are
used, and scoring requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rooftop.functions.reuse import compute_once
from rooftop.llm.corpus import (
    WORD_PATTERN,
    join_results,
    bind_once,
    filter_by_keys,
    text_hash_key,
    get_unused_column_name,
    sanitized_text,
    split_words,
)
from rooftop.operators.staging import materialize

N_BUCKETS = 10_000
MAX_BUCKETS = 2**20
MIN_SCORE = -0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Punctuation and symbol runs are separate tokens and case is preserved, as both help detect junk.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_START_BITS = 32
# The trusted counts are smoothed with this many n-grams per bucket, distributed like the corpus.
_PRIOR_PER_BUCKET = 4


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram quality model. `table` has one row: an array of per-bucket log ratios."""

    table: DataFrame

    def assess(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return each row's `doc_id`, `text_statistics` fields, `kept` flag and `score`.

        A document is kept if it passes the heuristic filters and scores at least `min_score`. A
        text without tokens scores 0 and fails the minimum word count.
        """
        is_kept = ~col("counts.base_failed") & (col("score") >= min_score)
        return (
            docs.select("doc_id", "text", self.table.scalar().alias("ratios"))
            .select(
                "doc_id",
                "text",
                _score_text(sanitized_text(), col("ratios")).alias("score"),
            )
            .select(
                "doc_id",
                "score",
                compute_once(counts=text_statistics(sanitized_text())),
            )
            .select("doc_id", "counts.*", is_kept.alias("kept"), "score")
        )

    def keep(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter `docs` to the rows that `assess` marks as `kept`."""
        ratios_column = get_unused_column_name(docs)
        return (
            docs.withColumn(ratios_column, self.table.scalar())
            .filter(_score_text(sanitized_text(), col(ratios_column)) >= min_score)
            .filter(~text_statistics(sanitized_text())["base_failed"])
            .drop(ratios_column)
        )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a label that has `quality` 1 and is not flagged as `toxic`."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return filter_by_keys(docs, "doc_id", labels.filter(is_trusted))


def fit_quality_model(
    raw: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS
) -> QualityModel:
    """Fit a quality model from the n-gram counts of all `raw` and `trusted` texts.

    Duplicates of a text have a combined weight of 1, so good texts are not penalized for being
    widely copied. The trusted distribution is smoothed towards the raw one. With few trusted texts
    the log ratios therefore stay near 0, and with none only the heuristic filters reject documents.
    """
    if not 1 <= n_buckets <= MAX_BUCKETS:
        raise ValueError(f"n_buckets must be between 1 and {MAX_BUCKETS}")

    def count_ngrams(docs: DataFrame, output_column: str) -> DataFrame:
        duplicates = (
            docs.groupBy(text_hash_key().alias("key")).count().filter(col("count") > 1)
        )
        texts, result_col = join_results(
            docs.select("text"), text_hash_key(), duplicates
        )
        weight = (1 / coalesce(result_col["count"], lit(1))).alias("share")
        hashes = texts.select(
            weight, explode(_ngram_hashes(sanitized_text())).alias("hash")
        )
        bucket = pmod("hash", lit(n_buckets)).alias("bucket")
        return hashes.groupBy(bucket).agg(F.round(F.sum("share")).alias(output_column))

    pseudocounts = (
        raw.sparkSession.range(n_buckets).toDF("bucket").withColumn("raw", lit(1))
    )
    counts = materialize(
        pseudocounts.unionByName(count_ngrams(raw, "raw"))
        .unionByName(count_ngrams(trusted, "trusted"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    )
    prior = _PRIOR_PER_BUCKET * n_buckets

    def log_ratio(bucket: Column) -> Column:
        raw_prob = bucket["raw"] / col("n_raw")
        return log(
            (bucket["trusted"] + prior * raw_prob)
            / (col("n_trusted") + prior)
            / raw_prob
        )

    aggregated = counts.agg(
        sort_array(collect_list(struct("bucket", "raw", "trusted"))).alias("buckets"),
        F.sum("raw").alias("n_raw"),
        F.sum("trusted").alias("n_trusted"),
    )
    ratios = transform("buckets", log_ratio).alias("ratios")
    return QualityModel(materialize(aggregated.select(ratios)))


def text_statistics(text: Column) -> Column:
    """Return a struct with the counts used by the heuristic filters and a failure flag.

    The fields are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word
    and duplicate an earlier line), `n_repeat_words` (words covered by a repeated trigram), and
    `base_failed` (too few words, or too many repeated words).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column, n_repeated: Column) -> Column:
        n_words = array_size(words).cast("bigint")
        counts = {
            "n_words": n_words,
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": n_repeated,
        }
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        fields = (count.cast("bigint").alias(name) for name, count in counts.items())
        return struct(*fields, failed.alias("base_failed"))

    return bind_once(
        split_words(text),
        lambda words: bind_once(
            _count_repeated_words(words), lambda n: build_stats(words, n)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort much faster than strings, so each n-gram is packed into one integer with its hash
    in the high bits and its start index in the low bits. Only n-grams with a duplicate hash are
    converted to strings and compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("content"), start.alias("start")
        )

    last_start = array_size(words) - _REPEAT_WINDOW
    packed_ngrams = transform(sequence(lit(0), last_start), pack_ngram)
    candidates = _filter_duplicate_entries(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry["content"]
    )
    covered = transform(
        repeated["start"], lambda pos: sequence(pos, pos + _REPEAT_WINDOW - 1)
    )
    n_covered = array_size(array_distinct(flatten(covered)))
    return when(last_start > 0, n_covered).otherwise(0).cast("bigint")


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` is not unique. Sorting must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def matches_neighbour(entry: Column, pos: Column) -> Column:
            return key(entry).isin(
                *(key(get(sorted_entries, pos + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_entries, matches_neighbour)

    return bind_once(sort_array(entries), select_duplicates)


def _ngram_hashes(text: Column) -> Column:
    """Hash all unigrams and bigrams, pairing the last token with the end of the text."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda unigram, pos: xxhash64(unigram, get(unigrams, pos + 1))
        )
        return concat(unigrams, bigrams)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return bind_once(transform(tokens, lambda token: xxhash64(token)), append_bigrams)


def _score_text(text: Column, ratios: Column) -> Column:
    """Return the mean log ratio of a text's n-grams, summed in order for a deterministic result."""

    def mean(table: Column, hashes: Column) -> Column:
        def add_log_ratio(acc: Column, ngram_hash: Column) -> Column:
            return acc + table[pmod(ngram_hash, array_size(table)).cast("int")]

        return aggregate(hashes, lit(0.0), add_log_ratio) / greatest(
            array_size(hashes), lit(1)
        )

    return bind_once(
        ratios,
        lambda table: bind_once(
            _ngram_hashes(text), lambda hashes: mean(table, hashes)
        ),
    )
