"""Remove boilerplate lines that match a template recurring across documents.

As in log parsing (He et al., "Drain", ICWS 2017), a fixed-depth tree routes each line to a leaf by
its token count and then by its leading tokens. Within a leaf, fields that vary between lines become
wildcards. Templates are derived from aggregate token counts rather than a sequential scan, so they
do not depend on input order and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rooftop.functions.reuse import compute_once
from rooftop.llm.corpus import join_results, bind_once, text_hash_key, split_words
from rooftop.operators.staging import lookup, materialize

WILDCARD = "<*>"

# Tokens with a digit, an at sign or a slash are numbers, dates, addresses or paths.
_FIELD_MARKER_PATTERN = "[0-9@/]"
_FIELD_PATTERN = rf"(?<!\S)[^\s0-9@/]*+{_FIELD_MARKER_PATTERN}\S*+"
_LINE_KEYS = ["leaf", "line_hash"]


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for grouping lines into templates and detecting recurring templates.

    The tree branches on the first `leading_tokens` tokens. `similarity` is the minimum fraction of
    a line's tokens that its template retains. A template is recurring if it matches a line in at
    least `min_documents` distinct texts.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def drop_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that match recurring templates, updating `n_chars` if present.

    All rows are preserved, even if their text becomes empty. Null texts and blank lines are
    unchanged. Duplicate texts count once, so duplicate rows never make a template recur.
    `keep_first` retains each template in the text with the smallest `doc_id` (nulls last, ties
    broken by text hash). `count_as` names an optional column for the number of lines dropped.
    """
    lines = find_template_lines(docs, settings)
    if keep_first:
        lines = lines.filter(~col("is_first"))
    lines_to_drop = lines.groupBy("key").agg(collect_set("line_no").alias("numbers"))
    joined, result_col = join_results(docs, text_hash_key(), lines_to_drop)
    has_match = result_col.isNotNull()
    cleaned_text = _remove_lines(col("text"), result_col["numbers"])
    joined = joined.withColumn(
        "text", when(has_match, cleaned_text).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn(
            "n_chars", when(has_match, length).otherwise(col("n_chars"))
        )
    if count_as:
        n_dropped = when(has_match, array_size(result_col["numbers"])).otherwise(0)
        joined = joined.withColumn(count_as, n_dropped.cast("bigint"))
    return joined.drop(result_col)


def find_template_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return one row per line that matches a recurring template, for each distinct text.

    The columns are the text's `key`, the zero-based `line_no`, the `template`, its `n_documents`,
    and `is_first`, which marks the first text containing the template.
    """
    lines = _find_candidate_lines(docs, settings)
    labelled = lines.join(lookup(_extract_templates(docs, lines, settings)), _LINE_KEYS)
    first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"]
    recurring = (
        labelled.select("template", "key", "doc_id")
        .distinct()
        .groupBy("template")
        .agg(count("*").alias("n_documents"), first_key.alias("first"))
        .filter(col("n_documents") >= settings.min_documents)
    )
    is_first = (col("key") == col("first")).alias("is_first")
    return labelled.join(lookup(recurring), "template").select(
        "key", "line_no", "template", "n_documents", is_first
    )


def _find_candidate_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the hashes of lines whose leaf is large enough to contain a recurring template."""
    leaf = _leaf_hash(col("tokens"), settings).alias("leaf")
    lines_with_leaf = materialize(
        _explode_lines(docs)
        .select("*", compute_once(tokens=_tokenize_line(col("line"))))
        .filter(array_size("tokens") > 0)
        .select("doc_id", "key", "line_no", "line_hash", leaf)
    )
    frequent_leaves = (
        lines_with_leaf.groupBy("leaf")
        .count()
        .filter(col("count") >= settings.min_documents)
    )
    return materialize(
        lines_with_leaf.join(lookup(frequent_leaves.select("leaf")), "leaf", "semi")
        .groupBy("key", "line_no", *_LINE_KEYS)
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _extract_templates(
    docs: DataFrame, lines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Derive the `template` for each distinct line in `lines`.

    A token's support is its frequency at that position within the leaf. A line's support is the
    level reached by a `similarity` fraction of its tokens. Tokens with less than half that support
    become wildcards. If a template would contain no letters, as for a row of numbers, the original
    line is used as the template.
    """
    weights = lines.groupBy("line_hash").agg(count_distinct("key")).toDF("key", "n")
    weighted_lines, weight = join_results(
        _explode_lines(docs), col("line_hash"), weights, "inner"
    )
    distinct_lines = materialize(
        weighted_lines.select("line_hash", "line", weight["n"].alias("n"))
        .distinct()
        .withColumn("leaf", _leaf_hash(_tokenize_line(col("line")), settings))
    )
    indexed_tokens = posexplode(_tokenize_line(col("line"))).alias("place", "token")
    token_key = xxhash64("leaf", "place", "token").alias("cell")
    token_rows = distinct_lines.select(*_LINE_KEYS, "n", indexed_tokens).select(
        "line_hash", "n", "place", token_key
    )
    # A recurring template has support of at least `min_documents`, so tokens below half of that
    # are always wildcards, and lines with too few remaining tokens can be pruned.
    token_support = token_rows.groupBy("cell").agg(F.sum("n").alias("support"))
    frequent_tokens = lookup(
        token_support.filter(2 * col("support") >= settings.min_documents)
    )
    tokens_by_line = token_rows.join(frequent_tokens, "cell").groupBy("line_hash")
    entries = tokens_by_line.agg(
        collect_list(struct("support", "place")).alias("entries")
    )

    n_constant = ceil(F.round(array_size("tokens") * settings.similarity, 6)).cast(
        "int"
    )
    line_support = get(
        sort_array("entries.support", asc=False), greatest(n_constant - 1, lit(0))
    )
    constant_positions = F.filter(
        "entries", lambda entry: 2 * entry["support"] >= col("level")
    )["place"]
    template = when(col("general").rlike(r"\p{L}"), col("general")).otherwise(
        col("line")
    )
    return (
        distinct_lines.join(entries, "line_hash")
        .select("*", compute_once(tokens=_tokenize_line(col("line"))))
        .select("*", compute_once(level=line_support))
        .filter(col("level") >= settings.min_documents)
        .select(
            *_LINE_KEYS,
            "line",
            compute_once(general=_build_template(col("tokens"), constant_positions)),
        )
        .select(*_LINE_KEYS, template.alias("template"))
    )


def _build_template(tokens: Column, constant_positions: Column) -> Column:
    """Join tokens with spaces, replacing those outside `constant_positions` with a wildcard."""
    wildcard_positions = array_except(
        sequence(lit(0), array_size(tokens) - 1), constant_positions
    )
    indexed_tokens = concat(
        transform(
            constant_positions,
            lambda pos: struct(pos.alias("at"), tokens[pos].alias("token")),
        ),
        transform(
            wildcard_positions,
            lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
        ),
    )
    return array_join(sort_array(indexed_tokens)["token"], " ")


def _explode_lines(docs: DataFrame) -> DataFrame:
    return (
        docs.select("doc_id", "text", text_hash_key().alias("key"))
        .select(
            "doc_id", "key", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line_hash", xxhash64("line"))
    )


def _tokenize_line(line: Column) -> Column:
    masked = regexp_replace(line, _FIELD_PATTERN, WILDCARD)
    return split_words(when(line.rlike(_FIELD_MARKER_PATTERN), masked).otherwise(line))


def _leaf_hash(tokens: Column, settings: TemplateSettings) -> Column:
    """Hash a line's path through the tree: its token count and leading tokens."""
    return xxhash64(array_size(tokens), F.slice(tokens, 1, settings.leading_tokens))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return bind_once(split(text, "\n"), join_remaining_lines)
