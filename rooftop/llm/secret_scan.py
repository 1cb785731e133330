"""Detect secrets in text by matching known formats and estimating the strength of credentials.

`password = changeme` is a placeholder and `password: required` is prose, while a value that matches
no dictionary word, date, repeat or keyboard walk is most likely a real secret. The dictionary is
built from corpus word counts, so it adapts to the languages in the corpus.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
)

from rooftop.llm.batches import map_documents
from rooftop.llm.corpus import sanitized_text
from rooftop.llm.guessing import (
    MAX_PATTERN_LENGTH,
    MIN_PATTERN_LENGTH,
    find_min_cost_segmentation,
    normalize_leetspeak,
)
from rooftop.llm.word_counts import count_words
from rooftop.operators.ordering import number_rows
from rooftop.operators.staging import broadcast_if_small, materialize

MIN_GUESS_BITS = 32.0
MIN_WORD_COUNT = 5

# Secrets with a recognizable format: long assigned values, access key ids and hexadecimal keys.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
MIN_ASSIGNED_LENGTH = 12
UNGUESSABLE = "unguessable"

# Commonly guessed passwords and placeholder values often used in examples.
COMMON_PASSWORDS = (
    "password admin secret changeme example test default root guest user login welcome letmein "
    "iloveyou monkey dragon master sunshine princess football hello abc pass passwd token key api "
    "your here none null true false undefined string value required redacted placeholder dummy "
    "sample foo bar todo"
).split()

# Match credentials after their name, as a command-line option, as a bearer token, or in the
# userinfo part of a URL. The last matched group captures the value.
_CREDENTIAL_NAME_PATTERN = "(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key)"
_CREDENTIAL_PATTERN = (
    rf"""(?i)(?:{_CREDENTIAL_NAME_PATTERN}["']?(?: *[:=] *| is )|--{_CREDENTIAL_NAME_PATTERN} |bearer )"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))"""
    r"|://[^\s:/@]+:([^\s/@]+)@"
)
_WORD_PATTERN = rf"\p{{L}}{{{MIN_PATTERN_LENGTH},{MAX_PATTERN_LENGTH}}}"
_CANDIDATES_SCHEMA = (
    "forms array<struct<kind string, start int, stop int>>, "
    "credentials array<struct<start int, stop int, value string, plain string>>"
)
_FINDINGS_SCHEMA = "array<struct<kind string, start int, stop int, bits double, patterns array<string>>>"


def build_ranked_dictionary(docs: DataFrame) -> DataFrame:
    """Build a (`word`, `rank`) table: common passwords, then corpus words by descending frequency.

    Every word occurring at least `MIN_WORD_COUNT` times is included, with no size limit. Credential
    values are not counted, so a frequently copied secret cannot become a dictionary word.
    """
    is_word = col("word").rlike(rf"^{_WORD_PATTERN}\z") & ~col("word").isin(
        COMMON_PASSWORDS
    )
    counts = count_words(docs, ignoring=_CREDENTIAL_PATTERN).filter(
        is_word & (col("n") >= MIN_WORD_COUNT)
    )
    ranked = number_rows(materialize(counts), [desc("n"), "word"])
    corpus_words = ranked.select(
        "word", (col("row_no") + len(COMMON_PASSWORDS)).alias("rank")
    )
    common_passwords = docs.sparkSession.range(1).select(
        posexplode(lit(COMMON_PASSWORDS))
    )
    return materialize(
        corpus_words.union(common_passwords.select("col", col("pos") + 1))
    )


def find_secrets(
    docs: DataFrame,
    dictionary: DataFrame | Sequence[str] = COMMON_PASSWORDS,
    min_bits: float = MIN_GUESS_BITS,
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start with ties in kind scan order.

    A finding has a `kind` and a code point range [`start`, `stop`). Findings of the same kind never
    overlap. An assignment spans both its name and value. A credential value is `UNGUESSABLE` if its
    guessing cost is at least `min_bits`, in which case the finding also includes its `bits` and
    constituent `patterns`. Null and empty texts have no findings.

    `dictionary` is the output of `build_ranked_dictionary` or a list of words, most likely first.
    """
    candidates = docs.select(
        "doc_id",
        map_documents(_scan_text, _CANDIDATES_SCHEMA, sanitized_text()).alias("seen"),
    )
    candidates = candidates.select("doc_id", "seen.*")
    if isinstance(dictionary, DataFrame):
        candidates, word_list = _with_dictionary_matches(candidates, dictionary), ()
    else:
        candidates, word_list = (
            candidates.withColumn("words", array().cast("array<int>")),
            dictionary,
        )
    word_ranks = {word: rank for rank, word in enumerate(word_list, 1)}
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(word_ranks)

    def build_findings(
        matches: list[dict], credentials: list[dict], words: list[dict] | None
    ) -> list[tuple]:
        ranks = (
            {entry["word"]: entry["rank"] for entry in words}
            if words
            else broadcast_ranks.value
        )
        findings = [
            (match["kind"], match["start"], match["stop"], None, None)
            for match in matches
        ]
        for credential in credentials:
            bits, segments = find_min_cost_segmentation(credential["value"], ranks)
            if bits >= min_bits:
                kinds = [segment.kind for segment in segments]
                findings.append(
                    (UNGUESSABLE, credential["start"], credential["stop"], bits, kinds)
                )
        return sorted(findings, key=lambda finding: finding[1])

    findings_col = map_documents(
        build_findings, _FINDINGS_SCHEMA, "forms", "credentials", "words"
    )
    return candidates.select("doc_id", findings_col.alias("findings"))


def _with_dictionary_matches(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a `words` column of the dictionary words in each row's credentials, with their ranks."""
    with_row_id = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    overlapping_matches = regexp_extract_all("plain", lit(f"(?=({_WORD_PATTERN}))"), 1)
    prefix_lengths = sequence(lit(MIN_PATTERN_LENGTH), length("letters"))
    words = (
        with_row_id.select("row", explode("credentials.plain").alias("plain"))
        .select("row", explode(overlapping_matches).alias("letters"))
        .select("row", "letters", explode(prefix_lengths).alias("size"))
        .select("row", left("letters", "size").alias("word"))
        .join(broadcast_if_small(dictionary), "word")
        .groupBy("row")
        .agg(collect_set(struct("word", "rank")).alias("words"))
    )
    return with_row_id.join(words, "row", "left")


def _scan_text(text: str) -> tuple[list[tuple], list[tuple]]:
    return list(_match_secret_patterns(text)), list(_extract_credentials(text))


def _match_secret_patterns(text: str) -> Iterator[tuple]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_LENGTH:
                yield kind, *match.span()


def _extract_credentials(text: str) -> Iterator[tuple]:
    for match in re.finditer(_CREDENTIAL_PATTERN, text, re.ASCII):
        value = match[match.lastindex]
        yield *match.span(match.lastindex), value, normalize_leetspeak(value)
