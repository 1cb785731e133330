"""Score whole documents with a recurrent language model trained on the corpus itself.

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)

Each sufficiently frequent word has a dedicated slot, so the network grows with the corpus. Rarer
words are hashed by suffix into shared slots, whose probability is divided by smoothed word count.
The counts of all words in the training texts are kept in a distributed table.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rooftop.functions.randomness import SEED
from rooftop.llm.batches import iter_slices
from rooftop.llm.corpus import sanitized_text
from rooftop.llm.gru import (
    init_weights,
    compute_log_likelihoods,
    round_up_slot_count,
    train,
)
from rooftop.llm.word_counts import (
    END_TOKEN,
    get_most_common_words,
    count_words,
    tokenize,
)
from rooftop.operators.staging import materialize

SMOOTHING = 0.1
N_SUFFIX_BUCKETS = 256
MIN_VOCAB_COUNT = 100
MAX_BROADCAST_WORDS = 250_000
LEARNING_RATES = (0.02, 0.02, 0.01, 0.004)

_TRAINING_BATCH_BYTES = 8 * 1024**2
_SCORING_BATCH_BYTES = 16 * 1024**2
_AVERAGING_CHUNK_SIZE = 16_384
_TOKENS_PER_REPLICA_WEIGHT = 4
# A second wave of tasks mitigates partition skew.
_REPLICAS_PER_CORE = 2
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_slots double, rare array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: all word `counts`, their `common` subset, and the network weights."""

    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_words: int
    own_words: pa.Array
    slot_mass: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        The end-of-text token is counted, so a null or empty text has one token. Both scores are
        log10 probabilities of the whole text: `base_score` from smoothed unigram counts, `score`
        from the network. Common words use a broadcast lookup, and the rest use a join.
        """
        partial_scores = materialize(
            docs.select("doc_id", self._partial_scores(docs).alias("scores"))
            .select("doc_id", "scores.*")
            .withColumn("row", monotonically_increasing_id())
        )
        log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
        rare_word_scores = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.counts, "word", "left")
            .groupBy("row")
            .agg(count("n").alias("rare_known"), F.sum(log_count).alias("rare_counts"))
        )
        log_counts = col("log_counts") + coalesce("rare_counts", lit(0.0))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_words + 1))
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_slots")).alias("score"),
        )

    def _partial_scores(self, docs: DataFrame) -> Column:
        """Compute every term of a text's scores except the counts of its `rare` words."""
        common_bc = docs.sparkSession.sparkContext.broadcast(self.common)
        vocab = self.own_words
        weights = self.weights
        log_mass = np.log10(self.slot_mass)

        def score_slice(texts: pa.Array) -> pa.Array:
            tokens, lengths = _encode_tokens(texts)
            codes = tokens.indices.to_numpy()
            starts = np.cumsum(lengths) - lengths
            common_indices = pc.index_in(tokens.dictionary, common_bc.value["word"])
            counts = common_bc.value["n"].take(common_indices).fill_null(0).to_numpy()
            stream = _map_words_to_slots(tokens.dictionary, vocab)[codes]
            is_rare = (counts == 0)[codes]
            log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
            n_rare = np.add.reduceat(is_rare, starts, dtype=np.int32)
            log_likelihoods = compute_log_likelihoods(
                weights, stream, lengths
            ) / math.log(10)
            rare_words = tokens.dictionary.take(codes[is_rare])
            fields = {
                "n_tokens": lengths,
                "n_known": lengths - n_rare,
                "log_counts": np.add.reduceat(log_counts[codes], starts),
                "log_slots": log_likelihoods
                - np.add.reduceat(log_mass[stream], starts),
                "rare": pa.ListArray.from_arrays(
                    np.append(0, n_rare.cumsum()), rare_words
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_slice(chunk)
                    for chunk in iter_slices(texts, _SCORING_BATCH_BYTES)
                ]
            )

        return arrow_udf(score_texts, _PARTIAL_SCORES_SCHEMA)(sanitized_text())


def fit_language_model(
    docs: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    seed: int = SEED,
    min_vocab_count: int = MIN_VOCAB_COUNT,
) -> LanguageModel:
    """Count all words in the corpus and train the network for one epoch over every token.

    Documents are hashed into one training round for each of the `LEARNING_RATES`. Each task trains
    on its partition, and the weights are averaged after each round (McMahan et al., 2017). The
    weights therefore vary slightly with the partitioning; the counts do not. On empty input, the
    network stays untrained and every word is unknown.

    Each task shuffles a full copy of the weights for averaging, so the number of replicas exceeds
    two per core only if each still processes several tokens per weight.

    Every word that occurs at least `min_vocab_count` times gets a dedicated slot, with no cap on
    the vocabulary size. Any remaining slots go to the next most frequent words.
    """
    counts = materialize(count_words(docs))
    common = get_most_common_words(counts, max_broadcast_words)
    frequent = counts.filter(
        (col("n") >= min_vocab_count) & (col("word") != END_TOKEN)
    ).toArrow()
    required_words = [
        END_TOKEN,
        *frequent.sort_by([("n", "descending"), ("word", "ascending")])[0].to_pylist(),
    ]
    n_slots = round_up_slot_count(len(required_words) + N_SUFFIX_BUCKETS)
    candidates = dict.fromkeys([*required_words, *common["word"][:n_slots].to_pylist()])
    vocab = pa.array(list(candidates)[: n_slots - N_SUFFIX_BUCKETS])

    def assign_slots(words: pa.Array) -> pa.Array:
        return pa.array(_map_words_to_slots(words, vocab))

    slot_counts = counts.groupBy(arrow_udf(assign_slots, "int")("word")).agg(
        F.sum("n"), count("*")
    )
    slots, n_tokens, n_words = (
        column.to_numpy() for column in slot_counts.toArrow().columns
    )
    mass = np.zeros(n_slots)
    mass[slots] = n_tokens + SMOOTHING * n_words
    # Reserve mass for unknown words in each suffix bucket, and avoid zero-probability slots.
    mass[-N_SUFFIX_BUCKETS:] += SMOOTHING
    mass = mass.clip(SMOOTHING)

    weights = init_weights(mass, seed)
    assigned_round = pmod(xxhash64(lit(seed), "doc_id"), lit(len(LEARNING_RATES)))
    totals = int(n_tokens.sum()), int(n_words.sum())
    n_replicas_by_size = totals[0] // (
        len(LEARNING_RATES) * len(weights) * _TOKENS_PER_REPLICA_WEIGHT
    )
    n_replicas = max(
        n_replicas_by_size,
        _REPLICAS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism,
    )
    for round_index, learning_rate in enumerate(LEARNING_RATES):
        round_docs = docs.filter(assigned_round == round_index).coalesce(n_replicas)
        weights = _train_and_average(round_docs, vocab, weights, learning_rate)
    return LanguageModel(counts, common, *totals, vocab, mass, weights)


def _train_and_average(
    docs: DataFrame, vocab: pa.Array, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def iter_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for texts in iter_slices(batch.column(0), _TRAINING_BATCH_BYTES):
                tokens, _ = _encode_tokens(texts)
                yield _map_words_to_slots(tokens.dictionary, vocab)[
                    tokens.indices.to_numpy()
                ]

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained_weights, n_tokens = train(weights, iter_streams(batches), learning_rate)
        if n_tokens:
            for start in range(0, len(trained_weights), _AVERAGING_CHUNK_SIZE):
                chunk = trained_weights[start : start + _AVERAGING_CHUNK_SIZE]
                yield pa.record_batch(
                    {"start": [start], "n": [n_tokens], "weights": [chunk]}
                )

    def average_replicas(replicas: pa.Table) -> pa.Table:
        chunks = (
            pc.list_flatten(replicas["weights"]).to_numpy().reshape(len(replicas), -1)
        )
        mean = np.average(chunks, axis=0, weights=replicas["n"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"start": replicas["start"][:1], "weights": [mean]})

    averaged = (
        docs.select(sanitized_text().alias("text"))
        .mapInArrow(train_replica, "start bigint, n bigint, weights array<float>")
        .groupBy("start")
        .applyInArrow(average_replicas, "start bigint, weights array<float>")
        .toArrow()
        .sort_by("start")
    )
    return pc.list_flatten(averaged["weights"]).to_numpy() if len(averaged) else weights


def _encode_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded tokens and the token count of each text."""
    tokens = tokenize(texts)
    return (
        tokens.flatten().dictionary_encode(),
        tokens.value_lengths().to_numpy().astype(np.int64),
    )


def _map_words_to_slots(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Map words to slots, hashing out-of-vocabulary words into buckets by their last two bytes."""
    suffixes = pc.binary_slice(words.cast(pa.binary()), -2, 2**30).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(suffix) for suffix in suffixes.dictionary.to_pylist()], np.int64
    )
    bucket_offset = (
        round_up_slot_count(len(vocab) + N_SUFFIX_BUCKETS) - N_SUFFIX_BUCKETS
    )
    bucket_slots = (
        bucket_offset + (hashes % N_SUFFIX_BUCKETS)[suffixes.indices.to_numpy()]
    )
    vocab_slots = pc.index_in(words, vocab).fill_null(-1).to_numpy()
    return np.where(vocab_slots >= 0, vocab_slots, bucket_slots).astype(np.int32)
