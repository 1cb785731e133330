"""Test the GRU language model: token counts, gradients, normalization and held-out improvement."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rooftop.llm import gru, jobs, language_model
from rooftop.llm.language_model import fit_language_model


def reference_unigram_scores(documents, train_texts):
    def tokenize(text):
        return [*text.encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / total) for token in tokenize(text)
            ),
        }
        for doc_id, text in documents
    ]


def is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.fixture(scope="module")
def random_weights():
    n_weights = len(gru.init_weights(np.ones(gru.MIN_SLOTS), seed=0))
    return np.random.default_rng(0).normal(0, 0.4, n_weights)


def test_gradient_matches_finite_differences(random_weights):
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 4, (6, 5))
    targets = rng.choice([-1, 0, 5, 40, 1000], (6, 5))
    window = inputs, targets, rng.normal(size=(5, gru.HIDDEN_SIZE))
    _, grad, _ = gru.compute_gradient(random_weights, *window)
    for _ in range(5):
        step = rng.normal(0, 1e-6, len(grad))
        loss_plus, loss_minus = (
            gru.compute_gradient(random_weights + s, *window)[0] for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(grad @ step, rel=1e-5)


def test_next_slot_probabilities_sum_to_one(random_weights):
    def probability(*slots):
        return np.exp(
            gru.compute_log_likelihoods(
                random_weights, np.array(slots), np.array([len(slots)])
            )
        )

    marginal_prob = sum(probability(7, 900, slot) for slot in range(gru.MIN_SLOTS))
    assert marginal_prob / probability(7, 900) == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    random_weights,
):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, gru.MIN_SLOTS, n), gru.END_SLOT)
        for n in (700, 0, 255, 31)
    ]
    actual = gru.compute_log_likelihoods(
        random_weights, np.concatenate(texts), np.array([*map(len, texts)])
    )
    initial_state = np.zeros((1, gru.HIDDEN_SIZE))
    single_window_scores = (
        -gru.compute_gradient(
            random_weights, np.roll(text, 1)[:, None], text[:, None], initial_state
        )[0]
        for text in texts
    )
    assert actual == pytest.approx(list(single_window_scores))


def test_small_partitions_share_model_replicas(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    replica_count, token_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def train_spy(*args):
        weights, n_tokens = gru.train(*args)
        replica_count.add(1)
        token_count.add(n_tokens)
        return weights, n_tokens

    monkeypatch.setattr(language_model, "train", train_spy)
    ids = spark.range(200 * n_cores, numPartitions=4 * n_cores).toDF("doc_id")
    model = fit_language_model(ids.withColumn("text", lit("north east south west")))
    assert replica_count.value == len(language_model.LEARNING_RATES) * 2 * n_cores
    assert token_count.value == model.n_tokens == 1000 * n_cores


def test_training_window_memory_grows_sublinearly_with_model_size():
    def measure_peak_bytes(n_slots):
        weights = gru.init_weights(np.ones(n_slots), seed=0)
        inputs, targets = np.random.default_rng(3).integers(0, n_slots, (2, 16, 64))
        tracemalloc.start()
        gru.compute_gradient(
            weights, inputs, targets, np.zeros((64, gru.HIDDEN_SIZE), np.float32)
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(500**2) < 2 * measure_peak_bytes(100**2)


@pytest.mark.parametrize("n_slots", [1025, 1536, 2801])
def test_large_vocabulary_probabilities_start_at_frequencies_and_sum_to_one(n_slots):
    def first_slot_probabilities(weights):
        states = gru._forward_pass(net := gru._unpack_weights(weights), *window).states
        return np.exp(
            gru._compute_target_log_probs(net, states, np.arange(n_slots)[None])[0][0]
        )

    rng = np.random.default_rng(4)
    window = np.full((1, n_slots), gru.END_SLOT), np.zeros((n_slots, gru.HIDDEN_SIZE))
    frequencies = rng.uniform(0.1, 100, n_slots)
    weights = gru.init_weights(frequencies, seed=0)
    perturbed_weights = weights + rng.normal(0, 0.4, len(weights))
    expected = frequencies / frequencies.sum()
    assert first_slot_probabilities(weights) == pytest.approx(expected, rel=1e-5)
    assert first_slot_probabilities(perturbed_weights).sum() == pytest.approx(1)


@pytest.mark.parametrize("n_slots", [1025, 1536, 2801])
def test_large_vocabulary_gradient_matches_finite_differences(n_slots):
    rng, sparse_grads = np.random.default_rng(5), {}
    weights = rng.normal(0, 0.4, len(gru.init_weights(np.ones(n_slots), seed=0)))
    inputs, targets = rng.integers(0, n_slots, (2, 6, 200))
    targets[-1, :50] = -1
    window = inputs, targets, rng.normal(size=(200, gru.HIDDEN_SIZE))
    _, core_grad, _ = gru.compute_gradient(weights, *window, sparse_grads)
    grad = np.pad(core_grad, (0, len(weights) - len(core_grad)))
    for name, (rows, row_grads) in sparse_grads.items():
        getattr(gru._unpack_weights(grad), name)[rows] = row_grads
    for _ in range(5):
        step = rng.normal(0, 1e-6, len(grad))
        loss_plus, loss_minus = (
            gru.compute_gradient(weights + s, *window)[0] for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(grad @ step, rel=1e-5)
