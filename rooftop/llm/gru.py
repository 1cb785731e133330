"""A NumPy GRU network (Cho et al., 2014) with a class-factored softmax.

Inputs and targets are vocabulary indices, called slots. The output layer selects one of 32 classes,
then one of that class's 32 groups (Goodman, 2001). In the minimum-size network, the core, each
group is a single slot. For larger vocabularies, the middle half of the groups use a hierarchical
softmax over balanced binary trees (Morin and Bengio, 2005), so the cost per token is logarithmic
in the number of slots.

All weights are stored in one flat vector so that tasks can average them. The core comes first, and
each additional slot adds an embedding and an internal tree node (a row of `forks`).
"""

import math
from collections.abc import Iterable
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

MIN_SLOTS = 1024
HIDDEN_SIZE = 16
END_SLOT = 0

TRAINING_WINDOW = 16
SEQUENCE_LENGTH = 1024

_SLOT_GRID_SIZE = math.isqrt(MIN_SLOTS)
_FIRST_TREE = MIN_SLOTS // 4
_N_TREES = MIN_SLOTS // 2
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_DAMPING = 0.01
_PADDING = -1
_SCORING_CHUNK_SIZE = 8192
_SCORING_BATCH_SIZE = 512


def round_up_slot_count(n_required: int) -> int:
    """Return the smallest supported slot count that is at least `n_required`."""
    return max(n_required, MIN_SLOTS)


def init_weights(frequencies: np.ndarray, seed: int) -> np.ndarray:
    """Initialize the weights to predict the unigram distribution, regardless of context."""
    weights = np.zeros(_param_end_offsets(len(frequencies))[-1], np.float32)
    net = _unpack_weights(weights)
    rng = np.random.default_rng(seed)
    net.embedding[:] = rng.normal(0, 0.5, net.embedding.shape)
    for param in (net.reading, net.recurrent):
        param[:] = rng.normal(0, 0.5 / math.sqrt(HIDDEN_SIZE), param.shape)
    # Vary the update gate bias so that units start with a range of memory timescales.
    net.gate_bias[0] = np.linspace(-1, 4, HIDDEN_SIZE)

    n_leaves = _N_TREES + len(net.forks)
    head, leaves, tail = np.split(frequencies, [_FIRST_TREE, _FIRST_TREE + n_leaves])
    mass = np.concatenate([np.zeros(n_leaves), leaves])
    left, right = mass.reshape(-1, 2)[_N_TREES:].T
    for _ in range(_max_tree_depth(net)):
        mass[_N_TREES:n_leaves] = left + right
    net.forks[:, HIDDEN_SIZE] = np.log(right / left)
    group_mass = np.concatenate([head, mass[_N_TREES : 2 * _N_TREES], tail])
    group_probs = (
        group_mass.reshape(_SLOT_GRID_SIZE, _SLOT_GRID_SIZE, 1) / frequencies.sum()
    )
    net.class_bias[:] = np.log(group_probs.sum(axis=1))
    net.group_bias[:] = np.log(group_probs)
    return weights


def train(
    weights: np.ndarray, streams: Iterable[np.ndarray], learning_rate: float
) -> tuple[np.ndarray, int]:
    """Run one Adam epoch over streams of whole documents; return new weights and the token count.

    Each stream is reshaped into a batch of sequences and trained with truncated backpropagation
    through time: the hidden state carries across windows, but gradients do not.

    Rows outside the core get sparse updates, only when the current window uses them. They are
    updated without momentum, which would otherwise keep changing the unused rows too.
    """
    weights, avg_sq = weights.copy(), np.zeros_like(weights)
    core = _core_weights(weights)
    core_avg_sq = _core_weights(avg_sq)
    params, param_avg_sq, momentum = (
        vars(_unpack_weights(weights)),
        vars(_unpack_weights(avg_sq)),
        np.zeros_like(core),
    )
    n_steps = n_tokens = 0
    for stream in streams:
        n_tokens += len(stream)
        padded = np.pad(
            stream, (0, -len(stream) % SEQUENCE_LENGTH), constant_values=_PADDING
        )
        inputs, targets = (
            ids.reshape(-1, SEQUENCE_LENGTH).T
            for ids in (_shift_inputs(padded), padded)
        )
        state = np.zeros((inputs.shape[1], HIDDEN_SIZE), np.float32)
        for start in range(0, min(SEQUENCE_LENGTH, len(stream)), TRAINING_WINDOW):
            window = slice(start, start + TRAINING_WINDOW)
            sparse_grads = {}
            _, core_grad, state = compute_gradient(
                weights, inputs[window], targets[window], state, sparse_grads
            )
            n_steps += 1
            momentum += (1 - _MEAN_DECAY) * (core_grad - momentum)
            core_avg_sq += (1 - _SQUARE_DECAY) * (core_grad * core_grad - core_avg_sq)
            step_size = learning_rate * math.sqrt(1 - _SQUARE_DECAY**n_steps)
            core -= (
                step_size
                / (1 - _MEAN_DECAY**n_steps)
                * momentum
                / (np.sqrt(core_avg_sq) + _DAMPING)
            )
            for name, (rows, row_grad) in sparse_grads.items():
                _apply_rmsprop_update(
                    params[name], param_avg_sq[name], rows, row_grad, step_size
                )
    return weights, n_tokens


def compute_log_likelihoods(
    weights: np.ndarray, stream: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document in a stream.

    Documents are batched by length, one sequence each, and their hidden states carry across
    windows. Finished documents are dropped from the batch, which allows longer windows.
    """
    net = _unpack_weights(weights)
    inputs = _shift_inputs(stream)
    starts = np.cumsum(lengths) - lengths
    totals = np.zeros(len(lengths))
    for batch in np.array_split(
        np.argsort(lengths), len(lengths) // _SCORING_BATCH_SIZE + 1
    ):
        state = np.zeros((len(batch), HIDDEN_SIZE), np.float32)
        offset = 0
        while len(batch):
            stop = min(
                offset + _SCORING_CHUNK_SIZE // len(batch),
                lengths[batch[len(batch) // 2]],
            )
            steps = np.arange(offset, stop)[:, None]
            in_bounds = steps < lengths[batch]
            positions = np.where(in_bounds, starts[batch] + steps, 0)
            states = _forward_pass(net, inputs[positions], state).states
            targets = np.where(in_bounds, stream[positions], _PADDING)
            totals[batch] += _compute_target_log_probs(net, states, targets)[0].sum(
                axis=0, dtype=float
            )
            is_active = lengths[batch] > stop
            batch = batch[is_active]
            state = states[-1, is_active]
            offset = stop
    return totals


def compute_gradient(
    weights: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    sparse_grads: dict[str, tuple[np.ndarray, np.ndarray]] | None = None,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed loss, core gradient and final hidden state for a (steps, batch) window.

    If given, `sparse_grads` is filled with the rest of the gradient: for `embedding` and `forks`,
    the indices of the non-core rows that the window uses, and their gradients.
    """
    core_grad = np.zeros_like(_core_weights(weights))
    net = _unpack_weights(weights)
    grad = _unpack_weights(core_grad)
    grad.by_row = {} if sparse_grads is None else sparse_grads
    cache = _forward_pass(net, inputs, state)
    log_probs, d_states = _compute_target_log_probs(net, cache.states, targets, grad)

    d_gates, d_state = np.empty_like(cache.gates), 0
    for step in reversed(range(len(inputs))):
        d_state = d_state + d_states[step]
        (update, reset, candidate), d_gate = cache.gates[step], d_gates[step]
        d_candidate = d_state * (1 - update)
        d_gate[0] = d_candidate * update * (cache.before[step] - candidate)
        d_gate[2] = d_candidate * (1 - candidate * candidate)
        d_candidate_proj = d_gate[2] * reset
        d_gate[1] = d_candidate_proj * cache.recalled[step] * (1 - reset)
        d_state *= update
        for gate, d_hidden_proj in enumerate((d_gate[0], d_gate[1], d_candidate_proj)):
            grad.recurrent[gate] += cache.before[step].T @ d_hidden_proj
            d_state += d_hidden_proj @ net.recurrent[gate].T
        d_state[inputs[step] == END_SLOT] = 0

    grad.gate_bias[:] = (np.ones((1, inputs.shape[1]), core_grad.dtype) @ d_gates).sum(
        axis=0
    )
    grad.reading[:] = (cache.embedded.mT[:, None] @ d_gates).sum(axis=0)
    d_embedded = (d_gates @ net.reading.mT).sum(axis=1)
    rows, inverse = np.unique(inputs.ravel(), return_inverse=True)
    d_rows = np.zeros((len(rows), HIDDEN_SIZE), core_grad.dtype)
    flat_indices = inverse[:, None] * HIDDEN_SIZE + np.arange(HIDDEN_SIZE)
    np.add.at(d_rows.reshape(-1), flat_indices.ravel(), d_embedded.ravel())
    n_core = rows.searchsorted(MIN_SLOTS)
    grad.embedding[rows[:n_core]] = d_rows[:n_core]
    grad.by_row["embedding"] = rows[n_core:], d_rows[n_core:]
    return -log_probs.sum(), core_grad, cache.states[-1]


def _apply_rmsprop_update(
    param: np.ndarray,
    avg_sq: np.ndarray,
    rows: np.ndarray,
    grad: np.ndarray,
    step_size: float,
) -> None:
    """Apply an in-place RMSProp update to the given `rows`, which must be distinct."""
    row_avg_sq = avg_sq.take(rows, axis=0)
    row_avg_sq += (1 - _SQUARE_DECAY) * (grad * grad - row_avg_sq)
    avg_sq[rows] = row_avg_sq
    param[rows] = param.take(rows, axis=0) - step_size * grad / (
        np.sqrt(row_avg_sq) + _DAMPING
    )


def _param_shapes(n_slots: int) -> dict[str, tuple[int, ...]]:
    """Return the shape of each parameter in a network with `n_slots` slots."""
    # The first axis of the GRU parameters indexes the update gate, reset gate and candidate state.
    # The last column of `forks` holds each tree node's bias.
    return {
        "reading": (3, HIDDEN_SIZE, HIDDEN_SIZE),
        "recurrent": (3, HIDDEN_SIZE, HIDDEN_SIZE),
        "gate_bias": (3, 1, HIDDEN_SIZE),
        "class_weight": (_SLOT_GRID_SIZE, HIDDEN_SIZE),
        "class_bias": (_SLOT_GRID_SIZE, 1),
        "group_weight": (_SLOT_GRID_SIZE, _SLOT_GRID_SIZE, HIDDEN_SIZE),
        "group_bias": (_SLOT_GRID_SIZE, _SLOT_GRID_SIZE, 1),
        "embedding": (n_slots, HIDDEN_SIZE),
        "forks": (n_slots - MIN_SLOTS, HIDDEN_SIZE + 1),
    }


def _param_end_offsets(n_slots: int) -> np.ndarray:
    return np.cumsum([math.prod(shape) for shape in _param_shapes(n_slots).values()])


def _core_weights(weights: np.ndarray) -> np.ndarray:
    return weights[: _param_end_offsets(MIN_SLOTS)[-1]]


def _unpack_weights(weights: np.ndarray) -> SimpleNamespace:
    """Return a writable view of each parameter, inferring the slot count from `len(weights)`."""
    n_slots = MIN_SLOTS + (len(weights) - len(_core_weights(weights))) // (
        2 * HIDDEN_SIZE + 1
    )
    params = zip(
        _param_shapes(n_slots).items(),
        np.split(weights, _param_end_offsets(n_slots)[:-1]),
    )
    return SimpleNamespace(
        **{name: param.reshape(shape) for (name, shape), param in params}
    )


def _max_tree_depth(net: SimpleNamespace) -> int:
    """Return the maximum number of internal nodes on the path from a group to one of its slots."""
    return ((_N_TREES + len(net.forks) - 1) // _N_TREES).bit_length()


def _locate_slots(
    net: SimpleNamespace, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's group and its path in that group's tree (0 for groups without a tree).

    Nodes use heap numbering: roots first, starting at `_N_TREES`, and leaves last. A path is the
    index of a node on the deepest level, so its low bits encode the left/right branches.
    """
    n_leaves = _N_TREES + len(net.forks)
    depth = _max_tree_depth(net)
    leaves = slots - _FIRST_TREE + n_leaves
    is_before = leaves < n_leaves
    is_after = leaves >= 2 * n_leaves
    paths = np.where(is_before | is_after, 0, leaves << (leaves < _N_TREES << depth))
    trees = (paths >> depth) - _N_TREES + _FIRST_TREE
    return (
        np.where(is_before, slots, np.where(is_after, slots - len(net.forks), trees)),
        paths,
    )


def _shift_inputs(stream: np.ndarray) -> np.ndarray:
    """Shift the stream right by one, so that each document's first input is `END_SLOT`."""
    return np.concatenate([[END_SLOT], stream[:-1].clip(0)], dtype=stream.dtype)


def _forward_pass(
    net: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
) -> SimpleNamespace:
    """Run the GRU over a window, caching activations for backprop. `END_SLOT` resets the state."""
    embedded = net.embedding.take(inputs, axis=0)
    gates = embedded[:, None] @ net.reading
    gates += np.repeat(net.gate_bias, inputs.shape[1], axis=1)
    prev_states, candidate_proj, states = np.empty((3, *embedded.shape), embedded.dtype)
    for step, (gate, is_doc_start) in enumerate(zip(gates, inputs == END_SLOT)):
        prev_states[step] = state
        prev_states[step, is_doc_start] = 0
        hidden_proj = prev_states[step] @ net.recurrent
        gate[:2] = 0.5 + 0.5 * np.tanh(0.5 * (gate[:2] + hidden_proj[:2]))
        update, reset, candidate = gate
        np.tanh(candidate + reset * hidden_proj[2], out=candidate)
        candidate_proj[step] = hidden_proj[2]
        state = np.add(
            candidate, update * (prev_states[step] - candidate), out=states[step]
        )
    return SimpleNamespace(
        embedded=embedded,
        gates=gates,
        before=prev_states,
        recalled=candidate_proj,
        states=states,
    )


def _compute_target_log_probs(
    net: SimpleNamespace,
    states: np.ndarray,
    targets: np.ndarray,
    grad: SimpleNamespace | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log probability of each target, using 0 for padding.

    If `grad` is given, also fill in its output layers and return the gradient of `states`.
    """
    groups, paths = _locate_slots(net, targets.ravel())
    class_order = np.argsort((groups // _SLOT_GRID_SIZE).astype(np.int8), kind="stable")
    order = class_order[np.count_nonzero(targets == _PADDING) :]
    hidden = states.reshape(-1, HIDDEN_SIZE).take(order, axis=0)
    classes, group_offsets = np.divmod(groups[order], _SLOT_GRID_SIZE)
    log_probs = np.zeros(len(order), hidden.dtype)
    d_hidden = np.zeros_like(hidden)

    def apply_softmax_layer(
        layer: str, index: int | slice, rows: slice, labels: np.ndarray
    ) -> None:
        weight, bias = (
            vars(net)[f"{layer}_{name}"][index] for name in ("weight", "bias")
        )
        label_indices = labels[rows], np.arange(len(hidden[rows]))
        logits = weight @ hidden[rows].T
        logits += bias
        logits -= logits.max(axis=0)
        log_probs[rows] += logits[label_indices]
        d_logits = np.exp(logits, out=logits)
        normalizer = d_logits.sum(axis=0)
        log_probs[rows] -= np.log(normalizer)
        if grad is not None:
            d_logits /= normalizer
            d_logits[label_indices] -= 1
            vars(grad)[f"{layer}_weight"][index] = d_logits @ hidden[rows]
            vars(grad)[f"{layer}_bias"][index] = d_logits.sum(axis=1, keepdims=True)
            d_hidden[rows] += d_logits.T @ weight

    apply_softmax_layer("class", slice(None), slice(None), classes)
    for class_id, (start, stop) in enumerate(
        pairwise(classes.searchsorted(range(_SLOT_GRID_SIZE + 1)))
    ):
        if start < stop:
            apply_softmax_layer("group", class_id, slice(start, stop), group_offsets)

    if len(net.forks) and paths.any():
        paths = paths[order]
        tree_rows = np.flatnonzero(paths)
        tree_rows = tree_rows[np.argsort(paths[tree_rows])]
        path_log_probs, d_tree_hidden = _compute_path_log_probs(
            net, hidden.take(tree_rows, axis=0), paths[tree_rows], grad
        )
        log_probs[tree_rows] += path_log_probs
        if grad is not None:
            d_hidden[tree_rows] += d_tree_hidden

    target_log_probs = np.zeros(targets.shape, hidden.dtype)
    d_states = np.zeros_like(states)
    target_log_probs.flat[order] = log_probs
    if grad is not None:
        d_states.reshape(-1, HIDDEN_SIZE)[order] = d_hidden
    return target_log_probs, d_states


def _compute_path_log_probs(
    net: SimpleNamespace,
    hidden: np.ndarray,
    paths: np.ndarray,
    grad: SimpleNamespace | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the log probability of each root-to-leaf path. `paths` must be sorted.

    If `grad` is given, also store the visited nodes' gradients and return the gradient of `hidden`.
    """
    nodes = paths[:, None] >> np.arange(_max_tree_depth(net), dtype=paths.dtype)[::-1]
    rows = (nodes >> 1) - _N_TREES
    signs = (2 * (nodes & 1) - 1).astype(hidden.dtype)
    # Some paths reach their leaf one level early.
    is_internal = rows < len(net.forks)
    node_weights = net.forks.take(rows, axis=0, mode="clip")
    hidden_with_bias = np.column_stack([hidden, np.ones(len(hidden), hidden.dtype)])
    logits = (node_weights @ hidden_with_bias[:, :, None])[:, :, 0] * signs
    branch_log_probs = (
        np.minimum(logits, 0) - np.log(1 + np.exp(-np.abs(logits)))
    ) * is_internal
    log_probs = branch_log_probs @ np.ones(
        branch_log_probs.shape[1], branch_log_probs.dtype
    )
    if grad is None:
        return log_probs, None

    errors = (np.exp(branch_log_probs) - 1) * signs
    # Row indices ascend in level order, so all visits to the same node are contiguous.
    visited_rows = rows.T.ravel()
    errors_by_level = errors.T.copy()
    is_first = np.diff(visited_rows, prepend=-1) > 0
    inverse = np.cumsum(is_first) - 1
    unique_rows = visited_rows[is_first & is_internal.T.ravel()]
    node_grads = np.zeros((HIDDEN_SIZE + 1, inverse[-1] + 1), hidden.dtype)
    for column_grad, column in zip(node_grads, hidden_with_bias.T.copy()):
        np.add.at(column_grad, inverse, (errors_by_level * column).ravel())
    grad.by_row["forks"] = unique_rows, node_grads.T[: len(unique_rows)].copy()
    return log_probs, (errors[:, None] @ node_weights)[:, 0, :HIDDEN_SIZE]
