"""Gated attention for multiple instance learning, trained on bag-level labels.

Implements Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning".
Inputs are a feature matrix with one row per instance, contiguous by bag, and the size of each bag.
"""

from typing import NamedTuple

import numpy as np

from daybook.llm.shingles import concat_ranges

Weights = dict[str, np.ndarray]

EMBEDDING_SIZE = 24
ATTENTION_SIZE = 12
BATCH_BAGS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``score`` are per bag; the rest are per instance."""

    embedding: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Embed each instance, apply attention pooling per bag, and score the pooled embeddings."""
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    embedding = np.tanh(features @ weights["embed"] + weights["embed_bias"])
    signal = np.tanh(embedding @ weights["signal"])
    gate = _sigmoid(embedding @ weights["gate"])
    attn_logits = (signal * gate) @ weights["attend"]
    exp_logits = np.exp(
        attn_logits
        - np.repeat(np.maximum.reduceat(attn_logits, bag_offsets), bag_sizes)
    )
    attention = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_offsets), bag_sizes
    )
    pooled = np.add.reduceat(attention[:, None] * embedding, bag_offsets)
    score = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return Activations(embedding, signal, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
    embedding, signal, gate, attention, pooled, score = forward(
        weights, features, bag_sizes
    )
    d_logit = (score - labels) / len(labels)
    d_pooled = np.repeat(d_logit, bag_sizes)[:, None] * weights["score"]
    d_attn_logits = attention * (
        d_pooled * (embedding - np.repeat(pooled, bag_sizes, axis=0))
    ).sum(axis=1)
    d_gated = d_attn_logits[:, None] * weights["attend"]
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_embedding = (1 - embedding**2) * (
        attention[:, None] * d_pooled
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    return {
        "embed": features.T @ d_embedding,
        "embed_bias": d_embedding.sum(axis=0),
        "signal": embedding.T @ d_signal,
        "gate": embedding.T @ d_gate,
        "attend": d_attn_logits @ (signal * gate),
        "score": d_logit @ pooled,
        "score_bias": d_logit.sum(keepdims=True),
    }


def fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
) -> Weights:
    """Train with Adam on mini-batches of bags.

    Training is deterministic. With no training bags, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    weights = {
        "embed": rng.normal(0, 0.1, (features.shape[1], EMBEDDING_SIZE)),
        "embed_bias": np.zeros(EMBEDDING_SIZE),
        "signal": rng.normal(0, 0.3, (EMBEDDING_SIZE, ATTENTION_SIZE)),
        "gate": rng.normal(0, 0.3, (EMBEDDING_SIZE, ATTENTION_SIZE)),
        "attend": rng.normal(0, 0.3, ATTENTION_SIZE),
        "score": np.zeros(EMBEDDING_SIZE),
        "score_bias": np.zeros(1),
    }
    if not len(labels):
        return weights

    feature_mean = features.mean(axis=0)
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(labels), size=BATCH_BAGS)
        batch = (
            features[concat_ranges(bag_sizes[bag_indices], bag_offsets[bag_indices])]
            - feature_mean
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, batch, bag_sizes[bag_indices], labels[bag_indices]
        ).items():
            if name == "embed":
                grad += WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    weights["embed_bias"] -= feature_mean @ weights["embed"]
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
