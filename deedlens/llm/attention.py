"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not instances. Each instance is encoded, the encodings are pooled with learned
attention weights, and the pooled vector is scored. Bags are passed as one feature matrix of all
instances, plus the number of instances in each bag, which must be at least 1.
"""

from types import SimpleNamespace

import numpy as np

from deedlens.llm.optimizer import Adam, init_weights, sigmoid, get_parameter_views
from deedlens.llm.strings import (
    sizes_to_offsets,
    sizes_to_group_ids,
    sizes_to_positions,
)

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class AttentionNetwork:
    """A bag classifier with an instance encoder, gated attention pooling and a scoring layer."""

    def __init__(
        self, num_features: int, hidden: int = 32, gate: int = 16, seed: int = 0
    ):
        self._shapes = {
            "encoder": (hidden, num_features),
            "encoder_bias": (hidden,),
            "content": (gate, hidden),
            "gate": (gate, hidden),
            "attention": (gate,),
            "output": (hidden,),
            "output_bias": (1,),
        }
        self.weights = init_weights(self._shapes, seed).astype(np.float64)

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> SimpleNamespace:
        """Return per-bag ``score`` in [0, 1], per-instance ``attention`` and layer activations."""
        params = get_parameter_views(self.weights, self._shapes)
        bag_starts = sizes_to_offsets(bag_sizes)[:-1]
        bag_ids = sizes_to_group_ids(bag_sizes)
        encoded = np.tanh(features @ params.encoder.T + params.encoder_bias)
        content = np.tanh(encoded @ params.content.T)
        gate = sigmoid(encoded @ params.gate.T)
        logits = (content * gate) @ params.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = sigmoid(pooled @ params.output + params.output_bias)
        activations = {
            "encoded": encoded,
            "content": content,
            "gate": gate,
            "pooled": pooled,
        }
        return SimpleNamespace(score=score, attention=attention, **activations)

    def gradient(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        flat_grad = np.zeros_like(self.weights)
        params = get_parameter_views(self.weights, self._shapes)
        grads = get_parameter_views(flat_grad, self._shapes)
        outputs = self.forward(features, bag_sizes)
        bag_ids = sizes_to_group_ids(bag_sizes)
        error = (outputs.score - labels) / len(bag_sizes)
        grads.output[:], grads.output_bias[:] = error @ outputs.pooled, error.sum()

        weighted_error = error[bag_ids] * outputs.attention
        d_logits = weighted_error * (
            (outputs.encoded - outputs.pooled[bag_ids]) @ params.output
        )
        grads.attention[:] = d_logits @ (outputs.content * outputs.gate)
        d_gated = np.outer(d_logits, params.attention) * outputs.gate
        d_content = d_gated * (1 - outputs.content**2)
        d_gate = d_gated * outputs.content * (1 - outputs.gate)
        grads.content[:], grads.gate[:] = (
            d_content.T @ outputs.encoded,
            d_gate.T @ outputs.encoded,
        )

        d_encoded = (
            np.outer(weighted_error, params.output)
            + d_content @ params.content
            + d_gate @ params.gate
        )
        d_encoded *= 1 - outputs.encoded**2
        grads.encoder[:], grads.encoder_bias[:] = d_encoded.T @ features, d_encoded.sum(
            axis=0
        )
        return flat_grad

    def fit(
        self,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int = 0,
    ) -> None:
        """Train on random mini-batches of bags, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.weights)
        offsets = sizes_to_offsets(bag_sizes)
        for step in range(steps):
            bags = rng.integers(len(bag_sizes), size=_BATCH_SIZE)
            rows = np.repeat(offsets[bags], bag_sizes[bags]) + sizes_to_positions(
                bag_sizes[bags]
            )
            gradient = self.gradient(features[rows], bag_sizes[bags], labels[bags])
            optimizer.step(
                gradient + _WEIGHT_DECAY * self.weights,
                _LEARNING_RATE * (1 - step / steps),
            )
