"""A convolutional classifier for fixed-length byte windows, implemented in NumPy.

Convolutions of several widths are followed by global max pooling, a ReLU and a softmax layer; see
Kim, "Convolutional Neural Networks for Sentence Classification" (2014). Bytes are one-hot encoded,
so each convolution reduces to a sum of table lookups and needs no multiplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Pads short windows. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Batch size, chosen so that the feature maps fit in the CPU cache.
_WINDOWS_PER_STEP = 64


def pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the windows with all bytes beyond their ``lengths`` replaced by padding."""
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, np.uint8(PADDING)
    )


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Apply an (offset, byte, filter) kernel, returning a (position, window, filter) array."""
    num_positions = len(inputs) - len(kernel) + 1
    output = kernel[0].take(inputs[:num_positions], axis=0)
    for offset in range(1, len(kernel)):
        output += kernel[offset].take(inputs[offset : offset + num_positions], axis=0)
    return output


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with one kernel per filter width, filter biases and a softmax layer."""

    kernels: Sequence[np.ndarray]
    filter_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        num_filters: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        """Initialise a network with small random weights and ``num_filters`` filters per width."""
        kernels = [
            rng.normal(0, 0.1, (w, 256, num_filters)).astype(np.float32) for w in widths
        ]
        num_features = len(widths) * num_filters
        class_weights = rng.normal(0, num_features**-0.5, (num_features, num_classes))
        return cls(
            kernels, np.zeros(num_features), class_weights, np.zeros(num_classes)
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weight and bias arrays."""
        return [*self.kernels, self.filter_bias, self.class_weights, self.class_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of a byte matrix."""
        pooled = np.empty((len(windows), len(self.filter_bias)))
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            inputs = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(k, inputs).max(axis=0) for k in self.kernels]
            )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of the ``parameters``."""
        inputs = np.ascontiguousarray(windows.T, np.intp)
        outputs = [_convolve(kernel, inputs) for kernel in self.kernels]
        features, logit_grads = self._classify(
            np.hstack([out.max(axis=0) for out in outputs])
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = (logit_grads @ self.class_weights.T) * (features > 0)

        # Max pooling propagates the gradient only to the bytes at each filter's argmax position.
        kernel_grads = []
        for kernel, out, grad in zip(
            self.kernels, outputs, np.hsplit(pooled_grads, len(outputs))
        ):
            width, _, num_filters = kernel.shape
            offsets = np.arange(width)[:, None, None]
            argmax_bytes = inputs[
                out.argmax(axis=0) + offsets, np.arange(len(windows))[:, None]
            ]
            flat_indices = (offsets * 256 + argmax_bytes) * num_filters + np.arange(
                num_filters
            )
            sums = np.bincount(
                flat_indices.ravel(), np.tile(grad.ravel(), width), kernel.size
            )
            kernel_grads.append(sums.reshape(kernel.shape).astype(kernel.dtype))
        return [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        num_steps: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Train the weights in place with Adam, decaying the learning rate linearly to zero.

        About half the windows in each batch are truncated so the network also learns short texts.
        """
        first_moments = [np.zeros_like(param) for param in self.parameters]
        second_moments = [np.zeros_like(param) for param in self.parameters]
        for step in range(1, num_steps + 1):
            batch = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
            lengths = rng.integers(4, 2 * windows.shape[1] + 4, size=len(batch))
            grads = self.gradients(pad_windows(windows[batch], lengths), labels[batch])
            step_size = learning_rate * (1 - (step - 1) / num_steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, m, v in zip(
                self.parameters, grads, first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.class_weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
