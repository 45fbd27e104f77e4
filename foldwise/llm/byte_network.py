"""A convolutional network over windows of bytes: embedding, filters of several widths, max pooling, softmax."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foldwise.llm.optimiser import Adam

# This byte never occurs in valid UTF-8, so it is safe for padding incomplete windows.
PADDING = 0xFF
EMBEDDING_SIZE = 8
WINDOW_BATCH_SIZE = 32


class ByteCNN:
    """A byte-level CNN whose filters share one kernel matrix, zero-padded to the width of the widest filter."""

    def __init__(
        self, num_classes: int, widths: Sequence[int], filters_per_width: int, seed: int
    ):
        self._random = np.random.default_rng(seed)
        self.reach = max(widths)
        fan_in = np.repeat(widths, filters_per_width) * EMBEDDING_SIZE
        self._in_use = (
            np.arange(self.reach * EMBEDDING_SIZE)[:, None] < fan_in
        ).astype(np.float32)
        self.embedding = self._normal(256, EMBEDDING_SIZE)
        self.kernel = (
            self._normal(*self._in_use.shape)
            * self._in_use
            / np.sqrt(fan_in, dtype=np.float32)
        )
        self.filter_bias = np.zeros(len(fan_in), np.float32)
        self.output = self._normal(len(fan_in), num_classes) / len(fan_in)
        self.output_bias = np.zeros(num_classes, np.float32)

    def _normal(self, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernel,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte n-grams and the filter responses, both indexed by position and window."""
        ngrams = sliding_window_view(windows, self.reach, axis=1).transpose(1, 0, 2)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.kernel))
        return ngrams, (patches @ self.kernel).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window. The last ``reach - 1`` bytes of each serve only as right context."""
        batches = (
            windows[start : start + WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), WINDOW_BATCH_SIZE)
        )
        return self._classify(
            np.vstack([self._responses(batch)[1].max(axis=0) for batch in batches])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        ngrams, responses = self._responses(windows)
        rows = np.arange(len(windows))
        hidden, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        argmax_bytes = ngrams[responses.argmax(axis=0), rows[:, None]]
        argmax_patches = self.embedding.take(argmax_bytes, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_kernel = (
            np.einsum("wft,wf->tf", argmax_patches, grad_pooled) * self._in_use
        )
        grad_patches = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [np.bincount(argmax_bytes.ravel(), grad, 256) for grad in grad_patches.T]
        )
        return [
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, batch_size: int = 96
    ) -> None:
        """Train with Adam, randomly truncating about half the windows per batch to generalise to short texts."""
        optimiser = Adam(self.parameters, rate=0.02, steps=steps)
        length = windows.shape[1]
        for _ in range(steps):
            batch = self._random.integers(len(windows), size=batch_size)
            cutoffs = self._random.integers(
                self.reach, 2 * length, size=(batch_size, 1)
            )
            optimiser.step(
                self.gradients(
                    np.where(np.arange(length) < cutoffs, windows[batch], PADDING),
                    labels[batch],
                )
            )
