"""A log-bilinear model of symbol sequences, trained with noise-contrastive estimation (NCE).

See A. Mnih and Y. W. Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The embeddings of the context symbols are multiplied by position-specific matrices
and summed into a predicted vector. A symbol's logit is the dot product of that vector with the
symbol's output embedding, plus a bias.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_NOISE_SYMBOLS, _RATE = 16, 0.1
_LOGIT_BATCH_SIZE = 1 << 16
_CONTEXT_CACHE_SIZE = (1 << 20) + 7


@dataclass(frozen=True)
class LogBilinear:
    """The parameters of a log-bilinear model.

    ``inputs`` and ``outputs`` are embedding tables with one row per symbol. ``positions`` stacks
    the weight matrices of the context positions.
    """

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, context_size: int, n_dimensions: int
    ) -> "LogBilinear":
        """Initialize a model that predicts the unigram ``frequencies`` regardless of context."""
        shape = (len(frequencies), n_dimensions)
        return cls(
            np.random.default_rng(0).normal(0, 0.1, shape).astype(np.float32),
            np.tile(np.eye(n_dimensions, dtype=np.float32), (context_size, 1)),
            np.zeros(shape, np.float32),
            np.log(frequencies).astype(np.float32),
        )

    @property
    def context(self) -> int:
        return len(self.positions) // self.inputs.shape[1]

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in vars(self).values()])

    def with_values(self, flat_params: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with its parameters copied from ``flat_params``."""
        shapes = [array.shape for array in vars(self).values()]
        parts = np.split(
            flat_params.astype(np.float32),
            np.cumsum([np.prod(shape) for shape in shapes]),
        )
        return LogBilinear(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        return self._stacked(contexts) @ self.positions

    def log_normalisers(self, predicted: np.ndarray) -> np.ndarray:
        """Compute the log-sum-exp of all symbols' logits using batched matrix products.

        NCE keeps the sums close to 1, so overflow is rare; affected rows are recomputed stably.
        """
        outputs_base2 = np.ascontiguousarray(self.outputs.T / math.log(2))
        exp_biases = np.exp(self.biases)
        totals = np.empty(len(predicted))
        batch_size = max(1, _LOGIT_BATCH_SIZE // len(exp_biases))
        with np.errstate(all="ignore"):
            for start in range(0, len(predicted), batch_size):
                exponents = predicted[start : start + batch_size] @ outputs_base2
                totals[start : start + batch_size] = (
                    np.exp2(exponents, out=exponents) @ exp_biases
                )
            log_totals = np.log(totals)
        for row in np.flatnonzero(~np.isfinite(log_totals)):
            log_totals[row] = np.logaddexp.reduce(
                self.outputs @ predicted[row] + self.biases
            )
        return log_totals

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_probs: np.ndarray,
        accumulators: "LogBilinear",
        rng: np.random.Generator,
        batch_size: int,
    ) -> None:
        """Run one in-place AdaGrad pass on the NCE loss, sampling negatives from ``noise_probs``.

        ``accumulators`` holds the running sums of squared gradients. Negatives are shared within a
        mini-batch, so their logits take a single matrix product.
        """
        order = rng.permutation(len(targets))
        batches = np.array_split(order, -(-len(order) // batch_size))
        noise_samples = rng.choice(
            len(noise_probs), (len(batches), _NOISE_SYMBOLS), p=noise_probs
        )
        log_expected = np.log(_NOISE_SYMBOLS * noise_probs).astype(np.float32)
        for batch, negatives in zip(batches, noise_samples):
            gradients = self.gradients(
                contexts[batch], targets[batch], negatives, log_expected
            )
            for name, (rows, gradient) in gradients.items():
                sum_squares = getattr(accumulators, name)[rows] + gradient * gradient
                getattr(accumulators, name)[rows] = sum_squares
                getattr(self, name)[rows] -= _RATE * gradient / np.sqrt(sum_squares)

    def gradients(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        negatives: np.ndarray,
        log_expected: np.ndarray,
    ) -> dict[str, tuple]:
        """Return the sparse gradient of the NCE loss for each parameter, as (rows, gradient).

        ``log_expected`` is the log of each symbol's expected count among the ``negatives``.
        """
        context_emb = self._stacked(contexts)
        predicted = context_emb @ self.positions
        target_emb = self.outputs.take(targets, 0)
        noise_emb = self.outputs.take(negatives, 0)
        offsets = self.biases - log_expected
        target_errors = (
            _sigmoid(np.einsum("ij,ij->i", predicted, target_emb) + offsets[targets])
            - 1
        )
        noise_errors = _sigmoid(predicted @ noise_emb.T + offsets[negatives])
        predicted_grads = target_errors[:, None] * target_emb + noise_errors @ noise_emb
        augmented = np.column_stack([predicted, np.ones(len(targets), np.float32)])
        output_grads = np.vstack(
            [target_errors[:, None] * augmented, noise_errors.T @ augmented]
        )
        output_rows, grad_sums = _sum_rows_by_symbol(
            np.concatenate([targets, negatives]), output_grads
        )
        input_grads = (predicted_grads @ self.positions.T).reshape(contexts.size, -1)
        return {
            "inputs": _sum_rows_by_symbol(contexts.ravel(), input_grads),
            "positions": (slice(None), context_emb.T @ predicted_grads),
            "outputs": (output_rows, grad_sums[:, :-1]),
            "biases": (output_rows, grad_sums[:, -1]),
        }

    def _stacked(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


class Predictor:
    """Runs inference with a trained network, caching the log normalisers of recent contexts."""

    def __init__(self, network: LogBilinear):
        self._network = network
        self._contexts = np.full((_CONTEXT_CACHE_SIZE, network.context), -1, np.int32)
        self._normalisers = np.zeros(_CONTEXT_CACHE_SIZE)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability, normalised over all symbols."""
        network = self._network
        context_ids, slots = np.zeros((2, len(targets)), np.int64)
        for column in contexts.T:
            encoded = pa.array(
                context_ids * len(network.biases) + column
            ).dictionary_encode()
            context_ids = encoded.indices.to_numpy().astype(np.int64)
            slots = slots * len(network.biases) + column
        distinct_rows = np.zeros(context_ids.max() + 1, np.int64)
        distinct_rows[context_ids] = np.arange(len(context_ids))
        distinct = contexts.take(distinct_rows, 0)
        slots = slots[distinct_rows] % _CONTEXT_CACHE_SIZE

        predicted = network.predicted(distinct)
        normalisers = self._normalisers[slots]
        misses = np.flatnonzero((self._contexts.take(slots, 0) != distinct).any(axis=1))
        normalisers[misses] = network.log_normalisers(predicted.take(misses, 0))
        self._contexts[slots[misses]], self._normalisers[slots[misses]] = (
            distinct[misses],
            normalisers[misses],
        )
        dot_products = np.einsum(
            "ij,ij->i", predicted.take(context_ids, 0), network.outputs.take(targets, 0)
        )
        return dot_products + network.biases[targets] - normalisers[context_ids]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_rows_by_symbol(
    symbols: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by symbol; return the distinct symbols and their sums."""
    symbols = symbols.astype(np.intp)
    distinct_symbols = np.flatnonzero(np.bincount(symbols))
    sums = [
        np.bincount(symbols, column) for column in values.T.astype(float, order="C")
    ]
    return distinct_symbols, np.array(sums, values.dtype).T[distinct_symbols]
