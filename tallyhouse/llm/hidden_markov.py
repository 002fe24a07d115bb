"""Hidden Markov model forward-backward passes, vectorized over all sequences in a chunk."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM probabilities: `initial[state]`, `transition[from, to]` and `emission[symbol, state]`.

    Sequence `i` is passed as `symbols[offsets[i]:offsets[i + 1]]` and must not be empty.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(
        cls, frequencies: np.ndarray, n_states: int, seed: int = 0
    ) -> "HiddenMarkov":
        """Initialize a model for training by randomly perturbing the symbol frequencies per state.

        Self-transition probabilities start high, so that states specialize on whole passages
        within a few iterations.
        """
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(frequencies), n_states)
        )
        transition = np.eye(n_states) + 0.02 / n_states
        emission = frequencies[:, None] * noise
        return cls.from_counts(
            np.vstack([np.ones(n_states), transition, emission]), smoothing=0
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, smoothing: float) -> "HiddenMarkov":
        """Build the maximum-likelihood model from `expected_counts`, with additive `smoothing`."""
        (initial,), transition, emission = np.split(
            counts + smoothing, [1, 1 + counts.shape[1]]
        )
        return cls(
            initial / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        longest_first = np.argsort(-np.diff(offsets))
        log_likelihoods = np.zeros(len(longest_first))
        for _, _, _, scale in self._forward(symbols, offsets, longest_first):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(longest_first)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the Baum-Welch expected counts, with one column per state.

        The first row holds the initial counts, followed by one row of transition counts per source
        state and one row of emission counts per symbol.
        """
        steps = list(self._forward(symbols, offsets, np.argsort(-np.diff(offsets))))
        transition_weights = np.zeros_like(self.transition)
        next_weighted_beta = np.empty((0, len(self.initial)))
        for _, emission_probs, alpha, scale in reversed(steps):
            n_continuing = len(next_weighted_beta)
            transition_weights += alpha[:n_continuing].T @ next_weighted_beta
            beta = next_weighted_beta @ self.transition.T
            alpha[:n_continuing] *= beta
            emission_probs[:n_continuing] *= beta
            next_weighted_beta = emission_probs / scale[:, None]
        observations = np.concatenate([step[0] for step in steps], dtype=np.intp)
        posteriors = np.concatenate([step[2].T for step in steps], axis=1)
        emission_counts = [
            np.bincount(observations, weights, len(self.emission))
            for weights in posteriors
        ]
        initial_counts = steps[0][2].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, offsets: np.ndarray, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (observations, emission_probs, alpha, scale) for the active sequences at each step.

        The forward probabilities `alpha` are normalized to sum to one to prevent underflow. The
        scale is the probability of the current symbol given all preceding symbols.
        """
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first]
        prior = np.tile(self.initial, (len(starts), 1))
        ones = np.ones_like(self.initial)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            observations = symbols[step:].take(starts[:n_active])
            emission_probs = self.emission.take(observations, axis=0)
            alpha = prior[:n_active] * emission_probs
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            prior = alpha.dot(self.transition)
            yield observations, emission_probs, alpha, scale
