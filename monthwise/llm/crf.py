"""A linear-chain conditional random field with two labels: 0 for boilerplate and 1 for content."""

from dataclasses import dataclass

import numpy as np

from monthwise.llm.batches import lengths_to_offsets
from monthwise.llm.logistic import sigmoid

TRAINING_STEPS = 200


@dataclass(frozen=True)
class LineChain:
    """CRF that scores a labeling as its content lines' weighted features minus transition costs.

    ``leave`` is the content-to-boilerplate transition cost, and ``enter`` is the reverse.
    """

    weights: tuple[float, ...]
    leave: float = 1.0
    enter: float = 1.0

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on consecutive sequences of lines. Ties resolve to content.

        With two labels, only the score margin of content over boilerplate needs to be tracked.
        """
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [True] * len(margins)
        leave_cost = self.leave
        enter_cost = self.enter
        offsets = lengths_to_offsets(lengths[lengths > 0]).tolist()
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            for line in range(start + 1, stop):
                prev_margin = margins[line - 1]
                margins[line] += max(prev_margin, -enter_cost) - max(
                    prev_margin - leave_cost, 0.0
                )
            is_content = labels[stop - 1] = margins[stop - 1] >= 0
            for line in range(stop - 2, start - 1, -1):
                is_content = labels[line] = margins[line] >= (
                    -enter_cost if is_content else leave_cost
                )
        return np.array(labels, bool)

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        prior_strength: float = 1.0,
    ) -> "LineChain":
        """Return the MAP model for labeled sequences, with a Gaussian prior centered on this model.

        Uses resilient propagation (Rprop). The log-likelihood gradient is the observed minus the
        expected feature counts.
        """
        prior = np.array([*self.weights, self.leave, self.enter])
        starts = lengths_to_offsets(lengths)[:-1]
        lines_by_position = [
            starts[lengths > pos] + pos for pos in range(1, lengths.max(initial=0))
        ]
        non_first_lines = np.concatenate([np.zeros(0, int), *lines_by_position])
        transitions = labels[non_first_lines].astype(int) - labels[non_first_lines - 1]
        observed = np.array(
            [*labels @ features, -np.sum(transitions < 0), -np.sum(transitions > 0)]
        )

        params = prior.copy()
        step_sizes = np.full(len(prior), 0.1)
        prev_sign = np.zeros(len(prior))
        for _ in range(TRAINING_STEPS):
            expected = _expected_counts(
                params, features, lines_by_position, non_first_lines
            )
            grad_sign = np.sign(observed - expected - prior_strength * (params - prior))
            sign_product = grad_sign * prev_sign
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1,
            )
            prev_sign = np.where(sign_product < 0, 0, grad_sign)
            params += prev_sign * step_sizes
        return LineChain(tuple(params[:-2].tolist()), *params[-2:].tolist())


def _expected_counts(
    params: np.ndarray,
    features: np.ndarray,
    lines_by_position: list[np.ndarray],
    non_first_lines: np.ndarray,
) -> np.ndarray:
    """Compute expected feature counts with the forward-backward algorithm on log-odds.

    ``lines_by_position`` holds the indices of all second lines, then all third lines, and so on.
    """
    leave_cost, enter_cost = params[-2:]
    emissions = features @ params[:-2]
    forward = emissions.copy()
    backward = emissions.copy()
    for lines in lines_by_position:
        alpha = forward[lines - 1]
        forward[lines] += np.logaddexp(alpha, -enter_cost) - np.logaddexp(
            alpha - leave_cost, 0
        )
    for lines in reversed(lines_by_position):
        beta = backward[lines]
        backward[lines - 1] += np.logaddexp(beta, -leave_cost) - np.logaddexp(
            beta - enter_cost, 0
        )
    alpha = forward[non_first_lines - 1]
    beta = backward[non_first_lines]
    pair_scores = np.stack(
        [
            alpha - leave_cost,
            beta - enter_cost,
            alpha + beta,
            np.zeros(len(non_first_lines)),
        ]
    )
    transition_counts = np.exp(pair_scores[:2] - np.logaddexp.reduce(pair_scores)).sum(
        axis=1
    )
    return np.array(
        [*sigmoid(forward + backward - emissions) @ features, *-transition_counts]
    )
