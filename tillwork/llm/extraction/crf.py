"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over named features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from tillwork.llm.batches import lengths_to_offsets
from tillwork.llm.chains import SequenceBatch, HmmWeights

FeatureSequences = Sequence[Sequence[tuple[str, ...]]]


@dataclass(frozen=True)
class RandomField:
    """A CRF model. ``scores`` has one column per label, and rows for the start state, each previous label and each feature."""

    features: dict[str, int]
    scores: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: FeatureSequences,
        labels: Sequence[int],
        n_labels: int,
        penalty: float = 2.0,
        steps: int = 120,
        margins: np.ndarray | None = None,
    ) -> "RandomField":
        """Maximize the log-likelihood of ``labels`` with Adam, using L2 regularization of strength ``penalty``.

        ``margins[true, predicted]`` is a cost added to each incorrect label's score on every item during training
        (softmax-margin; Gimpel and Smith, 2010). This forces each item's own features to support its label, which
        keeps a long run of items from flipping to the wrong label together.
        """
        feature_names = sorted(
            {name for items in sequences for item in items for name in item}
        )
        model = cls(
            {name: row for row, name in enumerate(feature_names)},
            np.zeros((1 + n_labels + len(feature_names), n_labels)),
        )
        symbol_ids, lengths, feature_matrix = model._encode(sequences)
        labeled_symbols, symbol_ids = np.unique(
            symbol_ids * n_labels + labels, return_inverse=True
        )
        feature_matrix = feature_matrix[labeled_symbols // n_labels]
        batch = SequenceBatch(symbol_ids, lengths)
        margin_costs = 0 if margins is None else margins[labeled_symbols % n_labels]

        observed_counts = np.zeros((1 + n_labels + len(feature_matrix), n_labels))
        previous_labels = np.roll(labels, 1)
        previous_labels[lengths_to_offsets(lengths)[:-1][lengths > 0]] = -1
        np.add.at(observed_counts, (1 + previous_labels, labels), 1)
        np.add.at(observed_counts, (1 + n_labels + symbol_ids, labels), 1)

        first_moment = np.zeros_like(model.scores)
        second_moment = np.zeros_like(model.scores)
        for step in range(1, steps + 1):
            residuals = observed_counts - np.vstack(
                batch.expected_counts(model._weights(feature_matrix, margin_costs))
            )
            transition_grad, emission_grad = np.split(residuals, [1 + n_labels])
            gradient = (
                np.vstack(
                    [
                        transition_grad,
                        feature_matrix.T @ emission_grad.astype(np.float32),
                    ]
                )
                - penalty * model.scores
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            model.scores[:] += (
                0.2
                * (1 - step / steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return model

    def decode(self, sequences: FeatureSequences) -> np.ndarray:
        """Return the Viterbi labels of all items as one flat array. Features not seen in training are ignored."""
        symbol_ids, lengths, feature_matrix = self._encode(sequences)
        return SequenceBatch(symbol_ids, lengths).best_paths(
            self._weights(feature_matrix)
        )

    def _encode(
        self, sequences: FeatureSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each distinct feature tuple as a symbol.

        Return the symbol id of each item, the sequence lengths, and a binary symbol-by-feature matrix.
        """
        vocabulary: dict[tuple[str, ...], int] = {}
        symbol_ids = [
            vocabulary.setdefault(item, len(vocabulary))
            for item in chain.from_iterable(sequences)
        ]
        feature_matrix = np.zeros((len(vocabulary), len(self.features)), np.float32)
        for row, item in zip(feature_matrix, vocabulary):
            row[[self.features[name] for name in item if name in self.features]] = 1
        return (
            np.array(symbol_ids, np.intp),
            np.array([len(items) for items in sequences], np.intp),
            feature_matrix,
        )

    def _weights(
        self, feature_matrix: np.ndarray, margin_costs: np.ndarray | float = 0
    ) -> HmmWeights:
        transitions, feature_weights = np.split(self.scores, [1 + self.scores.shape[1]])
        emissions = (feature_matrix @ feature_weights.astype(np.float32)).astype(
            float
        ) + margin_costs
        return HmmWeights(
            np.exp(transitions[0]),
            np.exp(transitions[1:]),
            np.exp(emissions - emissions.max(axis=1, keepdims=True)),
        )
