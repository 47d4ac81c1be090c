"""Tree-structured conditional random field with feature-based node potentials and parent-child edge potentials."""

from dataclasses import dataclass

import numpy as np

from reeltrack.llm.adam import Adam
from reeltrack.llm.html.dom import TEXT, Forest
from reeltrack.llm.html.features import node_features

# A wrapper is a layout element that contains both article content and boilerplate.
WRAPPER, CONTENT, BOILERPLATE = range(3)
_NUM_STATES = 3


@dataclass(frozen=True)
class TreeCrf:
    """Tree CRF with log potentials ``weights[feature, state]`` and ``edges[parent_state, child_state]``."""

    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, steps: int = 250, l2_penalty: float = 0.5
    ) -> "TreeCrf":
        """Fit the model to a labelled forest by maximising the L2-regularised log-likelihood.

        The regularisation term is ``l2_penalty`` times half the sum of squared parameters. The log-likelihood gradient
        is the observed counts minus the expected counts under the marginals.
        """
        features = node_features(forest)
        targets = np.eye(_NUM_STATES, dtype=np.float32)[labelled_states(forest)]
        children = np.flatnonzero(forest.parent >= 0)
        observed_edges = targets[forest.parent[children]].T @ targets[children]
        model = cls(
            np.zeros((features.shape[1], _NUM_STATES), np.float32),
            np.zeros((_NUM_STATES, _NUM_STATES), np.float32),
        )
        optimiser = Adam([model.weights, model.edges], rate=0.3, steps=steps)
        for _ in range(steps):
            marginals, expected_edges = sum_product(
                forest, features @ model.weights, model.edges
            )
            weight_grad = features.T @ (marginals.astype(np.float32) - targets)
            edge_grad = expected_edges - observed_edges
            optimiser.descend(
                [
                    weight_grad + l2_penalty * model.weights,
                    edge_grad + l2_penalty * model.edges,
                ]
            )
        return model

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being article content, given its whole page."""
        marginals, _ = sum_product(
            forest, node_features(forest) @ self.weights, self.edges
        )
        return marginals[:, CONTENT]


def labelled_states(forest: Forest) -> np.ndarray:
    """Map node labels to states, treating unlabelled elements as wrappers and unlabelled text as boilerplate."""
    default_states = np.where(np.array(forest.tag) == TEXT, BOILERPLATE, WRAPPER)
    labels = np.array(forest.label, object)
    return np.select(
        [labels == "content", labels == "boilerplate"],
        [CONTENT, BOILERPLATE],
        default_states,
    )


def sum_product(
    forest: Forest, node_scores: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact node marginals and the expected edge count for each pair of states.

    Belief propagation runs from the leaves to the roots and back, vectorised over all nodes at each depth.
    """
    edge_potentials = np.exp(edge_scores.astype(float))
    # Put states on the first axis to speed up sums over them.
    log_beliefs = np.array(node_scores.T, float, order="C")
    upward_pass = []
    for nodes in reversed(forest.levels):
        child_beliefs = _stable_exp(log_beliefs[:, nodes])
        messages = edge_potentials @ child_beliefs
        for state in range(len(edge_scores)):
            np.add.at(log_beliefs[state], forest.parent[nodes], np.log(messages[state]))
        upward_pass.append((nodes, child_beliefs, messages))

    root_beliefs = _stable_exp(log_beliefs[:, forest.roots])
    marginals = np.empty_like(log_beliefs)
    expected_edges = np.zeros_like(edge_potentials)
    marginals[:, forest.roots] = root_beliefs / root_beliefs.sum(axis=0)
    for nodes, child_beliefs, messages in reversed(upward_pass):
        parent_messages = marginals[:, forest.parent[nodes]] / messages
        marginals[:, nodes] = child_beliefs * (edge_potentials.T @ parent_messages)
        expected_edges += edge_potentials * (parent_messages @ child_beliefs.T)
    return marginals.T, expected_edges


def _stable_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(log_values - log_values.max(axis=0))
