"""A tree-structured conditional random field, with exact inference by sum-product message passing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from tallywick.llm.training import Adam


@dataclass(frozen=True)
class Trees:
    """A batch of trees stored as per-node arrays: parent index, depth, parent edge kind and feature IDs."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``unary[feature, state]`` and ``pairwise[edge kind, parent state, child state]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return the state marginals of each node and the joint marginals of each parent-child pair.

        The upward pass sends messages one level at a time across all trees. Each root's belief is
        then its marginal, and the downward pass derives each child's marginal from its parent's.
        """
        by_depth = np.argsort(trees.depths, kind="stable")
        levels = np.split(
            by_depth, np.flatnonzero(np.diff(trees.depths[by_depth])) + 1
        )[1:]
        beliefs = sum(self.unary[feature_ids] for feature_ids in trees.features.T)
        edge_probs = np.zeros((len(beliefs), *self.pairwise.shape[1:]))
        for nodes in reversed(levels):
            edge_probs[nodes], messages = _softmax_with_logsumexp(
                self.pairwise[trees.edge_kinds[nodes]] + beliefs[nodes, None, :]
            )
            np.add.at(beliefs, trees.parents[nodes], messages)
        node_probs, _ = _softmax_with_logsumexp(beliefs)
        for nodes in levels:
            edge_probs[nodes] *= node_probs[trees.parents[nodes], :, None]
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return node_probs, edge_probs

    def fit(
        self,
        batches: Sequence[tuple[Trees, np.ndarray]],
        steps: int,
        rate: float,
        decay: float,
    ) -> None:
        """Maximize the log-likelihood of the given states in place. The gradient is observed minus expected counts."""
        optimizer = Adam((self.unary, self.pairwise), (rate, rate), steps)
        for trees, states in islice(cycle(batches), steps):
            node_grad, edge_grad = self.marginals(trees)
            children = np.flatnonzero(trees.depths > 0)
            node_grad[np.arange(len(states)), states] -= 1
            edge_grad[children, states[trees.parents[children]], states[children]] -= 1
            feature_grads = np.repeat(node_grad.T, trees.features.shape[1], axis=1)
            unary_grad = np.stack(
                [
                    np.bincount(trees.features.ravel(), grad, len(self.unary))
                    for grad in feature_grads
                ],
                axis=1,
            )
            pairwise_grad = np.stack(
                [
                    edge_grad[trees.edge_kinds == kind].sum(axis=0)
                    for kind in range(len(self.pairwise))
                ]
            )
            num_trees = len(states) - len(children)
            optimizer.step(
                unary_grad / num_trees + decay * self.unary,
                pairwise_grad / num_trees + decay * self.pairwise,
            )


def _softmax_with_logsumexp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``logits`` along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    exp_logits = np.exp(logits - max_logit)
    total = exp_logits.sum(axis=-1, keepdims=True)
    return exp_logits / total, (max_logit + np.log(total))[..., 0]
