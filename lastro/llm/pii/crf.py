"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a text into segments: entities of up to `MAX_TOKENS` tokens, and single non-entity tokens. Its
score is the sum of its entity feature weights and label transition weights. Dynamic programming over bounded-length
segments computes the partition function for training, and jointly decodes the best entity boundaries and kinds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import itemgetter

import numpy as np

from lastro.llm.batches import counts_to_offsets
from lastro.llm.pii.patterns import Span
from lastro.llm.pii.segments import FEATURE_BITS, MAX_TOKENS, TokenizedText

NUM_FEATURES = 1 << FEATURE_BITS
OUTSIDE_LABEL = 0

LINES_PER_STEP = 16
LEARNING_RATE = 0.4
# Initialize with a prior that entities are rare, so the first training steps are not spent learning that.
INITIAL_ENTRY_WEIGHT = -7.0
# Upper bounds are summed in float32. This tolerance is well above their rounding error.
BOUND_SLACK = 0.01

# A line of text and all of its entity spans.
Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SemiCrf:
    """Semi-Markov CRF model. Label 0 is `OUTSIDE_LABEL`, followed by one label per entry in `kinds`.

    `weights` has one column per label. It has one row per hashed feature, followed by one transition row per source
    label.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, kinds: Sequence[str]) -> SemiCrf:
        return cls(
            tuple(kinds),
            np.zeros((NUM_FEATURES + len(kinds) + 1, len(kinds) + 1), np.float32),
        )

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[NUM_FEATURES:].astype(np.float64)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each candidate segment for each label. `OUTSIDE_LABEL` is masked; it applies only to single tokens."""
        scores = np.zeros((len(features), len(self.kinds) + 1))
        for column in features.T:
            scores += self.weights[column]
        scores[:, OUTSIDE_LABEL] = -np.inf
        return scores

    def contenders(
        self, tokens: TokenizedText
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (start token, length, label, score) for each segment that could outscore labelling it as outside.

        A segment's score is the sum of its start, form and end feature scores. Taking the best label for the form
        and for each other feature gives an upper bound, so pruned segments cannot be part of an optimal labelling.
        Forms are computed only once per distinct token window.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
            transitions - transitions[[OUTSIDE_LABEL]]
        ).max(axis=1)
        start_features = tokens.opening()
        end_features = tokens.closing()
        start_bounds = self._bound(start_features) + BOUND_SLACK
        end_bounds = np.pad(self._bound(end_features), (0, MAX_TOKENS))
        window_ids, window_starts = tokens.stretches()
        for length, positions, form_ids, features in tokens.forms(window_starts):
            form_bounds = _max_entity_score(
                self._part(features) + max_gain.astype(np.float32)
            )
            # Windows that start no candidate of this length map to a sentinel form, which is always pruned.
            window_to_form = np.full(len(window_starts), len(features))
            window_to_form[window_ids[positions]] = form_ids
            window_bounds = np.append(form_bounds, np.float32(-np.inf))[window_to_form]
            starts = np.flatnonzero(
                start_bounds
                + window_bounds[window_ids]
                + end_bounds[length - 1 :][: len(tokens)]
                > 0
            )
            if not len(starts):
                continue
            form_features = features[window_to_form[window_ids[starts]]]
            scores = self.scores(
                np.hstack(
                    [
                        form_features,
                        start_features[starts],
                        end_features[starts + length - 1],
                    ]
                )
            )
            for segment, label in np.argwhere(scores + max_gain > 0).tolist():
                yield int(starts[segment]), length, label, scores[segment, label]

    def decode(self, tokens: TokenizedText) -> list[Span]:
        """Return the entity spans of the highest-scoring labelling, using Viterbi decoding.

        Outside tokens score 0, so only the segments yielded by `contenders` need to be visited.
        """
        transitions = self.transitions
        segments_by_start = defaultdict(list)
        for start, length, label, score in self.contenders(tokens):
            segments_by_start[start].append((length, label, score))

        # A path is (score, last label, entities), with the entities stored as a linked list in reverse order.
        outside_path = (0.0, OUTSIDE_LABEL, None)
        paths_by_end = defaultdict(list)
        for pos in sorted(
            {
                *segments_by_start,
                *(
                    start + seg[0]
                    for start, segs in segments_by_start.items()
                    for seg in segs
                ),
            }
        ):
            paths = [outside_path, *paths_by_end.pop(pos, ())]
            for length, label, score in segments_by_start.get(pos, ()):
                path_score, _, entities = _viterbi_step(paths, label, transitions)
                paths_by_end[pos + length].append(
                    (
                        path_score + score,
                        label,
                        ((self.kinds[label - 1], pos, length), entities),
                    )
                )
            outside_path = _viterbi_step(paths, OUTSIDE_LABEL, transitions)

        spans, entities = [], outside_path[2]
        while entities:
            entity, entities = entities
            spans.append(tokens.span(*entity))
        return spans[::-1]

    def _part(self, features: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(features), len(self.kinds) + 1), np.float32)
        for column in features.T:
            sums += self.weights.take(column, axis=0)
        return sums

    @cached_property
    def _best_weights(self) -> np.ndarray:
        """Each feature's maximum weight over entity labels. Cached, so weights must not change once decoding starts."""
        return self.weights[:NUM_FEATURES, OUTSIDE_LABEL + 1 :].max(
            axis=1, initial=-np.inf
        )

    def _bound(self, features: np.ndarray) -> np.ndarray:
        """Return an upper bound on each feature row's contribution to any entity score."""
        return sum(self._best_weights.take(column) for column in features.T)


def fit(examples: Sequence[Example], kinds: Sequence[str], epochs: int) -> SemiCrf:
    """Train a model by maximizing the conditional likelihood of the examples with AdaGrad."""
    model = SemiCrf.untrained(kinds)
    model.weights[NUM_FEATURES:, OUTSIDE_LABEL + 1 :] = INITIAL_ENTRY_WEIGHT
    lattices = [
        Lattice(examples[i : i + LINES_PER_STEP], kinds)
        for i in range(0, len(examples), LINES_PER_STEP)
    ]
    squared_grad_sum = np.full_like(model.weights, 0.1)
    for lattice in lattices * epochs:
        _, rows, gradient = lattice.loss_and_gradient(model)
        squared_grad_sum[rows] += gradient**2
        model.weights[rows] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[rows])
        )
    return model


class Lattice:
    """The candidate segments and ground-truth labels for a mini-batch of examples.

    Entities that are not valid candidates are labelled as outside, since the model could never predict them. These
    are entities that exceed `MAX_TOKENS` tokens, end with punctuation, or start with punctuation other than a plus
    sign or an opening parenthesis.
    """

    def __init__(self, examples: Sequence[Example], kinds: Sequence[str]) -> None:
        tokens = TokenizedText("\n".join(["", *(line for line, _ in examples), ""]))
        offsets = counts_to_offsets([len(line) + 1 for line, _ in examples]) + 1
        lengths, starts, features = zip(*tokens.candidates(), strict=True)
        self.counts = np.repeat(lengths, list(map(len, starts)))
        starts = np.concatenate(starts)
        self.features = np.concatenate(features)
        self.rows, self.row_of_feature = np.unique(
            self.features.ravel(), return_inverse=True
        )
        line_starts = np.searchsorted(tokens.starts, offsets)
        self.lines = np.searchsorted(line_starts, starts, "right") - 1
        self.places = starts - line_starts[self.lines]
        self.shape = len(examples), int(np.diff(line_starts).max()), len(kinds) + 1

        self.truth = np.zeros((len(starts), len(kinds) + 1))
        self.true_moves = np.zeros((len(kinds) + 1,) * 2)
        labels = np.full(len(tokens), OUTSIDE_LABEL)
        is_segment_start = np.ones(len(tokens), bool)
        for offset, (_, spans) in zip(offsets, examples, strict=False):
            for kind, start, end in spans:
                first, length = tokens.locate(Span(kind, offset + start, offset + end))
                segment_mask = (starts == first) & (self.counts == length)
                if segment_mask.any() and not labels[first : first + length].any():
                    labels[first : first + length] = label = kinds.index(kind) + 1
                    (
                        self.truth[segment_mask, label],
                        is_segment_start[first + 1 : first + length],
                    ) = (1, False)
        np.add.at(
            self.true_moves,
            (labels[is_segment_start][:-1], labels[is_segment_start][1:]),
            1,
        )

    def loss_and_gradient(self, model: SemiCrf) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood, the indices of the weight rows it depends on, and their gradient."""
        (n_lines, max_len, n_labels), transitions, scores = (
            self.shape,
            model.transitions,
            model.scores(self.features),
        )
        # Shorter lines are padded with outside tokens, which score 0.
        segment_scores = np.full((n_lines, max_len, MAX_TOKENS, n_labels), -np.inf)
        segment_scores[self.lines, self.places, self.counts - 1] = scores
        segment_scores[:, :, 0, OUTSIDE_LABEL] = 0

        # Forward-backward in log space: alpha sums over the labellings before a position, beta over those after it.
        # The `_end` and `_start` arrays are indexed by the label that ends or starts at that position.
        alpha_end, beta_end = np.full(
            (2, n_lines, max_len + MAX_TOKENS, n_labels), -np.inf
        )
        alpha_start, beta_start = np.empty((2, *self.shape))
        alpha_end[:, 0, OUTSIDE_LABEL] = beta_end[:, max_len] = 0
        for pos in range(max_len):
            alpha_start[:, pos] = _logsumexp(
                alpha_end[:, pos, :, None] + transitions, 1
            )
            lookback = np.arange(min(pos + 1, MAX_TOKENS))
            alpha_end[:, pos + 1] = _logsumexp(
                alpha_start[:, pos - lookback]
                + segment_scores[:, pos - lookback, lookback],
                1,
            )
        for pos in reversed(range(max_len)):
            beta_start[:, pos] = _logsumexp(
                segment_scores[:, pos] + beta_end[:, pos + 1 : pos + 1 + MAX_TOKENS], 1
            )
            beta_end[:, pos] = _logsumexp(transitions + beta_start[:, pos, None], 2)
        log_z = beta_end[:, 0, OUTSIDE_LABEL]

        context_scores = (
            alpha_start[self.lines, self.places]
            + beta_end[self.lines, self.places + self.counts]
        )
        errors = np.repeat(
            np.exp(context_scores + scores - log_z[self.lines, None]) - self.truth,
            self.features.shape[1],
            0,
        )
        feature_grad = np.stack(
            [
                np.bincount(self.row_of_feature, column, len(self.rows))
                for column in errors.T
            ],
            1,
        )
        transition_log_probs = (
            alpha_end[:, :max_len, :, None]
            + transitions
            + beta_start[:, :, None]
            - log_z[:, None, None, None]
        )
        transition_grad = (
            np.exp(transition_log_probs).sum(axis=(0, 1)) - self.true_moves
        )
        transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        loss = (
            log_z.sum()
            - scores[self.truth > 0].sum()
            - (transitions * self.true_moves).sum()
        )
        return (
            loss,
            np.concatenate([self.rows, NUM_FEATURES + np.arange(n_labels)]),
            np.concatenate([feature_grad, transition_grad]),
        )


def _max_entity_score(scores: np.ndarray) -> np.ndarray:
    return reduce(
        np.maximum,
        scores.T[OUTSIDE_LABEL + 1 :],
        np.full(len(scores), -np.inf, scores.dtype),
    )


def _viterbi_step(paths: list[tuple], label: int, transitions: np.ndarray) -> tuple:
    return max(
        (
            (score + transitions[prev, label], label, entities)
            for score, prev, entities in paths
        ),
        key=itemgetter(0),
    )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = np.maximum(values.max(axis, keepdims=True), -1e30)
    return np.log(np.exp(values - max_values).sum(axis) + 1e-300) + max_values.squeeze(
        axis
    )
