"""A RuleFit quality classifier: a short list of weighted rules over text features (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of thresholds.
Lasso logistic regression then selects a sparse subset. Training uses a feature table of bounded size.
The model compiles to one Spark expression, so scoring is a single scan with no Python UDF or shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.arrays import sigmoid
from tierscope.llm.documents import (
    sample_labelled_texts,
    text_or_empty,
    unpack_document,
    pack_document,
)
from tierscope.llm.measures import COUNT_EXPRESSIONS, TextMetrics, with_counts

# Every feature except the word count is a ratio of two counts, given as (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "punctuation_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
STATISTICS = ("n_words", *RATIOS)

_BINS = 64
_MIN_LEAF_ROWS = 3
_SHRINKAGE = 0.2
_MAX_LASSO_STEPS, _LASSO_TOLERANCE = 200, 1e-6


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate this condition on a mapping of numpy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


def _evaluate_rule(rule: Conjunction, features):
    return reduce(operator.and_, [condition.holds(features) for condition in rule])


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the `intercept` plus the weights of all matching `rules`."""

    intercept: float
    rules: Mapping[Conjunction, float]

    def probability(self, features: Mapping[str, Column] | DataFrame) -> Column:
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate splits: midpoints of adjacent distinct values, at evenly spaced ranks and the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    gap_idx = np.union1d(
        np.arange(0, len(gaps), len(gaps) // _BINS + 1),
        np.argsort(gaps, kind="stable")[-_BINS:],
    )
    return distinct[gap_idx] + gaps[gap_idx] / 2


class _BoostedTrees:
    """Gradient-boosted trees with logistic loss, used only to generate decision paths."""

    def __init__(self, features: Mapping[str, np.ndarray], labels: np.ndarray):
        self._statistics, self._labels = features, labels
        self._thresholds = {
            name: _thresholds(values) for name, values in features.items()
        }
        self._bins = {
            name: np.searchsorted(self._thresholds[name], values)
            for name, values in features.items()
        }
        self._margin = np.full(len(labels), _prior_log_odds(labels))

    def add_tree(
        self, max_depth: int, sample_mask: np.ndarray
    ) -> Iterator[Conjunction]:
        """Grow a tree on the rows selected by `sample_mask`, and yield the path to each of its nodes."""
        probs = sigmoid(self._margin)
        residuals = (self._labels - probs) * sample_mask
        hessian = probs * (1 - probs) * sample_mask
        stack: list[tuple[Conjunction, np.ndarray]] = [
            ((), np.arange(len(sample_mask)))
        ]
        while stack:
            path, rows = stack.pop()
            split = (
                self._best_split(rows[sample_mask[rows]], residuals, hessian)
                if len(path) < max_depth
                else None
            )
            if split is None:
                self._margin[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessian[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=True)):
                yield (*path, condition)
                stack.append(
                    ((*path, condition), rows[condition.holds(self._statistics)[rows]])
                )

    def _best_split(
        self, rows: np.ndarray, residuals: np.ndarray, hessian: np.ndarray
    ) -> Condition | None:
        best_split, best_gain = None, 1e-9
        for name, thresholds in self._thresholds.items():
            bins = self._bins[name][rows]
            cum_count, cum_resid, cum_hess = (
                np.bincount(bins, weights, len(thresholds) + 1).cumsum()
                for weights in (None, residuals[rows], hessian[rows])
            )
            gain = cum_resid**2 / (cum_hess + 1) + (
                cum_resid[-1] - cum_resid
            ) ** 2 / (cum_hess[-1] - cum_hess + 1)
            gain = (gain - gain[-1]) * (
                np.minimum(cum_count, len(rows) - cum_count) >= _MIN_LEAF_ROWS
            )
            if gain.max() > best_gain:
                # When several thresholds give the same split, use their midpoint to maximise the margin.
                tied = thresholds[np.flatnonzero(gain == gain.max())]
                best_split = Condition(name, False, float(tied[0] + tied[-1]) / 2)
                best_gain = gain.max()
        return best_split


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _simplify_path(path: Conjunction) -> Conjunction:
    """Keep only the last condition for each feature and direction, since it is the tightest."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def fit_lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean logistic loss with per-rule L1 `penalties`.

    `activations` has one boolean row per rule. Each iteration adds the rules with the largest KKT violations
    to the active set, then minimises a quadratic approximation of the loss over it by coordinate descent.
    """
    activations, penalties = np.vstack(
        [np.ones(len(labels), bool), activations]
    ), np.append(0, penalties)
    weights, margin = np.zeros(len(activations)), np.zeros(len(labels))

    def objective(margin: np.ndarray, weights: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, margin) - labels * margin) + penalties @ np.abs(
            weights
        )

    for _ in range(_MAX_LASSO_STEPS):
        probs = sigmoid(margin)
        neg_grad = np.einsum("rn,n->r", activations, labels - probs) / len(labels)
        violation = np.where(
            weights == 0,
            np.abs(neg_grad) - penalties,
            np.abs(neg_grad - penalties * np.sign(weights)),
        )
        if violation.max() < _LASSO_TOLERANCE:
            break
        active = np.union1d(
            np.flatnonzero(weights),
            np.argsort(-violation * (weights == 0), kind="stable")[:5],
        )
        design = activations[active].astype(float)
        hessian = (
            (design * np.maximum(probs * (1 - probs), 1e-6)) @ design.T / len(labels)
        )
        step = np.zeros(len(weights))
        step[active] = (
            _coordinate_descent(
                hessian, neg_grad[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        margin_step = step[active] @ design
        current_loss = objective(margin, weights)
        while objective(margin + margin_step, weights + step) > current_loss + 1e-15:
            step, margin_step = step / 2, margin_step / 2
        weights, margin = weights + step, margin + margin_step
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    hessian: np.ndarray,
    neg_grad: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(50):
        for i, hessian_ii in enumerate(hessian.diagonal()):
            rho = hessian_ii * weights[i] + neg_grad[i]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[i], 0) / hessian_ii
            neg_grad -= hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 60,
    depths: Sequence[int] = (1, 2, 3, 4),
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble in memory. If either class is missing, it has no rules and predicts the smoothed base rate."""
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(_prior_log_odds(labels), {})
    booster = _BoostedTrees(features, labels)
    rng = np.random.default_rng(seed)
    paths: set[Conjunction] = set()
    for i in range(trees):
        paths.update(
            map(
                _simplify_path,
                booster.add_tree(
                    depths[i % len(depths)], rng.random(len(labels)) < 0.7
                ),
            )
        )
    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(paths, key=lambda rule: (-len(rule), rule))
    rules = sorted(
        {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in longest_first
        }.values()
    )
    activations = np.array(
        [_evaluate_rule(rule, features) for rule in rules], bool
    ).reshape(len(rules), len(labels))
    intercept, weights = fit_lasso_logistic(
        activations, labels, penalty * np.sqrt([len(rule) for rule in rules])
    )
    selected_idx = sorted(np.flatnonzero(weights), key=lambda i: -abs(weights[i]))
    return RuleEnsemble(intercept, {rules[i]: float(weights[i]) for i in selected_idx})


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns derived from `text`. Spark prunes any that are not read."""
    metrics = TextMetrics.from_columns(COUNT_EXPRESSIONS)
    return with_counts(df, COUNT_EXPRESSIONS).withColumns(
        {name: metrics.ratio(*counts) for name, counts in RATIOS.items()}
    )


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = 50_000, **fitting
) -> RuleEnsemble:
    """Train on the texts of at most `max_rows` rows of `labels` (`doc_id`, `label`), sampled by hash. See `fit_rules`."""
    train_df = _with_statistics(
        sample_labelled_texts(documents, labels, max_rows)
    ).select("doc_id", "label", *STATISTICS)
    table = train_df.orderBy(*train_df.columns).limit(max_rows).toArrow()
    features = {name: table[name].to_numpy().astype(float) for name in STATISTICS}
    return fit_rules(features, table["label"].to_numpy(), **fitting)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability of label 1 given only the text. All features are 0 for empty text."""
    features_df = _with_statistics(pack_document(documents, text=text_or_empty()))
    return unpack_document(features_df, score=model.probability(features_df))
