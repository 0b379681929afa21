"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            operator.and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null if none matches."""
    no_match = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, no_match
    )


def learn_rules(
    features: Features, is_target: np.ndarray, min_support: int, min_precision: float
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive examples. The examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third. It is accepted if it
    covers at least ``min_support`` positives with a precision of at least ``min_precision``. Positives covered by a
    rejected rule are discarded as noise so that they cannot mask a smaller, high-precision pattern.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while np.count_nonzero(uncovered & is_target) >= max(min_support, 1):
        held_out = np.zeros_like(uncovered)
        for class_mask in (is_target, ~is_target):
            held_out[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow_rule(features, is_target, uncovered & ~held_out)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, is_target, held_out)
        covered = uncovered & rule.holds(features)
        true_positives = np.count_nonzero(covered & is_target)
        if true_positives < min_support:
            break
        if true_positives >= min_precision * np.count_nonzero(covered):
            rules.append(rule)
            uncovered &= ~covered
        else:
            uncovered &= ~(covered & is_target)
    return rules


def _grow_rule(
    features: Features, is_target: np.ndarray, grow_mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positives are covered or no split has a positive gain."""
    conditions = []
    while not is_target[grow_mask].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(
                name, values[grow_mask], is_target[grow_mask]
            )
        ]
        if not candidates:
            break
        _, best = max(candidates, key=operator.itemgetter(0))
        conditions.append(best)
        grow_mask = grow_mask & best.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> Iterator[tuple[tuple[float, float], Condition]]:
    """Yield a feature's best upper and lower bounds, each with its gain and its normalized margin as a tiebreaker."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_target[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    n_positives = cum_positives[-1]
    n_examples = len(values)
    sides = {
        False: (cum_positives[splits], splits + 1),
        True: (n_positives - cum_positives[splits], n_examples - splits - 1),
    }
    for above, (true_positives, n_covered) in sides.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) * n_examples / (n_covered * n_positives)
        )
        if gains.max(initial=0) > 0:
            low, high = values[splits[gains.argmax()] + np.arange(2)]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            yield (gains.max(), (high - low) / values.std()), Condition(
                name, above, float(threshold)
            )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_target: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Prune the conditions to the shortest prefix that maximizes accuracy on the held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered = held_out & rule.holds(features)
        return np.count_nonzero(covered & is_target) - np.count_nonzero(
            covered & ~is_target
        )

    best = max(
        (Rule(tuple(conditions[: length + 1])) for length in range(len(conditions))),
        key=score_rule,
    )
    # Keep only the last bound per feature and direction: it is the tightest, so earlier ones are redundant.
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in best.conditions
            }.values()
        )
    )
