"""Learn an ordered list of threshold rules by sequential covering, as in IREP and RIPPER.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
remaining third. The list is rendered as a Spark SQL ``CASE`` expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

type Features = Mapping[str, np.ndarray]

# A bad random split can yield a poor rule, so stop only after this many consecutive failures.
_ATTEMPTS_PER_RULE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (features[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        """Render the condition as a Spark SQL predicate."""
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the examples covered and correctly classified."""

    conditions: tuple[Condition, ...]
    covered: int
    right: int

    def sql(self) -> str:
        """Render the rule as a Spark SQL predicate."""
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """A binary classifier that predicts ``default`` unless one of its rules matches."""

    rules: tuple[Rule, ...]
    default: bool

    def rule_sql(self) -> str:
        """Return SQL for the 1-based index of the first matching rule, or null if none matches."""
        cases = [
            f"WHEN {rule.sql()} THEN {number}"
            for number, rule in enumerate(self.rules, 1)
        ]
        return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS int)"

    def verdict_sql(self) -> str:
        """Return SQL for the predicted label."""
        return f"({self.rule_sql()} IS {'' if self.default else 'NOT '}NULL)"


def learn_decision_list(
    features: Features, labels: np.ndarray, min_support: int = 3, seed: int = 0
) -> DecisionList:
    """Learn rules for the minority class, each with at least ``min_support`` true positives.

    Labels are boolean. The default is the majority class, or true on a tie or empty input.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while (
        failures < _ATTEMPTS_PER_RULE and (is_target & uncovered).sum() >= min_support
    ):
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (is_target, ~is_target):
            prune_mask[
                rng.permutation(np.flatnonzero(class_mask & uncovered))[2::3]
            ] = True
        unpruned = _grow_rule(features, is_target, uncovered & ~prune_mask)
        conditions = _prune_rule(unpruned, features, is_target, prune_mask)
        covered = np.logical_and.reduce(
            [uncovered, *(cond.holds(features) for cond in conditions)]
        )
        rule = Rule(conditions, int(covered.sum()), int((covered & is_target).sum()))
        if conditions and rule.right >= min_support and 2 * rule.right > rule.covered:
            rules.append(rule)
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules), default)


def _grow_rule(
    features: Features, is_target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only target rows remain or no split has positive gain."""
    conditions = []
    while is_target[mask].any() and not is_target[mask].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], is_target[mask])
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best positive-gain split in each direction, scored by FOIL gain, then margin."""
    distinct, groups = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    rows_below = np.bincount(groups).cumsum()[:-1]
    targets_below = np.bincount(groups, is_target).cumsum()[:-1]
    counts_by_side = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(values) - rows_below),
    }
    splits = []
    for above, (n_targets, n_rows) in counts_by_side.items():
        gains = n_targets * np.log2(
            np.maximum(n_targets, 1) / n_rows / is_target.mean()
        )
        best = gains.argmax()
        low, high = distinct[best : best + 2].tolist()
        if gains[best] > 0:
            score = gains[best], (high - low) / values.std()
            splits.append((score, Condition(name, above, _round_between(low, high))))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return a value with few significant digits in the interval's middle half, else ``low``."""
    midpoint = (low + high) / 2
    margin = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if low + margin < value < high - margin), low
    )


def _prune_rule(
    conditions: Sequence[Condition],
    features: Features,
    is_target: np.ndarray,
    mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix that maximizes held-out gain, or () if no gain is positive."""
    gains = [0]
    for condition in conditions:
        mask = mask & condition.holds(features)
        gains.append(2 * (mask & is_target).sum() - mask.sum())
    return tuple(conditions[: np.argmax(gains)])
