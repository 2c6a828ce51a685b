"""Decision lists learned by sequential covering, growing and pruning one rule at a time (Cohen, ICML 1995)."""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray | Column]

_GROW_SET_FRACTION = 2 / 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: Sequence[Condition], features: Features) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A row is rejected by its first matching rule, if any."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    @classmethod
    def learn(
        cls,
        features: Features,
        is_bad: np.ndarray,
        min_precision: float = 0.8,
        min_support: float = 0.001,
    ) -> DecisionList:
        """Learn rules that cover the bad examples, stopping when the next rule's precision or support is too low.

        Each rule is grown on two thirds of the remaining examples and pruned on the other third.
        """
        rng = np.random.default_rng(0)
        remaining = np.ones(len(is_bad), bool)
        rules = []
        while (remaining & is_bad).any():
            grow_mask = rng.random(len(remaining)) < _GROW_SET_FRACTION
            if not (rule := _grow_rule(features, is_bad, remaining & grow_mask)):
                break
            rule = _prune_rule(rule, features, is_bad, remaining & ~grow_mask)
            covered = remaining & _covers(rule, features)
            if is_bad[covered].sum() < max(
                2, min_support * len(remaining), min_precision * covered.sum()
            ):
                break
            rules.append(rule)
            remaining &= ~covered
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` expression returning the description of the first matching rule, or null."""
        branches = [
            (_covers(rule, features), " and ".join(map(str, rule)))
            for rule in self.rules
        ]
        empty_case = when(lit(False), lit(None).cast("string"))
        return reduce(lambda case, branch: case.when(*branch), branches, empty_case)

    def to_json(self) -> str:
        """Serialize the rules to JSON for review or storage."""
        return json.dumps(
            [[astuple(condition) for condition in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list from the output of ``to_json``."""
        return cls(
            tuple(
                tuple(Condition(*condition) for condition in rule)
                for rule in json.loads(text)
            )
        )


def _grow_rule(
    features: Features, is_bad: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no good example is covered or no condition has positive gain."""
    rule = []
    while (covered & is_bad).any() and (covered & ~is_bad).any():
        splits = [
            _find_best_split(name, above, values[covered], is_bad[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features)
    return tuple(rule)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Find a feature's best threshold and return its FOIL gain, tie-breaking margin and condition."""
    order = np.argsort(-values if above else values)
    values = values[order]
    n_bad = np.cumsum(is_bad[order])
    split_points = np.flatnonzero((values[:-1] != values[1:]) & (n_bad[:-1] > 0))
    if not len(split_points):
        return 0.0, 0.0, None
    gains = n_bad[split_points] * np.log2(
        n_bad[split_points] / (split_points + 1) / is_bad.mean()
    )
    inside, outside = values[split_points[gains.argmax()] :][:2]
    return (
        gains.max(),
        abs(inside - outside) / values.std(),
        Condition(name, above, float(inside + outside) / 2),
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    features: Features,
    is_bad: np.ndarray,
    held_out: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of a rule that maximizes accuracy on the held-out examples."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered = held_out & _covers(prefix, features)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=score_prefix)
