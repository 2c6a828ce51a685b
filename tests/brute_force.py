"""Brute-force reference implementation of the neighbourhood formulas, using exact fractions."""

import math
from collections import defaultdict
from fractions import Fraction
from statistics import mean


class BruteForce:
    """Reference neighbourhood model. ``side`` is user or business; ``kind`` is directed, centered or pearson."""

    def __init__(self, ratings, side, kind):
        self.side, self.kind = side, kind
        self.last = defaultdict(dict)
        self.every = defaultdict(list)
        self.key_stars = defaultdict(list)
        for user, business, stars in ratings:
            entity_id, key = self.orient(user, business)
            self.last[entity_id][key] = Fraction(str(stars))
            self.every[entity_id].append(Fraction(str(stars)))
            self.key_stars[key].append(Fraction(str(stars)))
        self.ids = sorted(self.last)

    def orient(self, user, business):
        return (user, business) if self.side == "user" else (business, user)

    def center(self, entity_id):
        return sum(self.every[entity_id]) / len(
            self.last[entity_id] if self.kind == "directed" else self.every[entity_id]
        )

    def common(self, entity_id, other_id):
        return sorted(self.last[entity_id].keys() & self.last[other_id].keys())

    def weight(self, entity_id, other_id):
        xs, ys = (
            [self.last[id_][key] for key in self.common(entity_id, other_id)]
            for id_ in (entity_id, other_id)
        )
        x_shift = {
            "directed": 0,
            "centered": self.center(entity_id),
            "pearson": mean(xs),
        }[self.kind]
        y_shift = mean(ys) if self.kind == "pearson" else self.center(other_id)
        xs, ys = [x - x_shift for x in xs], [y - y_shift for y in ys]
        dot_product = math.sumprod(xs, ys)
        return float(dot_product) and float(dot_product) / (
            math.hypot(*xs) * math.hypot(*ys)
        )

    def all_weights(self, min_common):
        """Return ``(n_common, weight)`` for each ordered pair of distinct ids sharing at least ``min_common`` keys."""
        overlaps = {
            (a, b): len(self.common(a, b)) for a in self.ids for b in self.ids if a != b
        }
        return {
            pair: (n, self.weight(*pair))
            for pair, n in overlaps.items()
            if n >= min_common
        }

    def overlapping(self, user, business):
        entity_id, key = self.orient(user, business)
        return [
            other_id
            for other_id in self.ids
            if key in self.last[other_id] and self.common(entity_id, other_id)
        ]

    def neighbors(self, user, business):
        """Return ``(id, weight)`` for neighbours with positive weight, in descending order of weight."""
        entity_id, _ = self.orient(user, business)
        return rank_by_weight(
            {
                other_id: self.weight(entity_id, other_id)
                for other_id in self.overlapping(user, business)
            }
        )

    def estimate(self, user, business, k=None):
        entity_id, key = self.orient(user, business)
        if not self.every[entity_id] or not self.key_stars[key]:
            return float(mean(self.every[entity_id] or self.key_stars[key] or [3]))
        neighbors = self.neighbors(user, business)[:k]
        baseline = float(mean(self.every[entity_id]))
        total_weight = sum(weight for _, weight in neighbors)
        prediction = baseline + sum(
            weight / total_weight * (self.last[other_id][key] - self.center(other_id))
            for other_id, weight in neighbors
        )
        return (
            baseline
            if self.side == "business" and abs(prediction) <= 1e-9
            else min(5.0, max(1.0, prediction))
        )


def rank_by_weight(weights):
    positive_weights = [
        (entity_id, weight) for entity_id, weight in weights.items() if weight > 0
    ]
    return sorted(positive_weights, key=lambda entry: (-round(entry[1], 9), entry[0]))
