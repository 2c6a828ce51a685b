"""Denormalize an id's hub ratings into columns, with one *slot* (group of columns) per hub.

An id has ``hub_0``, ``hub_x_0``, ``hub_y_0`` and ``hub_stars_0`` for its largest hub, and so on. On the neighbor side
of a pair, these columns are prefixed with ``their_``.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct

from starcast.operators.weighting import Weighting

NO_HUB = -1

# Maps each slot column prefix to its source field in the id's cell for that hub.
SLOT_SOURCE_COLUMNS = {"hub": "key", "hub_x": "x", "hub_y": "y", "hub_stars": "stars"}


@dataclass(frozen=True)
class HubSlots:
    """A fixed layout of ``n`` slots per id. Unused slots are padded with ``NO_HUB`` and zeros."""

    n: int

    def columns(self, *prefixes: str) -> list[str]:
        """Return the column names for the given prefixes across all slots."""
        return [f"{prefix}_{slot}" for slot in range(self.n) for prefix in prefixes]

    def fill(self, df: DataFrame, followers: DataFrame) -> DataFrame:
        """Add the slot columns for each row's id, and a flag for whether it ``follows`` the row's key."""
        slot_exprs = [
            f"get(cells, {slot}).{field} AS {prefix}_{slot}"
            for slot in range(self.n)
            for prefix, field in SLOT_SOURCE_COLUMNS.items()
        ]
        defaults = dict.fromkeys(self.columns(*SLOT_SOURCE_COLUMNS), 0) | dict.fromkeys(
            self.columns("hub"), NO_HUB
        )
        df = df.join(followers.selectExpr("id", *slot_exprs), "id", "left").fillna(
            defaults
        )
        return df.withColumn("follows", col("key").isin(*map(col, self.columns("hub"))))

    def with_load(self, lookups: DataFrame, members: DataFrame) -> DataFrame:
        """Add each lookup's ``load``. Members have a fixed size, so it depends only on their count."""
        return lookups.selectExpr("*", "list_size + 1 AS load")

    def any_in(self, prefix: str) -> str:
        """Return a SQL predicate for whether the ``hub`` or ``their_hub`` slots hold any hub."""
        return f"{prefix}_0 != {NO_HUB}"

    def each(self, **prefixes: str) -> Column:
        """Return a generator expression with one row per slot. Each keyword maps an output column to a slot prefix."""
        slot_fields = [
            [col(f"{prefix}_{slot}").alias(alias) for alias, prefix in prefixes.items()]
            for slot in range(self.n)
        ]
        return inline(array([struct(fields) for fields in slot_fields]))

    def neighbor_follows_key(self, pairs):
        """Return whether the neighbor follows the requested key. ``pairs`` may be a DataFrame or a mapping of arrays."""
        return reduce(
            operator.or_,
            (pairs["key"] == pairs[name] for name in self.columns("their_hub")),
            False,
        )

    def common_sums(
        self, pairs: Mapping[str, np.ndarray], weighting: Weighting
    ) -> dict[str, np.ndarray]:
        """Return the contribution of the hubs that both ids follow to ``n_common`` and to the weighting's sums."""
        neighbor_slots = [
            (pairs[f"their_hub_{slot}"], pairs[f"their_hub_y_{slot}"])
            for slot in range(self.n)
        ]

        def match_slot(slot: int) -> tuple[np.ndarray, ...]:
            hub = pairs[f"hub_{slot}"]
            is_common = np.zeros(len(hub), bool)
            y = np.zeros(len(hub))
            for neighbor_hub, neighbor_y in neighbor_slots:
                np.copyto(y, neighbor_y, where=(is_match := hub == neighbor_hub))
                is_common |= is_match
            return is_common & (hub != NO_HUB), is_common * pairs[f"hub_x_{slot}"], y

        return sum_overlap_terms(map(match_slot, range(self.n)), weighting)

    def line_up(self, pairs: DataFrame) -> DataFrame:
        """Add ``common_y`` to each of the id's slots: the neighbor's value at that hub, or null if it has none."""
        when_clauses = " ".join(
            f"WHEN their_hub_{slot} THEN their_hub_y_{slot}" for slot in range(self.n)
        )
        case_exprs = [
            f"CASE hub_{slot} WHEN {NO_HUB} THEN NULL {when_clauses} END AS common_y_{slot}"
            for slot in range(self.n)
        ]
        # Use a generator so that Spark does not duplicate the expressions in every filter and sum that references them.
        return (
            pairs.selectExpr("*", f"inline(array(struct({', '.join(case_exprs)})))")
            if self.n
            else pairs
        )

    def lined_up_sums(self, weighting: Weighting) -> dict[str, Column]:
        """Return ``common_sums`` as column expressions over the output of ``line_up``."""
        templates = (
            "int(common_y_{0} IS NOT NULL)",
            "nvl2(common_y_{0}, hub_x_{0}, 0)",
            "nvl(common_y_{0}, 0)",
        )
        return sum_overlap_terms(
            (
                [expr(template.format(slot)) for template in templates]
                for slot in range(self.n)
            ),
            weighting,
        )


def sum_overlap_terms(triples: Iterable, weighting: Weighting) -> dict:
    """Sum ``n_common`` and the weighting's terms over triples: ``(1, x, y)`` for a shared key, otherwise zeros."""
    sums = dict.fromkeys(["n_common", *weighting.sums], 0)
    for is_common, x, y in triples:
        terms = {"n_common": is_common} | weighting.terms(x, y)
        sums = {name: total + terms[name] for name, total in sums.items()}
    return sums
