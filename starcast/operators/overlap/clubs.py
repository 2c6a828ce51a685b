"""Store an id's hub ratings in array columns, its *hub set*, when some ids follow too many hubs for ``HubSlots``.

Slots pad every id to the largest hub count and compare each slot of one id with each slot of the other. A hub set
needs space and time proportional to its own length, so ids can follow hundreds of hubs. The results are the same.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    struct,
)

from starcast.operators.overlap.slots import SLOT_SOURCE_COLUMNS
from starcast.operators.weighting import Weighting
from starcast.workspace import store


@dataclass(frozen=True)
class HubSets:
    """Arrays ``hub``, ``hub_x``, ``hub_y`` and ``hub_stars`` of up to ``n`` entries, used like ``HubSlots``."""

    n: int

    def columns(self, *names: str) -> list[str]:
        """Return the column names for the given fields. Each field is a single array column."""
        return list(names)

    def fill(self, df: DataFrame, followers: DataFrame) -> DataFrame:
        """Add the hub set of each row's id, and whether that id ``follows`` the row's key."""
        hub_sets = followers.selectExpr(
            "id",
            *(
                f"cells.{field} AS {name}"
                for name, field in SLOT_SOURCE_COLUMNS.items()
            ),
        )
        filled = df.join(hub_sets, "id", "left").withColumns(
            {name: coalesce(name, array()) for name in SLOT_SOURCE_COLUMNS}
        )
        return filled.withColumn("follows", array_contains("hub", col("key")))

    def with_load(self, lookups: DataFrame, members: DataFrame) -> DataFrame:
        """Add each lookup's ``load``, including the full size of its own hub set and those of its list's members."""
        hub_loads = store(
            members.groupBy("list_id").agg(F.sum(size("their_hub")).alias("load")),
            "club-loads",
        )
        load = expr("list_size + 1 + size(hub) + nvl(load, 0)")
        return lookups.join(hub_loads, "list_id", "left").withColumn("load", load)

    def any_in(self, name: str) -> str:
        """Return a SQL predicate that checks whether the given array, ``hub`` or ``their_hub``, is non-empty."""
        return f"size({name}) > 0"

    def each(self, **names: str) -> Column:
        """Explode the arrays to one row per hub. Each keyword maps an output column to its source array."""
        return inline(
            arrays_zip(*(col(name).alias(alias) for alias, name in names.items()))
        )

    def neighbor_follows_key(self, pairs: DataFrame) -> Column:
        """Return whether the neighbour follows the requested key."""
        return array_contains(pairs["their_hub"], pairs["key"])

    def line_up(self, pairs: DataFrame) -> DataFrame:
        """Add ``common``: the id's ``x`` and the neighbour's ``y`` for each hub that both follow."""
        x_by_hub = map_from_arrays("hub", "hub_x")
        y_by_hub = map_from_arrays("their_hub", "their_hub_y")
        zipped = map_values(
            map_zip_with(
                x_by_hub, y_by_hub, lambda _, x, y: struct(x.alias("x"), y.alias("y"))
            )
        )
        common = F.filter(
            zipped, lambda entry: entry.x.isNotNull() & entry.y.isNotNull()
        )
        # Use a generator because Spark would inline a plain column into every filter and sum that references it.
        return pairs.select("*", explode(array(common)).alias("common"))

    def lined_up_sums(self, weighting: Weighting) -> dict[str, Column]:
        """Return the contribution of the ``common`` hubs to ``n_common`` and to each of the weighting's sums."""

        def sum_term(name: str) -> Column:
            return aggregate(
                "common",
                lit(0.0),
                lambda acc, entry: acc + weighting.terms(entry.x, entry.y)[name],
            )

        return {"n_common": size("common")} | {
            name: sum_term(name) for name in weighting.sums
        }
