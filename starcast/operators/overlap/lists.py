"""Build the two sides of the self-join: *lookups*, and the *members* of the lists they reference.

Every key has a posting list of its ids. A hub (hot key) also has a *short* list that excludes its followers. Lists are
split into *tiles* of bounded size, so that a long list is distributed across many tasks.

Summing an overlap needs only each member's code and value. A lookup is ``detailed`` if it also weights the members or
computes estimates from them, which additionally needs their hubs, stars and center.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from starcast.operators.overlap.clubs import HubSets
from starcast.operators.overlap.slots import HubSlots
from starcast.workspace import BROADCAST_ROWS

TILE_KEYS = ["list_id", "tile"]
CENTER_EXPR = "total / divisor AS center"


@dataclass(frozen=True)
class OverlapSizes:
    """Tuning thresholds that control how the work is partitioned. They never affect results.

    Attributes:
        hub: a key with more ids than this is a hub.
        hubs_per_id: maximum hubs per id to skip in the join, largest first. The id is joined on any others.
        slots: hubs are stored in columns if no id follows more than this many, and otherwise in arrays.
        tile: members per tile.
        block: lookup-member matches per block.
        heavy: an id with more matches than this is distributed across several tasks.
        broadcast: tables of up to this many rows are broadcast, which avoids shuffling all cells.
        wave: with more deliveries than this, estimates run in several jobs to limit the lists on disk at once.
        delivery: maximum blocks sent to one task together, where they share one copy of each list.
        lookups: approximate maximum lookups per block or delivery. Each may load a list, which uses memory even if short.
    """

    hub: int = 1_000
    hubs_per_id: int = 6
    slots: int = 6
    tile: int = 1_000
    block: int = 5_000_000
    heavy: int = 1_000_000
    broadcast: int = BROADCAST_ROWS
    wave: int = 48
    delivery: int = 12
    lookups: int = 500_000


def build_list_members(
    cells: DataFrame, slots: HubSlots | HubSets, tile_size: int, mirrored: Column
) -> DataFrame:
    """Add each cell to its key's lists as a member. A ``mirrored`` member finds the same pairs via its own lookups."""
    on_short_list = "n_followers > 0 AND NOT follows"
    members = _assign_list_id(
        cells,
        short=expr(f"explode(if({on_short_list}, array(false, true), array(false)))"),
    )
    return members.withColumn("mirrored", mirrored).selectExpr(
        "key AS list_key",
        "list_id",
        "list_size",
        f"pmod(xxhash64(id), ceil(list_size / {tile_size})) AS tile",
        "id AS neighbor",
        "mirrored",
        "y",
        "stars",
        "total",
        "divisor",
        CENTER_EXPR,
        *(
            f"{name} AS their_{name}"
            for name in slots.columns("hub", "hub_y", "hub_stars")
        ),
    )


def build_rating_lookups(
    cells: DataFrame,
    slots: HubSlots | HubSets,
    *extra_columns: str,
    detailed: str = "true",
) -> DataFrame:
    """Build a lookup per rating for the ids that share its key. A follower's rating of a hub skips other followers."""
    return _lookups(
        cells,
        slots,
        *extra_columns,
        is_request=False,
        short=col("follows"),
        detailed=detailed,
    )


def build_request_lookups(
    requests: DataFrame, slots: HubSlots | HubSets, list_followers: bool
) -> DataFrame:
    """Build a lookup per request for its candidate neighbors, which are the ids of its key.

    A hub's followers are skipped, since the relevant ones are found through the requesting id's ratings. With
    ``list_followers``, an id that may follow a hub in common with them looks up the full list instead.
    """
    may_share_hub = "follows" if slots.n < 2 else slots.any_in("hub")
    short = expr(f"n_followers > 0 AND NOT ({list_followers} AND {may_share_hub})")
    return _lookups(
        requests.withColumn("x", lit(0.0)),
        slots,
        is_request=True,
        short=short,
        detailed="true",
    )


def explode_tiles(lookups: DataFrame, tile_size: int) -> DataFrame:
    """Explode each lookup into one row per ``tile`` of its list."""
    tiles = expr(f"sequence(0, greatest(0, list_size - 1) div {tile_size})")
    return lookups.withColumn("tile", explode(tiles)).drop("list_size")


def should_emit_match(matches):
    """Return whether each match should be emitted, excluding self-matches and mirrored duplicates.

    ``matches`` may be a DataFrame or a mapping of arrays.
    """
    own_id = matches["id"]
    neighbor_id = matches["neighbor"]
    return (own_id < neighbor_id) | ((own_id > neighbor_id) & ~matches["mirrored"])


def is_short_list(list_ids):
    """Return whether each list id refers to a hub's short list."""
    return list_ids % 2 == 1


def _lookups(
    df: DataFrame,
    slots: HubSlots | HubSets,
    *extra_columns: str,
    is_request: bool,
    short: Column,
    detailed: str,
) -> DataFrame:
    columns = [
        "id",
        "key",
        "key_size",
        "x",
        *slots.columns("hub", "hub_x"),
        "short",
        "list_id",
        "list_size",
        *extra_columns,
    ]
    return _assign_list_id(df, short).selectExpr(
        *columns, f"{is_request} AS is_request", f"{detailed} AS detailed"
    )


def _assign_list_id(df: DataFrame, short: Column) -> DataFrame:
    list_id = expr("2 * key + int(short)")
    list_size = expr("key_size - if(short, n_followers, 0)")
    return df.withColumn("short", short).withColumns(
        {"list_id": list_id, "list_size": list_size}
    )
