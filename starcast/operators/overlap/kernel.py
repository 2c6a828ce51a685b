"""Executor-side kernel that joins one block's lookups to their lists, then aggregates and weights the matches.

Each public method yields its rows in batches of a few ids, so a block's matches are never all in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched, product

import numpy as np
import pyarrow as pa

from starcast.functions.narrow import unpack_columns
from starcast.operators.overlap.lists import should_emit_match, is_short_list
from starcast.operators.overlap.slots import NO_HUB, HubSlots
from starcast.operators.ranking import top_k_per_sorted_group
from starcast.operators.weighting import Weighting, scaled_deviation_array

_MATCHES_PER_STEP = 50_000
_TILES_PER_STEP = 250


class Matches(dict):
    """Column arrays with one row per ``lookup`` and ``member`` index pair. Source columns are gathered on demand."""

    def __init__(self, lookups: dict, members: dict, **columns: np.ndarray):
        super().__init__(columns)
        self._lookups, self._members = lookups, members

    def __missing__(self, name: str) -> np.ndarray:
        if name in self._lookups:
            return self._lookups[name].take(self["lookup"])
        return self._members[name].take(self["member"])

    def take(self, indices: np.ndarray) -> Matches:
        """Return the rows at the given indices."""
        return Matches(
            self._lookups,
            self._members,
            **{name: column.take(indices) for name, column in self.items()},
        )

    def where(self, condition: np.ndarray) -> Matches:
        """Filter the rows by a boolean mask."""
        return self.take(np.flatnonzero(condition))

    def id_with(self, index_column: str) -> np.ndarray:
        """Pack ``id_no`` and another block-local index into one sortable composite key."""
        return self["id_no"] << 32 | self[index_column]


class BlockKernel:
    """Compute overlaps from one block's ``lookups`` and the ``lists`` they reference.

    ``lists`` has one packed column per entry in ``layouts``, and every list has ``members``. Lists that also have
    ``details`` are sorted first, so that both columns share the same indices once unpacked.
    """

    def __init__(
        self,
        lookups: pa.Table,
        lists: pa.Table,
        layouts: Mapping[str, np.dtype],
        weighting: Weighting,
        slots: HubSlots,
    ):
        lookups = lookups.sort_by([("id", "ascending"), ("key", "ascending")])
        lists = lists.sort_by([("detailed", "descending"), ("list_id", "ascending")])
        self._weighting, self._slots = weighting, slots
        self._lookups = {
            name: np.asarray(lookups[name]) for name in lookups.column_names
        }
        self._members, offsets = _unpack_candidate_neighbors(lists, layouts["members"])
        if "details" in layouts:
            self._members |= unpack_columns(
                lists["details"].drop_null(), layouts["details"]
            )[0]
        self._starts, self._stops = find_list_bounds(
            np.asarray(lists["list_id"]), offsets, self._lookups["list_id"]
        )
        # Codes are 64-bit. Mapping them to dense block-local indices lets two fit in one sortable integer.
        keys, self._lookups["key_no"] = np.unique_inverse(self._lookups["key"])
        self._lookups["id_no"] = np.unique_inverse(self._lookups["id"]).inverse_indices
        self._members["neighbor_no"] = np.unique_inverse(
            self._members["neighbor"]
        ).inverse_indices
        for hub_col, hub_index_col in zip(
            slots.columns("their_hub"), slots.columns("their_hub_no")
        ):
            hub_indices = find_sorted_positions(keys, self._members[hub_col]).astype(
                np.int32
            )
            self._members[hub_index_col] = np.pad(
                hub_indices, (0, offsets[-1] - len(hub_indices)), constant_values=-1
            )
        if "y" not in self._members:
            self._center_members()

    def pairs(self, min_common: int) -> Iterator[Matches]:
        """Yield ``n_common`` and ``weight`` for the pairs emitted by this block's ids."""
        for lookup_indices in self._steps():
            matches = self._match(lookup_indices)
            yield self._weigh(
                self._sum(matches.where(should_emit_match(matches))), min_common
            )

    def strongest(self, k: int, min_common: int) -> Iterator[Matches]:
        """Yield each id's top ``k`` pairs by positive weight, with their ``rank``."""
        for pairs in self.pairs(min_common):
            positive = np.flatnonzero(pairs["weight"] > 0)
            positions, ranks = top_k_per_sorted_group(
                pairs["id_no"][positive], pairs["weight"][positive], k
            )
            top_pairs = pairs.take(positive[positions])
            top_pairs["rank"] = ranks
            yield top_pairs

    def shared(self, k: int, min_common: int) -> Iterator[Matches]:
        """Yield each ``key`` shared by a ``strongest`` pair, with ``own_stars`` and ``neighbor_stars``."""
        for lookup_indices, top_pairs in zip(
            self._steps(), self.strongest(k, min_common)
        ):
            matches = self._match(lookup_indices)
            common = matches.where(
                find_sorted_positions(
                    np.sort(top_pairs.id_with("neighbor_no")),
                    matches.id_with("neighbor_no"),
                )
                >= 0
            )
            common["neighbor_stars"] = common["stars"]
            yield common
            for own_slot, neighbor_slot in product(range(self._slots.n), repeat=2):
                hubs = top_pairs[f"hub_{own_slot}"]
                common = top_pairs.where(
                    (hubs == top_pairs[f"their_hub_{neighbor_slot}"]) & (hubs != NO_HUB)
                )
                common["key"], common["own_stars"] = (
                    common[f"hub_{own_slot}"],
                    common[f"hub_stars_{own_slot}"],
                )
                common["neighbor_stars"] = common[f"their_hub_stars_{neighbor_slot}"]
                yield common

    def weights(self) -> Iterator[Matches]:
        """Yield each requesting id with its overlapping candidates, deduplicated across requests."""
        for candidates in self._candidates():
            yield candidates.take(
                np.unique(candidates.id_with("neighbor_no"), return_index=True)[1]
            )

    def neighbors(self) -> Iterator[Matches]:
        """Yield each request's candidates that have a positive ``weight``, or a ``hub_weight`` in its hub sum."""
        for candidates in self._candidates():
            candidates["hub_weight"] = np.zeros(len(candidates["weight"]))
            if len(followers := np.flatnonzero(self._follows_key(candidates))):
                candidates["hub_weight"][followers] = self._weighting.weight(
                    self._hub_sums(candidates.take(followers))
                ).clip(0)
            candidates = candidates.where(
                (candidates["weight"] > 0) | (candidates["hub_weight"] > 0)
            )
            candidates["stars"] = self._stars_at_key(candidates)
            candidates["deviation"] = (
                candidates["stars"] - candidates["total"] / candidates["divisor"]
            )
            yield candidates

    def evidence(self) -> Iterator[Matches]:
        """Yield each request's sums over its ``neighbors``, minus what their hub weights contribute to its hub sum."""
        for neighbors in self.neighbors():
            requests, request_indices = np.unique_inverse(neighbors["lookup"])
            counts = (neighbors["weight"] > 0).astype(int) - (
                neighbors["hub_weight"] > 0
            )
            weights = neighbors["weight"].clip(0) - neighbors["hub_weight"]
            sums = Matches(self._lookups, self._members, lookup=requests)
            sums["n_neighbors"] = np.bincount(request_indices, counts).astype(np.int64)
            sums["weight_sum"] = np.bincount(request_indices, weights).astype(float)
            sums["deviation_sum"] = np.bincount(
                request_indices, weights * neighbors["deviation"]
            ).astype(float)
            yield sums

    def strongest_neighbors(self, k: int) -> Iterator[Matches]:
        """Yield each request's top ``k`` ``neighbors`` with their ``rank``, plus any that have a ``hub_weight``.

        A request's ranks are provisional (``contested``) if its key has followers, as most are not seen by this block.
        """
        for neighbors in self.neighbors():
            neighbors = neighbors.take(
                np.lexsort((neighbors["neighbor"], neighbors["lookup"]))
            )
            positive = np.flatnonzero(neighbors["weight"] > 0)
            positions, ranks = top_k_per_sorted_group(
                neighbors["lookup"][positive], neighbors["weight"][positive], k
            )
            neighbors["rank"], neighbors["contested"] = np.zeros(
                len(neighbors["weight"]), np.int32
            ), is_short_list(neighbors["list_id"])
            neighbors["rank"][positive[positions]] = ranks
            yield neighbors.where(
                (neighbors["rank"] > 0) | (neighbors["hub_weight"] > 0)
            )

    def _center_members(self) -> None:
        """Derive centered member values from stars. Only candidates' values matter, and all candidates have details."""
        members = self._members
        neighbor_indices = self._members["neighbor_no"]
        center_stats = members["divisor"], members["total"]
        stats_by_neighbor = np.zeros((2, neighbor_indices.max(initial=-1) + 1))
        stats_by_neighbor[:, neighbor_indices[: len(members["total"])]] = center_stats
        members["y"] = scaled_deviation_array(
            members["stars"], *stats_by_neighbor.take(neighbor_indices, axis=1)
        )
        for hub_col, stars_col, y_col in batched(
            self._slots.columns("their_hub", "their_hub_stars", "their_hub_y"), 3
        ):
            members[y_col] = np.where(
                members[hub_col] == NO_HUB,
                0,
                scaled_deviation_array(members[stars_col], *center_stats),
            )

    def _hub_sums(self, pairs: Matches) -> dict[str, np.ndarray]:
        """Return the contribution of the hubs that both ids follow to ``n_common`` and to each sum."""
        return self._slots.common_sums(pairs, self._weighting)

    def _follows_key(self, candidates: Matches) -> np.ndarray:
        """Return whether each candidate follows the requested key."""
        return self._slots.neighbor_follows_key(candidates)

    def _stars_at_key(self, candidates: Matches) -> np.ndarray:
        """Return each candidate's rating of the requested key.

        Followers were matched through another key's list, so their rating is read from their hub slots.
        """
        stars = candidates["stars"]
        for hub_col, stars_col in zip(
            self._slots.columns("their_hub"), self._slots.columns("their_hub_stars")
        ):
            stars = np.where(
                candidates["key"] == candidates[hub_col], candidates[stars_col], stars
            )
        return stars

    def _loads(self) -> np.ndarray:
        """Return the number of matches that each lookup produces."""
        return self._stops - self._starts

    def _steps(self) -> list[np.ndarray]:
        """Split the lookup indices into batches, keeping each id's lookups together."""
        loads, ids = self._loads(), self._lookups["id"]
        batch_ids = (loads.cumsum() - loads)[
            np.searchsorted(ids, ids)
        ] // _MATCHES_PER_STEP
        return np.split(np.arange(len(ids)), np.flatnonzero(np.diff(batch_ids)) + 1)

    def _match(self, lookup_indices: np.ndarray) -> Matches:
        """Join each lookup to every member of its list."""
        range_indices, member_indices = expand_ranges(
            self._starts[lookup_indices], self._stops[lookup_indices]
        )
        return Matches(
            self._lookups,
            self._members,
            lookup=lookup_indices.take(range_indices),
            member=member_indices,
        )

    def _sum(self, matches: Matches) -> Matches:
        """Aggregate the matches into one row of sums per (id, neighbor) pair, sorted by that key."""
        _, first_match, pair_indices = np.unique(
            matches.id_with("neighbor_no"), return_index=True, return_inverse=True
        )
        pairs = matches.take(first_match)
        pairs["n_common"] = np.bincount(pair_indices)
        for name, term in self._weighting.terms(matches["x"], matches["y"]).items():
            pairs[name] = np.bincount(pair_indices, term)
        return pairs

    def _weigh(self, pairs: Matches, min_common: int) -> Matches:
        """Add the terms for hubs that both ids follow, filter by ``min_common`` and compute ``weight``."""
        sums = {
            name: pairs.pop(name) + term for name, term in self._hub_sums(pairs).items()
        }
        eligible = np.flatnonzero(sums["n_common"] >= min_common)
        pairs, sums = pairs.take(eligible), {
            name: total.take(eligible) for name, total in sums.items()
        }
        pairs["n_common"], pairs["weight"] = sums["n_common"], self._weighting.weight(
            sums
        )
        return pairs

    def _candidates(self) -> Iterator[Matches]:
        """Yield each request's weighted candidates: the ids of its key that overlap with the requesting id."""
        for lookup_indices in self._steps():
            is_request = self._lookups["is_request"][lookup_indices]
            pairs, candidates = self._sum(
                self._match(lookup_indices[~is_request])
            ), self._match(lookup_indices[is_request])
            for followers in self._followers_asked_about(
                pairs, lookup_indices[is_request]
            ):
                candidates |= {
                    name: np.concatenate([candidates[name], column])
                    for name, column in followers.items()
                }
            positions = find_sorted_positions(
                pairs.id_with("neighbor_no"), candidates.id_with("neighbor_no")
            )
            # A candidate with no matching pair has position -1, which selects the appended zero.
            for name in ("n_common", *self._weighting.sums):
                candidates[name] = np.append(pairs[name], 0)[positions]
            yield self._weigh(candidates, min_common=1)

    def _followers_asked_about(
        self, pairs: Matches, request_indices: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Join each request for a hub to those of its followers that are already paired with the requesting id."""
        request_keys = Matches(
            self._lookups, self._members, lookup=request_indices
        ).id_with("key_no")
        for hub_index_col in self._slots.columns("their_hub_no"):
            positions = find_sorted_positions(
                request_keys, pairs.id_with(hub_index_col)
            )
            yield {
                "lookup": request_indices[positions[positions >= 0]],
                "member": pairs["member"][positions >= 0],
            }


def _unpack_candidate_neighbors(
    lists: pa.Table, layout: np.dtype
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Apply ``unpack_columns`` to a block's lists, dropping members that appear in no detailed list.

    Those members cannot be neighbors in this block. They dominate the lists of keys outside the block's area, so they
    are filtered in batches and never all held in memory.
    """
    n_detailed = np.count_nonzero(np.asarray(lists["detailed"]))
    members, offsets = unpack_columns(lists["members"][:n_detailed], layout)
    candidates = np.unique(members["neighbor"])
    chunks = [members]
    sizes = [np.diff(offsets, prepend=0)]
    for start in range(n_detailed, len(lists), _TILES_PER_STEP):
        members, offsets = unpack_columns(
            lists["members"][start : start + _TILES_PER_STEP], layout
        )
        candidate_indices = np.flatnonzero(
            find_sorted_positions(candidates, members["neighbor"]) >= 0
        )
        chunks.append(
            {name: column[candidate_indices] for name, column in members.items()}
        )
        sizes.append(np.diff(np.searchsorted(candidate_indices, offsets)))
    columns = {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])
        for name in layout.names
    }
    return columns, np.concatenate(sizes).cumsum()


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges, returning the range index and the position of every element."""
    sizes = stops - starts
    return np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) + np.repeat(
        stops - sizes.cumsum(), sizes
    )


def find_list_bounds(
    list_ids: np.ndarray, offsets: np.ndarray, target_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each target list, given the list id and ``offsets`` of each tile.

    The tiles of a list must be contiguous. A list with no tiles gets an empty range.
    """
    distinct_ids, first_tile, n_tiles = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    positions = find_sorted_positions(distinct_ids, target_ids)
    return (
        np.append(offsets[first_tile], 0)[positions],
        np.append(offsets[first_tile + n_tiles], 0)[positions],
    )


def find_sorted_positions(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the position of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    positions = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(positions, mode="clip") == values, positions, -1)
