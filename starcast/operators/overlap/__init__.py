"""Similarity weights between the ids on one side of the rating matrix, used by both neighbourhood methods.

The code works for either side: *id* and *key* mean user and business in the user-based method, and business and user
in the item-based one. A *cell* is an id's rating of a key. The weighting assigns it the value ``x`` when its id is the
query, and ``y`` when its id is the neighbour. Neighbour columns may also have the prefix ``their_``.

The weight of two ids is derived from sums over their common keys. In plain SQL this is a self-join of the ratings on
the key, grouped by the two ids. Its shuffle is quadratic in each key's size, which far exceeds the input and is
infeasible for a business that most users rated. These modules compute the same result instead:

``hubs``, with ``slots`` or ``clubs``
    excludes the hot keys (*hubs*) from the join.
``subsets`` and ``strongest``
    account for hubs exactly, by the subset of hubs that two ids share, in estimate sums and top-k lists respectively.
``panels``
    approximates the contribution of hubs from a bounded-size summary of each hub's raters.
``lists``
    defines the remaining join: each rating or request looks up one posting list of ids.
``in_blocks``, with ``kernel`` or ``club_kernel``
    sends each list once to every block of ids that needs it. Pairs are generated, aggregated and filtered in that task.
``by_join``
    handles the few ids that are too heavy for a block, using regular joins that spread them over many tasks.
``overlaps``
    combines these into ``Overlaps``, the entry point for callers.
"""

from starcast.operators.overlap.lists import OverlapSizes
from starcast.operators.overlap.overlaps import NO_CAP, Overlaps
from starcast.operators.overlap.panels import Panels

__all__ = ["NO_CAP", "OverlapSizes", "Overlaps", "Panels"]
