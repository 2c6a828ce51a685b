"""*Fingerprints*: 64-bit hashes that are shuffled in place of ids, which are several times larger.

Unlike a dictionary code, a fingerprint can be computed without a join. Results remain exact: callers check for hash
collisions among the ids of each side and move on to the next hash function if they find any.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

FingerprintFn = Callable[[str], Column]


def hash_functions() -> Iterator[FingerprintFn]:
    """Yield independent hash functions in a fixed order. Each maps an id column name to its fingerprint column."""
    return (partial(_hash, seed) for seed in count())


def find_collision_free_hash(ids: DataFrame) -> FingerprintFn:
    """Return the first hash function with no collisions within a side, given distinct ``side`` and ``id`` rows."""

    def has_collision(hash_fn: FingerprintFn) -> bool:
        return (
            not ids.groupBy("side", hash_fn("id")).count().where("count > 1").isEmpty()
        )

    return next(hash_fn for hash_fn in hash_functions() if not has_collision(hash_fn))


def fingerprint_ids(
    rows: DataFrame, hash_fn: FingerprintFn, *columns: str
) -> DataFrame:
    """Replace the ids in ``columns`` with their fingerprints."""
    return rows.withColumns({name: hash_fn(name) for name in columns})


def _hash(seed: int, column: str) -> Column:
    return xxhash64(lit(seed), column)
