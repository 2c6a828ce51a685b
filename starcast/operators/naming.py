"""Decode the code columns of a large table to ids without shuffling its rows.

A pair table is far larger than the ratings, and a join would shuffle it once per code column. However, the pairs
produced by one task reference only a few distinct ids. The rows are therefore stored in *parts*, chunks of the
partitions that produced them, and each part is cogrouped with the distinct ids it references.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StringType, StructField, StructType

from starcast.functions.matrices import find_indices
from starcast.workspace import MAX_BUCKETS, store_bucketed

# Maximum size of one decoded id column within a part.
_BYTES_PER_PART = 64 << 20


def decode_id_columns(
    df: DataFrame,
    id_cols: Mapping[str, str],
    ids: DataFrame,
    id_size: int,
    n_tasks: int,
) -> DataFrame:
    """Replace code columns with id columns. ``id_cols`` maps each code column to the name of its id column.

    ``ids`` maps every ``code`` to its ``id``, and ``id_size`` is the average size of an id in bytes.
    """
    n_tasks = min(n_tasks, MAX_BUCKETS)
    row_bits = max(1, _BYTES_PER_PART // id_size).bit_length() - 1
    part = shiftright(monotonically_increasing_id(), row_bits)
    bucketed = store_bucketed(
        df.withColumn("part", part), "coded-pairs", "part", n_tasks
    )
    codes = bucketed.select("part", explode(array(*id_cols)).alias("code")).distinct()
    part_ids = (
        codes.join(ids, "code")
        .selectExpr("part AS needed_in", "code", "id")
        .repartition(n_tasks, "needed_in")
    )

    def decode_part(table: pa.Table, lookup: pa.Table) -> pa.Table:
        for code_col, id_col in id_cols.items():
            table = table.append_column(
                id_col, lookup["id"].take(find_indices(table[code_col], lookup["code"]))
            )
        return table.drop_columns(["part", *id_cols])

    schema = StructType(
        [
            *bucketed.drop("part", *id_cols).schema,
            *(StructField(c, StringType()) for c in id_cols.values()),
        ]
    )
    return (
        bucketed.groupBy("part")
        .cogroup(part_ids.groupBy("needed_in"))
        .applyInArrow(decode_part, schema)
    )
