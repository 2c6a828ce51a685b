"""Prefix filtering: regroup similar texts by their rarest shingles without losing matches (Bayardo et al., WWW 2007).

Templated texts share most of their shingles, and therefore their LSH buckets, although few are near-duplicates. Two
near-duplicates each have at most ``1 - threshold`` of their weight outside their intersection. Under a global shingle
order, their first common shingle must therefore fall within that *prefix* of both. Sorting the rarest shingles first
keeps boilerplate out of the prefixes.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline

from starcast.llm.near_dedup.shingles import TOLERANCE, Shingles, may_exceed_threshold
from starcast.llm.near_dedup.signatures import NearDedupSettings
from starcast.llm.staging import stage, stage_lookup
from starcast.llm.texts import per_text

_WEIGHTED_SHINGLE_TYPE = pa.struct({"shingle": pa.int64(), "share": pa.float64()})


def prefix_groups(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Group texts by their prefix shingles, returning ``pivot`` and ``node`` rows.

    ``texts`` has one row per ``node``, with its ``text``, its cluster ``root``, and an ``is_stray`` flag marking it for
    rechecking. Every flagged text shares a pivot with each of its near-duplicates in other clusters.
    """

    def list_shingles(batch: pa.Array) -> pa.Array:
        shingles = Shingles.of(batch, settings.shingle_words)
        return pa.ListArray.from_arrays(
            shingles.offsets,
            pa.StructArray.from_arrays(
                [shingles.hashes, shingles.shares], type=_WEIGHTED_SHINGLE_TYPE
            ),
        )

    member_cols = ["node", "root", "is_stray"]
    threshold = settings.threshold - TOLERANCE
    postings = stage(
        texts.select(
            *member_cols,
            inline(per_text(list_shingles, pa.list_(_WEIGHTED_SHINGLE_TYPE), "text"))
        ),
        "held-shingles",
    )
    # Shingles that occur in the same set of texts, such as the five spanning one name, collapse into one pivot.
    shingle_stats = postings.groupBy("shingle").agg(
        expr("count(*) AS n_holders"), expr("bit_xor(xxhash64(node)) AS pivot")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("n_holders"), "pivot"
    )
    prefixes = (
        postings.join(
            stage_lookup(shingle_stats.where("n_holders > 1"), "shingle-holders"),
            "shingle",
        )
        .groupBy(*member_cols, "n_holders", "pivot")
        .agg(F.sum("share").alias("share"))
        .select(
            *member_cols,
            "pivot",
            F.sum("share").over(frequency_desc_window).alias("rest")
        )
    )
    prefixes = stage(prefixes.where(col("rest") >= threshold), "prefixes")
    groups = prefixes.groupBy("pivot").agg(
        expr("max(rest) AS best"),
        expr("bool_or(is_stray) AND min(root) < max(root) AS is_open"),
    )
    candidates = prefixes.join(
        stage_lookup(groups.where("is_open").drop("is_open"), "prefix-groups"), "pivot"
    )
    return candidates.where(
        may_exceed_threshold(col("rest"), col("best"), threshold)
    ).select("pivot", "node")
