"""Latent factor models: one vector per user and per business, whose dot product predicts the star rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from starcast.functions.stars import DEFAULT_STARS
from starcast.functions.vectors import dot
from starcast.operators.ratings import unpivot_sides, join_sides, filter_usable
from starcast.operators.requests import distinct_pairs
from starcast.operators.vector_search import EXACT, SearchSizes, best_items
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS, Side
from starcast.sources.versioned import Commit, VersionedTable
from starcast.workspace import store


@dataclass(frozen=True)
class FactorModel:
    """User and business factor vectors.

    ``vectors`` has one row per ``side`` and ``id``, with ``features`` of length ``dim`` and any columns a trainer adds.
    """

    vectors: DataFrame
    dim: int

    @classmethod
    def from_tables(
        cls, users: DataFrame, businesses: DataFrame, dim: int
    ) -> FactorModel:
        """Build a model from (``user_id``, ``features``) and (``business_id``, ``features``) tables."""
        user_vectors, business_vectors = (
            df.selectExpr(f"'{side}' AS side", f"{side.id_column} AS id", "features")
            for side, df in zip(Side, (users, businesses))
        )
        return cls(user_vectors.union(business_vectors), dim)

    def side(self, side: Side) -> DataFrame:
        """Return the ``id`` and double-precision ``features`` for one side."""
        return self.vectors.where(f"side = '{side}'").selectExpr(
            "id", "CAST(features AS array<double>) AS features"
        )

    def narrowed_to(self, pairs: DataFrame) -> FactorModel:
        """Filter the model to the ids in ``pairs``. For small inputs this avoids shuffling the whole model."""
        required_vectors = self.vectors.join(
            unpivot_sides(pairs).distinct(), SIDE_ID_KEYS, "left_semi"
        )
        return FactorModel(store(required_vectors, "needed-vectors"), self.dim)

    def known_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return the usable ratings whose user and business both have a vector."""
        matched = join_sides(
            filter_usable(ratings).select(*PAIR_KEYS, "stars"),
            self.vectors,
            how="left_semi",
        )
        return store(matched, "known-ratings")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unclamped ``prediction``. Rows missing a vector are flagged ``cold`` and get the default rating."""
        return join_sides(df, self.vectors, "features").select(
            *df.columns,
            coalesce(
                dot("user_features", "business_features", self.dim), lit(DEFAULT_STARS)
            ).alias("prediction"),
            expr("user_features IS NULL OR business_features IS NULL AS cold"),
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return the ``prediction`` and ``cold`` flag for each distinct requested pair."""
        return self.score(distinct_pairs(requests))

    def score_pairs(self, requests: DataFrame) -> DataFrame:
        """Return the ``prediction`` for each distinct requested pair that has both vectors."""
        matched = join_sides(
            distinct_pairs(requests), self.vectors, "features", how="inner"
        )
        return matched.select(
            *PAIR_KEYS,
            dot("user_features", "business_features", self.dim).alias("prediction"),
        )

    def unscored_pairs(self, requests: DataFrame) -> DataFrame:
        """Return the pairs that ``score_pairs`` drops, with the ``missing`` side and the default ``prediction``."""
        missing_expr = "CASE WHEN user_known THEN 'business' WHEN business_known THEN 'user' ELSE 'both' END AS missing"
        joined = join_sides(
            distinct_pairs(requests),
            self.vectors.withColumn("known", lit(True)),
            "known",
        )
        unmatched = joined.where("user_known IS NULL OR business_known IS NULL")
        return unmatched.select(
            *PAIR_KEYS, expr(missing_expr), lit(DEFAULT_STARS).alias("prediction")
        )

    def recommend(
        self,
        ratings: DataFrame,
        side: Side = Side.USER,
        n: int = 10,
        recall: float = EXACT,
        sizes: SearchSizes = SearchSizes(),
    ) -> DataFrame:
        """Return the top ``n`` ids of the other side for each id on ``side``, excluding already rated pairs."""
        rated = filter_usable(ratings).selectExpr(
            f"{side.id_column} AS query", f"{side.other.id_column} AS item"
        )
        top_n = best_items(
            self.side(side), self.side(side.other), rated, self.dim, n, recall, sizes
        )
        return top_n.selectExpr(
            f"query AS {side.id_column}",
            f"item AS {side.other.id_column}",
            "rank",
            "score",
        )


def model_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned model table at ``path``. Each version has a user partition and a business partition."""
    return VersionedTable(spark, path, keys=SIDE_ID_KEYS, partition_by=["side"])


def save_factors(model: FactorModel, path: str, **metadata) -> Commit:
    """Save the vectors and ids of both sides. An existing model at ``path`` is replaced once the write completes."""
    return model_table(model.vectors.sparkSession, path).replace(
        model.vectors, dim=model.dim, **metadata
    )


def load_factors(
    spark: SparkSession, path: str, commit: Commit | None = None
) -> FactorModel:
    """Load the model at ``path``, defaulting to the latest version."""
    table = model_table(spark, path)
    commit = commit or table.latest()
    return FactorModel(table.read(commit), commit.notes["dim"])
