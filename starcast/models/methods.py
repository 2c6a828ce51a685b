"""Common entry point for the three prediction methods."""

from enum import IntEnum

from pyspark.sql import DataFrame

from starcast.models.als import predict_als
from starcast.models.neighborhood import (
    approximate_user_based,
    predict_item_based,
    predict_user_based,
)
from starcast.operators.overlap import NO_CAP


class Method(IntEnum):
    """Prediction methods. Values match the case numbers used on the command line."""

    ALS = 1
    USER_BASED = 2
    ITEM_BASED = 3

    @classmethod
    def _missing_(cls, value):
        raise ValueError(
            f"unknown case {value!r}: use 1 (ALS), 2 (user-based) or 3 (item-based)"
        )


def predict(
    ratings: DataFrame,
    requests: DataFrame,
    method: Method | int,
    approximate: bool = False,
    k: int = NO_CAP,
) -> DataFrame:
    """Return one ``prediction`` per distinct requested pair, plus any method-specific columns.

    Args:
        approximate: Allow the user-based method to summarize the raters of very popular businesses. The other methods
            do not iterate over those raters and remain exact.
        k: Limit the neighborhood methods to each pair's top ``k`` neighbors. The top-k search is always exact.
    """
    match Method(method):
        case Method.ALS:
            return predict_als(ratings, requests)
        case Method.USER_BASED if approximate and k == NO_CAP:
            return approximate_user_based(ratings, requests).drop("n_raters")
        case Method.USER_BASED:
            return predict_user_based(ratings, requests, k=k)
        case Method.ITEM_BASED:
            return predict_item_based(ratings, requests, k=k)
