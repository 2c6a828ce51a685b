"""Shared schemas, key columns and the two sides of the rating matrix."""

from __future__ import annotations

from enum import StrEnum

# Key columns for tables with one row per user-business pair, and for tables with one row per user or business.
PAIR_KEYS = ["user_id", "business_id"]
SIDE_ID_KEYS = ["side", "id"]

RATING_SCHEMA = "seq bigint, user_id string, business_id string, stars double"
PREDICTION_SCHEMA = "user_id string, business_id string, prediction double"
LINE_SCHEMA = "line_no bigint, file_name string, line string"
RATING_EVENT_SCHEMA = "event_id bigint, user_id string, business_id string, stars double, rated_at timestamp, received_at timestamp"
REQUEST_EVENT_SCHEMA = "request_id bigint, user_id string, business_id string, asked_at timestamp, received_at timestamp"


class Side(StrEnum):
    """One side of the user-by-business matrix. The enum value is stored in ``side`` columns."""

    USER = "user"
    BUSINESS = "business"

    @property
    def id_column(self) -> str:
        """The name of this side's id column in a table of user-business pairs."""
        return f"{self}_id"

    @property
    def other(self) -> Side:
        """The opposite side."""
        return Side.BUSINESS if self is Side.USER else Side.USER
