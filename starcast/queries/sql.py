"""DuckDB SQL fragments shared by the queries. Relations are returned as parenthesized subqueries."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
ERROR_METRICS = "count(*) AS n, sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae"
PAIR_STATUS = """CASE WHEN user_mean IS NOT NULL AND business_mean IS NOT NULL THEN 'warm'
                 WHEN business_mean IS NOT NULL THEN 'cold_user'
                 WHEN user_mean IS NOT NULL THEN 'cold_business'
                 ELSE 'both_cold' END"""


def usable(relation: str) -> str:
    """Select rows with non-null user and business ids and a finite rating."""
    return f"(SELECT * FROM {relation} WHERE {HAS_IDS} AND isfinite(stars))"


def pairs(relation: str) -> str:
    """Select distinct user-business pairs with non-null ids."""
    return f"(SELECT DISTINCT user_id, business_id FROM {relation} WHERE {HAS_IDS})"


def unpivot_sides(relation: str) -> str:
    """Unpivot the id columns into ``side`` and ``id``, producing one row per non-null id."""
    return f"""(SELECT 'user' AS side, user_id AS id, * FROM {relation} WHERE user_id IS NOT NULL
                UNION ALL SELECT 'business', business_id, * FROM {relation} WHERE business_id IS NOT NULL)"""


def parse_decimal(text_expr: str) -> str:
    """Build an expression that parses ``text_expr`` as a finite decimal, or yields null if it is invalid."""
    cast_expr = f"try_cast(trim({text_expr}) AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_positional(lines: str) -> str:
    """Parse positional CSV lines that contain both ids. Missing or invalid ratings become null."""
    return f"""(
        SELECT line_no AS seq, file_name, f[1] AS user_id, f[2] AS business_id, {parse_decimal("f[3]")} AS stars
        FROM (SELECT *, string_split(line, ',') AS f FROM {lines})
        WHERE f[1] NOT IN ('', 'user_id') AND f[2] <> '')"""


RATINGS = usable("ratings")
GROUND_TRUTH = usable("holdout")
REQUESTS = pairs("holdout")
FILE_RATINGS = usable(parse_positional("train_lines"))
FILE_REQUESTS = pairs(parse_positional("validation_lines"))
RATING_EVENTS = usable(
    "(SELECT DISTINCT *, coalesce(rated_at, received_at) AS event_time FROM rating_feed)"
)
REQUEST_EVENTS = f"(SELECT DISTINCT * FROM request_feed WHERE {HAS_IDS})"
HISTORY = f"""(
    SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, number) AS seq, user_id, business_id, stars
    FROM (SELECT event_time, event_id AS number, user_id, business_id, stars FROM {RATING_EVENTS}
          UNION ALL SELECT NULL, seq, user_id, business_id, stars FROM {RATINGS}))"""


def latest(ratings: str) -> str:
    """Select the latest rating for each user-business pair."""
    return f"(SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM {ratings} GROUP BY ALL)"


def with_means(relation: str, ratings: str = RATINGS) -> str:
    """Add ``user_mean`` and ``business_mean`` columns, which are null for unknown ids."""
    return f"""(
        SELECT * FROM {relation}
        LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM {ratings} GROUP BY ALL) USING (user_id)
        LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM {ratings} GROUP BY ALL) USING (business_id))"""


def with_predictions(relation: str) -> str:
    """Add the saved model's ``prediction`` and a ``cold`` flag for cold-start pairs."""
    return f"""(
        SELECT r.*, coalesce(list_dot_product(u.features, b.features), 3) AS prediction,
               u.features IS NULL OR b.features IS NULL AS cold
        FROM {relation} r LEFT JOIN user_vectors u USING (user_id) LEFT JOIN business_vectors b USING (business_id))"""


class Neighborhood:
    """Neighbourhood-based collaborative filtering as a plain self-join. ``kind`` is directed, centered or pearson."""

    def __init__(self, side: str, kind: str, ratings: str = RATINGS):
        self._side, self._ratings = side, ratings
        self._id, self._key = (
            ("user_id", "business_id") if side == "user" else ("business_id", "user_id")
        )
        divisor = f"count(DISTINCT {self._key})" if kind == "directed" else "count(*)"
        self.cells = f"""(
            SELECT {self._id} AS id, {self._key} AS key, stars, total / n AS center, stars * n - total AS scaled
            FROM {latest(ratings)}
            JOIN (SELECT {self._id}, {divisor} AS n, sum(stars) AS total FROM {ratings} GROUP BY ALL)
            USING ({self._id}))"""
        x = "a.scaled" if kind == "centered" else "a.stars"
        y = "b.stars" if kind == "pearson" else "b.scaled"
        moment = (
            "(count(*) * sum({0} * {1}) - sum({0}) * sum({1}))"
            if kind == "pearson"
            else "sum({0} * {1})"
        )
        self.weights = f"""(
            SELECT a.id, b.id AS neighbor_id, count(*) AS n_common,
                   coalesce({moment.format(x, y)} / nullif(sqrt({moment.format(x, x)} * {moment.format(y, y)}), 0), 0)
                       AS weight
            FROM {self.cells} a JOIN {self.cells} b USING (key) GROUP BY a.id, b.id)"""

    def pairs(self, min_common: int) -> str:
        """Select each pair with at least ``min_common`` keys in common once, with the lower id first."""
        return f"""(SELECT id AS {self._id}, neighbor_id, n_common, weight FROM {self.weights}
                    WHERE id < neighbor_id AND n_common >= {min_common})"""

    def most_similar(self) -> str:
        """Select each id's top 15 neighbours by positive weight, requiring at least two keys in common."""
        return f"""(
            SELECT id AS {self._id}, neighbor_id, {rank_expr("id", "weight", "neighbor_id")}, n_common, weight
            FROM {self.weights} WHERE id <> neighbor_id AND n_common >= 2 AND weight > 0 QUALIFY rank <= 15)"""

    def shared_ratings(self) -> str:
        """Select both ratings for every key that a ``most_similar`` pair has in common."""
        return f"""(
            SELECT s.{self._id}, neighbor_id, a.key AS {self._key}, a.stars, b.stars AS neighbor_stars
            FROM {self.most_similar()} s JOIN {self.cells} a ON a.id = s.{self._id}
            JOIN {self.cells} b ON b.id = neighbor_id AND b.key = a.key)"""

    def neighbors(self, requests: str = REQUESTS) -> str:
        """Rank the positive-weight neighbours of each request."""
        return f"""(
            SELECT user_id, business_id, neighbor_id, {rank_expr("user_id, business_id", "weight", "neighbor_id")},
                   weight, stars, stars - center AS deviation
            FROM {requests} q JOIN {self.cells} c ON c.key = q.{self._key}
            JOIN {self.weights} w ON w.id = q.{self._id} AND w.neighbor_id = c.id WHERE weight > 0)"""

    def estimates(self, requests: str = REQUESTS, k: int = 0) -> str:
        """Select each request's neighbour statistics, ``raw`` estimate and unrounded final ``estimate``.

        Uses the top ``k`` neighbours, or all of them if ``k`` is 0.
        """
        top_k_filter = f"FILTER (WHERE {k} = 0 OR rank <= {k})"
        zero_fallback = (
            "WHEN raw = 0 THEN business_mean" if self._side == "business" else ""
        )
        return f"""(
            SELECT *, CASE WHEN {PAIR_STATUS} <> 'warm' THEN coalesce(user_mean, business_mean, 3) {zero_fallback}
                           ELSE least(5, greatest(1, raw)) END AS estimate
            FROM (SELECT *, if(abs(unsnapped) <= 1e-9, 0, unsnapped) AS raw
                  FROM (SELECT user_id, business_id, user_mean, business_mean, count(weight) AS n_neighbors,
                               coalesce(sum(weight) {top_k_filter}, 0) AS weight_sum,
                               {self._side}_mean + coalesce(sum(weight * deviation) {top_k_filter} / weight_sum, 0)
                                   AS unsnapped
                        FROM {with_means(requests, self._ratings)}
                        LEFT JOIN {self.neighbors(requests)} USING (user_id, business_id)
                        GROUP BY user_id, business_id, user_mean, business_mean)))"""

    def predictions(self, requests: str = REQUESTS, k: int = 0) -> str:
        """Select the final ``prediction`` for each request."""
        columns = (
            "estimate, printf('%.2f', estimate)::DOUBLE"
            if self._side == "user"
            else "estimate"
        )
        return f"(SELECT user_id, business_id, {columns} AS prediction FROM {self.estimates(requests, k)})"


def rank_expr(partition_by: str, score: str, tiebreaker: str) -> str:
    """Build a ``rank`` column ordered by descending score, rounded to nine decimal places."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC, {tiebreaker}))::INTEGER AS rank"


USER_BASED = Neighborhood("user", "directed")
ITEM_BASED = Neighborhood("business", "centered")
