"""DuckDB batch queries that reproduce the final output tables of the streaming jobs."""

from tastegrid.plans.shared_sql import (
    CURRENT_RATINGS,
    PREDICTED,
    RATING_LINES,
    REQUESTED_TOP_K,
)

INCOMING_RATINGS = f"WITH {RATING_LINES} SELECT * FROM delivered"

LATEST_RATINGS = f"WITH {CURRENT_RATINGS} SELECT * FROM current_ratings"

ACCESS_COUNTS = """
SELECT user_id, movie_id, count(DISTINCT access_id) AS n_accesses,
    min(accessed_at)::DATE AS first_day, max(accessed_at)::DATE AS last_day
FROM movie_accesses
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id
"""

DAILY_ERRORS = f"""
WITH {PREDICTED}
SELECT DATE '1970-01-01' + (ts // 86400)::INT AS rating_day,
    count(*) AS n_ratings, count(prediction) AS n_scored,
    (n_ratings - n_scored) / n_ratings AS cold_share,
    sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM predicted
WHERE ts > 0 AND ts < 4102444800
GROUP BY 1
"""

WEEKLY_CHARTS = """
WITH counts AS (
    SELECT date_trunc('week', accessed_at)::DATE AS week_start, movie_id,
        count(DISTINCT user_id) AS n_users
    FROM movie_accesses
    WHERE user_id IS NOT NULL AND accessed_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, movie_id))::INT AS position,
    movie_id, n_users, title
FROM counts JOIN movies USING (movie_id)
QUALIFY position <= 20
"""

SERVED_REQUESTS = f"""
WITH {REQUESTED_TOP_K}
SELECT request_id, position, user_id, movie_id, score, title
FROM (SELECT DISTINCT request_id, user_id FROM user_requests)
JOIN lists USING (user_id) JOIN movies USING (movie_id)
"""
