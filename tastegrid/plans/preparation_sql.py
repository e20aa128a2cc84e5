"""DuckDB reference queries for the preparation jobs."""

from tastegrid.plans.shared_sql import GENRE_LABELS, SPLIT, VALID_RATINGS

ALL_RATINGS = "SELECT user_id, movie_id, rating, ts FROM ratings"

DISTINCT_USERS = "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL"

REQUESTED_RATINGS = (
    f"{ALL_RATINGS} WHERE user_id IN (SELECT user_id FROM user_requests)"
)

REQUESTED_USERS_WITH_RATINGS = f"SELECT DISTINCT user_id FROM ({REQUESTED_RATINGS})"

RATING_HISTORIES = f"""
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY rating DESC NULLS LAST, movie_id, ts NULLS LAST))::INT
        AS position,
    movie_id, rating, ts, title, genre
FROM ({REQUESTED_RATINGS}) JOIN movies USING (movie_id)
ORDER BY user_id, position
"""

RATING_QUALITY_ISSUES = """
WITH totals AS (
    SELECT count(*) AS total,
        count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS null_id,
        count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
        count(*) FILTER (isfinite(rating) AND (rating < 1 OR rating > 5)) AS out_of_range,
        count(*) FILTER (user_id NOT BETWEEN -2147483648 AND 2147483647
            OR movie_id NOT BETWEEN -2147483648 AND 2147483647) AS wide_id,
        count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS uncatalogued,
        count(*) FILTER (ts IS NULL OR ts <= 0 OR ts >= 4102444800) AS bad_time,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
        (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
    FROM ratings
)
SELECT flaw, n_rows, n_rows / nullif(total, 0) AS share
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (total)) INTO NAME flaw VALUE n_rows)
"""

SPLIT_RATINGS = f"WITH {SPLIT} SELECT * FROM split"

DENSE_IDS = """
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY id) - 1)::INT AS dense_id
FROM (SELECT 'user' AS side, user_id AS id FROM ratings UNION SELECT 'movie', movie_id FROM ratings)
WHERE id IS NOT NULL
"""

COLD_START_REPORT = f"""
WITH {SPLIT},
tested AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user,
        movie_id IN (SELECT movie_id FROM train) AS has_movie
    FROM test
),
statuses (status, has_user, has_movie) AS (
    VALUES ('warm', true, true), ('cold_user', false, true),
        ('cold_movie', true, false), ('cold_both', false, false)
)
SELECT status, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies,
    count(user_id) / (SELECT nullif(count(*), 0) FROM test) AS share
FROM statuses LEFT JOIN tested USING (has_user, has_movie)
GROUP BY status
"""

MOVIE_STATISTICS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, any_value(title) AS title, count(movies.movie_id) > 0 AS in_catalog,
    count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, stddev_pop(rating) AS sd_rating
FROM movies FULL JOIN usable USING (movie_id)
GROUP BY 1
"""

GENRE_PROFILES = f"""
WITH {VALID_RATINGS}, {GENRE_LABELS},
totals AS (SELECT user_id, count(*) AS total FROM usable GROUP BY user_id)
SELECT user_id, label, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) / total AS share
FROM usable JOIN movie_labels USING (movie_id) JOIN totals USING (user_id)
GROUP BY user_id, label, total
"""
