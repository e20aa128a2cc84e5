"""DuckDB reference queries for the evaluation jobs."""

from tastegrid.plans.shared_sql import (
    GENRE_LABELS,
    POSITION,
    PREDICTED,
    REQUESTED_TOP_K,
    SCORE,
    SPLIT,
    VALID_RATINGS,
)

PREDICTIONS = f"""
SELECT ratings.*, {SCORE} AS prediction
FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
"""

PREDICTIONS_WITH_COLD_ROWS = f"""
SELECT ratings.*, coalesce({SCORE}, 'NaN'::DOUBLE) AS prediction,
    u.features IS NULL AS cold_user, m.features IS NULL AS cold_movie
FROM ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
"""

OVERALL_RMSE = f"""
WITH {PREDICTED}
SELECT count(*) AS n_ratings, count(prediction) AS n_scored,
    sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM predicted
"""

RMSE_BY_GENRE = f"""
WITH {PREDICTED}, {GENRE_LABELS}
SELECT coalesce(label, '') AS label, count(*) AS n_scored, avg(rating) AS mean_rating,
    avg(prediction) AS mean_score, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM predicted LEFT JOIN movie_labels USING (movie_id)
WHERE prediction IS NOT NULL
GROUP BY 1
"""

RMSE_BY_USER_ACTIVITY = f"""
WITH {PREDICTED},
bands AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM usable GROUP BY user_id)
SELECT band, count(DISTINCT user_id) AS n_users, count(*) AS n_ratings,
    count(prediction) AS n_scored, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM predicted JOIN bands USING (user_id)
GROUP BY band
"""

MEAN_BASELINES = f"""
WITH {SPLIT},
scored AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS global_mean, user_mean, movie_mean
    FROM test
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY 1) USING (user_id)
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1) USING (movie_id)
)
SELECT 'global_mean' AS baseline, count(*) AS n_scored,
    sqrt(avg((global_mean - rating) ** 2)) AS rmse FROM scored
UNION ALL SELECT 'user_mean', count(*), sqrt(avg((user_mean - rating) ** 2)) FROM scored
UNION ALL SELECT 'movie_mean', count(*), sqrt(avg((movie_mean - rating) ** 2)) FROM scored
"""

RANKING_METRICS = f"""
WITH {SPLIT},
liked AS (
    SELECT DISTINCT user_id, movie_id FROM test SEMI JOIN user_factors USING (user_id)
    WHERE rating >= 4
),
scores AS (
    SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m
    WHERE user_id IN (SELECT user_id FROM liked)
),
lists AS (
    SELECT user_id, movie_id, {POSITION} AS position
    FROM scores ANTI JOIN train USING (user_id, movie_id)
    QUALIFY position <= 20
),
hits AS (
    SELECT user_id, count(*) AS n_liked, count(position) AS n_hits,
        coalesce(sum(1 / log2(position + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, n_liked, n_hits, n_hits / 20 AS precision, n_hits / n_liked AS recall,
    gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(20, n_liked))]) AS ndcg
FROM hits
"""

HISTORY_VS_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {GENRE_LABELS}, {REQUESTED_TOP_K},
liked_labels AS (
    SELECT DISTINCT user_id, label FROM usable JOIN movie_labels USING (movie_id) WHERE rating >= 4
),
matches AS (
    SELECT user_id, count(DISTINCT movie_id) AS n
    FROM lists JOIN movie_labels USING (movie_id) JOIN liked_labels USING (user_id, label)
    GROUP BY user_id
),
history AS (
    SELECT user_id, count(DISTINCT movie_id) AS n_rated,
        count(DISTINCT movie_id) FILTER (position IS NOT NULL) AS n_listed_rated,
        avg(rating) FILTER (position IS NOT NULL) AS mean_listed_rating
    FROM usable LEFT JOIN lists USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, coalesce(n_rated, 0) AS n_rated, coalesce(n_listed_rated, 0) AS n_listed_rated,
    mean_listed_rating, coalesce(matches.n, 0) AS n_genre_matches
FROM user_factors LEFT JOIN history USING (user_id) LEFT JOIN matches USING (user_id)
WHERE user_id IN (SELECT user_id FROM user_requests)
"""

MOVIE_EXPOSURE = f"""
WITH {VALID_RATINGS},
lists AS (
    SELECT min_by(movie_id, (-{SCORE}, movie_id), 20) AS ids
    FROM user_factors u, movie_factors m
    GROUP BY user_id
),
listed AS (SELECT unnest(ids) AS movie_id, generate_subscripts(ids, 1) AS position FROM lists),
raters AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM usable GROUP BY movie_id)
SELECT movie_id, count(position) AS n_lists, count(*) FILTER (position = 1) AS n_first,
    avg(position) AS mean_position, coalesce(any_value(raters.n), 0) AS n_raters
FROM movie_factors LEFT JOIN listed USING (movie_id) LEFT JOIN raters USING (movie_id)
GROUP BY movie_id
"""
