"""Brute-force DuckDB reference queries for the exact serving jobs."""

from tastegrid.plans.shared_sql import (
    GENRE_LABELS,
    POSITION,
    RATING_LINES,
    REQUESTED_TOP_K,
    REQUESTED_SCORES,
    SCORE,
    VALID_RATINGS,
)

_NONZERO_VECTORS = """directed AS (
    SELECT movie_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS length
    FROM movie_factors WHERE length > 0
)"""

_COSINE = "list_dot_product(a.v, b.v) / (a.length * b.length)"

FLAT_RECOMMENDATIONS = f"WITH {REQUESTED_TOP_K} SELECT * FROM lists"

REQUESTED_USER_RECOMMENDATIONS = f"""
WITH {REQUESTED_TOP_K}
SELECT user_id, string_agg(movie_id, ',' ORDER BY position) AS movie_ids,
    max(score) AS best_score, min(score) AS last_score
FROM lists GROUP BY user_id
"""

RECOMMENDATIONS_WITH_TITLES = f"""
WITH {REQUESTED_TOP_K}
SELECT lists.*, title, genre FROM lists JOIN movies USING (movie_id)
ORDER BY score DESC, user_id, position
"""

ALL_USER_RECOMMENDATIONS = f"""
SELECT user_id, array_to_string(min_by(movie_id, (-score, movie_id), 20), ',') AS movie_ids,
    max(score) AS best_score, max(score, 20)[-1] AS last_score
FROM (SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m)
GROUP BY user_id
"""

UNSEEN_RECOMMENDATIONS = f"""
WITH {REQUESTED_SCORES}
SELECT user_id, {POSITION} AS position, movie_id, score, title
FROM scores JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 20
"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {VALID_RATINGS}, {REQUESTED_SCORES},
fans AS (
    SELECT movie_id, count(DISTINCT user_id) FILTER (rating >= 4) AS n
    FROM movies LEFT JOIN usable USING (movie_id)
    GROUP BY movie_id
),
popular AS (
    SELECT (row_number() OVER (ORDER BY n DESC, movie_id))::INT AS position, movie_id FROM fans
    QUALIFY position <= 20
),
strangers AS (
    SELECT DISTINCT user_id FROM user_requests ANTI JOIN user_factors USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT user_id, {POSITION} AS position, movie_id, score, 'model' AS source
FROM scores SEMI JOIN movies USING (movie_id)
QUALIFY position <= 20
UNION ALL
SELECT user_id, position, movie_id, NULL, 'popular' FROM strangers, popular
"""

RECOMMENDATIONS_BY_GENRE = f"""
WITH {GENRE_LABELS}, {REQUESTED_SCORES}
SELECT user_id, label,
    (row_number() OVER (PARTITION BY user_id, label ORDER BY score DESC, movie_id))::INT
        AS position,
    movie_id, score
FROM scores JOIN movie_labels USING (movie_id)
QUALIFY position <= 5
"""

ACCESSED_UNRATED_MOVIES = f"""
WITH opened AS (
    SELECT user_id, movie_id, count(DISTINCT access_id) AS n_accesses
    FROM movie_accesses ANTI JOIN ratings USING (user_id, movie_id)
    GROUP BY user_id, movie_id
),
scores AS (
    SELECT opened.*, {SCORE} AS score
    FROM opened JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)
SELECT user_id, {POSITION} AS position, movie_id, score, n_accesses FROM scores
QUALIFY position <= 20
"""

REFRESHED_UNSEEN_RECOMMENDATIONS = f"""
WITH {RATING_LINES},
scores AS (
    SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m
    WHERE user_id IN (SELECT user_id FROM delivered)
),
before AS (
    SELECT *, {POSITION} AS place FROM scores ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT user_id, {POSITION} AS position, movie_id, score,
    if(place <= 20, place, NULL) AS old_position
FROM before ANTI JOIN delivered USING (user_id, movie_id)
QUALIFY position <= 20
"""

EXPLAINED_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {REQUESTED_TOP_K}, {_NONZERO_VECTORS},
listed AS MATERIALIZED (SELECT * FROM lists JOIN directed USING (movie_id)),
liked AS MATERIALIZED (SELECT * FROM usable JOIN directed USING (movie_id) WHERE rating >= 4),
reasons AS (
    SELECT user_id, position, b.movie_id AS because_movie_id, {_COSINE} AS similarity
    FROM listed a JOIN liked b USING (user_id)
    WHERE a.movie_id <> b.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, position ORDER BY round(similarity, 9) DESC, because_movie_id) = 1
)
SELECT user_id, position, movie_id, because_movie_id, similarity
FROM lists LEFT JOIN reasons USING (user_id, position)
"""

AUDIENCES = f"""
WITH best AS (
    SELECT movie_id, min_by(struct_pack(user_id, score), (-score, user_id), 20) AS users
    FROM (SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m)
    GROUP BY movie_id
)
SELECT movie_id, generate_subscripts(users, 1)::INT AS position, unnest(users, recursive := true)
FROM best
"""

SIMILAR_MOVIES = f"""
WITH {_NONZERO_VECTORS},
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, {_COSINE} AS similarity
    FROM directed a, directed b WHERE a.movie_id <> b.movie_id
)
SELECT movie_id,
    (row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id))::INT
        AS position,
    similar_movie_id, similarity
FROM pairs
QUALIFY position <= 20
"""
