"""DuckDB reference query for co-occurrence recommendations. SQL cannot express the training jobs."""

COOCCURRENCE_RECOMMENDATIONS = """
WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 4
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers FROM likes
), neighbours AS (
    SELECT a.movie_id, b.movie_id AS other, count(*) / sqrt(a.likers * b.likers) AS similarity
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.likers, b.likers
    QUALIFY row_number() OVER (
        PARTITION BY a.movie_id ORDER BY round(similarity, 9) DESC, other) <= 20
), scores AS (
    SELECT user_id, other AS movie_id, sum(similarity) AS score, count(*) AS n_sources
    FROM likes JOIN neighbours USING (movie_id)
    WHERE user_id IN (SELECT user_id FROM user_requests) GROUP BY user_id, other
), lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS position
    FROM scores QUALIFY position <= 20
)
SELECT user_id, position::INT AS position, movie_id, score, n_sources, title
FROM lists JOIN movies USING (movie_id)
"""
