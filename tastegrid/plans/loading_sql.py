"""DuckDB reference queries for the loading jobs."""

from tastegrid.plans.shared_sql import CURRENT_RATINGS, MOVIE_LINES, RATING_LINES

PARSED_RATING_LINES = f"WITH {RATING_LINES} SELECT * FROM parsed"

PARSED_MOVIE_LINES = f"WITH {MOVIE_LINES} SELECT * FROM parsed"

MERGED_RATINGS = f"""
WITH {CURRENT_RATINGS}, {RATING_LINES},
contenders AS (SELECT * FROM delivered UNION ALL BY NAME SELECT * FROM current_ratings)
SELECT user_id, movie_id, rating, ts, CASE
    WHEN file_id IS NULL THEN 'kept'
    WHEN bool_or(file_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY ts DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC) = 1
"""

MERGED_CATALOG = f"""
WITH {MOVIE_LINES},
newest AS (
    SELECT * FROM parsed WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT movie_id, coalesce(n.title, m.title) AS title, coalesce(n.genre, m.genre) AS genre, CASE
    WHEN m.movie_id IS NULL THEN 'inserted'
    WHEN n.movie_id IS NULL OR (n.title = m.title AND n.genre = m.genre) THEN 'kept'
    ELSE 'updated' END AS outcome
FROM movies m FULL JOIN newest n USING (movie_id)
"""
