"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

VALID_RATINGS = """usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)"""

SPLIT = f"""{VALID_RATINGS},
split AS (
    SELECT *, CASE
        WHEN ('0x' || left(md5('12345:' || user_id || ':' || movie_id), 8))::BIGINT % 10000 < 6000
        THEN 'train' ELSE 'test' END AS subset
    FROM usable
),
train AS (SELECT * FROM split WHERE subset = 'train'),
test AS (SELECT * FROM split WHERE subset = 'test')"""

GENRE_LABELS = """movie_labels AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS label
    FROM (SELECT movie_id, unnest(string_split(genre, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
)"""

SCORE = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

PREDICTED = f"""{VALID_RATINGS},
predicted AS (
    SELECT usable.*, {SCORE} AS prediction
    FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""

REQUESTED_SCORES = f"""scores AS (
    SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m
    WHERE user_id IN (SELECT user_id FROM user_requests)
)"""

POSITION = (
    "(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT"
)

REQUESTED_TOP_K = f"""{REQUESTED_SCORES},
lists AS (
    SELECT user_id, {POSITION} AS position, movie_id, score FROM scores QUALIFY position <= 20
)"""


def number(field: str, sql_type: str) -> str:
    """Return SQL that casts a plain ASCII number to `sql_type` and yields null for other text."""
    pattern = (
        r" *[+-]?[0-9]+(\.[0-9]+)? *" if sql_type == "DOUBLE" else " *[+-]?[0-9]+ *"
    )
    value = f"TRY_CAST({field} AS {sql_type})"
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({value}), {value}, NULL)"


RATING_LINES = f"""parsed AS (
    SELECT file_id, line_no,
        {number("f[1]", "BIGINT")} AS user_id,
        {number("f[2]", "BIGINT")} AS movie_id,
        {number("f[3]", "DOUBLE")} AS rating,
        {number("f[4]", "BIGINT")} AS ts,
        user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
            AS is_good
    FROM (SELECT *, string_split(line_text, '::') AS f FROM rating_lines)
),
delivered AS (SELECT * EXCLUDE (is_good) FROM parsed WHERE is_good)"""

MOVIE_LINES = f"""parsed AS (
    SELECT file_id, line_no, {number("f[1]", "BIGINT")} AS movie_id, f[2] AS title, f[3] AS genre,
        movie_id IS NOT NULL AND genre IS NOT NULL AS is_good
    FROM (SELECT *, string_split(line_text, '::') AS f FROM movie_lines)
)"""

CURRENT_RATINGS = f"""{VALID_RATINGS},
current_ratings AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
)"""
