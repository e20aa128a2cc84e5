"""Column expressions for the rating, timestamp and genre rules shared by all jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_MOVIE_KEY = ["user_id", "movie_id"]

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0

# 2100-01-01 in epoch seconds. Larger values are most likely epoch milliseconds.
TIMESTAMP_UPPER_BOUND = 4_102_444_800
SECONDS_PER_DAY = 86_400


def has_user_and_movie_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_finite_rating() -> Column:
    """Check that the rating is not null, infinite or NaN. Spark orders NaN above infinity."""
    return F.col("rating").isNotNull() & (F.abs("rating") < math.inf)


def is_valid_rating() -> Column:
    """Check that a rating is usable for training. Values outside the scale are accepted as is."""
    return has_user_and_movie_ids() & has_finite_rating()


def is_liked() -> Column:
    return is_valid_rating() & (F.col("rating") >= LIKE_THRESHOLD)


def has_valid_timestamp() -> Column:
    ts = F.col("ts")
    return ts.isNotNull() & (ts > 0) & (ts < TIMESTAMP_UPPER_BOUND)


def rating_day() -> Column:
    """Return the UTC date of a valid `ts`, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col("ts") / SECONDS_PER_DAY).cast("int"))


def pair_hash(seed: int) -> Column:
    """Return a 32-bit hash of the seed, user and movie, reproducible in any engine with MD5."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *USER_MOVIE_KEY))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def genre_labels() -> Column:
    """Return the distinct non-empty labels in `genre`, trimmed and lowercased."""
    raw_labels = F.split(F.coalesce("genre", F.lit("")), r"\|")
    labels = F.transform(raw_labels, lambda label: F.lower(F.trim(label)))
    return F.array_distinct(F.array_remove(labels, ""))


def squared_error(prediction: Column | str = "prediction") -> Column:
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "rating"
    )
    return error * error


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE against `rating`, ignoring null predictions."""
    return F.sqrt(F.avg(squared_error(prediction)))
