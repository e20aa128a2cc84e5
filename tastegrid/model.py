"""The factor model that training produces and serving consumes."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.runtime.staging import materialize


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors of length `rank`; a score is their dot product.

    `users` has the columns `user_id` and `features`, and `movies` has `movie_id` and `features`.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, movies: DataFrame) -> Self:
        """Build a model from two vector tables, inferring the rank from the first vector."""
        first_row = movies.select("features").union(users.select("features")).first()
        return cls(users, movies, len(first_row.features) if first_row else 1)

    def for_users(self, users: DataFrame) -> Self:
        """Filter the model to the user ids in `users`, which may contain duplicates."""
        user_ids = users.select("user_id").distinct()
        return replace(self, users=self.users.join(user_ids, "user_id", "left_semi"))

    def for_movies(self, movies: DataFrame) -> Self:
        """Filter the model to the movie ids in `movies`, which may contain duplicates."""
        movie_ids = movies.select("movie_id").distinct()
        return replace(
            self, movies=self.movies.join(movie_ids, "movie_id", "left_semi")
        )

    def in_single_precision(self) -> Self:
        """Select only ids and vectors, casting vectors to the 32-bit floats used for serving."""
        features = F.col("features").cast("array<float>")
        users = self.users.select("user_id", features)
        return replace(
            self, users=users, movies=self.movies.select("movie_id", features)
        )

    def materialized(self, folder: str | None = None) -> Self:
        """Return the model with both tables materialized to truncate the training lineage."""
        users = materialize(self.users, folder)
        movies = materialize(self.movies, folder)
        return replace(self, users=users, movies=movies)


def upsert_vectors(vectors: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert materialized `updates` into the user or movie `vectors` by `key`."""
    new_vectors = updates.select(key, F.col("features").cast("array<float>"))
    return (
        vectors.select(key, "features")
        .join(new_vectors, key, "left_anti")
        .union(new_vectors)
    )
