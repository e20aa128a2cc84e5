"""Job that incrementally updates a model and its recommendations between training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.model import FactorModel, upsert_vectors
from tastegrid.operators.least_squares import solve_side
from tastegrid.operators.preparation import distinct_users, filter_ratings_by_users
from tastegrid.operators.recommend import (
    DEFAULT_TOP_K,
    SERVING_SCHEMA,
    as_recommendations,
    flatten,
    build_movie_search,
    recommend,
)
from tastegrid.operators.skew import skew_join
from tastegrid.plans.loading import upsert_ratings
from tastegrid.runtime.staging import fingerprint, materialize
from tastegrid.runtime.storage import resolve_output_dir, scratch_folder
from tastegrid.sources.models import ModelRegistry, load_model
from tastegrid.sources.tables import read_incoming_ratings, read_table
from tastegrid.sources.versioned import VersionedTable


class ModelDeployment:
    """A `model` registry and a `recommendations` serving table that are published atomically.

    Recommendations are written under their model's version number and read as of the current
    version, so a single promotion record publishes both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.registry = ModelRegistry(spark, f"{folder}/model")
        schema = f"{SERVING_SCHEMA}, n_ratings bigint"
        self._lists = VersionedTable(
            spark, f"{folder}/recommendations", schema, ["user_id"]
        )

    def lists(self) -> DataFrame:
        if (version := self.registry.current_version()) is None:
            raise FileNotFoundError(
                f"no model has been promoted in {self.registry.path}"
            )
        return self._lists.read(version)

    def release(
        self, model: FactorModel, details: dict, updated_recs: DataFrame
    ) -> None:
        version = self.registry.save(model, details)
        self._lists.upsert(updated_recs, version)
        self.registry.promote(version)

    def finish_release(self) -> None:
        """Promote an interrupted release whose model and recommendations were fully written."""
        if (version := self._lists.latest_version()) not in (
            None,
            self.registry.current_version(),
        ):
            self.registry.promote(version)


def update_between_trainings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Upsert incoming ratings, update the factors and refresh affected users' recommendations.

    Writes the `upsert_ratings` outputs and a `ModelDeployment` initialized from the stored model.
    Movies without stored factors are folded in against the stored user factors. Each user with a
    valid incoming rating is then refitted on all their merged ratings. Returns those users'
    recommendations with the `n_ratings` used. Reprocessing the same input is idempotent.
    """
    output = resolve_output_dir(spark, output_dir)
    base_model = load_model(spark, data_dir, model_dir)
    deployment = ModelDeployment(spark, output)
    deployment.finish_release()
    if deployment.registry.current_version() is None:
        deployment.release(
            base_model,
            {"imported_from": str(model_dir or data_dir)},
            recommend(base_model, k),
        )

    affected_users = materialize(distinct_users(read_incoming_ratings(spark, data_dir)))
    settings = fingerprint(base_model.users), fingerprint(base_model.movies), k
    details = {
        "applied": fingerprint(read_table(spark, data_dir, "rating_lines"), settings)
    }
    if deployment.registry.details(deployment.registry.current_version()) != details:
        merged = upsert_ratings(spark, data_dir, output)
        with scratch_folder(spark) as folder:
            new_movie_ratings = skew_join(
                merged, base_model.movies.select("movie_id"), "movie_id", "left_anti"
            )
            movies = materialize(
                solve_side(
                    new_movie_ratings, "movie_id", base_model.users, base_model.rank
                ),
                folder,
            )
            movies = materialize(
                upsert_vectors(base_model.movies, movies, "movie_id"), folder
            )
            users = solve_side(
                filter_ratings_by_users(merged, affected_users),
                "user_id",
                movies,
                base_model.rank,
            )
            users = users.select(
                "user_id", F.col("features").cast("array<float>"), "n_ratings"
            )
            users = materialize(users, folder)

            all_users = upsert_vectors(
                deployment.registry.load().users, users, "user_id"
            )
            updated_model = FactorModel(all_users, movies, base_model.rank)
            with build_movie_search(updated_model, k) as search:
                deployment.release(
                    updated_model, details, as_recommendations(search.top_k(users))
                )

    updated_recs = (
        deployment.lists()
        .filter("n_ratings IS NOT NULL")
        .join(affected_users, "user_id", "left_semi")
    )
    return flatten(updated_recs).select(
        "user_id", "position", "movie_id", "score", "n_ratings"
    )
