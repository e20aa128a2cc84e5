"""Streaming jobs that serve recommendations from the stored model."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.columns import is_valid_rating
from tastegrid.model import FactorModel
from tastegrid.operators import least_squares
from tastegrid.operators.catalog import with_titles
from tastegrid.operators.equations import (
    EQUATIONS_SCHEMA,
    sum_equations,
    normal_equations,
)
from tastegrid.operators.recommend import (
    DEFAULT_TOP_K,
    SERVING_SCHEMA,
    as_recommendations,
    flatten,
    build_movie_search,
)
from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import (
    cached,
    cluster_by_key,
    is_broadcastable,
    prune_by_keys,
    temporary,
)
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import read_table, stream_table
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming.runner import (
    with_single_evaluation,
    deduplicate_stream,
    run_stream,
)

RESPONSE_SCHEMA = "request_id bigint, position int, user_id bigint, movie_id bigint, score double, title string"

# Takes a batch of requests and a movie catalog (for titles), and returns `RESPONSE_SCHEMA` rows.
RequestHandler = Callable[[DataFrame, DataFrame], DataFrame]


@contextmanager
def answering(model: FactorModel, k: int) -> Iterator[RequestHandler]:
    """Yield a request handler that can be reused across batches until the context exits.

    Large user factor tables are clustered once so each batch can skip most unrelated rows. Requests
    from unknown users return no rows, and the top-k search runs once per distinct user in a batch.
    """
    with ExitStack() as resources:
        search, users = (
            resources.enter_context(build_movie_search(model, k)),
            model.users,
        )
        if not is_broadcastable(users):
            users = resources.enter_context(
                temporary(cluster_by_key(users, ["user_id"]))
            )

        def handle_requests(requests: DataFrame, movies: DataFrame) -> DataFrame:
            batch_model = replace(
                model, users=prune_by_keys(users, requests, "user_id")
            ).for_users(requests)
            recommendations = as_recommendations(search.top_k(batch_model.users))
            responses = with_titles(
                flatten(skew_join(requests, recommendations, "user_id")), movies
            )
            return responses.select(
                "request_id", "position", "user_id", "movie_id", "score", "title"
            )

        yield handle_requests


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    interval: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Serve each request once, appending the user's top-k movies and their titles to `answers`."""
    output = resolve_output_dir(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    table = VersionedTable(spark, f"{output}/answers", RESPONSE_SCHEMA)
    requests = stream_table(spark, data_dir, "user_requests").select(
        "request_id", "user_id"
    )
    with answering(load_model(spark, data_dir, model_dir), k) as handle_requests:

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(handle_requests(batch_df, movies), batch_id)

        deduped = deduplicate_stream(requests.dropna())
        run_stream(
            deduped,
            with_single_evaluation(write_batch),
            f"{output}/checkpoint",
            interval,
        )
    return table.read()


def stream_new_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    interval: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Maintain factor vectors and recommendations for the stored model's cold-start users.

    `equations` accumulates the normal equations over each user's ratings. Each batch adds to
    them and updates `vectors` and `recommendations` for the affected users only.
    """
    output = resolve_output_dir(spark, output_dir)
    model = load_model(spark, data_dir, model_dir)
    search = build_movie_search(model, k)
    schemas = {
        "equations": f"user_id bigint, {EQUATIONS_SCHEMA}",
        "vectors": "user_id bigint, features array<double>, n_ratings bigint",
        "recommendations": f"{SERVING_SCHEMA}, n_ratings bigint",
    }
    equations, vectors, recommendations = (
        VersionedTable(spark, f"{output}/{name}", schema, key=["user_id"])
        for name, schema in schemas.items()
    )

    def write_batch(ratings: DataFrame, batch_id: int) -> None:
        cold_start_ratings = least_squares.get_cold_start_ratings(
            model, ratings, "user_id"
        )
        with cached(
            normal_equations(cold_start_ratings, "user_id", model.rank)
        ) as increments:
            existing = prune_by_keys(equations.read(), increments, "user_id").join(
                increments, "user_id", "left_semi"
            )
            merged = sum_equations(
                increments.unionByName(existing), "user_id", model.rank
            )
            totals = equations.upsert(merged, batch_id)
        user_factors = least_squares.solve(totals, "user_id").select(
            "user_id", "features", "n_ratings"
        )
        recommendations.upsert(
            as_recommendations(search.top_k(vectors.upsert(user_factors, batch_id))),
            batch_id,
        )

    ratings = stream_table(spark, data_dir, "ratings").filter(is_valid_rating())
    with search:
        run_stream(ratings, write_batch, f"{output}/checkpoint", interval)
    return flatten(recommendations.read()).select(
        "user_id", "position", "movie_id", "score", "n_ratings"
    )
