"""Periodic retraining on new ratings while a stream serves requests from the latest model."""

import time
from contextlib import ExitStack, closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.columns import is_valid_rating
from tastegrid.operators.als import AlsSettings, fit_and_save
from tastegrid.operators.recommend import DEFAULT_TOP_K
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import SCHEMAS, read_table, stream_table
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming.runner import (
    with_single_evaluation,
    deduplicate_stream,
    run_stream,
    start_stream,
)
from tastegrid.streaming.serving import RESPONSE_SCHEMA, RequestHandler, answering

_UNSERVED_SCHEMA = "request_id bigint, user_id bigint, model_version int"


class LiveRecommender:
    """A recommender whose training and serving are decoupled through a model registry.

    Serving looks up the current model version for every micro-batch, so it keeps using the
    previous model while the next one trains. Each request is written either to `answers` or, if
    the model cannot recommend any catalog movie for its user, to `unserved`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        settings: AlsSettings = AlsSettings(),
        k: int = DEFAULT_TOP_K,
    ):
        self.registry = ModelRegistry(spark, f"{output}/model")
        self.history = VersionedTable(spark, f"{output}/history", SCHEMAS["ratings"])
        self.answers = VersionedTable(
            spark, f"{output}/answers", f"{RESPONSE_SCHEMA}, model_version int"
        )
        self.unserved = VersionedTable(spark, f"{output}/unserved", _UNSERVED_SCHEMA)
        self._spark = spark
        self._data_dir = data_dir
        self._output = output
        self._settings, self._k = settings, k
        self._in_use, self._loaded = ExitStack(), {}

    def retrain(self) -> None:
        """Append pending ratings to `history`, then fit and promote a model if it has grown.

        Fits at most once, however many batches the backlog spans. Skips fitting without ratings.
        """
        rating_stream = stream_table(self._spark, self._data_dir, "ratings").filter(
            is_valid_rating()
        )
        run_stream(
            rating_stream,
            self.history.append,
            f"{self._output}/training_checkpoint",
            None,
        )
        ratings = self.history.read()
        version = self.registry.current_version()
        n_trained = (
            0 if version is None else self.registry.details(version).get("n_ratings", 0)
        )
        if (n_ratings := ratings.count()) > n_trained:
            new_version = fit_and_save(
                ratings, self.registry, self._settings, n_ratings=n_ratings
            )
            self.registry.promote(new_version)

    def start_serving(self, interval: str | None = None) -> StreamingQuery:
        if self.registry.current_version() is None:
            raise RuntimeError(
                "requests cannot be served before a first model has been trained"
            )
        request_stream = stream_table(self._spark, self._data_dir, "user_requests")
        requests = deduplicate_stream(request_stream.select("request_id", "user_id"))
        checkpoint = f"{self._output}/serving_checkpoint"
        return start_stream(
            requests, with_single_evaluation(self._serve), checkpoint, interval
        )

    def close(self) -> None:
        """Release the resources held for the serving model."""
        self._loaded.clear()
        self._in_use.close()

    def _answerer(self, version: int) -> RequestHandler:
        if version not in self._loaded:
            self.close()
            model = self.registry.load(version)
            self._loaded[version] = self._in_use.enter_context(
                answering(model, self._k)
            )
        return self._loaded[version]

    def _serve(self, requests: DataFrame, batch_id: int) -> None:
        version = self.registry.current_version()
        movies = read_table(self._spark, self._data_dir, "movies")
        responses = self._answerer(version)(requests, movies)
        written_df = self.answers.append(
            responses.withColumn("model_version", F.lit(version)), batch_id
        )
        unserved = requests.join(written_df, "request_id", "left_anti")
        self.unserved.append(
            unserved.withColumn("model_version", F.lit(version)), batch_id
        )


def stream_retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    retrain_seconds: int = 3600,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Retrain as ratings arrive and switch serving to each new model without downtime.

    Requests wait only for the initial model. Returns `answers`, where each row records the
    `model_version` that produced it. Requests without recommendations are written to `unserved`.
    """
    with closing(
        LiveRecommender(spark, data_dir, resolve_output_dir(spark, output_dir), k=k)
    ) as recommender:
        if recommender.registry.current_version() is None:
            recommender.retrain()
        while recommender.registry.current_version() is None:
            if not interval:
                return recommender.answers.read()
            time.sleep(retrain_seconds)
            recommender.retrain()

        serving_query = recommender.start_serving(interval)
        try:
            recommender.retrain()
            while not serving_query.awaitTermination(retrain_seconds):
                recommender.retrain()
        finally:
            serving_query.stop()
        return recommender.answers.read()
