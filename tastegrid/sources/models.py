"""Model persistence and a registry that tracks which version is being served."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tastegrid.model import FactorModel
from tastegrid.runtime import storage
from tastegrid.sources.tables import read_table


def load_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> FactorModel:
    """Load the current model from the `model_dir` registry if given, else from `data_dir`."""
    if model_dir:
        return ModelRegistry(spark, str(model_dir)).load()
    return FactorModel.from_tables(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "movie_factors"),
    )


class ModelRegistry:
    """A directory of numbered model versions, one of which is current.

    A version consists of two Parquet factor tables keyed by the original ids, and a JSON commit
    record that is written last. Promotions are also JSON records. An interrupted job therefore
    never exposes a partial version and leaves the current one unchanged. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        return sorted(self._newest_first("versions"))

    def save(
        self, model: FactorModel, details: dict, version: int | None = None
    ) -> int:
        """Save a model and its metadata (e.g. hyperparameters), by default as the next version."""
        if version is None:
            version = next(self._newest_first("versions"), -1) + 1
        record = {"vectors": f"{version}-{storage.unique_name()}", "rank": model.rank}
        for name, vectors in (("users", model.users), ("movies", model.movies)):
            vectors.write.parquet(f"{self.path}/vectors/{record['vectors']}/{name}")
            record[f"{name}_schema"] = vectors.schema.toNullable().toDDL()
        storage.write_json_record(
            self.spark,
            self._record_path("versions", version),
            record | {"details": details},
        )
        return version

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the current one."""
        if version is None and (version := self.current_version()) is None:
            raise FileNotFoundError(f"no model has been promoted in {self.path}")
        record = self._record("versions", version)
        vectors_dir = f"{self.path}/vectors/{record['vectors']}"
        users, movies = (
            self.spark.read.schema(record[f"{name}_schema"]).parquet(
                f"{vectors_dir}/{name}"
            )
            for name in ("users", "movies")
        )
        return FactorModel(users, movies, record["rank"])

    def details(self, version: int) -> dict:
        return self._record("versions", version)["details"]

    def promote(self, version: int) -> FactorModel:
        """Make a saved version current and return its model. Promote an older one to roll back."""
        if version not in self.versions():
            raise ValueError(f"{self.path} has no version {version}")
        promotion_id = next(self._newest_first("promotions"), -1) + 1
        path = self._record_path("promotions", promotion_id)
        storage.write_json_record(self.spark, path, {"version": version})
        return self.load(version)

    def release(self, model: FactorModel, details: dict) -> FactorModel:
        """Save and promote a model, and return the saved copy."""
        return self.promote(self.save(model, details))

    def current_version(self) -> int | None:
        latest_id = next(self._newest_first("promotions"), None)
        return (
            None
            if latest_id is None
            else self._record("promotions", latest_id)["version"]
        )

    def _newest_first(self, record_type: str) -> Iterator[int]:
        for path in storage.glob_descending(
            self.spark, f"{self.path}/{record_type}/*.json"
        ):
            yield int(path.rpartition("/")[2].removesuffix(".json"))

    def _record_path(self, record_type: str, record_id: int) -> str:
        return f"{self.path}/{record_type}/{record_id:010d}.json"

    def _record(self, record_type: str, record_id: int) -> dict:
        return storage.read_json_record(
            self.spark, self._record_path(record_type, record_id)
        )
