"""Size limits, set through Spark config. They affect how work is distributed, never the results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer Spark config entry and its default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum total size of the candidate vectors that a search broadcasts.
BROADCAST_BYTES = Limit("spark.tastegrid.broadcastBytes", 64 << 20)

# Vectors per side that one task compares when the candidates are not broadcast.
TILE_ROWS = Limit("spark.tastegrid.tileRows", 32_768)

# A join key with more rows than this is salted.
HOT_KEY_ROWS = Limit("spark.tastegrid.hotKeyRows", 500_000)

# Ratings per task when resuming training or generating pairs of likes.
BLOCK_RATINGS = Limit("spark.tastegrid.blockRatings", 4_000_000)

# Movies per side of the tile in which one task counts co-occurring likes.
BLOCK_MOVIES = Limit("spark.tastegrid.blockMovies", 1024)

# Edges contracted per task in each connected components iteration.
BLOCK_EDGES = Limit("spark.tastegrid.blockEdges", 100_000)

# Maximum number of models trained concurrently in a grid search or cross-validation.
CONCURRENT_FITS = Limit("spark.tastegrid.concurrentFits", 8)

# Input bytes per cluster core in each micro-batch.
BATCH_BYTES_PER_CORE = Limit("spark.tastegrid.batchBytesPerCore", 128 << 20)
