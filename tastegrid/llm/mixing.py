"""Mixes sources to target weights using capped water-filling and deterministic resampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.columns import doc_id, pack_row, unpack_rows, text_or_empty
from tastegrid.operators.skew import skew_join, number_rows
from tastegrid.runtime import storage
from tastegrid.runtime.staging import materialize, repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLING_HASH_BITS = 60
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class MixSettings:
    """Targets `volume` times the corpus word count, with at most `max_epochs` epochs per source."""

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if not (self.volume >= 0 and self.max_epochs >= 0):
            raise ValueError("the volume and the number of epochs cannot be negative")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.lit(0).alias("all"), F.col("source").cast("string")
    ).distinct()
    numbered = number_rows(materialize(sources), "all", [F.asc_nulls_last("source")])
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in weights])[index].alias("weight")
    )


class SourceMix:
    """Computes each document's copy count in a mix, given a table of `source` and `weight`.

    The word budget is allocated to sources by weight. A source is capped at `max_epochs`, and its
    excess is redistributed to the others. Every document is repeated once per full epoch of its
    source. For the remaining partial epoch, documents are sampled in seeded hash order until the
    word count is closest to the target, so the error is at most half a document.

    Null is treated as a regular source, and a null text has zero words. Sources with no words or
    no positive weight are excluded. Duplicate rows are all counted and are sampled together.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs = docs
        sampling_hash = F.xxhash64(F.lit(settings.seed), doc_id(), text_or_empty())
        self._draw = F.shiftrightunsigned(
            sampling_hash, 64 - _SAMPLING_HASH_BITS
        ).alias("draw")
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        self._sizes = materialize(
            repartition_if_small(docs).select(
                doc_id(), _source_join_key(), size, self._draw
            )
        )

        with storage.scratch_folder(docs.sparkSession) as folder:
            sources = materialize(_join_source_weights(self._sizes, weights), folder)
            targets = water_fill(sources, settings)
            epochs = F.coalesce(
                F.floor(F.try_divide("target", "source_size")), F.lit(0)
            )
            targets = targets.withColumn("epochs", epochs)
            cutoffs = _compute_sampling_cutoffs(self._sizes, targets, folder)
            self._plan = materialize(targets.join(cutoffs, "origin", "left"))

    def counts(self) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` per document."""
        joined = skew_join(self._sizes, self._plan, "origin")
        return joined.select(
            "doc_id", "origin.source", "size", "source_size", "target", _copy_count()
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all original columns and one row per document copy."""
        packed = self._docs.select(pack_row(), _source_join_key(), self._draw)
        joined = skew_join(packed, self._plan, "origin", skewed_like=self._sizes)
        return unpack_rows(
            joined.select("row", F.explode(F.array_repeat(F.lit(0), _copy_count())))
        )


def water_fill(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a `target` word count to a materialized table of `source_size` and `weight`.

    Each pass clamps the sources that reach their cap at the current level (words per unit of
    weight), then raises the level to allocate the rest. Stops when no new source is clamped.
    """
    cap = F.col("source_size") * float(settings.max_epochs)
    weight = F.col("weight")
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = cap <= weight * level
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)).alias("clamped_words"),
            F.sum(F.when(~is_clamped, weight)).alias("open_weight"),
        ).first()
        if totals.n_clamped <= n_clamped or not totals.open_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        n_clamped = totals.n_clamped
        level = (
            settings.volume * totals.words - totals.clamped_words
        ) / totals.open_weight


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key, as null fields compare equal."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _copy_count() -> Column:
    is_sampled = F.col("draw") < F.coalesce("cutoff", F.lit(0))
    return (F.col("epochs") + is_sampled.cast("int")).cast("int").alias("copies")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.sum(weight).alias("weight")
    )
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    return sources.join(source_weights, "origin", "left").fillna({"weight": 0.0})


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, folder: str
) -> DataFrame:
    """Compute each source's hash `cutoff`, below which documents are in the partial epoch.

    Uses weighted radix selection to avoid sorting any source. Each pass sums word counts by the
    next bits of the hash and narrows to the bucket where the running total reaches the target.
    """
    remaining = (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
        "wanted"
    )
    buckets = targets.select("origin", F.lit(0).alias("cell"), remaining).filter(
        "wanted > 0"
    )
    prior_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("cell")
    ) - F.col("words")
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BITS_PER_PASS):
        candidates = skew_join(sizes, buckets, "origin").filter(
            F.shiftright("draw", shift) == F.col("cell")
        )
        sub_bucket = F.shiftright("draw", shift - _BITS_PER_PASS).alias("cell")
        buckets = candidates.groupBy("origin", "wanted", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        buckets = buckets.withColumn("wanted", F.col("wanted") - prior_words)
        buckets = materialize(buckets.filter("wanted > 0 AND wanted <= words"), folder)
        if buckets.filter("low < high").isEmpty():
            break
    include_boundary = 2 * F.col("wanted") >= F.col("words")
    return buckets.select(
        "origin", (F.col("low") + include_boundary.cast("int")).alias("cutoff")
    )
