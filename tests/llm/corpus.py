"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.runtime.staging import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "en": "the an ing er sh th ly ed wh or tion ble".split(),
    "de": "ung sch ei ä ü ß keit ge ver ch zu lich".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key digest text_id copies size draw origin weight target epochs cutoff guess count slice "
    "number place part start spans is_first n_items _word _bits _origin _shards a.b x`y"
).split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (-(2**63), None, None, None),
    (-5, "", "en", "a"),
    (-4, " \t\r\n", "en", ""),
    (-3, "12 345 ?!", None, "b"),
    (-2, "x", "en", None),
    (
        -1,
        "İSTANBUL \N{KELVIN SIGN} 日本語のテキスト 🙂 \x00 it's  ''s <|endoftext|>  é ",
        "en",
        "é",
    ),
    (None, generate_text("nameless", 60), "en", "a"),
    (None, generate_text("nameless too", 60, "de"), "de", "b"),
    *[(2**40, generate_text("repeated", 70), "en", "a")] * 3,
    (2**41, generate_text("one id", 50), "en", "Z"),
    (2**41, generate_text("two texts", 50, "ru"), "ru", "Z"),
    (2**63 - 1, generate_text("very long", 30_000), "en", "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples with optional lang and source."""
    return create_small_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def bag(result: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, result.select(*columns or "*").collect()))
