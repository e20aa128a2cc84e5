"""License detection using exact phrase matching and an exact set-similarity join.

Text blocks are joined to templates following PPJoin (Xiao, Wang, Lin and Yu, 2008), with
containment as the similarity measure.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import array_literal, doc_id, evaluate_once, text_or_empty
from tastegrid.llm.license_notices import PHRASES, TEMPLATES
from tastegrid.runtime.staging import materialize, repartition_if_small

# After lowercasing A-Z, a word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Cap the total template size because the templates are broadcast.
MAX_TEMPLATE_WORDS = 50_000

_WORDS_TYPE = "array<string>"
_PREFIX_INDEX_TYPE = (
    "array<struct<token string, template int, label string, needed int, following int>>"
)

Notices = Sequence[tuple[str, str]]


def split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


class LicenseScanner:
    """Finds license phrases and templates, reading the full text of each document once.

    Each text is split into blocks twice as long as the longest template, with 50% overlap, so a
    notice always fits in one block regardless of line breaks. A block matches a template if it
    contains at least a `threshold` fraction of the template's distinct words. All matching pairs
    are found.

    Null texts are treated as empty. Rows are scanned independently, even if their `doc_id` is null
    or duplicated.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Notices = TEMPLATES,
        phrases: Notices = PHRASES,
        threshold: float = 0.9,
    ):
        self._threshold = threshold
        self._templates = [(label, split_words(text)) for label, text in templates]
        self._phrases = [(label, split_words(text)) for label, text in phrases]
        lengths = [len(words) for _, words in self._templates + self._phrases]
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            not (templates and phrases and all(lengths))
            or sum(lengths) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates and phrases need 1 to {MAX_TEMPLATE_WORDS} words in all"
            )
        self._stride = max(len(words) for _, words in self._templates)
        self._vocabulary = sorted(
            {word for _, words in self._templates for word in words}
        )

        lowercased = F.translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
        features = evaluate_once(
            F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), self._digest
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        self._rows = materialize(
            repartition_if_small(docs).select(
                row_id, doc_id(), F.inline(F.array(features))
            )
        )

    def matches(self) -> DataFrame:
        """Return `doc_id`, `first_word`, `label` and `containment` per block-template match."""
        return self._matches().select("doc_id", "first_word", "label", "containment")

    def report(self) -> DataFrame:
        """Return `doc_id`, `n_words`, `phrases`, `labels` and `score` for each document.

        `phrases` holds the `label` and `first_word` of every phrase occurrence. `labels` is the
        sorted union of phrase and template labels. A template match is dropped if another match in
        the same block covers a strict superset of its words, as 'CC BY-NC' does for 'CC BY'.
        `score` is the maximum containment: 1 for a phrase match and 0 if nothing matches.
        """
        block_matches = F.collect_list(
            F.struct("label", "shared", "containment")
        ).alias("found")

        def is_maximal(match: Column) -> Column:
            def is_strict_superset(other: Column) -> Column:
                is_superset = (
                    F.size(F.array_except(match["shared"], other["shared"])) == 0
                )
                return is_superset & (F.size(other["shared"]) > F.size(match["shared"]))

            return ~F.exists("found", is_strict_superset)

        blocks = self._matches().groupBy("row_id", "first_word").agg(block_matches)
        maximal_matches = blocks.select(
            "row_id", F.inline(F.filter("found", is_maximal))
        )
        doc_matches = maximal_matches.groupBy("row_id").agg(
            F.collect_set("label").alias("labels"), F.max("containment").alias("score")
        )
        labels = F.array_union("phrases.label", F.coalesce("labels", F.array()))
        score = F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce("score", F.lit(0.0))
        )
        result_columns = F.array_sort(labels).alias("labels"), score.alias("score")
        joined = self._rows.join(doc_matches, "row_id", "left")
        return joined.select("doc_id", "n_words", "phrases", *result_columns)

    def _digest(self, words: Column) -> Column:
        """Extract a text's word count, phrase matches and blocks.

        Blocks omit words outside the template vocabulary, since those cannot affect containment.
        """

        def build_blocks(vocab_words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(self._stride)
            )
            return F.transform(
                starts,
                lambda pos: F.array_intersect(
                    F.slice(words, pos, 2 * self._stride), vocab_words
                ),
            )

        vocab_words = F.array_intersect(
            words, array_literal(self._vocabulary, _WORDS_TYPE)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.concat(*(_places(words, *phrase) for phrase in self._phrases)).alias(
                "phrases"
            ),
            evaluate_once(vocab_words, build_blocks).alias("blocks"),
        )

    def _matches(self) -> DataFrame:
        blocks = self._rows.select(
            "row_id", "doc_id", F.posexplode("blocks").alias("n", "block")
        )
        tokens = blocks.withColumn("token", F.explode("block"))
        token_counts = dict(tokens.groupBy("token").count().collect())
        rarest_first = sorted(
            self._vocabulary, key=lambda word: token_counts.get(word, 0)
        )
        rank = {word: pos for pos, word in enumerate(rarest_first)}
        templates = [sorted(set(words), key=rank.get) for _, words in self._templates]

        # Prefix filter: a block with none of a template's rarest words cannot meet the threshold.
        index = array_literal(self._prefix_index(templates), _PREFIX_INDEX_TYPE)
        prefixes = self._rows.sparkSession.range(1).select(F.inline(index))
        candidates = tokens.join(F.broadcast(prefixes), "token")
        length_filtered = candidates.filter(F.size("block") >= F.col("needed"))

        # Positional filter: both sides need enough words after their rarest shared word to reach
        # the minimum overlap.
        ordered_block = F.array_intersect(
            array_literal(rarest_first, _WORDS_TYPE), "block"
        )
        n_remaining = F.size("block") - F.array_position(ordered_block, F.col("token"))
        position_filtered = length_filtered.filter(
            1 + F.least(n_remaining, "following") >= F.col("needed")
        )

        template = array_literal(templates, f"array<{_WORDS_TYPE}>")[F.col("template")]
        overlap = F.col("shared")
        verified = position_filtered.withColumn(
            "shared", F.array_intersect(template, "block")
        ).filter(
            (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("token"))
        )
        first_word = (F.col("n").cast("bigint") * self._stride).alias("first_word")
        containment = (F.size(overlap) / F.size(template)).alias("containment")
        return verified.select(
            "row_id", "doc_id", first_word, "label", overlap, containment
        )

    def _prefix_index(self, templates: list[list[str]]) -> list[dict]:
        index = []
        for template_id, ((label, _), tokens) in enumerate(
            zip(self._templates, templates)
        ):
            min_overlap = math.ceil(round(self._threshold * len(tokens), 9))
            entry = {"template": template_id, "label": label, "needed": min_overlap}
            for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1], 1):
                index.append(entry | {"token": token, "following": len(tokens) - pos})
        return index


def _places(words: Column, label: str, phrase: list[str]) -> Column:
    """Return the `label` and `first_word` offset of each exact occurrence of `phrase`."""
    phrase_array = array_literal(phrase, _WORDS_TYPE)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda pos: (words[pos] == phrase[0])
        & (F.slice(words, pos + 1, len(phrase)) == phrase_array),
    )
    starts = F.when(F.array_contains(words, phrase[0]), starts).otherwise(F.array())
    return F.transform(
        starts,
        lambda pos: F.struct(
            F.lit(label).alias("label"), pos.cast("bigint").alias("first_word")
        ),
    )
