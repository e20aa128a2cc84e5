"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as SQL expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import evaluate_once

# A token is a run of digits and letters in alphabetic scripts, or one character in other scripts.
TOKEN_PATTERN = r"[0-9a-z\xC0-\x{1FFF}]+|[^\x00-\x{206F}]"

# The rolling hash is a polynomial in 30-bit digits modulo the largest 32-bit prime, so no step
# overflows 64 bits.
PRIME = 4_294_967_291
BASE = 1_000_000_007
_DIGIT_BITS = 30

_POSITIONS = 1 << 31

# Appending copies the array, so rolling hashes are computed in chunks of this many k-grams.
_STRETCH = 16


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum hash of each `window` consecutive token k-grams, the rightmost on ties.

    Texts that share `k + window - 1` consecutive tokens share a selected hash, and a shared hash
    represents `k` shared tokens. Case, whitespace and punctuation are ignored. The defaults
    guarantee a match from four shared tokens, so single-sentence texts can be compared too.
    """

    k: int = 3
    window: int = 2

    def __post_init__(self):
        if self.k < 1 or self.window < 1:
            raise ValueError("k and the window must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the starting token `position` and `hash` of each selected k-gram, in order.

        A text shorter than a window counts as one window, and one shorter than a k-gram as one
        k-gram. Null text and text without tokens have an empty fingerprint.
        """
        tokenized = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
        )

        def build_fingerprint(tokens: Column) -> Column:
            def build_entry(position: Column) -> Column:
                # The rolling hash has too few bits to identify a k-gram within a large corpus.
                kgram_hash = F.xxhash64(F.slice(tokens, position + 1, self.k))
                return F.struct(position.alias("position"), kgram_hash.alias("hash"))

            digits = F.transform(tokens, token_digit)
            entries = F.transform(
                self.chosen_positions(evaluate_once(digits, self._rolling_hashes)),
                build_entry,
            )
            return F.when(F.size(tokens) > 0, entries).otherwise(F.array())

        return evaluate_once(tokenized, build_fingerprint)

    def chosen_positions(self, hashes: Column) -> Column:
        """Return the distinct positions of window minima in a non-empty array of 32-bit hashes."""

        def find_window_minima(keys: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(keys) - self.window + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda start: F.array_min(F.slice(keys, start, self.window))
            )

        # Break ties between equal hashes by giving the rightmost one the lowest key.
        keys = F.transform(
            hashes, lambda value, position: value * _POSITIONS - position
        )
        min_keys = F.array_distinct(evaluate_once(keys, find_window_minima))
        return F.transform(
            min_keys, lambda key: F.pmod(-key, F.lit(_POSITIONS)).cast("int")
        )

    def _rolling_hashes(self, digits: Column) -> Column:
        last_start = F.greatest(F.size(digits) - self.k, F.lit(0))
        outgoing_weight = PRIME - pow(BASE, self.k, PRIME)

        def append_next_hash(hashes: Column, outgoing_idx: Column) -> Column:
            shifted = F.element_at(hashes, -1) * BASE + digits[outgoing_idx + self.k]
            return F.concat(
                hashes,
                F.array((shifted + digits[outgoing_idx] * outgoing_weight) % PRIME),
            )

        def hash_chunk(start: Column) -> Column:
            initial_hash = F.aggregate(
                F.slice(digits, start + 1, self.k),
                F.lit(0).cast("bigint"),
                lambda acc, digit: (acc * BASE + digit) % PRIME,
            )
            n_steps = F.least(last_start - start, F.lit(_STRETCH - 1))
            outgoing_indices = F.slice(F.sequence(start, start + _STRETCH), 1, n_steps)
            return F.aggregate(
                outgoing_indices, F.array(initial_hash), append_next_hash
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), last_start, F.lit(_STRETCH)), hash_chunk)
        )


def token_digit(token: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(token), 64 - _DIGIT_BITS)


def with_fingerprints(docs: DataFrame, method: Winnowing = Winnowing()) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text` without a shuffle."""
    return docs.withColumn("fingerprint", method.fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_matches(left: Column, right: Column) -> Column:
    """Return each shared `hash` with its first `left_position` and `right_position`."""

    def find_matches(hashes: Column) -> Column:
        def build_match(hash_value: Column) -> Column:
            def find_position(side: str, fingerprint: Column) -> Column:
                index = F.array_position(hashes[side], hash_value).cast("int")
                return F.element_at(fingerprint, index)["position"].alias(
                    f"{side}_position"
                )

            return F.struct(
                hash_value.alias("hash"),
                find_position("left", left),
                find_position("right", right),
            )

        return F.transform(
            F.array_intersect(hashes["left"], hashes["right"]), build_match
        )

    return evaluate_once(
        F.struct(left["hash"].alias("left"), right["hash"].alias("right")), find_matches
    )
