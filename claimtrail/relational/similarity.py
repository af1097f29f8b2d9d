"""Exact string similarity joins that avoid a cross join.

Each join generates signatures such that every matching pair must share one, equi-joins on them, and
verifies the few candidate pairs against the full strings. Null strings and null keys never match.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from claimtrail.relational.lookups import join_lookup
from claimtrail.relational.pairs import skew_join
from claimtrail.sources.storage import materialize

_ANCHOR_LENGTH = 8

# The lookahead captures three characters at every position that isn't inside a surrogate pair.
_TRIGRAM_PATTERN = r"(?s)(?![\x{DC00}-\x{DFFF}])(?=(...))"

# Keeps floating-point error from making a lower bound too strict.
_TOLERANCE = 1e-9


def _join_signatures(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Force a sort-merge join, since Spark's size estimates ignore the rows added by exploding signatures."""
    return left.hint("merge").join(right, list(keys))


def _extract_substrings(text: Column, length: Column) -> Column:
    """Return the distinct substrings of the given length, or an empty array if ``text`` is shorter."""
    last_start = F.length(text) - length + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start)).otherwise(array())
    return array_distinct(transform(starts, lambda start: text.substr(start, length)))


def containment_join(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``keys`` where either string is a literal substring of the other.

    Candidates are found by prefix: a string can only contain another if it also contains that string's prefix.
    """

    def match(
        needles: DataFrame, needle: Column, haystacks: DataFrame, haystack: Column
    ) -> DataFrame:
        lengths = sequence(lit(0), lit(_ANCHOR_LENGTH))
        anchors = flatten(
            transform(lengths, lambda length: _extract_substrings(haystack, length))
        )
        anchored = needles.withColumn("anchor", substring(needle, 1, _ANCHOR_LENGTH))
        candidates = _join_signatures(
            anchored,
            haystacks.withColumn("anchor", explode(anchors)),
            ["anchor", *keys],
        )
        return candidates.where(haystack.contains(needle)).drop("anchor")

    lhs, rhs = col(left_text), col(right_text)
    return match(left, lhs, right, rhs).unionByName(
        match(right, rhs, left, lhs).where(lhs != rhs)
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs with equal ``keys`` and a Levenshtein distance of at most ``max_edits``.

    Adds the distance as ``edits``. Each right string is split into ``max_edits + 1`` segments, one of which must
    appear unedited near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Left strings need
    more signatures than right strings, so pass the smaller DataFrame as ``left``.
    """
    num_segments = max_edits + 1
    # Some unedited segment has at most as many edits before it as there are segments before it, and likewise after.
    left_probes = [
        [segment, length_diff, shift]
        for segment in range(num_segments)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    right_probes = [[segment, 0, 0] for segment in range(num_segments)]
    left_signatures = _with_piece_signatures(left, left_text, num_segments, left_probes)
    right_signatures = _with_piece_signatures(
        right, right_text, num_segments, right_probes
    )
    return (
        _join_signatures(left_signatures, right_signatures, ["signature", *keys])
        .withColumn("edits", levenshtein(left_text, right_text, max_edits))
        .where(col("edits") >= 0)
        .drop("signature")
        .distinct()
    )


def _with_piece_signatures(
    df: DataFrame, column: str, num_segments: int, probes: list[list[int]]
) -> DataFrame:
    """Explode to one ``signature`` per probe: [segment index, length difference from the target string, shift]."""
    segment, length_diff, shift = (col("probe")[index] for index in range(3))
    target_length = F.length(column) - length_diff
    start, end = (
        floor(target_length * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    return (
        df.dropna(subset=column)
        .withColumn(
            "probe", explode(from_json(lit(json.dumps(probes)), "array<array<int>>"))
        )
        .withColumn(
            "signature",
            xxhash64(
                target_length, segment, substr(column, start + shift + 1, end - start)
            ),
        )
        .drop("probe")
    )


def trigram_join(
    left: DataFrame, right: DataFrame, left_text: str, right_text: str, threshold: float
) -> DataFrame:
    """Join rows whose strings have a ``similarity`` of at least ``threshold``, which must be above 0.

    Similarity is the Jaccard index of the strings' character trigram sets. Strings are deduplicated before
    comparison. Candidates come from prefix filtering: similar strings must share two of their rarest trigrams
    (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Single trigrams make poor signatures:
    their cardinality is so low that each would match a constant fraction of all strings.
    """
    texts = (
        left.select(col(left_text).alias("text"), lit(True).alias("is_left"))
        .unionByName(
            right.select(col(right_text).alias("text"), lit(False).alias("is_left"))
        )
        .groupBy("text")
        .agg(
            bool_or("is_left").alias("on_left"),
            bool_or(~col("is_left")).alias("on_right"),
        )
    )
    ranked = materialize(_with_trigrams_rarest_first(texts))
    left_signatures = _build_trigram_signatures(
        ranked.where("on_left"), threshold
    ).alias("ours")
    right_signatures = _build_trigram_signatures(
        ranked.where("on_right"), threshold
    ).alias("theirs")
    total_size = col("ours.size") + col("theirs.size")
    # Each bit that differs between the masks implies a trigram found in only one of the strings.
    hamming_distance = bit_count(col("ours.mask").bitwiseXOR(col("theirs.mask")))
    max_overlap = least(
        "ours.room", "theirs.room", shiftright(total_size - hamming_distance, 1)
    )
    # Materialize so Spark can't push the expensive exact filter into the join, where pairs are still duplicated.
    candidates = materialize(
        _join_signatures(left_signatures, right_signatures, ["signature"])
        .where(max_overlap >= total_size * (threshold / (1 + threshold)) - _TOLERANCE)
        .select(
            col("ours.text").alias(left_text),
            col("theirs.text").alias(right_text),
            total_size.alias("sizes"),
        )
        .distinct()
        .withColumn(
            "shared",
            F.size(
                array_intersect(
                    _extract_trigrams(left_text), _extract_trigrams(right_text)
                )
            ),
        )
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    matches = candidates.where(similarity >= threshold).select(
        left_text, right_text, similarity.alias("similarity")
    )
    return skew_join(matches.join(left, left_text), right, [right_text])


def _extract_trigrams(column: str) -> Column:
    return array_distinct(regexp_extract_all(column, lit(_TRIGRAM_PATTERN), 1))


def _with_trigrams_rarest_first(texts: DataFrame) -> DataFrame:
    """Add ``grams``, sorted by ascending frequency, and a 64-bit ``mask`` in which each trigram sets one bit."""
    trigrams = texts.withColumn("gram", explode(_extract_trigrams("text")))
    return (
        join_lookup(trigrams, trigrams.groupBy("gram").count(), ["gram"])
        .groupBy(*texts.columns)
        .agg(
            sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"),
            bit_or(expr("shiftleft(1L, pmod(hash(gram), 64))")).alias("mask"),
        )
    )


def _build_trigram_signatures(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return one row per string and ``signature``, a hashed trigram pair that could be the rarest shared with a match.

    ``room`` is the upper bound on the overlap given that pair. Strings short enough to match on a single
    shared trigram also get a signature for each individual trigram.
    """
    size = F.size("grams")
    min_overlap = ceil(size * threshold - _TOLERANCE).cast("int")
    prefix = F.slice("grams", 1, size - min_overlap + 2)
    first_trigrams = F.slice("grams", 1, col("place") + (min_overlap <= 1).cast("int"))
    return (
        ranked.select(
            "text", "mask", "grams", posexplode(prefix).alias("place", "second")
        )
        .withColumn("first", explode(first_trigrams))
        .withColumns(
            {
                "size": size,
                "room": size - col("place") + 1,
                "signature": xxhash64("first", "second"),
            }
        )
        .select("text", "mask", "size", "room", "signature")
    )
