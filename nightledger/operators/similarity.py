"""An exact edit-distance self-join that avoids comparing all pairs within a block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import HotKeys, group_limit


def find_similar_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find all pairs of distinct ``text`` values in the same ``block`` within ``max_edits`` edits.

    Returns ``block``, ``text_a``, ``text_b`` and ``distance``, with ``text_a < text_b``.

    When a text is split into ``max_edits + 1`` segments, at least one is unaffected by the edits,
    so only texts that share a segment are compared (Li et al., "Pass-Join", 2011). Texts that share
    a very frequent segment are joined on their deletion variants instead, which generates more
    rows per text but matches only near-duplicates. Neither strategy produces false negatives.
    """
    segments = _segments(texts, max_edits)
    hot_signatures = HotKeys.find(
        segments, ["signature"], group_limit(texts.sparkSession)
    )

    def join_on_segments(df: DataFrame) -> DataFrame:
        return _find_candidate_pairs(df.filter("is_own"), df)

    def join_on_deletion_variants(df: DataFrame) -> DataFrame:
        variants = _deletion_variants(df.select("block", "text").distinct(), max_edits)
        return _find_candidate_pairs(variants, variants)

    return (
        hot_signatures.route(segments, join_on_segments, join_on_deletion_variants)
        .withColumn("distance", F.levenshtein("text_a", "text_b", max_edits))
        .filter("distance > 0")
        .distinct()
    )


def _segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for each text's own segments and its probe substrings.

    A probe is a substring that could match a segment of a text of equal or shorter length.
    """
    num_segments = max_edits + 1
    # At least one intact segment has at most `index` edits before it and the rest after it.
    probes = [
        f"{length_diff}, {index}, {shift}"
        for length_diff in range(num_segments)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    probes_sql = (
        f"stack({len(probes)}, {', '.join(probes)}) AS (shorter_by, part, shift)"
    )
    start = f"part * size DIV {num_segments}"
    end = f"(part + 1) * size DIV {num_segments}"
    segment = f"substr(text, {start} + shift + 1, {end} - {start})"
    return (
        texts.selectExpr("*", probes_sql)
        .withColumn("size", F.expr("length(text) - shorter_by"))
        .filter(f"size >= 0 AND {start} + shift >= 0")
        .selectExpr(
            "block",
            "text",
            f"xxhash64(block, size, part, {segment}) AS signature",
            "shorter_by = 0 AND shift = 0 AS is_own",
        )
    )


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures by deleting up to ``max_edits`` characters per text, left to right."""
    # An explicit partition count stops Spark from coalescing small partitions before the explode.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = texts.repartition(num_partitions, "text")
    variants = repartitioned.selectExpr("block", "text", "text AS variant", "1 AS cut")
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(cut, length(variant) + 1))")
        )
        variants = variants.withColumn(
            "variant", F.expr("overlay(variant, '', cut, 1)")
        )
    return variants.selectExpr("block", "text", "xxhash64(block, variant) AS signature")


def _find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore exploded rows, so a broadcast is unsafe.
    renamed_right = right.selectExpr("block", "signature", "text AS other").hint(
        "merge"
    )
    return (
        left.join(renamed_right, ["signature", "block"])
        .filter("text != other")
        .selectExpr(
            "block", "least(text, other) AS text_a", "greatest(text, other) AS text_b"
        )
    )
