"""Exact Jaccard similarity joins between shingle sets.

A ``sets`` DataFrame has a ``doc``, its ``size`` and its packed ``shingles``. Two documents are
linked when their Jaccard similarity (intersection over union) is at least ``percent`` / 100.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import expand_ranges, parent_indices
from nightledger.llm.corpus import checkpoint_pass
from nightledger.llm.minhash import common_shingles, unpack_sets
from nightledger.llm.texts import make_text_udf, iter_text_batches
from nightledger.operators.graph import connected_components
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join

# Shingles are ordered by frequency, estimated with hashed counters that take 4 MB per task.
_NUM_COUNTERS = 1 << 20
# Each round limits its centres to an expected budget of this many candidate pairs per prefix row.
_MEETINGS_PER_ROW = 16
_NUM_SCHEDULE_SLOTS = 1 << 30
_SIZE_FILTER = "size BETWEEN smallest AND largest AND smallest <= reach"


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Checkpoint and return the pairs whose full ``doc`` and ``centre`` sets meet the threshold."""
    centres = sets.selectExpr(
        "doc AS centre", "size AS centre_size", "shingles AS centre_shingles"
    )
    joined = skew_join(
        skew_join(pairs, sets.drop("component"), "doc"), centres, "centre"
    )
    intersection_size = make_text_udf(common_shingles, "long")(
        "shingles", "centre_shingles"
    )
    is_similar = (100 + percent) * intersection_size >= percent * (
        F.col("size") + F.col("centre_size")
    )
    return checkpoint_pass(joined.filter(is_similar).select(*pairs.columns), "links")


def find_star_components(links: DataFrame) -> DataFrame:
    """Find the connected components of a graph of (node, centre) links.

    Maps each ``node`` to the smallest node in its ``component``, omitting that node itself. Using
    the centre as a token shared by its whole star resolves every star in the first pass.
    """
    stars = links.toDF("member", "token")
    return connected_components(
        stars.selectExpr("explode(array(member, token)) AS node", "token")
    )


def merge_components(sets: DataFrame, percent: int) -> DataFrame:
    """Merge components by finding all links between their sets with exact prefix filtering.

    Returns each ``component`` connected to one with a smaller id, with the smallest id as
    ``merged``. With shingles ordered rarest first, two linked sets must have overlapping prefixes.
    A common passage sorts last, so documents that share nothing else are never compared. Each set
    in turn acts as a star's centre and is compared with the larger sets that overlap its prefix. If
    that would yield too many pairs, a round processes only some centres, and the components it
    merges are not compared again.
    """
    prefixes = _build_prefix_index(sets, percent)
    links = []
    pair_budget = _MEETINGS_PER_ROW * prefixes.count()
    merged = sets.selectExpr("component", "component AS merged").limit(0)
    start_slot = 0
    while start_slot < _NUM_SCHEDULE_SLOTS:
        prefixes = _filter_candidate_prefixes(
            prefixes.withColumn(
                "waits", _is_pending_centre(start_slot, _NUM_SCHEDULE_SLOTS)
            )
        )
        if not (num_pairs := _count_candidate_pairs(prefixes)):
            break
        end_slot = start_slot + max(
            int((_NUM_SCHEDULE_SLOTS - start_slot) * pair_budget / num_pairs),
            start_slot,
            1,
        )
        candidates = _pair_with_centres(
            prefixes, prefixes.filter(_is_pending_centre(start_slot, end_slot))
        )
        new_links = confirmed_links(candidates, sets, percent)
        start_slot = end_slot
        if not new_links.isEmpty():
            links.append(new_links.select("component", "hub"))
            merged = find_star_components(union_all(links)).toDF("component", "merged")
            prefixes = skew_join(prefixes, merged, "component", "left")
            prefixes = prefixes.withColumn(
                "component", F.coalesce("merged", "component")
            )
            prefixes = prefixes.drop("merged")
    return merged


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's prefix: the shingles that could be the first it shares with a linked set.

    ``reach`` is the maximum size of a linked set whose first overlap is at that shingle.
    """
    frequencies = _estimate_shingle_frequencies(sets)

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["shingles"])
        ):
            hashes, offsets = unpack_sets(sub_batch["shingles"])
            sizes = np.diff(offsets)
            order = np.argsort(
                (parent_indices(sizes) << 32) + frequencies[hashes % _NUM_COUNTERS],
                kind="stable",
            )
            prefix_lengths = sizes + (-percent * sizes) // 100 + 1
            row = parent_indices(prefix_lengths)
            position = expand_ranges(0, prefix_lengths)
            max_match_size = (sizes[row] - position) * (
                100 + percent
            ) // percent - sizes[row]
            shingle = hashes[order[offsets[row] + position]].view(np.int64)
            parent_rows = sub_batch.select(["doc", "component", "size"]).take(row)
            yield parent_rows.append_column("shingle", shingle).append_column(
                "reach", max_match_size
            )

    schema = "doc long, component long, size long, shingle long, reach long"
    return checkpoint_pass(sets.mapInArrow(extract_prefixes, schema), "prefixes")


def _estimate_shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """Count the shingles that hash to each counter.

    Results are exact with any shingle order; a good estimate only reduces comparisons.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            np.add.at(counts, unpack_sets(batch["shingles"])[0] % _NUM_COUNTERS, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero, "shingles": counts[nonzero]})

    partial_counts = sets.select("shingles").mapInArrow(
        count_shingles, "counter long, shingles long"
    )
    totals = partial_counts.groupBy("counter").agg(F.expr("sum(shingles) AS shingles"))
    repeated = totals.filter("shingles > 1").toArrow()
    frequencies = np.ones(_NUM_COUNTERS, np.uint32)
    frequencies[repeated["counter"].to_numpy()] = (
        repeated["shingles"].to_numpy().clip(max=2**32 - 1)
    )
    return frequencies


def _is_pending_centre(start: int, end: int) -> Column:
    """Check that a row can be the smaller side of a link and is scheduled in ``[start, end)``."""
    return F.expr(
        f"reach >= size AND pmod(xxhash64(doc), {_NUM_SCHEDULE_SLOTS}) BETWEEN {start} AND {end - 1}"
    )


def _filter_candidate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep rows within the pending centres' size bounds whose shingle spans multiple components."""
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.expr("min(size) FILTER (WHERE waits) AS smallest"),
        F.expr("max(reach) FILTER (WHERE waits) AS largest"),
        F.expr("min(component) != max(component) AS mixed"),
    )
    candidates = skew_join(prefixes, shingle_stats.filter("mixed"), "shingle").filter(
        _SIZE_FILTER
    )
    return checkpoint_pass(candidates.select(*prefixes.columns), "prefixes")


def _count_candidate_pairs(prefixes: DataFrame) -> float | None:
    """Count the shingle matches between pending centres and rows of other components."""
    component_counts = prefixes.groupBy("shingle", "component").agg(
        F.expr("double(count_if(waits)) AS centres"), F.expr("count(*) AS members")
    )
    pair_count = F.expr(
        "sum(centres) * sum(members) - sum(centres * members) AS meetings"
    )
    return (
        component_counts.groupBy("shingle")
        .agg(pair_count)
        .agg(F.sum("meetings"))
        .first()[0]
    )


def _pair_with_centres(prefixes: DataFrame, centres: DataFrame) -> DataFrame:
    """Pair rows with centres of other components, without generating same-component pairs."""
    centres = centres.selectExpr(
        "shingle",
        "component AS hub",
        "doc AS centre",
        "size AS smallest",
        "reach AS largest",
    )
    size_bounds = centres.groupBy("shingle", "hub").agg(
        F.expr("min(smallest) AS smallest"), F.expr("max(largest) AS largest")
    )
    component_matches = skew_join(prefixes, size_bounds, "shingle").filter(
        f"component != hub AND {_SIZE_FILTER}"
    )
    pairs = skew_join(
        component_matches.drop("smallest", "largest"), centres, ["shingle", "hub"]
    ).filter(_SIZE_FILTER)
    canonical_pairs = pairs.filter("size > smallest OR doc > centre")
    return canonical_pairs.select("doc", "centre", "component", "hub").distinct()
