"""Mix sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.texts import WORD_PATTERN
from nightledger.operators.rows import create_small_df, unique_column_name
from nightledger.operators.skew import skew_join
from nightledger.storage.scratch import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_NUMBER_BITS = 33
_DRAW_BITS = 53


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed = materialize(
        sources.withColumn("id", F.monotonically_increasing_id()), "sources"
    )
    indexed = indexed.selectExpr(
        "source",
        f"id >> {_ROW_NUMBER_BITS} AS part",
        f"id % {1 << _ROW_NUMBER_BITS} AS place",
    )
    partition_counts = dict(sorted(indexed.groupBy("part").count().collect()))
    partition_offsets = zip(
        partition_counts, accumulate(partition_counts.values(), initial=0)
    )
    with_offsets = indexed.join(
        create_small_df(docs.sparkSession, partition_offsets, "part long, start long"),
        "part",
    )
    weight_index = F.expr(f"int((start + place) % {len(weights)})")
    return with_offsets.select(
        "source", F.lit([float(x) for x in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    num_seeds: int = 16,
) -> DataFrame:
    """Materialize one row per ``source`` with its ``source_size``, ``target``, ``rate`` and ``seed``.

    A budget of ``total_share`` times the corpus size is split across sources in proportion to their
    ``weight``. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed until no target exceeds its cap. Document size is ``size`` if given, otherwise the
    word count; a null size counts as 0.

    Sampling a small source can miss its target by a wide margin, so each source tries ``num_seeds``
    consecutive seeds starting at ``seed`` and uses the one that gets closest. Ties are broken by
    the smallest seed.

    Null is treated as a regular source. A source with no positive weight or no words gets a target
    and rate of 0. Duplicate rows are counted separately, and empty input produces an empty plan.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0))
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size")), "sizes"
    )
    sizes_and_weights = doc_sizes.drop("doc_id").unionByName(
        weights.select("source", "weight"), True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.expr("sum(size) AS source_size"),
        F.expr("greatest(double(max(weight)), 0D) AS weight"),
    )
    sources = sources.filter("source_size IS NOT NULL")
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * float(max_repeats))
    )
    target = F.least(
        "cap", F.col("weight") * _solve_words_per_weight(sources, total_share)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)), F.lit(max_repeats)
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )

    seeds = range(seed, seed + num_seeds)
    docs_with_rates = skew_join(
        doc_sizes.toDF("doc_id", "own", "size"), rates, F.expr("own <=> source")
    )
    sampled_sizes = [
        F.sum(F.col("size") * _sample_copy_count(F.col("rate"), F.lit(candidate)))
        for candidate in seeds
    ]
    seed_trials = docs_with_rates.groupBy(*rates.columns).agg(
        F.array(*sampled_sizes).alias("taken")
    )
    abs_errors = F.transform(
        "taken", lambda sampled_size: F.abs(sampled_size - F.col("target"))
    )
    best_seed = F.array_position(abs_errors, F.array_min(abs_errors)) + (seed - 1)
    return materialize(
        seed_trials.select(*rates.columns, best_seed.alias("seed")), "mix"
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame, name: str = "mix") -> DataFrame:
    """Add a struct column ``name`` with each row's source plan and its number of ``copies``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
    part of the rate. Sampling uses a hash of the id and source, so it is deterministic across
    reruns and task retries, and rows with the same id (including null) and source get the same
    count. Sources missing from the plan get zero copies.
    """
    plan_col = unique_column_name(docs, f"{name.lower()}_plan")
    same_source = F.col("source").eqNullSafe(F.col(plan_col)["source"])
    joined = skew_join(
        docs, plan.select(F.struct("*").alias(plan_col)), same_source, "left"
    )
    copies = F.coalesce(
        _sample_copy_count(F.col(plan_col)["rate"], F.col(plan_col)["seed"]), F.lit(0)
    )
    fields = (F.col(plan_col)[field].alias(field) for field in plan.columns)
    return joined.withColumn(name, F.struct(*fields, copies.alias("copies"))).drop(
        plan_col
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged by its ``with_copy_counts`` count."""
    mix_col = unique_column_name(docs, "mix")
    repeats = F.array_repeat(F.lit(0), F.col(mix_col)["copies"].cast("int"))
    return (
        with_copy_counts(docs, plan, mix_col)
        .withColumn(mix_col, F.explode(repeats))
        .drop(mix_col)
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Solve for words per unit weight by water-filling until no more sources reach their cap.

    Each iteration runs one small aggregation.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        estimate = (
            (total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    hashed = F.xxhash64(seed.cast("long"), "source", "doc_id")
    uniform_draw = F.shiftrightunsigned(hashed, 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    return F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
