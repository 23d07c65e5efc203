"""Mix sources to target weights by upsampling and downsampling whole documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    get,
    greatest,
    isnull,
    least,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from shelfcast.llm.tables import join_lookup, steps, unpack_row_struct
from shelfcast.llm.texts import WORD_PATTERN
from shelfcast.operators.ordering import with_global_offset
from shelfcast.sources.storage import materialize

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("bigint")


def named_weights(weights: Mapping[str, float], other: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted and null sources default to ``other``."""
    weight_map = create_map(
        *[
            expr
            for name, value in weights.items()
            for expr in (lit(name), lit(float(value)))
        ]
    )
    weight = coalesce(
        try_element_at(weight_map.cast("map<string, double>"), "source"),
        lit(float(other)),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_offset(
            sources.withColumn("is_null", isnull("source")), ["is_null", "source"]
        ).rows
        weight = get(
            lit([float(value) for value in weights]),
            (col("offset") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    documents: DataFrame,
    size: Column,
    weighting: Weighting,
    total: float,
    max_rate: float,
) -> DataFrame:
    """Return one row per source with ``source, n_rows, source_size, weight, target`` and its sampling ``rate``.

    A budget of ``total`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until no target exceeds its cap or all
    sources are capped. Null is treated as its own source. Null and negative sizes count as 0, and a source with no
    size or weight gets a target and rate of 0.
    """
    if total < 0 or not 0 <= max_rate < float("inf"):
        raise ValueError("total and max_rate must be finite and not negative")
    with steps(documents.sparkSession, "mix-sources") as store:
        sizes = documents.select(
            "source", _non_negative_size(size).alias("size")
        ).groupBy("source")
        sources = store(
            weighting(
                store(
                    sizes.agg(
                        F.expr("count(*) AS n_rows"), F.expr("sum(size) AS source_size")
                    )
                )
            )
        )
        cap = col("source_size") * float(max_rate)
        size_per_weight = _solve_size_per_weight(sources, cap, total)
        target = when(
            col("weight") > 0, least(col("weight") * size_per_weight, cap)
        ).otherwise(0.0)
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        return materialize(
            sources.withColumns({"target": target, "rate": rate}), "mix-plan"
        )


def mix_sources(
    documents: DataFrame,
    size: Column,
    plan: DataFrame,
    seed: int = 0,
    keep_skipped: bool = False,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed`` and ``doc_id`` (or the text, if the id is null), so it is deterministic and
    duplicate rows get the same result. All columns are kept, and ``size, source_size, target`` and the zero-based
    ``copy_no`` are added or replaced. With ``keep_skipped``, an unsampled document appears once with a null
    ``copy_no``. Documents are not shuffled unless the plan is too large to broadcast.
    """
    source_key = md5(to_json(array("source"))).alias("source_key")
    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    draw = (shiftrightunsigned(doc_hash, 11) / float(1 << 53)).alias("draw")
    rows = documents.select(
        struct("*").alias("row"),
        source_key,
        _non_negative_size(size).alias("size"),
        draw,
    )
    rates = plan.select(source_key, "n_rows", "source_size", "target", "rate")
    joined = join_lookup(rows, rates, "source_key", col("draw"), lit(128))
    copies = F.expr(
        "array_repeat(true, int(floor(rate)) + int(draw < rate - floor(rate)))"
    )
    explode = posexplode_outer if keep_skipped else posexplode
    exploded = joined.select("*", explode(copies).alias("copy_no", "is_copy"))
    return unpack_row_struct(exploded, "size", "source_size", "target", "copy_no")


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("bigint"), lit(0))


def _solve_size_per_weight(sources: DataFrame, cap: Column, total: float) -> float:
    """Solve for the size per unit of weight. Each iteration caps more sources and redistributes their excess."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when((col("weight") > 0) & is_capped, cap).otherwise(0.0)),
            F.sum(when((col("weight") > 0) & ~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (total * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
