"""Source mixing to target weights by capped water-filling, using only built-in Spark functions.

A word budget is allocated to the sources in proportion to their weights. A source that would be
repeated more than ``max_epochs`` times is capped, and the excess is redistributed among the others
until none exceeds its cap. Each document is then included once per full epoch of its source, and a
seeded sample of whole documents fills the remaining partial epoch.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from airledger.llm.corpus import (
    pack_rows,
    text_or_empty,
    text_checksum,
    deterministic_uniform,
)
from airledger.llm.ranking import with_rank
from airledger.operators.joins import join_dimension
from airledger.operators.keys import top_per_group
from airledger.operators.sequences import Sequences
from airledger.workspace import ScratchSpace, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# ``group`` wraps the source in a struct, making it a null-safe join and grouping key.
_SAMPLING_SEQUENCES = Sequences(["group"], ["draw", "identity"])


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name; unlisted and null sources get ``default``."""
    weight_map = create_map(*(lit(item) for pair in weights.items() for item in pair))
    weight = coalesce(try_element_at(weight_map, "source"), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(
            sources.withColumn("unnamed", isnull("source")), "unnamed", "source"
        )
        weight = get(lit(list(weights)), ((col("rank") - 1) % len(weights)).cast("int"))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, allocating ``budget`` times the total ``source_size``.

    If ``max_epochs`` of every source with a ``weight`` cannot fill the budget, each gets its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _document_identity() -> Column:
    return struct("doc_id", "source", text_checksum()).alias("identity")


def _with_cumulative_size(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``reached``, the running word count per source in seeded random order."""
    keyed = sizes.withColumn("draw", deterministic_uniform(seed, "identity.doc_id"))
    return _SAMPLING_SEQUENCES.apply_in_slices(
        keyed,
        lambda df: _SAMPLING_SEQUENCES.with_running_sum(df, col("size"), "reached"),
    )


def _with_copy_counts(cumulative_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies``. The partial epoch takes the leading documents and the gap's best fit."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = sources.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    docs = join_dimension(cumulative_sizes, quotas, ["group"], "inner")
    in_quota = col("reached") <= col("rest")
    gap = col("rest") - (col("reached") - col("size"))
    gaps = docs.filter(~in_quota & (gap > 0)).select("group", gap.alias("gap"))
    fit_error = F.abs(col("size") - col("gap"))
    best_fits = (
        join_dimension(docs.filter(~in_quota), gaps, ["group"], "inner")
        .filter(fit_error < col("gap"))
        .groupBy("group")
        .agg(min_by("identity", struct(fit_error, "reached")).alias("closer"))
    )
    is_sampled = (in_quota & (col("rest") > 0)) | col("identity").eqNullSafe(
        col("closer")
    )
    copies = col("epochs") + is_sampled.cast("long")
    return join_dimension(docs, best_fits, ["group"]).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return ``identity, doc_id, source, size, source_size, target, copies, taken`` per document.

    Sizes are word counts (0 for null text), and ``taken`` is ``copies * size``. A source's total
    ``taken`` differs from its target by at most half its longest document. A null source is treated
    like any other, and rows are deduplicated on id, source and text.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    with ScratchSpace(docs.sparkSession) as scratch:
        sizes = scratch.save(
            docs.select(
                _document_identity(), struct("source").alias("group"), size
            ).distinct()
        )
        totals = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
        sources = weight_fn(scratch.save(totals.select("*", "group.source")))
        cumulative_sizes = materialize(_with_cumulative_size(sizes, seed))
        plan = _with_copy_counts(
            cumulative_sizes, water_fill(sources, budget, max_epochs)
        )
    return plan.select(
        "identity",
        "identity.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated by its copy count from :func:`plan_mix`."""
    plan = plan_mix(docs, weight_fn, budget, max_epochs, seed).filter(col("copies") > 0)
    joined = pack_rows(docs, _document_identity()).join(
        plan.select("identity", "copies"), "identity"
    )
    deduplicated = top_per_group(joined, ["identity"], ["copies"])
    return deduplicated.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
