"""All-pairs shortest paths by hop count, and single-source earliest arrivals over a timetable."""

import datetime as dt
import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from airledger.operators.graph.edges import with_self_loops
from airledger.operators.graph.loop import STEPS_PER_CHECKPOINT, GraphLoop

_WORD_BITS = 64


def _expand_frontier(state: DataFrame, links: DataFrame, level_col: str) -> DataFrame:
    """Advance every BFS by one level, recording each node's newly set bits in ``level_col``."""

    def previous_bits(name: str) -> str:
        return f"bit_or(if(stays, `{name}`, 0))"

    incoming_bits = "bit_or(fresh)"
    level_cols = [name for name in state.columns if name.isdigit()]
    return (
        state.join(links, ["node", "active"])
        .groupBy(col("dst").alias("node"), "word")
        .agg(
            expr(f"{incoming_bits} | {previous_bits('seen')} AS seen"),
            expr(f"{incoming_bits} & ~{previous_bits('seen')} AS fresh"),
            *(expr(f"{previous_bits(name)} AS `{name}`") for name in level_cols),
        )
        .selectExpr("*", "fresh != 0 AS active", f"fresh AS `{level_col}`")
    )


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Uses multi-source BFS with 64 searches packed into a bitmask per row (Then et al.,
    "The More the Merrier", 2014). Each level traverses only the edges of frontier nodes.
    """
    with GraphLoop(edges.sparkSession) as loop:
        edges = loop.save(edges.select("src", "dst"))
        links = loop.save(with_self_loops(edges))
        source_ids = (
            edges.select("src")
            .distinct()
            .withColumn("id", monotonically_increasing_id())
        )
        sources = loop.save(
            source_ids.selectExpr(
                "src AS source",
                f"id div {_WORD_BITS} AS word",
                f"shiftleft(1L, int(id % {_WORD_BITS})) AS bit",
            )
        )
        state = sources.selectExpr(
            "source node", "word", "bit seen", "bit fresh", "true active"
        )
        frontiers = []
        for first_level in itertools.count(1, STEPS_PER_CHECKPOINT):
            level_cols = [
                str(hops)
                for hops in range(first_level, first_level + STEPS_PER_CHECKPOINT)
            ]
            for level_col in level_cols:
                state = _expand_frontier(state, links, level_col)
            state, active_count = loop.save_and_measure(state, count_if("active"))
            frontiers.append(
                state.unpivot(["node", "word"], level_cols, "hops", "bits")
            )
            state = state.drop(*level_cols)
            if not active_count:
                break
        reached = loop.keep(reduce(DataFrame.union, frontiers).filter("bits != 0"))
        pairs = reached.join(loop.keep(sources), "word").filter("bits & bit != 0")
    return pairs.selectExpr("source", "node AS target", "int(hops) AS hops")


def _relax_arrivals(
    arrivals: DataFrame, links: DataFrame, transfer_time: dt.timedelta
) -> DataFrame:
    """Relax the outgoing edges of every node whose arrival time improved in the last step."""
    earliest = F.min(coalesce("arrives", "arrival"))
    previous = expr("min(if(stays, arrival, NULL))")
    return (
        links.join(arrivals, ["node", "active"])
        .filter(col("stays") | (col("departs") >= col("arrival") + transfer_time))
        .groupBy(col("dst").alias("node"))
        .agg(
            earliest.alias("arrival"), (~earliest.eqNullSafe(previous)).alias("active")
        )
    )


def earliest_arrivals(
    timetable: DataFrame, source: str, start: dt.datetime, transfer_time: dt.timedelta
) -> DataFrame:
    """Return the earliest ``arrival`` at every other ``node`` reachable from ``source``.

    Timetable edges have ``departs`` and ``arrives`` times. Journeys begin at or after ``start``,
    and connections require at least ``transfer_time``. Waiting has no cost, so the state is one
    timestamp per node. Edges that cannot improve the arrival at their destination are pruned,
    which removes most of a long timetable after the first step.
    """
    spark = timetable.sparkSession
    links = with_self_loops(timetable.filter(col("departs") >= start))
    arrivals = spark.range(1).select(lit(source), lit(start - transfer_time), lit(True))
    arrivals = arrivals.toDF("node", "arrival", "active")
    with GraphLoop(spark) as loop:
        for num_steps in itertools.chain([1], itertools.repeat(STEPS_PER_CHECKPOINT)):
            for _ in range(num_steps):
                arrivals = _relax_arrivals(arrivals, links, transfer_time)
            arrivals, active_count = loop.save_and_measure(arrivals, count_if("active"))
            if not active_count:
                break
            dst_arrivals = arrivals.selectExpr("node AS end", "arrival")
            is_dominated = expr("dst = end AND arrives >= arrival")
            links = loop.save(links.join(dst_arrivals, is_dominated, "left_anti"))
        return loop.keep(arrivals.filter(col("node") != source).drop("active"))
