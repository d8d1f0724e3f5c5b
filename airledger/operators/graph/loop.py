"""Shared checkpointing of edges and intermediate state for iterative graph algorithms."""

from typing import Any

from pyspark.sql import Column, DataFrame

from airledger.workspace import ScratchSpace, materialize, new_work_folder

STEPS_PER_CHECKPOINT = 8


class GraphLoop(ScratchSpace):
    """Scratch space for a single run of a graph algorithm."""

    def save_and_measure(
        self, state: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Checkpoint the state to truncate its lineage, then evaluate an aggregate over it."""
        saved = self.save(state)
        return saved, saved.agg(aggregate).first()[0]

    def keep(self, result: DataFrame) -> DataFrame:
        """Materialize a result outside the scratch space so that it outlives the loop."""
        return materialize(result, new_work_folder(result.sparkSession, "graph"))
