"""Collect metrics while rows are written, so that reporting needs no extra pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedMetrics:
    """Aggregate metrics over ``rows``, collected during the first action on it.

    That action should be a write or checkpoint with no shuffle in between. Spark counts each of its
    tasks once regardless of retries, whereas a shuffle map stage recomputed after executor loss
    would be counted twice. Downstream filters are not pushed below the observation, so the metrics
    include the rows those filters drop.
    """

    def __init__(self, rows: DataFrame, aggregates: Mapping[str, Column]):
        self._observation = Observation()
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.rows = rows.observe(self._observation, *self._aggregates)

    @property
    def totals(self) -> dict:
        """The metric values by name. Blocks until the action completes."""
        return self._observation.get

    def as_row(self) -> DataFrame:
        """Return the metrics as a single-row DataFrame, to store alongside the observed data."""
        totals = self.totals
        schema = self.rows.agg(*self._aggregates).schema
        columns = (
            F.lit(totals[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        )
        return self.rows.sparkSession.range(1, numPartitions=1).select(*columns)
