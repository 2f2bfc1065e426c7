"""Model storage: a Parquet directory with one row per version. The highest `model_id` is the current version."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, now, unix_micros

from barflow.errors import MissingModelError
from barflow.models.direction import DirectionModel
from barflow.schemas import TABLES
from barflow.sources.files import Location
from barflow.sources.tables import read_parquet, create_summary_df

_SAME_WEIGHTS_TOLERANCE = 1e-6


class ModelStore:
    """Append-only model store. Each save writes a single file, so an interruption cannot leave a partial model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self) -> DataFrame:
        """Return all stored versions, or an empty DataFrame if none have been saved."""
        if Location(self.spark, self.path).exists():
            return read_parquet(self.spark, self.path, "stored_models")
        return create_summary_df(self.spark, [], TABLES["stored_models"])

    def find_current(self) -> DirectionModel | None:
        if not Location(self.spark, self.path).exists():
            return None
        latest_row = self.table().drop("saved_at").orderBy(desc("model_id")).first()
        return latest_row and _row_to_model(latest_row)

    def current(self) -> DirectionModel:
        model = self.find_current()
        if model is None:
            raise MissingModelError(f"no model is saved at {self.path}")
        return model

    def versions(self) -> Iterator[DirectionModel]:
        return map(_row_to_model, self.table().drop("saved_at").toLocalIterator())

    def in_force(
        self, start_micros: int, end_micros: int
    ) -> list[tuple[int, DirectionModel]]:
        """Return `(saved_at, model)` for each version active at any point in the time range, newest first."""
        versions = self.table().withColumn("saved_at", unix_micros("saved_at"))
        saved_by_start = versions.where(f"saved_at <= {start_micros}")
        at_start = saved_by_start.orderBy(desc("saved_at"), desc("model_id")).limit(1)
        in_range = versions.where(
            f"saved_at > {start_micros} AND saved_at <= {end_micros}"
        )
        rows = sorted(
            in_range.union(at_start).collect(),
            key=lambda row: (row.saved_at, row.model_id),
            reverse=True,
        )
        return [(row.saved_at, _row_to_model(row)) for row in rows]

    def publish(self, model: DirectionModel) -> DirectionModel:
        """Save the model as a new version unless it matches the current one, and return the stored model."""
        current = self.find_current()
        if current and _is_same_model(current, model):
            return current
        model = replace(model, model_id=current.model_id + 1 if current else 1)
        row = (model.model_id, None, model.intercept, model.terms, model.momentum)
        self._append(
            create_summary_df(self.spark, [row], TABLES["stored_models"]).withColumn(
                "saved_at", now()
            )
        )
        return self.current()

    def copy_from(self, source: "ModelStore") -> None:
        """Append the versions from `source` that are missing from this store."""
        missing_versions = source.table().join(self.table(), "model_id", "left_anti")
        if not missing_versions.isEmpty():
            self._append(missing_versions)

    def _append(self, versions: DataFrame) -> None:
        versions.coalesce(1).write.mode("append").parquet(self.path)


def _row_to_model(row: Row) -> DirectionModel:
    terms = tuple((term.feature, term.weight) for term in row.terms if term is not None)
    return DirectionModel(row.intercept, terms, row.momentum or "ratio", row.model_id)


def _is_same_model(left: DirectionModel, right: DirectionModel) -> bool:
    """Compare models within a tolerance, since two fits on the same data may differ in the last digits."""
    return (left.features, left.momentum) == (
        right.features,
        right.momentum,
    ) and np.allclose(
        left.coefficients, right.coefficients, rtol=_SAME_WEIGHTS_TOLERANCE, atol=0
    )
