"""Segmentation model: cluster centres and the feature scaling used to fit them."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paystrata.functions.distances import with_nearest_centre
from paystrata.operators.kmeans import run_lloyd_iterations
from paystrata.segments.scaling import InputScaling, Scaling
from paystrata.settings import DEFAULTS, SegmentationSettings
from paystrata.sources.files import join_path
from paystrata.sources.schemas import to_ddl
from paystrata.sources.storage import OutputStore, records

SCALING_TABLE = "model_scaling.parquet"
CENTRES_TABLE = "model_centres.parquet"

_SCALING_SCHEMA = (
    "feature string, fill_value double, log_scaled boolean, shift double, spread double"
)


@dataclass(frozen=True)
class SegmentModel:
    """A fitted K-Means segmentation model.

    ``centres`` has one row per id in ``segment_ids`` (ascending), in the units and feature order of ``scaling``.
    """

    scaling: Scaling
    segment_ids: tuple[int, ...]
    centres: np.ndarray

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        segmentation: SegmentationSettings = DEFAULTS.segmentation,
    ) -> SegmentModel:
        """Load the two model tables from ``model_dir``. Raise ``ValueError`` if a configured input is missing.

        If the scaling table has no ``log_scaled`` column, fall back to the configured ``log_inputs``.
        """
        inputs = segmentation.inputs
        centres_schema = to_ddl(
            {"segment_id": "bigint", **dict.fromkeys(inputs, "double")}
        )
        centres = records(
            spark.read.schema(centres_schema).parquet(
                join_path(model_dir, CENTRES_TABLE)
            )
        )
        scaling_rows = records(
            spark.read.schema(_SCALING_SCHEMA).parquet(
                join_path(model_dir, SCALING_TABLE)
            )
        )
        for row in scaling_rows:
            if row["log_scaled"] is None:
                row["log_scaled"] = row["feature"] in segmentation.log_inputs
        scaling_by_feature = {
            row["feature"]: InputScaling(**row)
            for row in scaling_rows
            if None not in row.values()
        }

        if not centres:
            raise ValueError(f"The model at {model_dir} has no centres")
        if missing := [
            name
            for name in inputs
            if name not in scaling_by_feature
            or any(row[name] is None for row in centres)
        ]:
            raise ValueError(f"The model at {model_dir} lacks the inputs {missing}")
        centres.sort(key=lambda row: row["segment_id"])
        return cls(
            scaling=Scaling(tuple(scaling_by_feature[name] for name in inputs)),
            segment_ids=tuple(row["segment_id"] for row in centres),
            centres=np.array([[row[name] for name in inputs] for row in centres]),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        store = OutputStore(spark, model_dir)
        scaling_table = pa.Table.from_pylist(
            [asdict(item) for item in self.scaling.inputs]
        )
        coordinates = {
            item.feature: column
            for item, column in zip(self.scaling.inputs, self.centres.T)
        }
        centres_table = pa.table({"segment_id": list(self.segment_ids), **coordinates})
        store.write_table(
            SCALING_TABLE, spark.createDataFrame(scaling_table).coalesce(1)
        )
        store.write_table(
            CENTRES_TABLE, spark.createDataFrame(centres_table).coalesce(1)
        )

    def score(self, users: DataFrame) -> DataFrame:
        """Add the nearest ``segment_id`` and the ``sq_distance`` to its centre, breaking ties by lowest id.

        Only the model's stored fill values and scaling are used, so each user is scored independently.
        """
        coordinates = self.scaling.coordinates
        scaled = self.scaling.apply(users)
        return with_nearest_centre(
            scaled, coordinates, self.centres, self.segment_ids, "segment_id"
        ).drop(*coordinates)

    def refit(
        self,
        users: DataFrame,
        segmentation: SegmentationSettings = DEFAULTS.segmentation,
    ) -> tuple[SegmentModel, int]:
        """Return the model refitted on ``users`` and the iteration count. Scaling and segment ids are preserved."""
        fit = run_lloyd_iterations(
            self.scaling.points(users),
            self.centres,
            segmentation.max_iterations,
            segmentation.tolerance,
        )
        return replace(self, centres=fit.means), fit.n_iterations
