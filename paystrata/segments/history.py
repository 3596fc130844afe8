"""Point-in-time user segments at each month end, computed without using later payments."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystrata.features.snapshots import get_month_end_dates, build_monthly_snapshots
from paystrata.functions.sql import with_exprs, is_in
from paystrata.segments.model import SegmentModel
from paystrata.settings import DEFAULTS, Settings
from paystrata.sources import files

HISTORY_TABLE = "segment_history"

_PARTITION_PREFIX = "year_month="


def segments_by_month(
    payments: DataFrame,
    model: SegmentModel,
    month_ends: Mapping[str, date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return unimputed features and ``segment_id`` per user and month.

    ``previous_segment_id`` is the user's segment in the preceding month of ``month_ends``.
    """
    scored = model.score(
        build_monthly_snapshots(
            payments, settings.segmentation.inputs, month_ends, settings
        )
    )
    previous_segment_expr = (
        "lag(segment_id) OVER (PARTITION BY user_id ORDER BY year_month)"
    )
    return with_exprs(
        scored.drop("sq_distance"), previous_segment_id=previous_segment_expr
    )


@dataclass(frozen=True)
class SegmentHistory:
    """The ``segment_history`` table in ``folder``, with monthly partitions that are read and overwritten independently."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def backfill(
        self, payments: DataFrame, model: SegmentModel, since: str | None = None
    ) -> DataFrame:
        """Write and return the segment history from month ``since`` (e.g. 2024-06) onwards, or all months by default.

        ``payments`` must contain the full history because monthly features are cumulative. Other partitions are
        left unchanged. The backfill is idempotent: rerunning an interrupted or completed run adds no duplicates.
        """
        if since is not None and not re.fullmatch("[0-9]{4}-[0-9]{2}", since):
            raise ValueError(f"A month is written like 2024-06, got {since!r}")
        month_ends = get_month_end_dates(payments)
        target_months = [month for month in month_ends if month >= (since or "")]
        months_with_lookback = dict(list(month_ends.items())[-len(target_months) - 1 :])
        history = segments_by_month(
            payments, model, months_with_lookback, self.settings
        ).filter(is_in("year_month", target_months))
        history.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, "overwrite", "year_month"
        )
        stored_months = [month for month in self.months() if month in target_months]
        return self.read(*stored_months) if stored_months else history.limit(0)

    def months(self) -> list[str]:
        names = files.list_names(self.spark, self._path)
        return [
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def read(self, *months: str) -> DataFrame:
        """Read the given months, or all by default, without listing files in other partitions."""
        paths = [
            files.join_path(self._path, f"{_PARTITION_PREFIX}{month}")
            for month in months
        ] or [self._path]
        history = self.spark.read.option("basePath", self._path).parquet(*paths)
        return history.selectExpr("year_month", "* EXCEPT (year_month)")

    @property
    def _path(self) -> str:
        return files.join_path(self.folder, HISTORY_TABLE)
