"""Build the clean table: every raw row with typed columns, quality flags, location and device attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paystrata.cleaning.devices import DEVICE_COLUMNS, add_devices
from paystrata.cleaning.flags import (
    DUPLICATE_FLAG,
    QUALITY_FLAGS,
    any_flag_set,
    flag_duplicates,
    flag_rows,
)
from paystrata.cleaning.geography import (
    COORDINATE_COLUMNS,
    PLACE_COLUMNS,
    Locator,
    add_coordinates,
)
from paystrata.cleaning.standardize import STANDARD_COLUMNS
from paystrata.functions.sql import with_exprs
from paystrata.settings import DEFAULTS, Settings

CLEAN_COLUMNS = (
    *STANDARD_COLUMNS,
    *QUALITY_FLAGS,
    "merchant_rating_clean",
    *COORDINATE_COLUMNS,
    *PLACE_COLUMNS,
    *DEVICE_COLUMNS,
    "dq_any_issue",
)
ALL_FLAGS = tuple(name for name in CLEAN_COLUMNS if name.startswith("dq_"))
# Columns whose values do not depend on other rows.
ROW_LEVEL_COLUMNS = tuple(
    name for name in CLEAN_COLUMNS if name not in (DUPLICATE_FLAG, "dq_any_issue")
)


def clean(
    payments: DataFrame,
    locator: Locator,
    settings: Settings = DEFAULTS,
    duplicate_ids: DataFrame | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return exactly one row per standardized payment, with ``CLEAN_COLUMNS`` and any ``passthrough_columns``.

    A blank status or an outdated OS is not a data quality issue. ``duplicate_ids`` is an optional precomputed
    result of ``repeated_ids``.
    """
    flagged = _add_row_level_columns(
        flag_duplicates(payments, duplicate_ids), locator, settings
    )
    return with_exprs(flagged, dq_any_issue=any_flag_set(ALL_FLAGS[:-1])).selectExpr(
        *CLEAN_COLUMNS, *passthrough_columns
    )


def clean_rows(
    payments: DataFrame, locator: Locator, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute only the ``ROW_LEVEL_COLUMNS`` of ``clean``, which are unaffected by rows that arrive later."""
    return _add_row_level_columns(payments, locator, settings).selectExpr(
        *ROW_LEVEL_COLUMNS
    )


def _add_row_level_columns(
    payments: DataFrame, locator: Locator, settings: Settings
) -> DataFrame:
    geocoded = locator.locate(add_coordinates(payments, settings.geography))
    return add_devices(flag_rows(geocoded), settings.cleaning)
