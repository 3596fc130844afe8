"""Derive device attributes from a payment's user agent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal
from paystrata.functions.text import SPACE_PATTERN
from paystrata.settings import DEFAULTS, CleaningSettings

DEVICE_COLUMNS = (
    "os_family",
    "device_type",
    "os_major",
    "os_version",
    "info_legacy_os",
)

_ANDROID_PATTERN = rf"\AAndroid{SPACE_PATTERN}+([0-9.]+)\z"


def add_devices(
    payments: DataFrame, cleaning: CleaningSettings = DEFAULTS.cleaning
) -> DataFrame:
    """Add ``DEVICE_COLUMNS`` using a case-sensitive full match on the standardized ``user_agent``.

    ``iPhone`` and ``iPad`` map to iOS with no version, and ``Android 8.1`` maps to an Android phone. Other
    values map to Unknown, with the user agent as the version. A null user agent yields five null columns.
    """
    with_version = with_exprs(
        payments, _version=f"regexp_extract(user_agent, {literal(_ANDROID_PATTERN)}, 1)"
    )
    is_android = "_version != ''"
    is_ios = "user_agent IN ('iPhone', 'iPad')"
    major_version = f"if({is_android} AND NOT startswith(_version, '.'), double(substring_index(_version, '.', 1)), NULL)"
    return with_exprs(
        with_version,
        os_family=f"CASE WHEN {is_android} THEN 'Android' WHEN {is_ios} THEN 'iOS' WHEN NOT {is_ios} THEN 'Unknown' END",
        device_type=f"""CASE WHEN user_agent = 'iPad' THEN 'Tablet' WHEN {is_android} OR {is_ios} THEN 'Phone'
            WHEN user_agent IS NOT NULL THEN 'Unknown' END""",
        os_major=major_version,
        os_version=f"CASE WHEN {is_android} THEN _version WHEN NOT {is_ios} THEN user_agent END",
        info_legacy_os=f"""CASE WHEN user_agent IS NOT NULL
            THEN coalesce({major_version} < {literal(cleaning.legacy_android_below)}, false) END""",
    ).drop("_version")
