"""The user table: behaviour, trait scores and demographic proxies, one row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystrata.features.behaviour import behaviour_columns
from paystrata.features.proxies import (
    PROXY_COLUMNS,
    PROXY_INPUTS,
    SPEND_PERCENTILE,
    add_proxies,
)
from paystrata.features.traits import TRAIT_COLUMNS, add_trait_scores
from paystrata.settings import DEFAULTS, Settings


def user_table_inputs(settings: Settings = DEFAULTS) -> tuple[str, ...]:
    return behaviour_columns(settings) + PROXY_INPUTS


def complete_user_table(users: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the full user table (98 columns by default) from a materialized DataFrame with ``user_table_inputs``."""
    enriched = add_proxies(
        add_trait_scores(users, also_rank=SPEND_PERCENTILE), settings.proxies
    )
    return enriched.selectExpr(
        "user_id", *behaviour_columns(settings), *TRAIT_COLUMNS, *PROXY_COLUMNS
    )
