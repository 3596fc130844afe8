"""Assign persona labels to segments and attach them to users and payments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, literal, aliased_exprs, safe_divide
from paystrata.operators.skew import lookup_join
from paystrata.segments.model import SegmentModel
from paystrata.segments.scaling import impute

USER_SEGMENT_COLUMNS = ("user_id", "segment_id", "segment_label")

# Features whose segment means make up the value score, with the sign of each contribution.
_VALUE_SIGNS = {
    "n_valid_purchases": 1,
    "avg_net_amount": 1,
    "active_months": 1,
    "recency_days": -1,
}
LABEL_INPUTS = (*_VALUE_SIGNS, "discount_tx_share")

# Labels are assigned in this order, each to the unlabelled segment that ranks first by its sort expression.
_LABEL_ORDERINGS = {
    "Champions (High-Value Loyal)": "value_score DESC",
    "At-Risk / Dormant": "value_score",
    "Bargain Hunters": "discount_tx_share DESC",
    "New / Low Engagement": "active_months",
}
_DEFAULT_LABEL = "Regular / Steady Spenders"


def label_segments(
    scored_users: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Return one row of ``segment_id, n_users, value_score, segment_label`` per non-empty segment.

    The value score is the signed sum of the ``_VALUE_SIGNS`` feature means, standardised across segments. Missing
    values are imputed from ``fill_values``. The unpartitioned windows process only one row per segment.
    """
    means = (
        impute(scored_users, {name: fill_values[name] for name in LABEL_INPUTS})
        .groupBy("segment_id")
        .agg(
            *aliased_exprs(
                n_users="count(*)", **{name: f"avg({name})" for name in LABEL_INPUTS}
            )
        )
    )
    score_terms = (
        f"{sign} * {safe_divide(f'{name} - avg({name}) OVER ()', f'stddev_samp({name}) OVER ()')}"
        for name, sign in _VALUE_SIGNS.items()
    )
    segments = with_exprs(
        means, value_score=" + ".join(score_terms), label="string(NULL)"
    )
    for label, sort_expr in _LABEL_ORDERINGS.items():
        is_top_ranked = f"row_number() OVER (ORDER BY label IS NOT NULL, {sort_expr}, segment_id) = 1"
        segments = with_exprs(
            segments,
            label=f"coalesce(label, if({is_top_ranked}, {literal(label)}, NULL))",
        )
    return segments.selectExpr(
        "segment_id",
        "n_users",
        "value_score",
        f"coalesce(label, {literal(_DEFAULT_LABEL)}) AS segment_label",
    )


@dataclass(frozen=True)
class LabeledSegments:
    """A model with segment labels derived from a user population. ``fills`` holds that population's medians."""

    model: SegmentModel
    names: Mapping[int, str]
    fills: Mapping[str, float]

    @classmethod
    def among(
        cls, users: DataFrame, model: SegmentModel, fill_values: Mapping[str, float]
    ) -> LabeledSegments:
        labels = label_segments(model.score(users), fill_values)
        return cls(
            model,
            dict(labels.selectExpr("segment_id", "segment_label").collect()),
            fill_values,
        )

    def assign(self, users: DataFrame) -> DataFrame:
        """Add ``segment_id`` and ``segment_label``. Call this last, as each downstream action rescores the users."""
        label_map = f"cast({literal(self.names)} AS map<bigint, string>)"
        return with_exprs(
            self.model.score(users), segment_label=f"{label_map}[segment_id]"
        )


def attach_segments(df: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Left join persisted segment assignments on ``user_id``; unmatched rows get nulls."""
    return lookup_join(df, user_segments.selectExpr(*USER_SEGMENT_COLUMNS), "user_id")
