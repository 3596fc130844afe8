"""Imputation and standardisation of user features for clustering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paystrata.functions.sql import with_exprs, finite_or_null, literal
from paystrata.operators.moments import Scale, compute_scales
from paystrata.operators.quantiles import column_medians
from paystrata.settings import DEFAULTS, SegmentationSettings


def compute_fill_values(users: DataFrame, inputs: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each input's finite values, or 0 if it has none."""
    medians = dict(
        column_medians(users, {name: finite_or_null(name) for name in inputs}).collect()
    )
    return {name: medians.get(name) or 0.0 for name in inputs}


def impute(users: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``fill_values`` to double and replace nulls and infinities with their fill value."""
    return with_exprs(
        users,
        **{
            name: _preprocess_expr(name, value, logged=False)
            for name, value in fill_values.items()
        },
    )


@dataclass(frozen=True)
class InputScaling:
    """Parameters to impute, log-transform (for skewed amounts) and standardise one feature."""

    feature: str
    fill_value: float
    log_scaled: bool
    shift: float
    spread: float

    @property
    def formula(self) -> str:
        """SQL expression for the scaled feature, which is never null.

        ``coalesce`` marks it non-nullable, which avoids a null check per term in the generated distance code.
        """
        feature_expr = _preprocess_expr(self.feature, self.fill_value, self.log_scaled)
        return (
            f"coalesce({Scale(self.shift, self.spread).standardize(feature_expr)}, 0D)"
        )


@dataclass(frozen=True)
class Scaling:
    """Scaling parameters for all model inputs, in the order of the model's dimensions."""

    inputs: tuple[InputScaling, ...]

    @classmethod
    def fit(
        cls,
        users: DataFrame,
        segmentation: SegmentationSettings = DEFAULTS.segmentation,
    ) -> Scaling:
        """Fit on the materialized ``users`` so each scaled input has mean 0 and population standard deviation 1."""
        fill_values = compute_fill_values(users, segmentation.inputs)
        log_scaled = {name: name in segmentation.log_inputs for name in fill_values}
        feature_exprs = {
            name: _preprocess_expr(name, fill_values[name], log_scaled[name])
            for name in fill_values
        }
        scales = compute_scales(users, feature_exprs, sample=False)
        return cls(
            tuple(
                InputScaling(name, fill_values[name], log_scaled[name], *scales[name])
                for name in fill_values
            )
        )

    @property
    def fills(self) -> dict[str, float]:
        return {item.feature: item.fill_value for item in self.inputs}

    @property
    def coordinates(self) -> list[str]:
        """Names of the scaled columns added by ``apply``."""
        return [f"scaled_{item.feature}" for item in self.inputs]

    def apply(self, users: DataFrame) -> DataFrame:
        """Add a scaled column for each input feature. Outliers are neither clipped nor removed."""
        return with_exprs(
            users,
            **{name: item.formula for name, item in zip(self.coordinates, self.inputs)},
        )

    def points(self, users: DataFrame) -> DataFrame:
        """Add the scaled columns and assemble them into the ``vector`` array column used for clustering."""
        return with_exprs(
            self.apply(users), vector=f"array({', '.join(self.coordinates)})"
        )

    def matrix(self, users: DataFrame) -> DataFrame:
        """Select ``user_id`` and the scaled inputs, aliased to their original feature names."""
        return users.selectExpr(
            "user_id", *(f"{item.formula} AS {item.feature}" for item in self.inputs)
        )


def _preprocess_expr(feature: str, fill_value: float, logged: bool) -> str:
    imputed_expr = f"coalesce({finite_or_null(feature)}, {literal(float(fill_value))})"
    return f"log1p(greatest({imputed_expr}, 0D))" if logged else imputed_expr
