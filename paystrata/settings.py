"""The library's business parameters and their defaults.

A configuration file can override any of them by section and name; see ``config.example.yaml``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from typing import Any


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for parsing and cleaning a raw export."""

    csv_separator: str = ";"
    # Whether quoted fields may contain line breaks. If not, an unmatched quote corrupts only its own line.
    csv_multiline: bool = True
    # Longer records are assumed to have an unclosed quote and are quarantined in chunks of about this size.
    csv_max_record_bytes: int = 64 * 2**20
    # Lower-case strings treated as null.
    missing_tokens: tuple[str, ...] = ("", "na", "n/a", "null", "none", "nan", "-", "?")
    payment_methods: tuple[str, ...] = ("balance", "credit_card")
    statuses: tuple[str, ...] = ("completed", "failed")
    date_layout: str = "day/month/year"
    legacy_android_below: float = 8.0


@dataclass(frozen=True)
class BoundaryProperties:
    """GeoJSON property keys for a boundary feature's province, city and city type."""

    province: str = "NAME_1"
    city: str = "NAME_2"
    city_type: str = "TYPE_2"


@dataclass(frozen=True)
class GeographySettings:
    """Expected coordinate ranges and settings for matching payments to regencies and cities."""

    # The bounding box of Indonesia, in degrees.
    lat_range: tuple[float, float] = (-11.0, 6.0)
    lon_range: tuple[float, float] = (95.0, 141.0)
    nearest_max_km: float = 50.0
    # Maps area types in the boundary file to the names used in the output.
    city_types: Mapping[str, str] = field(
        default_factory=lambda: {"Kotamadya": "Kota", "Unknown": "Kabupaten"}
    )
    boundary_properties: BoundaryProperties = BoundaryProperties()


@dataclass(frozen=True)
class CalendarSettings:
    """The Lebaran holiday week (inclusive date range) and the days of the month around payday."""

    lebaran_start: date = date(2024, 4, 7)
    lebaran_end: date = date(2024, 4, 13)
    payday_days: tuple[int, ...] = (25, 26, 27, 28, 29, 30, 31, 1, 2, 3)

    @property
    def lebaran_days(self) -> int:
        return (self.lebaran_end - self.lebaran_start).days + 1


@dataclass(frozen=True)
class CategorySettings:
    """Merchant category codes with a special meaning, and the groups that get a share column."""

    groups: tuple[str, ...] = (
        "Active Lifestyle",
        "Education",
        "Entertainment",
        "Essentials",
        "Food & Dining",
        "Health",
        "Home",
        "Other",
        "Personal Care",
        "Retail",
        "Travel",
        "Vehicle",
    )
    non_standard: tuple[str, ...] = ("5412",)
    social: tuple[str, ...] = ("5812", "5814", "7994")
    essential: tuple[str, ...] = ("5411", "5912")


@dataclass(frozen=True)
class SignalSettings:
    """Merchant category codes for each lifestyle signal."""

    parental: tuple[str, ...] = ("8211",)
    student: tuple[str, ...] = ("8220",)
    vehicle: tuple[str, ...] = ("5541",)
    homeowner: tuple[str, ...] = ("5251", "5712")
    health_care: tuple[str, ...] = ("5912",)
    active_lifestyle: tuple[str, ...] = ("5941",)


SIGNAL_NAMES = tuple(signal.name for signal in fields(SignalSettings))


@dataclass(frozen=True)
class ProxySettings:
    """Codes and thresholds for the demographic proxies, which are unvalidated heuristics."""

    signals: SignalSettings = SignalSettings()
    female_lean_codes: tuple[str, ...] = ("7230", "5651")
    male_lean_codes: tuple[str, ...] = ("5541", "5941", "5251", "7994")
    working_min_purchases: int = 5
    working_min_payday_share: float = 0.3
    working_max_weekend_share: float = 0.5
    family_min_city_share: float = 0.5


@dataclass(frozen=True)
class SegmentationSettings:
    """K-Means settings. Clustering uses only behavioural features; location, device and proxies are for profiling."""

    inputs: tuple[str, ...] = (
        "recency_days",
        "active_months",
        "n_valid_purchases",
        "avg_net_amount",
        "cv_net_amount",
        "category_entropy",
        "merchant_diversity",
        "merchant_repeat_ratio",
        "discount_tx_share",
        "credit_card_share",
        "failure_rate",
        "refund_rate",
        "weekend_share",
        "lebaran_lift",
        "loyalty_member",
    )
    log_inputs: tuple[str, ...] = ("avg_net_amount",)
    # Segment profiles report the means of profile_numbers and the most frequent values of profile_attributes.
    profile_numbers: tuple[str, ...] = (
        "total_net_amount",
        "is_legacy_os",
        "is_promo_user",
        "avg_rating",
        "openness_score",
        "conscientiousness_score",
        "extraversion_score",
        "agreeableness_score",
        "neuroticism_score",
    )
    profile_attributes: tuple[str, ...] = (
        "primary_city",
        "primary_province",
        "primary_region_group",
        "payment_profile",
        "os_family",
        "income_proxy_tier",
        "gender_lean_signal",
        "age_bracket_estimate",
        "education_signal",
        "work_location_estimate",
        "working_status_estimate",
        "marital_family_proxy",
    )
    k_min: int = 3
    k_max: int = 6
    seed: int = 42
    n_starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    silhouette_sample: int = 5000


@dataclass(frozen=True)
class AnalysisSettings:
    """Parameters for the business analyses. Months are 1-based and ignore the year."""

    alpha: float = 0.05
    min_users_per_merchant: int = 20
    top_merchants: int = 15
    os_coverage_target: float = 0.9
    # Merchant fee by payment method, as a fraction of the amount.
    merchant_fees: Mapping[str, float] = field(
        default_factory=lambda: {"balance": 0.007, "credit_card": 0.022}
    )
    cohort_month: int = 3
    retention_months: tuple[int, ...] = (4, 5)
    growth_months: tuple[int, int] = (3, 5)
    map_sample: int = 20_000
    map_seed: int = 42


@dataclass(frozen=True)
class SupplierClaims:
    """Export statistics reported by the supplier. An audit reconciles each one against the actual data."""

    n_transactions: int = 278_932
    n_users: int = 24_321
    n_merchants: int = 6_489
    n_mcc_categories: int = 21
    first_date: date = date(2024, 3, 1)
    last_date: date = date(2024, 5, 31)
    n_missing: int = 0
    n_failed_with_rating: int = 14_025
    n_refund_on_failed: int = 708
    n_discount_zero_promo: int = 218
    holiday_lift: float = 2.5
    n_cities: int = 9
    n_provinces: int = 6
    # The lift is a rounded figure; all other claims must match exactly.
    holiday_lift_tolerance: float = 0.05


@dataclass(frozen=True)
class Settings:
    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    geography: GeographySettings = field(default_factory=GeographySettings)
    calendar: CalendarSettings = field(default_factory=CalendarSettings)
    categories: CategorySettings = field(default_factory=CategorySettings)
    proxies: ProxySettings = field(default_factory=ProxySettings)
    segmentation: SegmentationSettings = field(default_factory=SegmentationSettings)
    analysis: AnalysisSettings = field(default_factory=AnalysisSettings)
    claims: SupplierClaims = field(default_factory=SupplierClaims)

    def override(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with the nested ``overrides`` applied. Unknown keys raise ``ValueError``."""
        return _override(self, overrides)


DEFAULTS = Settings()


def _override(section: Any, overrides: Mapping[str, Any]) -> Any:
    valid_keys = {setting.name for setting in fields(section)}
    if unknown_keys := sorted(set(overrides) - valid_keys):
        raise ValueError(
            f"Unknown settings {unknown_keys}; expected some of {sorted(valid_keys)}"
        )
    return replace(
        section,
        **{
            key: _coerce_to_default_type(getattr(section, key), value)
            for key, value in overrides.items()
        },
    )


def _coerce_to_default_type(default: Any, value: Any) -> Any:
    """Coerce a configuration ``value`` to the type of its default, e.g. the code 5411 to a string."""
    if is_dataclass(default):
        return _override(default, value)
    if isinstance(default, tuple):
        if not isinstance(value, (list, tuple)):
            raise ValueError(f"Expected a list like {list(default)}, got {value!r}")
        return tuple(
            _coerce_to_default_type(default[0], item) if default else item
            for item in value
        )
    if isinstance(default, date):
        return date.fromisoformat(str(value))
    if isinstance(default, (str, float)):
        return type(default)(value)
    return value
