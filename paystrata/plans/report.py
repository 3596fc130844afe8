"""Assemble the results of the report stage into a single nested document."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from paystrata.analysis import (
    categories,
    cities,
    devices,
    loyalty,
    merchants,
    payment_methods,
    ratings,
)
from paystrata.features.methodology import methodology
from paystrata.features.population import population_summary, proxy_coverage
from paystrata.functions.sql import aliased_exprs
from paystrata.operators.concurrency import run_large_jobs
from paystrata.operators.subtotals import compute_subtotals
from paystrata.plans import outputs
from paystrata.profiling.distributions import DAY_TOTALS, compare_days, map_sample
from paystrata.segments import splits
from paystrata.segments.labels import attach_segments
from paystrata.segments.profiles import segment_overview
from paystrata.settings import Settings
from paystrata.sources.scratch import materialized
from paystrata.sources.storage import (
    Section,
    OutputStore,
    get_first_record,
    records,
    section,
)

HEADLINES_SCHEMA = """headlines struct<
    n_transactions: bigint, n_users: bigint, n_merchants: bigint, first_date: date, last_date: date,
    n_segments: bigint, largest_segment_label: string, largest_segment_share: double,
    best_selling: string, rarely_ordered: string,
    n_eligible_merchants: bigint, n_merchant_funded: bigint, platform_discount_rate: double,
    recommended_min_version: double, total_mdr_cost: double,
    members_avg_transactions: double, non_members_avg_transactions: double, loyalty_significant: boolean>"""

_AUDIT_HEADLINES = """summary struct<n_transactions: bigint, n_users: bigint, n_merchants: bigint>,
    date_range struct<first: string, last: string>"""

# Maps each ``segment_rates`` metric to its report section.
_QUESTION_OF_METRIC = {
    "repeat_rate": "retention",
    "discount_rate": "merchants",
    "legacy_share": "devices",
    "card_share": "payment_methods",
    "mean_rating": "ratings",
    "never_promo_share": "promos",
}

Sections = dict[str, dict[str, Any]]


@dataclass(frozen=True)
class _ReportInputs:
    store: OutputStore
    settings: Settings
    payments: DataFrame
    users: DataFrame
    segments: DataFrame


def build_report(store: OutputStore, settings: Settings) -> dict[str, Any]:
    """Build the analysis report from the stored outputs of the upstream stages.

    The document contains only aggregates. The two row-level results, the merchant promo classification
    and the map sample, are written alongside it as separate tables.
    """
    tables = _ReportInputs(
        store,
        settings,
        *map(store.read_table, (outputs.ENRICHED, outputs.USERS, outputs.SEGMENTS)),
    )
    report: Sections = {"segments": store.read_document(outputs.SEGMENT_PROFILES)}
    for sections in run_large_jobs(
        store.spark,
        {builder: partial(builder, tables) for builder in _SECTION_BUILDERS},
    ).values():
        for section_name, results in sections.items():
            report.setdefault(section_name, {}).update(results)
    (audit,) = records(store.scan_document(outputs.QUALITY_REPORT, _AUDIT_HEADLINES))
    return {
        "headlines": _build_headlines(report, audit),
        "audit": store.include(outputs.QUALITY_REPORT),
        **report,
    }


def publish_methodology(store: OutputStore) -> None:
    """Write the methodology section as a standalone document, using the stored user features and their metadata."""
    metadata = store.read_document(outputs.FEATURE_META)
    users = store.read_table(outputs.USERS)
    store.write_document(
        outputs.METHODOLOGY,
        methodology(metadata, records(proxy_coverage(users), sort=True)),
    )


def _build_population_sections(tables: _ReportInputs) -> Sections:
    summary = _collect_first(population_summary(tables.users))
    coverage = records(proxy_coverage(tables.users), sort=True)
    return {
        "population": {"summary": summary, "proxy_coverage": coverage},
        "methodology": methodology(
            tables.store.read_document(outputs.FEATURE_META), coverage
        ),
    }


def _write_map_sample(tables: _ReportInputs) -> Sections:
    sample = map_sample(
        tables.payments,
        ["transaction_id", "lat", "lon", "city"],
        tables.settings.analysis,
    )
    tables.store.write_table(outputs.MAP_SAMPLE, sample)
    return {}


def _build_volume_method_rating_sections(tables: _ReportInputs) -> Sections:
    subtotal_specs = (
        DAY_TOTALS,
        payment_methods.METHOD_TOTALS,
        ratings.RATING_TOTALS,
        ratings.NOTE_TOTALS,
    )
    daily_totals, method_totals, rating_totals, note_totals = compute_subtotals(
        tables.payments, *subtotal_specs
    )
    comparison = payment_methods.compare_methods(
        method_totals, tables.settings.analysis
    )
    return {
        "volume": {
            "by_day": _collect_capped(
                compare_days(daily_totals, tables.settings.calendar)
            )
        },
        "payment_methods": {"comparison": _collect_capped(comparison)},
        "ratings": {
            "by_factor": _collect_capped(ratings.compare_factor_levels(rating_totals)),
            "refund_notes_test": _collect_first(
                ratings.compare_note_rates(note_totals)
            ),
        },
    }


def _build_city_sections(tables: _ReportInputs) -> Sections:
    analysis = tables.settings.analysis
    with (
        materialized(
            cities.aggregate_city_visits(tables.payments, analysis), "visits"
        ) as visits,
        materialized(cities.aggregate_buyers_by_city(visits), "buyers") as buyers,
    ):
        repeat_rates = cities.repeat_rate_by_city(visits)
        never_promo = cities.compare_promo_use(buyers)
        return {
            "retention": {
                "repeat_rate_by_city": _collect_sorted(repeat_rates),
                "cohort_retention_by_city": _collect_sorted(
                    cities.compare_cohorts(buyers)
                ),
                "city_test": _collect_first(
                    cities.repeat_city_test(repeat_rates, analysis)
                ),
            },
            "promos": {
                "never_promo_by_city": _collect_sorted(never_promo),
                "city_test": _collect_first(
                    cities.promo_city_test(never_promo, analysis)
                ),
            },
        }


def _build_merchant_sections(tables: _ReportInputs) -> Sections:
    analysis = tables.settings.analysis
    with materialized(
        merchants.aggregate_by_merchant(tables.payments), "merchants"
    ) as totals:
        platform_rate = merchants.platform_discount_rate(totals)
        classified_merchants = merchants.promo_sources(totals, platform_rate, analysis)
        promo_sources = _collect_sorted(
            merchants.promo_source_summary(
                tables.store.write_table(outputs.PROMO_SOURCES, classified_merchants)
            )
        )
        top_merchants = records(
            merchants.top_repeat_merchants(totals, analysis).orderBy("merchant_rank")
        )
    return {
        "merchants": {
            "top_repeat": top_merchants,
            "platform_discount_rate": platform_rate,
            "promo_sources": promo_sources,
        }
    }


def _build_category_sections(tables: _ReportInputs) -> Sections:
    with materialized(
        categories.count_purchases_by_buyer(tables.payments), "bought"
    ) as purchase_counts:
        performance = _collect_sorted(
            categories.category_performance(
                tables.payments, tables.settings, purchase_counts
            )
        )
        by_segment = _collect_sorted(
            splits.rank_categories(purchase_counts, tables.segments)
        )
    return {"categories": {"performance": performance, "by_segment": by_segment}}


def _build_device_sections(tables: _ReportInputs) -> Sections:
    coverage = _collect_capped(
        devices.os_version_coverage(tables.payments, tables.settings.analysis)
    )
    return {
        "devices": {
            "os_performance": _collect_sorted(devices.os_performance(tables.payments)),
            "version_coverage": coverage,
        }
    }


def _build_amount_test_sections(tables: _ReportInputs) -> Sections:
    test_result = _collect_first(
        payment_methods.payment_amount_test(tables.payments, tables.settings.analysis)
    )
    return {"payment_methods": {"amount_test": test_result}}


def _build_loyalty_sections(tables: _ReportInputs) -> Sections:
    return {
        "loyalty": {
            "comparison": _collect_sorted(loyalty.loyalty_comparison(tables.users)),
            "frequency_test": _collect_first(
                loyalty.loyalty_frequency_test(tables.users, tables.settings.analysis)
            ),
            "top_decile_devices": _collect_sorted(
                loyalty.top_decile_devices(tables.users)
            ),
        }
    }


def _build_segment_size_sections(tables: _ReportInputs) -> Sections:
    users = attach_segments(tables.users, tables.segments)
    sizes = tables.segments.groupBy("segment_id", "segment_label").agg(
        *aliased_exprs(n_users="count(*)")
    )
    return {
        "segments": {
            "sizes": _collect_sorted(sizes),
            "overview": _collect_sorted(segment_overview(users)),
        },
        "loyalty": {
            "by_segment": _collect_sorted(splits.compute_mix_by_loyalty(users))
        },
    }


def _build_segment_rate_sections(tables: _ReportInputs) -> Sections:
    users = attach_segments(
        tables.store.read_table(outputs.USER_MEASURES), tables.segments
    )
    rates = _collect_sorted(splits.segment_rates(users))
    return {
        section_name: {
            "by_segment": [rate for rate in rates if rate["metric"] == metric]
        }
        for metric, section_name in _QUESTION_OF_METRIC.items()
    }


_SECTION_BUILDERS: tuple[Callable[[_ReportInputs], Sections], ...] = (
    _build_segment_rate_sections,
    _build_city_sections,
    _build_merchant_sections,
    _build_loyalty_sections,
    _build_volume_method_rating_sections,
    _write_map_sample,
    _build_amount_test_sections,
    _build_population_sections,
    _build_category_sections,
    _build_device_sections,
    _build_segment_size_sections,
)


def _build_headlines(report: Sections, audit: Mapping[str, Any]) -> dict[str, Any]:
    def lookup_value(rows: list[dict[str, Any]], column: str, **filters: Any) -> Any:
        return next(
            (row[column] for row in rows if filters.items() <= row.items()), None
        )

    segment_sizes = report["segments"]["sizes"]
    promo_sources = report["merchants"]["promo_sources"]
    category_performance = report["categories"]["performance"]
    loyalty_comparison = report["loyalty"]["comparison"]
    largest = max(
        segment_sizes,
        key=lambda segment: (segment["n_users"], -segment["segment_id"]),
        default=None,
    )
    return {
        **audit["summary"],
        "first_date": audit["date_range"]["first"],
        "last_date": audit["date_range"]["last"],
        "n_segments": len(segment_sizes),
        "largest_segment_label": largest and largest["segment_label"],
        "largest_segment_share": largest
        and largest["n_users"] / sum(segment["n_users"] for segment in segment_sizes),
        "best_selling": lookup_value(
            category_performance, "mcc_group", is_best_selling=True
        ),
        "rarely_ordered": lookup_value(
            category_performance, "mcc_group", is_rarely_ordered=True
        ),
        "n_eligible_merchants": sum(source["n_merchants"] for source in promo_sources),
        "n_merchant_funded": lookup_value(
            promo_sources, "n_merchants", promo_source="merchant_funded"
        )
        or 0,
        "platform_discount_rate": report["merchants"]["platform_discount_rate"],
        "recommended_min_version": get_first_record(
            report["devices"]["version_coverage"]
        ).get("recommended_min_version"),
        "total_mdr_cost": get_first_record(report["payment_methods"]["comparison"]).get(
            "total_mdr_cost"
        ),
        "members_avg_transactions": lookup_value(
            loyalty_comparison, "avg_n_transactions", loyalty_group="members"
        ),
        "non_members_avg_transactions": lookup_value(
            loyalty_comparison, "avg_n_transactions", loyalty_group="non_members"
        ),
        "loyalty_significant": report["loyalty"]["frequency_test"]["significant"],
    }


def _collect_sorted(summary: DataFrame) -> list[dict[str, Any]]:
    return records(summary, sort=True)


def _collect_capped(summary: DataFrame) -> Section:
    """Build a sorted section for a summary grouped by export text, whose cardinality is unbounded in a bad delivery."""
    return section(summary.orderBy(*summary.columns))


def _collect_first(summary: DataFrame) -> dict[str, Any] | None:
    return next(iter(records(summary)), None)
