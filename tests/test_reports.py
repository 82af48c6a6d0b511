"""Tests for the standard reports and dashboard, on a warehouse small enough to verify by hand."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from galewatch.dashboard.filters import Selection, apply_selections
from galewatch.dashboard.indicators import format_kpis, compute_kpis
from galewatch.dashboard.view import build_serving_view
from galewatch.jobs import publish
from galewatch.sources.tables import Tables
from galewatch.warehouse.store import Warehouse
from tests import rows

CITY_NAMES = ("Alpha", "Bravo", "Écho")
FORECAST_COLUMNS = (
    "city_id",
    "forecast_date",
    "temp_max",
    "precipitation_sum",
    "risk_score",
    "risk_level",
)
FORECASTS = [
    (1, rows.day(1), 41.0, 0.0, 15, "faible"),
    (1, rows.day(2), 42.5, 12.0, 35, "modere"),
    (1, rows.day(3), 36.0, 26.0, 85, "critique"),
    (2, rows.day(1), 25.0, 0.0, 0, "faible"),
    (2, rows.day(2), 36.0, 30.5, 85, "critique"),
    (2, rows.day(3), 38.0, 25.0, 85, "critique"),
    (3, rows.day(1), 1.0, 10.0, 50, "eleve"),
    (3, rows.day(2), 12.0, 3.2, 7.5, "faible"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    facts_df = rows.facts(
        spark, *(dict(zip(FORECAST_COLUMNS, forecast)) for forecast in FORECASTS)
    )
    warehouse_dir = str(tmp_path_factory.mktemp("small"))
    return Warehouse(spark, warehouse_dir).seed(
        rows.cities(spark, *CITY_NAMES), facts_df
    )


def test_published_reports_are_complete_and_sorted(warehouse, tmp_path):
    for _ in range(2):
        summary_df = publish.publish_reports(warehouse, str(tmp_path))
    assert summary_df.count() == 5 + 3 + 3 + 5 + 3
    hottest, wettest, mean_risks, risk_ranking, peak_days = (
        [
            row
            for part in sorted(report_dir.glob("part-*"))
            for row in pq.read_table(part).to_pylist()
        ]
        for report_dir in sorted(tmp_path.iterdir())
    )

    def format_city_days(report_rows):
        return " ".join(
            f"{row['city_name'][0]}{row['forecast_date'].day}" for row in report_rows
        )

    assert [row["city_name"] for row in hottest] == [
        "Alpha",
        "Alpha",
        "Bravo",
        "Alpha",
        "Bravo",
    ]
    assert [row["precipitation_max"] for row in wettest] == [30.5, 26, 10]
    assert [row["risque_moyen"] for row in mean_risks] == [Decimal("56.67"), 45, 28.75]
    assert format_city_days(risk_ranking) == "B2 A3 B3 É1 A2 A1 É2 B1"
    assert format_city_days(peak_days) == "B2 A3 É1"


def collect_displayed_metrics(warehouse, selection):
    view_df = build_serving_view(warehouse.cities.read(), warehouse.facts.read())
    return rows.values(format_kpis(compute_kpis(selection.apply(view_df))))


@pytest.mark.parametrize(
    "selection", [Selection(), Selection([], rows.day(3), None, [])]
)
def test_empty_lists_and_incomplete_date_range_apply_no_filter(warehouse, selection):
    alert = "Ville : Bravo | Date : 2024-07-02 | Score : 85.0 | Niveau : critique"
    assert collect_displayed_metrics(warehouse, selection) == [
        (3, "42.5 °C", "30.5 mm", 5, "Bravo", alert)
    ]


def test_kpis_reflect_selection_filters(warehouse):
    (last_day_kpis,) = collect_displayed_metrics(
        warehouse, Selection(start_date=rows.day(3), end_date=rows.day(3))
    )
    assert last_day_kpis[:5] == (2, "38.0 °C", "26.0 mm", 2, "Alpha")
    (low_risk_kpis,) = collect_displayed_metrics(
        warehouse, Selection(risk_levels=["faible"])
    )
    assert low_risk_kpis[:5] == (3, "41.0 °C", "3.2 mm", 0, "Alpha")
    assert (
        collect_displayed_metrics(
            warehouse, Selection(cities=["Écho"], risk_levels=["critique"])
        )
        == []
    )


def test_batched_selections_match_individual_selections(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    view_df = build_serving_view(tables.cities, tables.facts)
    expected = [
        (selection_id, *row)
        for selection_id, *filter_values in rows.values(
            tables.selections, by="selection_id"
        )
        for row in rows.values(Selection(*filter_values).apply(view_df))
    ]
    actual_df = apply_selections(tables.cities, tables.facts, tables.selections)
    assert rows.values(actual_df) == expected


def test_selections_without_forecasts_are_reported(spark, odd_dir, tmp_path):
    selections_df = Tables(spark, odd_dir).selections
    publish.refresh_dashboard(Warehouse(spark, odd_dir), selections_df, str(tmp_path))
    matched_ids = rows.values(
        spark.read.parquet(str(tmp_path / "indicators")), "selection_id"
    )
    unmatched_ids = rows.values(
        spark.read.json(str(tmp_path / "empty_selections")), "selection_id"
    )
    assert len(unmatched_ids) == 5
    assert sorted(matched_ids + unmatched_ids) == rows.values(
        selections_df, "selection_id"
    )
