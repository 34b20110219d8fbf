"""Tests for the models: holdout accuracy, data leakage and valid output on edge-case rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from starloom.crosscheck import build_standalone_sql
from starloom.models import offers, queries
from starloom.models.categories import predict_categories
from starloom.models.segments import MEASURES, assign_segments
from starloom.plans.extracts import Extracts
from starloom.schemas import SALES
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    write_data_dir,
    connect_duckdb,
    make_df,
    sample_dir,
)

ORDER_DATE, SHIP_DATE = 3, 4


def _write_data_with_modified_sales(tmp_path, transform):
    tables = generate_edge_case_tables()
    return write_data_dir(tmp_path, **tables | {SALES: transform(tables[SALES])})


def _make_order_cutoff_filter(cutoff_date):
    return lambda lines: [
        line for line in lines if (line[ORDER_DATE] or 0) < int(f"{cutoff_date:%Y%m%d}")
    ]


def _assert_sharp_and_calibrated(labeled_scores, tolerance):
    assert len(labeled_scores) >= 1000
    assert brute_force.area_under_curve(labeled_scores) >= 0.72
    assert fmean(score for _, score in labeled_scores) == pytest.approx(
        fmean(label for label, _ in labeled_scores), abs=tolerance
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_scores_predict_churn(spark, scale):
    scored_df = queries.customer_churn_scores(spark, sample_dir(scale))
    _assert_sharp_and_calibrated(
        scored_df.select("churned", "churn_score").collect(), 0.1
    )


def test_churn_scores_cover_recent_customers_without_leakage(spark, odd_dir, tmp_path):
    scored_df = queries.customer_churn_scores(spark, odd_dir)
    expected_sql = build_standalone_sql("""
        SELECT sls_cust_id, min(age) FILTER (age > 0) AS recency, NOT bool_or(age BETWEEN -179 AND 0)
        FROM (SELECT *, DATE '2024-12-01' - order_date AS age FROM extract_lines)
        WHERE sls_cust_id IS NOT NULL GROUP BY 1 HAVING recency <= 365""")
    assert to_multiset(scored_df.drop("churn_score")) == to_multiset(
        connect_duckdb(odd_dir).sql(expected_sql).fetchall()
    )
    pre_cutoff_df = queries.customer_churn_scores(
        spark,
        _write_data_with_modified_sales(
            tmp_path, _make_order_cutoff_filter(queries.CHURN_CUTOFF)
        ),
    )
    assert to_multiset(pre_cutoff_df.drop("churned")) == to_multiset(
        scored_df.where("churn_score BETWEEN 0 AND 1").drop("churned")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_scores_predict_late_shipments(spark, scale):
    scored_df = queries.late_shipment_risk(spark, sample_dir(scale))
    _assert_sharp_and_calibrated(
        scored_df.select("was_late", "late_score").dropna(subset="was_late").collect(),
        0.05,
    )


def test_late_scores_cover_new_orders_without_leakage(spark, odd_dir, tmp_path):
    scored_df = queries.late_shipment_risk(spark, odd_dir)
    expected_sql = build_standalone_sql("""
        SELECT sls_ord_num, min(order_date) AS placed, max(ship_date) > min(due_date)
        FROM extract_lines WHERE sls_ord_num IS NOT NULL
        GROUP BY 1 HAVING placed >= DATE '2025-01-01' AND count(due_date) > 0""")
    expected = connect_duckdb(odd_dir).sql(expected_sql).fetchall()
    assert expected and to_multiset(scored_df.drop("late_score")) == to_multiset(
        expected
    )

    def mask_ship_date(line):
        is_holdout = (
            line[0] in {row[0] for row in expected}
            or (line[SHIP_DATE] or 0) >= 20250101
        )
        return (
            *line[:SHIP_DATE],
            None if is_holdout else line[SHIP_DATE],
            *line[SHIP_DATE + 1 :],
        )

    masked_df = queries.late_shipment_risk(
        spark,
        _write_data_with_modified_sales(
            tmp_path, lambda lines: map(mask_ship_date, lines)
        ),
    )
    assert to_multiset(masked_df.drop("was_late")) == to_multiset(
        scored_df.where("late_score BETWEEN 0 AND 1").drop("was_late")
    )


def test_segments_are_compact_and_ordered_by_spend(spark):
    customers_pdf = queries.customer_segments(spark, sample_dir("sf0.01")).toPandas()
    features = np.log1p(customers_pdf[list(MEASURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert customers_pdf.groupby("segment").monetary.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        distances[customers_pdf.index, customers_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("spends", [[7], [1, 2, 3], [1000, 1001, 1002, 1003, 10**15]])
def test_few_distinct_customers_get_separate_segments(spark, spends):
    schema = "recency_days int, frequency bigint, monetary bigint"
    customers_df = make_df(spark, schema, [(3, 1, spend) for spend in spends] * 3)
    assert set(
        to_multiset(assign_segments(customers_df).select("segment", "monetary"))
    ) == set(enumerate(spends))


def _histories_and_offers(spark, data_dir):
    sales_df = Extracts(spark, data_dir).silver(SALES)
    lines = (
        sales_df.select("sls_cust_id", "sls_prd_key", "sls_order_dt").dropna().collect()
    )
    train_purchases = brute_force.group_distinct_values(
        line[:2] for line in lines if line[2] < queries.ORDER_CUTOFF
    )
    holdout_purchases = brute_force.group_distinct_values(
        line[:2] for line in lines if line[2] >= queries.ORDER_CUTOFF
    )
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)
    catalogue = set().union(*train_purchases.values())
    assert set(recommendations) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        rows, expected_count = recommendations[customer], min(
            10, len(catalogue - purchased)
        )
        assert [row.offer_rank for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_number for row in rows} & (catalogue - purchased))
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return train_purchases, holdout_purchases, recommendations


def test_recommendations_beat_popularity_baseline(spark):
    train_purchases, holdout_purchases, recommendations = _histories_and_offers(
        spark, sample_dir("sf0.01")
    )
    customer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    hits = sum(
        any(
            row.product_number in holdout_purchases[customer]
            for row in recommendations[customer]
        )
        for customer in train_purchases
    )
    baseline = {
        customer: [product for product in popular_products if product not in purchased][
            :10
        ]
        for customer, purchased in train_purchases.items()
    }
    assert hits >= 1.3 * sum(
        not holdout_purchases[customer].isdisjoint(products)
        for customer, products in baseline.items()
    )


def test_recommendations_are_complete_and_independent_of_future_orders_and_chunk_size(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(offers, "PRODUCTS_PER_PIECE", 3)
    *_, recommendations = _histories_and_offers(spark, odd_dir)
    monkeypatch.setattr(offers, "PRODUCTS_PER_PIECE", 1_000_000)
    *_, pre_cutoff_recommendations = _histories_and_offers(
        spark,
        _write_data_with_modified_sales(
            tmp_path, _make_order_cutoff_filter(queries.ORDER_CUTOFF)
        ),
    )
    assert recommendations == pre_cutoff_recommendations


def _daily_line_counts(data_dir):
    statement = build_standalone_sql("""
        SELECT category, order_date, count(*)
        FROM extract_lines
        JOIN (SELECT product_number, min(category) AS category FROM dim_products GROUP BY 1)
            ON product_number = sls_prd_key
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""")
    return Counter(
        {
            (category, day): line_count
            for category, day, line_count in connect_duckdb(data_dir)
            .sql(statement)
            .fetchall()
        }
    )


def test_forecast_beats_trailing_mean_baseline(spark):
    data_dir = sample_dir("sf0.1")
    daily_counts = _daily_line_counts(data_dir)
    rows = queries.category_demand_forecast(spark, data_dir).collect()
    trailing_days = [
        queries.FORECAST_START - timedelta(offset) for offset in range(1, 29)
    ]
    baseline_error = sum(
        abs(
            fmean(daily_counts[row.category, day] for day in trailing_days)
            - row.actual_lines
        )
        for row in rows
    )
    assert (
        sum(abs(row.forecast_lines - row.actual_lines) for row in rows)
        <= 0.9 * baseline_error
    )


def test_forecast_covers_every_day_without_leakage(spark, odd_dir, tmp_path):
    daily_counts = _daily_line_counts(odd_dir)
    forecast_df = queries.category_demand_forecast(spark, odd_dir)
    categories = {
        category for category, day in daily_counts if day < queries.FORECAST_START
    }
    days = [queries.FORECAST_START + timedelta(offset) for offset in range(28)]
    assert to_multiset(forecast_df.drop("forecast_lines")) == to_multiset(
        (c, day, daily_counts[c, day]) for c in categories for day in days
    )
    pre_cutoff_df = queries.category_demand_forecast(
        spark,
        _write_data_with_modified_sales(
            tmp_path, _make_order_cutoff_filter(queries.FORECAST_START)
        ),
    )
    assert to_multiset(pre_cutoff_df.drop("actual_lines")) == to_multiset(
        forecast_df.where("forecast_lines >= 0").drop("actual_lines")
    )


def test_category_classifier_is_accurate_on_new_products(spark):
    labeled_rows = (
        queries.product_category_classifier(spark, sample_dir("sf0.1"))
        .dropna(subset="category")
        .collect()
    )
    assert len(labeled_rows) >= 500
    assert fmean(row.category == row.predicted_category for row in labeled_rows) >= 0.8


def test_category_prediction_ignores_case_and_whitespace_and_handles_null_name(spark):
    schema = "product_name string, product_line string, cost bigint, category string"
    train_rows = [
        ("Big Tent", "n/a", 0, "Shelter"),
        ("Pan", "n/a", -1, ""),
        (None, "n/a", None, ""),
    ]
    products_df = make_df(
        spark,
        schema,
        [(name, "n/a", 5, None) for name in ("big tent", "　BIG TENT\t", None)],
    )
    predictions_df = predict_categories(make_df(spark, schema, train_rows), products_df)
    clean_row, padded_row, null_name_row = predictions_df.select(
        "predicted_category", "confidence"
    ).collect()
    assert clean_row == padded_row and clean_row.predicted_category == "Shelter"
    assert (
        null_name_row.predicted_category == "" and 0.5 <= null_name_row.confidence <= 1
    )


def test_every_edge_case_product_outside_training_set_gets_prediction(spark, odd_dir):
    statement = build_standalone_sql("""
        SELECT product_key, product_number, category, category IS NOT NULL AND start_date < DATE '2024-01-01'
        FROM dim_products""")
    products = connect_duckdb(odd_dir).sql(statement).fetchall()
    predictions = queries.product_category_classifier(spark, odd_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        row for *row, is_train in products if not is_train
    )
    assert {row.predicted_category for row in predictions} <= {
        row[2] for *row, is_train in products if is_train
    }


def test_single_training_category_is_always_predicted(spark):
    products_df = spark.sql(
        "SELECT 'Tent' AS product_name, 'n/a' AS product_line, 1L AS cost, 'Shelter' AS category"
    )
    assert predict_categories(products_df, products_df).first()[-2:] == ("Shelter", 1.0)
