"""Test that the ML models beat simple baselines on holdout data without data leakage."""

import re
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from daybook.plans.book import Book
from daybook.plans.learning.anomalies import batch_anomaly_scores, score_batches
from daybook.plans.learning.cancellation import (
    CancellationModel,
    get_ever_pending_orders,
    predict_cancellation,
)
from daybook.plans.learning.forecast import backtest_forecast, forecast_daily_revenue
from daybook.plans.learning.prices import estimate_rejected_prices
from daybook.plans.learning.recommendations import (
    HOLDOUT_START_DATE,
    recommend,
    recommend_products,
)
from daybook.plans.learning.segments import customer_segments, segment_customers
from tests.comparing import to_multiset, run_sql
from tests.shop import DAY, item, order, write_tables


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_backtest(spark, revenues) -> pd.DataFrame:
    rows = [
        (DAY + timedelta(offset), Decimal(total))
        for offset, total in enumerate(revenues)
        if total
    ]
    revenue_df = spark.createDataFrame(
        rows, "order_date date, total_revenue decimal(29,2)"
    )
    return to_pandas(backtest_forecast(revenue_df).orderBy("order_date"))


def test_forecast_beats_trailing_mean_baseline(spark, sample_dir):
    forecast = to_pandas(forecast_daily_revenue(spark, sample_dir("sf0.1")))
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
    )
    assert len(forecast) == 14
    assert errors.forecast_revenue.mean() <= 0.6 * errors.baseline_revenue.mean()


def test_forecast_ignores_outliers_and_holdout_data(spark):
    weekly_pattern = [100, 110, 120, 130, 0, 50, 20]
    train_revenues = weekly_pattern * 8
    train_revenues[9] = 10**9
    forecast = run_backtest(spark, train_revenues + [7777] * 14)
    assert list(forecast.forecast_revenue) == pytest.approx(weekly_pattern * 2)
    assert set(forecast.actual_revenue) == {7777} and set(
        forecast.baseline_revenue
    ) == {sum(weekly_pattern) / 7}


def test_forecast_uses_history_from_prior_years(spark):
    low, high = (
        run_backtest(spark, [past_revenue] * 622 + [100] * 378)
        for past_revenue in (1, 1_000_000)
    )
    assert (low.forecast_revenue != high.forecast_revenue).all()


def test_empty_model_overwrites_saved_model(spark, messy_dir, empty_dir, tmp_path):
    predict_cancellation(spark, messy_dir, str(tmp_path), test_from=date.max)
    assert CancellationModel.load(spark, str(tmp_path)).regression is not None
    predict_cancellation(spark, empty_dir, str(tmp_path))
    orders_df = get_ever_pending_orders(Book.read(spark, messy_dir))
    scored_df = CancellationModel.load(spark, str(tmp_path)).score(orders_df)
    assert set(to_pandas(scored_df).cancel_probability) == {0.5}


def test_forecast_requires_six_weeks_of_history(spark):
    assert run_backtest(spark, [5] * 41).empty
    assert list(run_backtest(spark, [5] + [0] * 40 + [-5]).forecast_revenue) == [0] * 14


def test_cancellation_model_is_predictive_and_scores_match_after_reload(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir("sf0.01")
    scored = to_pandas(predict_cancellation(spark, data_dir, str(tmp_path))).set_index(
        "order_id"
    )
    test_set = scored[scored.split == "test"]
    cancelled = test_set.was_cancelled.astype(bool)
    probability = test_set.cancel_probability.to_numpy()
    assert len(test_set) > 500
    assert (probability[cancelled][:, None] > probability[~cancelled]).mean() > 0.65
    assert probability.mean() == pytest.approx(cancelled.mean(), abs=0.05)

    model = CancellationModel.load(spark, str(tmp_path))
    rescored = to_pandas(
        model.score(get_ever_pending_orders(Book.read(spark, data_dir)))
    ).set_index("order_id")
    assert np.allclose(
        rescored.cancel_probability[scored.index], scored.cancel_probability
    )


def test_later_versions_of_holdout_orders_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probabilities(
        dir_name: str, train_statuses: list[str], **holdout_update
    ) -> list[float]:
        updates = [{"status": status} for status in train_statuses]
        updates += [{"order_date": "2025-02-01", **holdout_update}] * 3
        orders = [order(str(key), status="pending") for key in range(len(updates))]
        for key, update in enumerate(updates):
            orders.append(order(str(key), ingested_at="2025-03-01", **update))
        scored_df = predict_cancellation(
            spark, write_tables(tmp_path / dir_name, raw_orders=orders)
        )
        return list(to_pandas(scored_df.orderBy("order_id")).cancel_probability)

    mixed_statuses = ["cancelled", "completed", "completed"]
    assert predict_probabilities(
        "kept", mixed_statuses, status="completed"
    ) == pytest.approx(
        predict_probabilities(
            "lost", mixed_statuses, status="cancelled", customer_id="other"
        )
    )
    assert (
        predict_probabilities("one outcome", ["completed"] * 2, status="cancelled")
        == [0.5] * 5
    )


def test_estimated_prices_are_close_to_masked_prices(spark, sample_dir, tmp_path):
    items = to_pandas(Book.read(spark, sample_dir("sf0.01")).raw_items)
    ground_truth = items.assign(
        price=pd.to_numeric(items.unit_price, errors="coerce")
    ).iloc[::10]
    items.loc[ground_truth.index, "unit_price"] = "hidden"
    data_dir = write_tables(tmp_path, raw_order_items=items.to_dict("records"))
    comparison = to_pandas(estimate_rejected_prices(spark, data_dir)).merge(
        ground_truth[ground_truth.price > 0]
    )
    assert len(comparison) > 2000
    assert (
        (comparison.estimated_price / comparison.price - 1).abs() <= 0.2
    ).mean() > 0.85


def test_price_estimates_follow_fallback_order(spark, tmp_path):
    near_date = date(2024, 1, 8)
    far_date = date(2024, 6, 1)
    rejected_items = [
        item("1", unit_price="-9", quantity="2", run_date=day)
        for day in (DAY, near_date, far_date)
    ]
    rejected_items.append(item("1", product_id="new", unit_price="0"))
    no_history_df = estimate_rejected_prices(
        spark, write_tables(tmp_path, raw_order_items=rejected_items)
    )
    assert {row.estimated_price for row in no_history_df.collect()} == {None}

    priced_items = [
        item("1", unit_price=price) for price in ("4", "4", "4", "4", "99999")
    ]
    priced_items += [item("1", unit_price="6", run_date=date(2024, 3, 1))] * 9
    estimates_df = estimate_rejected_prices(
        spark, write_tables(tmp_path, raw_order_items=priced_items)
    )
    assert sorted(estimates_df.collect()) == [
        ("P1", DAY, 1, 2.0, 4.0, 8.0),
        ("P1", near_date, 1, 2.0, 4.0, 8.0),
        ("P1", far_date, 1, 2.0, 6.0, 12.0),
        ("new", DAY, 1, 1.0, 4.0, 4.0),
    ]


def test_customer_segments_are_compact_and_deterministic(spark, sample_dir, configure):
    segments_df = customer_segments(spark, sample_dir("sf0.01"))
    customers = to_pandas(segments_df)
    features = np.column_stack(
        [
            customers.recency_days,
            np.log(customers.order_count),
            np.log1p(customers.revenue.clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98

    configure("spark.sql.shuffle.partitions", 3)
    assert to_multiset(
        segment_customers(segments_df.drop("segment").repartition(5))
    ) == to_multiset(segments_df)


def test_customers_with_identical_features_share_a_segment(spark):
    rows = [(f"C{i}", 3, 1, -0.1 * i) for i in range(4)]
    columns = ["customer_id", "recency_days", "order_count", "revenue"]
    customers_df = spark.createDataFrame(rows, columns)
    assert {row.segment for row in segment_customers(customers_df).collect()} == {0}


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    lines = run_sql("revenue_lines", data_dir).to_pandas().dropna(subset="product_id")
    lines = lines[lines.quantity > 0]
    is_train = lines.order_date < HOLDOUT_START_DATE
    train_purchases = lines[is_train].groupby("customer_id").product_id.agg(set)
    holdout_purchases = lines[~is_train].groupby("customer_id").product_id.agg(set)
    best_sellers = list(train_purchases.explode().value_counts().index)
    baseline = train_purchases.map(
        lambda purchased: [
            product for product in best_sellers if product not in purchased
        ][:5]
    )

    by_customer = (
        to_pandas(recommend_products(spark, data_dir))
        .sort_values("product_rank")
        .groupby("customer_id")
    )
    recommendations = by_customer.product_id.agg(list)
    assert list(recommendations.index) == list(train_purchases.index)
    assert all(
        len(set(products) - train_purchases[customer]) == 5
        for customer, products in recommendations.items()
    )
    assert by_customer.score.is_monotonic_decreasing.all()

    def count_hits(predictions: pd.Series) -> int:
        return sum(
            not set(predictions.get(customer, [])).isdisjoint(purchased)
            for customer, purchased in holdout_purchases.items()
        )

    assert count_hits(recommendations) >= 1.5 * count_hits(baseline)


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, as_at_scale
):
    products = [f"P{i:02}" for i in range(40)]
    products_by_customer = {
        "all": products,
        "most": products[:38],
        "one": products[-1:],
    }
    purchases = [
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in purchased
    ]
    recommendations_df = recommend(
        spark.createDataFrame(purchases, ["customer_id", "product_id"])
    )
    assert sorted(row[:3] for row in recommendations_df.collect()) == [
        ("most", 1, "P39"),
        ("most", 2, "P38"),
        *(("one", rank + 1, products[rank]) for rank in range(5)),
    ]


def test_ranking_partitions_scale_with_candidate_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        "daybook.plans.learning.recommendations.CANDIDATES_PER_TASK", 100
    )
    purchases_df = spark.range(300).selectExpr(
        "string(id) customer_id", "string(id % 6) product_id"
    )
    recommendations_df = recommend(purchases_df)
    recommendations_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id[^)]*, (\d+)\)", capsys.readouterr().out
    )
    candidate_count = 300 * 2 * 6
    assert max(map(int, partition_counts)) >= candidate_count / 100
    assert sorted(
        (int(row.customer_id), int(row.product_id))
        for row in recommendations_df.collect()
    ) == [
        (customer, product)
        for customer in range(300)
        for product in range(6)
        if product != customer % 6
    ]


def test_batches_with_missing_file_are_flagged_as_anomalous(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    reports = run_sql("quality_report", data_dir).to_pandas()
    batches = to_pandas(batch_anomaly_scores(spark, data_dir)).merge(reports)
    is_missing_file = (batches.input_orders == 0) | (batches.input_items == 0)
    assert is_missing_file.any() and batches.is_anomalous[is_missing_file].all()
    assert batches.is_anomalous.mean() < 0.1


def test_multivariate_outlier_has_highest_anomaly_score(spark, sample_dir):
    template = run_sql("quality_report", sample_dir("sf0.001")).to_pylist()[0]
    volume_columns = (
        "input_orders",
        "input_items",
        "total_orders_count",
        "total_revenue",
    )
    sizes = np.exp(np.random.default_rng(0).normal(10, 0.3, 140)).round()
    batches = [
        template
        | dict.fromkeys(volume_columns, float(size))
        | {"run_date": DAY + timedelta(offset)}
        for offset, size in enumerate(sizes)
    ]
    batches[0] |= dict(
        zip(volume_columns, np.quantile(sizes, [0.1, 0.9, 0.1, 0.9]).tolist())
    )
    top_batch = (
        score_batches(spark.createDataFrame(batches))
        .orderBy(desc("anomaly_score"))
        .first()
    )
    assert (
        top_batch.run_date == DAY
        and top_batch.is_anomalous
        and abs(top_batch.leading_deviation) < 3
    )
