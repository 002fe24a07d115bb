"""Tests that models beat their baselines on held-out data without data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyhouse.jobs import JOBS_BY_TOPIC
from tallyhouse.layers import gold, silver
from tallyhouse.learning import (
    categories,
    customers,
    demand,
    recommendations,
    return_risk,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialise
from tests.results import assert_results_equal, query_reference, to_sorted_rows

LINES_WITH_AGE_SQL = """(SELECT *, max(day) OVER () - day AS age
           FROM (SELECT *, timezone('UTC', invoice_date)::DATE AS day FROM t))"""
IS_PURCHASE = "quantity > 0 AND customer_id <> -1"


def query_transactions(data_dir: str, query: str):
    return query_reference("silver_transactions", data_dir, query)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(scope="module")
def results(spark, medium_dir, awkward_dir, empty_dir):
    """Run every model on each dataset and return the results by data directory and job."""
    results_by_dir = {}
    for data_dir in (medium_dir, awkward_dir, empty_dir):
        jobs = JOBS_BY_TOPIC["Models"]
        runs = [
            lambda job=job, path=data_dir: job(spark, path).toArrow() for job in jobs
        ]
        results_by_dir[data_dir] = dict(zip(jobs, run_concurrently(spark, *runs)))
    return results_by_dir


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def held_out(results, medium_dir):
    return lambda job: results[medium_dir][job].to_pandas()


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return materialise(silver.load_transactions(spark, small_dir))


def perturb_last_days(lines_df, days: int):
    """Multiply quantities in the last `days` days by -3, swapping sales and returns."""
    dated_df = gold.add_fact_columns(lines_df)
    is_recent = (
        F.datediff(F.lit(dated_df.agg(F.max("date_id")).first()[0]), "date_id") < days
    )
    perturbed_df = dated_df.withColumn(
        "quantity", F.col("quantity") * F.when(is_recent, -3).otherwise(1)
    )
    return perturbed_df.select(lines_df.columns)


def test_every_described_product_gets_a_category(results, data_dir):
    result = results[data_dir][categories.learned_product_category]
    query = (
        "SELECT stock_code, category AS keyword_category FROM t WHERE description <> ''"
    )
    assert_results_equal(
        result.select([0, 1]), query_reference("gold_dim_products", data_dir, query)
    )
    assert result["predicted_category"].null_count == 0


def test_category_accuracy_meets_threshold_and_keyword_baseline(held_out):
    labelled = held_out(categories.learned_product_category).dropna()
    accuracy = (labelled.predicted_category == labelled.catalog_category).mean()
    assert accuracy >= max(
        0.75, (labelled.keyword_category == labelled.catalog_category).mean()
    )


def test_forecast_includes_actual_and_previous_sales(results, data_dir):
    result = results[data_dir][demand.learned_demand_forecast]
    query = f"""SELECT stock_code, sum(if(age < 28, quantity, 0)) AS actual_units,
                       sum(if(age BETWEEN 28 AND 55, quantity, 0)) AS previous_units
                FROM {LINES_WITH_AGE_SQL} WHERE quantity > 0 GROUP BY 1 HAVING max(age) >= 28"""
    assert_results_equal(
        result.drop_columns("forecast_units"), query_transactions(data_dir, query)
    )
    assert all(0 <= units < np.inf for units in result["forecast_units"].to_pylist())


def test_forecast_beats_previous_period_and_zero_baselines(held_out):
    result = held_out(demand.learned_demand_forecast)
    forecasts = (result.forecast_units, result.previous_units, 0)
    model_error, *baseline_errors = (
        (forecast - result.actual_units).abs().sum() for forecast in forecasts
    )
    assert model_error < min(baseline_errors)


def test_return_labels_match_subsequent_returns(results, data_dir):
    result = results[data_dir][return_risk.learned_return_risk]
    query = f"""SELECT source_dataset, source_row, EXISTS (
                     FROM t WHERE quantity < 0 AND customer_id = p.customer_id
                     AND stock_code = p.stock_code
                     AND epoch(invoice_date) - epoch(p.invoice_date) BETWEEN 0 AND 720 * 3600
                 ) AS was_returned FROM {LINES_WITH_AGE_SQL} p WHERE {IS_PURCHASE} AND age BETWEEN 31 AND 179"""
    assert_results_equal(
        result.drop_columns("return_risk"), query_transactions(data_dir, query)
    )
    assert all(0 <= risk <= 1 for risk in result["return_risk"].to_pylist())


def test_return_risk_meets_auc_and_calibration_thresholds(held_out):
    result = held_out(return_risk.learned_return_risk)
    assert roc_auc(result.return_risk, result.was_returned) >= 0.6
    assert 0.5 <= result.return_risk.mean() / result.was_returned.mean() <= 2


def test_repeat_purchase_labels_match_subsequent_purchases(results, data_dir):
    result = results[data_dir][customers.learned_repeat_purchase]
    query = f"""SELECT customer_id, min(age - 90) FILTER (age >= 90) AS recency_days,
                        min(age) < 90 AS bought_again
                 FROM {LINES_WITH_AGE_SQL} WHERE {IS_PURCHASE} GROUP BY 1 HAVING max(age) >= 90"""
    assert_results_equal(
        result.drop_columns("repeat_probability"), query_transactions(data_dir, query)
    )
    assert all(
        0 <= probability <= 1
        for probability in result["repeat_probability"].to_pylist()
    )


def test_repeat_probability_beats_recency_and_constant_baselines(held_out):
    result = held_out(customers.learned_repeat_purchase)
    labels = result.bought_again
    probabilities = result.repeat_probability
    assert roc_auc(probabilities, labels) > roc_auc(-result.recency_days, labels)
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_segments_are_compact_and_ordered_by_spend(held_out):
    result = held_out(customers.learned_customer_segments)
    log_rfm = np.log1p(
        result[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.monetary.is_monotonic_decreasing
    )

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment - 1]
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).to_numpy().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def purchases_by_customer(data_dir: str, period_filter: str) -> dict[int, set[str]]:
    query = f"""SELECT customer_id, list(stock_code) FROM {LINES_WITH_AGE_SQL}
                WHERE {IS_PURCHASE} AND stock_code NOT IN ('NONE', '') AND {period_filter} GROUP BY 1"""
    return {
        customer: set(codes)
        for customer, codes in to_sorted_rows(query_transactions(data_dir, query))
    }


def test_recommendation_lists_are_complete_and_exclude_past_purchases(
    results, data_dir
):
    result = to_sorted_rows(
        results[data_dir][recommendations.learned_product_recommendations]
    )
    train = purchases_by_customer(data_dir, "age >= 90")
    test = purchases_by_customer(data_dir, "age < 90")
    candidates = set().union(*train.values())
    assert [row[:2] for row in result] == [
        (customer, index + 1)
        for customer, purchased in train.items()
        for index in range(min(10, len(candidates) - len(purchased)))
    ]
    assert len({(customer, code) for customer, _, code, _ in result}) == len(result)
    for customer, _, code, is_hit in result:
        assert code in candidates and code not in train[customer]
        assert is_hit == (code in test.get(customer, ()))


def test_recommendations_are_competitive_with_bestseller_baseline(held_out, medium_dir):
    train = purchases_by_customer(medium_dir, "age >= 90")
    test = purchases_by_customer(medium_dir, "age < 90")
    buyer_counts = Counter(code for purchased in train.values() for code in purchased)
    bestsellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    repeat_customers = train.keys() & test.keys()
    baseline_hits = sum(
        code in test[customer]
        for customer in repeat_customers
        for code in [code for code in bestsellers if code not in train[customer]][:10]
    )
    hits = held_out(recommendations.learned_product_recommendations).is_hit.sum()
    assert (
        hits > baseline_hits
        if len(repeat_customers) >= 1000
        else hits >= 0.9 * baseline_hits
    )


@pytest.mark.parametrize(
    ("predict", "days", "outcome"),
    [
        (demand.forecast_demand, 28, "actual_units"),
        (customers.predict_repeat_purchase, 90, "bought_again"),
        (recommendations.backtest_recommendations, 90, "is_hit"),
    ],
)
def test_predictions_do_not_depend_on_test_period(spark, lines, predict, days, outcome):
    fact_dfs = (gold.fact_sales(df) for df in (lines, perturb_last_days(lines, days)))
    runs = [
        lambda fact_df=fact_df: predict(fact_df).drop(outcome).toArrow()
        for fact_df in fact_dfs
    ]
    assert_results_equal(*run_concurrently(spark, *runs))


def test_return_risk_does_not_depend_on_later_returns(spark, lines):
    with_extra_returns_df = lines.union(
        perturb_last_days(lines, 180).exceptAll(lines).where(F.col("quantity") < 0)
    )
    runs = [
        lambda df=df: return_risk.score_return_risk(df).drop("was_returned").toArrow()
        for df in (lines, with_extra_returns_df)
    ]
    assert_results_equal(*run_concurrently(spark, *runs))
