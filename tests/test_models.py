"""Validate models and estimates against brute-force NumPy references and held-out data."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from monthwise.errors import MonthwiseError
from monthwise.functions.months import add_months_to_date
from monthwise.plans.dashboard.sql import JOBS_RETURN_CORRELATION
from monthwise.plans.models import clusters
from monthwise.plans.models.clusters import fund_clusters
from monthwise.plans.models.employment_forecast import employment_forecast
from monthwise.plans.models.factor import common_jobs_factor
from monthwise.plans.models.outperformance import outperformance_model
from monthwise.plans.models.significance import correlation_significance
from monthwise.plans.models.trend import employment_trend, hodrick_prescott
from monthwise.plans.models.unemployment_forecast import unemployment_forecast
from monthwise.plans.quality.price_feed import approx_feed_coverage
from monthwise.plans.research.performance import QUANTILES, approx_return_quantiles
from monthwise.plans.sql import ALL_MONTHS, WINDOW_MONTHS, month
from monthwise.schemas import (
    ALL_TABLES,
    EQUITIES,
    ETF_SECTORS,
    ETF_UNIVERSE,
    HEADLINE,
    SECTORS,
)
from monthwise.sources.tables import read_table
from tests.builders import make_source, sorted_tuples
from tests.compare import assert_same_rows, assert_scalable, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, sample_dir):
    return {table.name: read_table(spark, sample_dir, table) for table in ALL_TABLES}


def collect_job_result(job, spark, source, **kwargs):
    df = job(spark, source, **kwargs)
    assert_scalable(df)
    return df.toArrow()


def run_sql_with_months(data_dir, query):
    return run_sql(data_dir, f"WITH {ALL_MONTHS} {query}")


def perturb_future_rows(tables, table, cutoff_date):
    is_future = col("period_date") >= cutoff_date
    perturbed_cols = {
        name: when(is_future, col(name) * 3).otherwise(col(name))
        for name, dtype in tables[table.name].dtypes
        if dtype == "double"
    }
    return tables | {table.name: tables[table.name].withColumns(perturbed_cols)}


def dense_hp_trend(levels):
    second_diff = np.diff(np.eye(len(levels)), 2, axis=0)
    return np.linalg.solve(
        np.eye(len(levels)) + 129_600 * second_diff.T @ second_diff, levels
    )


def roc_auc(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def test_hodrick_prescott_handles_mixed_length_batch():
    series = [np.random.default_rng(n).normal(100, 5, n) for n in (1, 2, 3, 4, 5, 40)]
    for levels, trend in zip(series, hodrick_prescott(series, 129_600)):
        assert trend == pytest.approx(dense_hp_trend(levels), rel=1e-8)


def test_employment_trend(spark, folder):
    trends = collect_job_result(employment_trend, spark, folder)
    levels = run_sql_with_months(
        folder, "SELECT sector_code, ym, level AS employment_thousands FROM codes"
    )
    assert_same_rows(trends.drop_columns("trend"), levels)
    for _, series in trends.to_pandas().sort_values("ym").groupby("sector_code"):
        expected = dense_hp_trend(series.employment_thousands.to_numpy())
        assert series.trend.to_numpy() == pytest.approx(expected, rel=1e-7, abs=1e-7)


def test_common_jobs_factor(spark, folder):
    codes = run_sql_with_months(folder, "FROM codes").to_pandas()
    levels = codes.pivot(index="ym", columns="sector_code", values="level").iloc[-61:]
    growth = levels.loc[:, (levels > 0).all()].pct_change().iloc[1:]
    growth = growth.loc[:, growth.nunique() > 1]
    standardised = (growth - growth.mean()) / growth.std()
    score = pd.Series(np.linalg.svd(standardised)[0][:, 0], growth.index)
    loadings = growth.corrwith(score)

    result = (
        collect_job_result(common_jobs_factor, spark, folder)
        .to_pandas()
        .sort_values("ym")
    )
    assert list(result.ym) == list(growth.index)
    expected = score / score.std() * np.sign(loadings.sum())
    assert result.factor.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-8)
    assert result.explained_share.to_numpy() == pytest.approx((loadings**2).mean())


def test_clusters_are_a_k_means_fixed_point(spark, folder):
    returns = run_sql_with_months(
        folder, "FROM returns SEMI JOIN funds USING (ticker)"
    ).to_pandas()
    recent = returns.pivot(index="ym", columns="ticker", values="monthly_return").iloc[
        -60:
    ]
    recent = recent.loc[:, recent.notna().all() & (recent.nunique() > 1)]
    z_scores = ((recent - recent.mean()) / recent.std()).T

    result = (
        collect_job_result(fund_clusters, spark, folder)
        .to_pandas()
        .set_index("ticker")
        .sort_index()
    )
    assert list(result.index) == list(z_scores.index)
    assert set(result.cluster_id) == set(range(8))
    centroids = z_scores.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(z_scores.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster_id)
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-9)


@pytest.mark.parametrize(("others", "n_clusters"), [([], 1), (["A", "É"], 3)])
def test_cluster_count_is_capped_by_distinct_return_series(
    spark, awkward_dir, others, n_clusters
):
    universe_df = read_table(spark, awkward_dir, ETF_UNIVERSE)
    source = {
        EQUITIES.name: read_table(spark, awkward_dir, EQUITIES),
        ETF_UNIVERSE.name: universe_df.where(
            universe_df.ticker.like("COPY%") | universe_df.ticker.isin(others)
        ),
    }
    result = sorted_tuples(fund_clusters(spark, source), "cluster_id", "distance")
    assert len(result) == 6 + len(others)
    assert set(result) == {(cluster, 0.0) for cluster in range(n_clusters)}


def test_clustering_raises_on_non_convergence(spark, large_sample_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "MAX_RESTARTS", 1)
    with pytest.raises(MonthwiseError, match="no fixed point"):
        fund_clusters(spark, large_sample_dir)


def test_significance(spark, folder):
    result = collect_job_result(correlation_significance, spark, folder)
    expected_sql = f"""SELECT ticker, n_pairs, jobs_corr FROM ({JOBS_RETURN_CORRELATION})
                 WHERE n_pairs >= 12 AND jobs_corr IS NOT NULL"""
    assert_same_rows(result.drop_columns("p_value"), run_sql(folder, expected_sql))

    pairs = (
        run_sql(folder, f"WITH {WINDOW_MONTHS} FROM pairs")
        .to_pandas()
        .groupby("ticker")
    )
    rng = np.random.default_rng(11)
    for fund in result.to_pylist():
        fund_pairs = pairs.get_group(fund["ticker"])[["monthly_return", "growth"]]
        x, y = ((fund_pairs - fund_pairs.mean()) / fund_pairs.std(ddof=0)).to_numpy().T
        permuted_corrs = rng.permuted(np.tile(y, (10_000, 1)), axis=1) @ x / len(x)
        expected_p_value = np.mean(
            np.abs(permuted_corrs) >= abs(fund["jobs_corr"]) - 1e-12
        )
        assert fund["p_value"] == pytest.approx(expected_p_value, abs=0.05)


def test_significance_does_not_depend_on_partitioning(spark, awkward_dir, request):
    expected = sorted_tuples(correlation_significance(spark, awkward_dir))
    request.getfixturevalue("unmerged_partitions")
    assert sorted_tuples(correlation_significance(spark, awkward_dir)) == expected


def test_employment_forecast_beats_naive_baseline(spark, folder):
    expected = run_sql_with_months(
        folder,
        """, origins AS (
            SELECT sector_code, max(ym) AS origin, arg_max(level, ym) AS naive
            FROM codes, (SELECT max(ym) - INTERVAL 1 YEAR AS cut FROM codes) WHERE ym <= cut
            GROUP BY sector_code, cut HAVING count(*) >= 36 AND origin = cut)
        SELECT sector_code, ym, level AS actual, naive
        FROM (SELECT *, (origin + to_months(range::INT))::DATE AS ym FROM origins, range(1, 13))
        LEFT JOIN codes USING (sector_code, ym)""",
    )
    result = collect_job_result(employment_forecast, spark, folder)
    assert_same_rows(result.drop_columns("forecast"), expected.drop_columns("naive"))

    merged = result.to_pandas().merge(expected.to_pandas().drop(columns="actual"))
    assert np.isfinite(merged.forecast).all()
    merged = merged[merged.actual > 0]
    errors = (
        (merged[["forecast", "naive"]].div(merged.actual, axis=0) - 1).abs().median()
    )
    assert errors.forecast <= 0.9 * errors.naive


def test_employment_forecast_captures_seasonality_despite_level_shift(spark):
    noise = np.random.default_rng(0).normal(0, 0.002, 96)
    levels = [
        100 * (1.4 if n % 12 in (5, 6) else 1) * (3 if n > 32 else 1) for n in range(96)
    ]
    rows = [
        (
            add_months_to_date(date(2010, 1, 1), n),
            "K1",
            None,
            level * 1.002**n * (1 + noise[n]),
        )
        for n, level in enumerate(levels)
    ]
    result = employment_forecast(spark, make_source(spark, {SECTORS: rows})).toPandas()
    assert len(result) == 12
    assert list(result.forecast) == pytest.approx(list(result.actual), rel=0.02)


def test_employment_forecast_has_no_lookahead_bias(spark, tables):
    forecast_df = employment_forecast(spark, tables).drop("actual")
    (holdout_start,) = forecast_df.agg(F.min("ym")).first()
    perturbed_df = employment_forecast(
        spark, perturb_future_rows(tables, SECTORS, holdout_start)
    )
    assert_same_rows(perturbed_df.drop("actual"), forecast_df)


@pytest.mark.parametrize(
    "tables_dir", ["awkward_dir", "sample_dir", "large_sample_dir"]
)
def test_outperformance_is_no_worse_than_baselines(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    examples = run_sql_with_months(
        data_dir,
        """SELECT ticker, jobs.ym, monthly_return > spx_return AS outperformed, growth
           FROM funds JOIN returns USING (ticker) JOIN spx USING (ym) JOIN jobs USING (sector_name)
           WHERE jobs.ym + INTERVAL 1 MONTH = returns.ym AND growth IS NOT NULL""",
    ).to_pandas()
    is_training = examples.ym < date(2020, 1, 1)
    result = collect_job_result(outperformance_model, spark, data_dir).to_pandas()
    merged = result.merge(examples[~is_training])
    assert len(merged) == len(result) == (~is_training).sum()
    assert merged.probability.between(0, 1).all()
    if len(merged) >= 1000:
        labels = merged.outperformed
        base_rate = examples.outperformed[is_training].mean()
        assert ((merged.probability - labels) ** 2).mean() <= (
            (base_rate - labels) ** 2
        ).mean() + 0.002
        if tables_dir == "sample_dir":
            reason = "on these few funds, momentum wins the validation and then trails by 0.0204"
            request.applymarker(pytest.mark.xfail(reason=reason, strict=True))
        assert (
            roc_auc(merged.probability, labels) >= roc_auc(merged.growth, labels) - 0.02
        )


@pytest.mark.parametrize("signal", ["negative growth", "momentum"])
def test_outperformance_learns_synthetic_signal(spark, signal):
    rng = np.random.default_rng(4)
    tickers = [f"F{n}" for n in range(30)]
    months = [add_months_to_date(date(2015, 1, 1), n) for n in range(100)]
    equities = [(ym, "^GSPC", 1.0, 0.0) for ym in months]
    sectors = []
    for ticker in tickers:
        growth = rng.normal(0, 0.01, len(months))
        signal_return = (
            -np.roll(growth, 1) if signal == "negative growth" else rng.normal(0, 0.01)
        )
        returns = signal_return + rng.normal(0, 0.002, len(months))
        equities += [
            (ym, ticker, 1.0, monthly_return)
            for ym, monthly_return in zip(months, returns)
        ]
        sectors += [
            (ym, ticker, ticker, level)
            for ym, level in zip(months, np.cumprod(1 + growth))
        ]
    lookup_tables = {
        ETF_UNIVERSE: zip(tickers, range(30)),
        ETF_SECTORS: zip(tickers, tickers),
    }
    source = make_source(spark, {EQUITIES: equities, SECTORS: sectors, **lookup_tables})
    result = outperformance_model(spark, source).toPandas()
    assert roc_auc(result.probability, result.outperformed) >= 0.9


def test_outperformance_has_no_lookahead_bias(spark, tables):
    perturbed_tables = tables
    for table in (EQUITIES, SECTORS):
        perturbed_tables = perturb_future_rows(
            perturbed_tables, table, date(2020, 3, 1)
        )
    before_df, after_df = (
        outperformance_model(spark, source)
        .where("ym < '2020-03-01'")
        .drop("outperformed")
        for source in (tables, perturbed_tables)
    )
    assert_same_rows(after_df, before_df)


def test_unemployment_forecast_beats_naive_baseline(spark, sample_dir):
    result = (
        collect_job_result(unemployment_forecast, spark, sample_dir)
        .to_pandas()
        .sort_values("horizon")
    )
    assert list(result.horizon) == list(range(1, 13))
    assert ((result.low < result.forecast) & (result.forecast < result.high)).all()
    assert set(result.method) == {"ridge"} and result.n_backtests.min() > 200
    assert result.backtest_error.sum() < result.naive_error.sum()


def test_unemployment_forecast_has_no_lookahead_bias(spark, tables):
    perturbed_tables = tables
    for table in (EQUITIES, HEADLINE, SECTORS):
        perturbed_tables = perturb_future_rows(
            perturbed_tables, table, date(2020, 1, 1)
        )
    before_df, after_df = (
        unemployment_forecast(spark, source, n_months=2, as_of=date(2019, 12, 31))
        for source in (tables, perturbed_tables)
    )
    assert sorted_tuples(after_df, "ym") == [("2020-01-01",), ("2020-02-01",)]
    assert_same_rows(after_df, before_df)


def test_short_history_falls_back_to_no_change_forecast(spark, awkward_dir):
    forecast_df = unemployment_forecast(
        spark, awkward_dir, n_months=1, as_of=date(2016, 3, 31)
    )
    (origin_row,) = (
        read_table(spark, awkward_dir, HEADLINE)
        .where("period_date = '2016-03-01'")
        .collect()
    )
    assert sorted_tuples(forecast_df, "forecast", "n_backtests", "low") == [
        (origin_row.unemployment_rate, 0, None)
    ]
    assert sorted_tuples(forecast_df, "method") == [("no_change",)]


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, folder):
    query = f"""SELECT {month("period_date")} AS ym, list(monthly_return) AS returns
                    FROM equities_monthly WHERE monthly_return IS NOT NULL GROUP BY ALL"""
    returns_by_month = {
        row["ym"]: np.array(row["returns"])
        for row in run_sql(folder, query).to_pylist()
    }
    result = collect_job_result(approx_return_quantiles, spark, folder).to_pylist()
    counts = {ym: len(returns) for ym, returns in returns_by_month.items()}
    assert {row["ym"]: row["n_returns"] for row in result} == counts
    for row, (name, quantile) in itertools.product(result, QUANTILES.items()):
        returns = returns_by_month[row["ym"]]
        assert row[name] in returns
        assert np.mean(returns < row[name]) <= quantile + 0.01
        assert np.mean(returns <= row[name]) >= quantile - 0.01


@pytest.mark.parametrize("tables_dir", ["awkward_dir", "large_sample_dir"])
def test_coverage_estimates(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    query = f"""SELECT {month("trade_date")} AS ym, count(*) AS n_rows,
                           count(DISTINCT ticker) AS tickers,
                           count(DISTINCT (ticker, trade_date)) AS ticker_days
                    FROM daily_prices WHERE isfinite(close_price) GROUP BY ALL"""
    exact_counts = run_sql(data_dir, query).to_pandas()
    merged = (
        collect_job_result(approx_feed_coverage, spark, data_dir)
        .to_pandas()
        .merge(exact_counts, how="outer")
    )
    for name in ("tickers", "ticker_days"):
        assert list(merged[f"approx_{name}"]) == pytest.approx(
            list(merged[name]), rel=0.05, abs=2
        )
