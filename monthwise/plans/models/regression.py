"""Regress fund returns on sector jobs growth, controlling for the market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, covar_pop, try_divide, var_pop, when

from monthwise.functions.statistics import is_non_constant
from monthwise.operators.align import align_monthly
from monthwise.plans.panel import Panel
from monthwise.sources.tables import Source

MIN_MONTHS = 12
# Two regressors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_MARGIN = 1e-12


def fund_factor_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an OLS regression of each fund's return on the benchmark return and its sector's growth.

    The two normal equations are solved from covariances, so the fit is a single aggregation. The
    estimates are null with too few months, a constant return, or constant or collinear regressors.
    """
    panel = Panel(spark, source)
    fund = "monthly_return"
    market = "spx_return"
    jobs = "growth"
    cov = covar_pop

    variance_product = var_pop(market) * var_pop(jobs)
    determinant = variance_product - cov(market, jobs) ** 2
    beta_market = try_divide(
        cov(fund, market) * var_pop(jobs) - cov(fund, jobs) * cov(market, jobs),
        determinant,
    )
    beta_jobs = try_divide(
        cov(fund, jobs) * var_pop(market) - cov(fund, market) * cov(market, jobs),
        determinant,
    )
    explained_variance = beta_market * cov(fund, market) + beta_jobs * cov(fund, jobs)
    estimates = {
        "alpha": avg(fund) - beta_market * avg(market) - beta_jobs * avg(jobs),
        "beta_market": beta_market,
        "beta_jobs": beta_jobs,
        "r_squared": try_divide(explained_variance, var_pop(fund)),
    }
    is_solvable = (
        (count("*") >= MIN_MONTHS)
        & is_non_constant(fund)
        & is_non_constant(market)
        & is_non_constant(jobs)
        & (determinant > COLLINEARITY_MARGIN * variance_product)
    )
    fits = (
        align_monthly(panel.jobs_pairs(), panel.benchmark_returns())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_months"),
            *(
                when(is_solvable, value).alias(name)
                for name, value in estimates.items()
            ),
        )
    )
    return panel.funds().join(fits, "ticker", "left").fillna({"n_months": 0})
