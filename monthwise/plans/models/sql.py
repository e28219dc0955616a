"""DuckDB reference query for the regression. The other models have no closed form."""

from monthwise.plans.sql import ALL_MONTHS

# By the Frisch-Waugh theorem: partial the market out of jobs growth, then regress on the residual.
FUND_FACTOR_REGRESSION = f"""
WITH {ALL_MONTHS},
sample AS (
    SELECT ticker, monthly_return AS y, spx_return AS x, growth AS z,
           growth - spx_return * regr_slope(growth, spx_return) OVER (PARTITION BY ticker) AS rest
    FROM pairs JOIN spx USING (ym)),
usable AS (
    SELECT ticker FROM sample GROUP BY ticker
    HAVING count(*) >= 12 AND min(y) < max(y) AND min(x) < max(x) AND min(z) < max(z)
       AND corr(x, z) ^ 2 < 1 - 1e-12),
fits AS (
    SELECT ticker, regr_slope(y, rest) AS beta_jobs,
           regr_slope(y, x) - beta_jobs * regr_slope(z, x) AS beta_market,
           avg(y) - beta_market * avg(x) - beta_jobs * avg(z) AS alpha,
           regr_r2(y, x) + regr_r2(y, rest) AS r_squared
    FROM sample SEMI JOIN usable USING (ticker) GROUP BY ticker)
SELECT ticker, count(y) AS n_months, alpha, beta_market, beta_jobs, r_squared
FROM funds LEFT JOIN sample USING (ticker) LEFT JOIN fits USING (ticker) GROUP BY ALL"""
