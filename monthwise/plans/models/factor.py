"""Estimate the business cycle factor common to all employment series."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
)

from monthwise.functions.months import shift_months
from monthwise.operators.series import period_return
from monthwise.operators.similarity import as_matrix, build_profiles
from monthwise.plans.panel import Panel, trailing_period, monthly_employment
from monthwise.schemas import SECTORS
from monthwise.sources.tables import Source


def common_jobs_factor(
    spark: SparkSession, source: Source, *, n_months: int = 60
) -> DataFrame:
    """Return the first principal component of all series' recent growth, as a monthly index.

    Series far outnumber months, so PCA runs on the months-by-months cross-product matrix. Each task
    computes a partial sum over its series, and only that small matrix is gathered in one task.
    ``factor`` rises when most series grow; ``explained_share`` is its explained variance ratio.
    """
    panel = Panel(spark, source, trailing_period(spark, source, n_months + 1, SECTORS))
    levels = monthly_employment(panel.rows(SECTORS)).where(
        col("employment_thousands") > 0
    )
    growth = period_return(
        levels, ["sector_code"], "ym", "employment_thousands", "growth"
    )
    cross_products = (
        build_profiles(growth, "sector_code", "growth", n_months)
        .mapInArrow(_sum_outer_products, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .agg(sort_array(collect_list(struct("cell", "total")))["total"].alias("matrix"))
        .where(size("matrix") > 0)
    )
    pca_udf = pandas_udf(
        _first_principal_component, "scores array<double>, explained_share double"
    )
    component = cross_products.select(pca_udf("matrix").alias("component"))
    monthly_scores = component.select(
        "*", posexplode("component.scores").alias("index", "factor")
    )
    ym = shift_months(lit(panel.period.start).cast("date"), col("index") + 1)
    return monthly_scores.select(ym.alias("ym"), "factor", "component.explained_share")


def _sum_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's outer products. Prepending 1 to each profile also gives count and sums."""
    total = None
    for batch in filter(len, batches):
        augmented = np.insert(as_matrix(batch), 0, 1.0, axis=1)
        total = augmented.T @ augmented + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})


def _first_principal_component(matrices: pd.Series) -> pd.DataFrame:
    def extract_component(flat_matrix: np.ndarray) -> tuple[np.ndarray, float]:
        matrix = flat_matrix.reshape(int(np.sqrt(len(flat_matrix))), -1)
        n_series = matrix[0, 0]
        sums = matrix[0, 1:]
        cross_products = matrix[1:, 1:]
        eigenvalues, eigenvectors = np.linalg.eigh(cross_products)
        component = eigenvectors[:, -1] * (1 if eigenvectors[:, -1] @ sums >= 0 else -1)
        return component * np.sqrt(len(component) - 1), eigenvalues[-1] / n_series

    return pd.DataFrame(
        map(extract_component, matrices), columns=["scores", "explained_share"]
    )
