"""Reports over benefit sentences: prices, data quality and benefit designs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import (
    register_sql_functions,
    with_coinsurance,
    with_copay,
    with_premium,
)
from ..schemas import PLAN_SERVICE_COLUMNS, SEGMENT_KEY

MATRIX_CATEGORIES = ["1", "5", "8", "10", "16"]


def prices_through_sql(spark: SparkSession, services: DataFrame,
                       view: str = "plan_service") -> DataFrame:
    """Premium, copay and coinsurance of every benefit row, computed in SQL.

    Registers the session functions ``premcalc``, ``copaycalc`` and
    ``coinscalc`` and the rows as a temporary view, then runs one statement.
    """
    register_sql_functions(spark)
    services.createOrReplaceTempView(view)
    cols = ", ".join(PLAN_SERVICE_COLUMNS)
    return spark.sql(
        f"SELECT {cols}, premcalc(benefit) AS prem, copaycalc(benefit) AS copay, "
        f"coinscalc(benefit) AS coinsurance FROM {view}")


def unparseable_amounts(services: DataFrame) -> DataFrame:
    """Benefit rows where the premium, copay or coinsurance cannot be read."""
    priced = with_coinsurance(with_copay(with_premium(services.select(*PLAN_SERVICE_COLUMNS))))
    flagged = priced.select(
        *PLAN_SERVICE_COLUMNS,
        F.col("prem").isNull().alias("prem_null"),
        F.col("copay").isNull().alias("copay_null"),
        F.col("coinsurance").isNull().alias("coinsurance_null"),
    )
    return flagged.where(F.col("prem_null") | F.col("copay_null") | F.col("coinsurance_null"))


def price_parse_profile(services: DataFrame) -> DataFrame:
    """Per category code: rows, zero, positive and unreadable copays, largest copay."""
    priced = with_copay(services.select("category_code", "benefit"))
    return priced.groupBy("category_code").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("copay") == 0, 1)).alias("zero_copay"),
        F.count(F.when(F.col("copay") > 0, 1)).alias("positive_copay"),
        F.count(F.when(F.col("copay").isNull(), 1)).alias("null_copay"),
        F.max("copay").alias("max_copay"),
    )


def plan_benefit_matrix(services: DataFrame, categories=MATRIX_CATEGORIES) -> DataFrame:
    """One row per plan segment with its largest copay in each listed category.

    A single grouped aggregation with one conditional maximum per category
    (a pivot with fixed values), so every segment appears even when it has
    none of the categories.
    """
    priced = with_copay(services.select(*SEGMENT_KEY, "category_code", "benefit"))
    return priced.groupBy(*SEGMENT_KEY).agg(*[
        F.max(F.when(F.col("category_code") == c, F.col("copay"))).alias(f"copay_{c}")
        for c in categories
    ])
