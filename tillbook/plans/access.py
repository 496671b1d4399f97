"""Role-filtered views of the sales fact and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillbook.operators import row_access_filter
from tillbook.plans.reporting import kpi_daily_region_sales


def country_sales_for_role(country_kpi: DataFrame, entitlements: DataFrame, role: str) -> DataFrame:
    """Daily country KPI rows of the countries the role is entitled to."""
    return row_access_filter(country_kpi, entitlements, role, "country")


def fact_rows_for_role(fact: DataFrame, entitlements: DataFrame, role: str) -> DataFrame:
    """Daily sales fact rows whose own country the role is entitled to, repeats kept."""
    return row_access_filter(fact, entitlements, role, "country")


def region_sales_for_role(fact: DataFrame, entitlements: DataFrame, role: str) -> DataFrame:
    """Daily region KPIs aggregated from the entitled fact rows only.

    The filter runs before the aggregation: the region KPI has no country
    column to filter afterwards.
    """
    return kpi_daily_region_sales(fact_rows_for_role(fact, entitlements, role))


def role_visibility_summary(fact: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per role: entitled countries, visible fact rows and their revenue.

    The fact is first rolled up per country (one row per country value), so
    the join with the (role, country) pairs never multiplies fact rows by
    roles; roles with no visible rows get 0 rows and 0.00 revenue.
    """
    per_country = fact.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("revenue").alias("__revenue")
    )
    pairs = entitlements.where(F.col("role_name").isNotNull()).select("role_name", "country").distinct()
    joined = pairs.join(per_country, "country", "left")
    return joined.groupBy("role_name").agg(
        F.count_distinct("country").alias("countries"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("__revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
