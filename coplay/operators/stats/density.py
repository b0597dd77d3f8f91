"""Gaussian kernel density estimates for several cohorts on a common grid, and their overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.relational import lookup_join
from coplay.operators.stats.descriptive import quantile_sql, rank_distinct_values
from coplay.sources.storage import materialize

GRID_POINTS = 512
GRID_MARGIN = 1
NEGLIGIBLE_DENSITY = "1e-12"
INTERVAL_SDS = 1.96


class Densities:
    """Kernel density estimates per variable and cohort, computed from counts per distinct value."""

    def __init__(self, df: DataFrame, value: str, variable: str, cohort: str) -> None:
        self._variable, self._cohort = variable, cohort
        self._key = [variable, cohort]
        ranked_df = rank_distinct_values(
            df.filter(F.col(value).isNotNull()), value, self._key
        )
        self._counts = ranked_df.select(*self._key, "value", "n")
        cohort_stats = ranked_df.groupBy(*self._key).agg(
            *alias_columns(
                size="sum(n)",
                least="min(value)",
                greatest="max(value)",
                mean="sum(n * value) / sum(n)",
                scatter="sum(n * value * value) - pow(sum(n * value), 2) / sum(n)",
                iqr=f"({quantile_sql(0.75)}) - ({quantile_sql(0.25)})",
            )
        )
        stats_with_bounds = cohort_stats.selectExpr(
            "*",
            "sqrt(try_divide(scatter, size - 1)) AS sd",
            f"min(least) OVER (PARTITION BY {variable}) - {GRID_MARGIN} AS lo",
            f"max(greatest) OVER (PARTITION BY {variable}) + {GRID_MARGIN} AS hi",
        )
        # Silverman's rule of thumb.
        bandwidth_sql = (
            "0.9D * if(iqr = 0, sd, least(sd, iqr / 1.34D)) * pow(size, -0.2D)"
        )
        kde_params = stats_with_bounds.filter("least < greatest").withColumn(
            "bandwidth", F.expr(bandwidth_sql)
        )
        self._shapes = materialize(kde_params, "shapes")

    def curves(self, n_points: int = GRID_POINTS) -> DataFrame:
        """Evaluate each cohort's density on a uniform grid, omitting cohorts with one distinct value."""
        density_sql = "sum(n / size * exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi()))"
        return (
            lookup_join(self._counts, self._shapes, self._key, salt_by=["value"])
            .withColumn("point", F.expr(f"explode(sequence(0, {n_points - 1}))"))
            .withColumn("x", F.expr(f"lo + point * (hi - lo) / {n_points - 1}"))
            .groupBy(*self._key, "point", "x", "bandwidth")
            .agg(*alias_columns(density=density_sql))
            .withColumn(
                "density", F.expr(f"if(density < {NEGLIGIBLE_DENSITY}, 0, density)")
            )
        )

    def overlap(self, focal: str, baseline: str) -> DataFrame:
        """Compute the overlap coefficient (0 to 1) of two cohorts' densities for each variable.

        ``within_pct`` is the percentage of focal values strictly inside the baseline cohort's
        normal 95% interval.
        """
        is_focal, is_baseline = (
            F.col(self._cohort) == name for name in (focal, baseline)
        )
        overlap_df = (
            self.curves()
            .groupBy(self._variable, "point")
            .agg(
                F.max(F.when(is_focal, F.col("density"))).alias("f"),
                F.max(F.when(is_baseline, F.col("density"))).alias("g"),
            )
            .withColumn(
                "width", F.expr(f"if(point IN (0, {GRID_POINTS - 1}), 0.5D, 1D)")
            )
            .groupBy(self._variable)
            .agg(
                *alias_columns(
                    overlap="try_divide(2 * sum(width * least(f, g)), sum(width * (f + g)))"
                )
            )
        )
        half_width = f"{INTERVAL_SDS}D * sd"
        coverage_df = (
            self._counts.join(self._shapes.filter(is_focal), self._key, "left_semi")
            .join(self._shapes.filter(is_baseline).drop(self._cohort), self._variable)
            .groupBy(self._variable)
            .agg(
                *alias_columns(
                    **{f"n_{focal}": "sum(n)", f"n_{baseline}": "max(size)"},
                    inside=f"sum(if(value > mean - {half_width} AND value < mean + {half_width}, n, 0))",
                )
            )
        )
        return coverage_df.join(overlap_df, self._variable).select(
            self._variable,
            f"n_{focal}",
            f"n_{baseline}",
            "overlap",
            (100 * F.col("inside") / F.col(f"n_{focal}")).alias("within_pct"),
        )
