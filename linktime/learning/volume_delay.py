"""Calibrate the BPR volume-delay function used by traffic simulators from hourly link statistics.

Travel time is modeled as ``free_flow * (1 + alpha * load ** beta)``, where load is the
volume-to-capacity ratio. For a fixed ``beta`` the optimal ``alpha`` follows from two sums, so one
aggregation evaluates a grid of exponents for all road classes. Later passes refine the grid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from linktime.columns import HOURLY_LABEL
from linktime.functions.numbers import is_finite, is_positive
from linktime.operators.skew import skew_join
from linktime.sources.scratch import WorkFolder, materialize

# Standard parameters published by the US Bureau of Public Roads (BPR) in 1964.
STANDARD_BPR_ALPHA = 0.15
STANDARD_BPR_BETA = 4.0

MIN_BETA = 1.0
MAX_BETA = 10.0

# Number of grid steps per pass. Spacing is 0.1 in the first pass and about 1e-6 in the last.
_GRID_SEARCH_STEPS = (90, 36, 36, 36, 36)

_ROAD_CLASS_KEY = ["freespeed"]


def calibrate_volume_delay(hourly_stats: DataFrame) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per ``freespeed``, and report the fitted and standard BPR RMSE.

    Only rows with finite, positive values are used, except that volume may be 0. ``alpha`` is
    constrained to be non-negative, so it is 0 for a road class that does not slow down under load.
    """
    free_flow = col("length") / col("freespeed")
    samples = hourly_stats.filter(
        is_positive(HOURLY_LABEL, "length", "freespeed", "capacity")
        & is_finite("volume")
        & (col("volume") >= 0)
    ).select(
        *_ROAD_CLASS_KEY,
        free_flow.alias("free_flow"),
        (col(HOURLY_LABEL) - free_flow).alias("delay"),
        (col("volume") / col("capacity")).alias("load"),
    )

    def rmse(alpha: Column | float, beta: Column | float) -> Column:
        residual = col("delay") - col("free_flow") * alpha * F.pow("load", beta)
        return sqrt(avg(residual * residual))

    return (
        skew_join(samples, _fit_bpr_curves(samples), _ROAD_CLASS_KEY)
        .groupBy(*_ROAD_CLASS_KEY, "alpha", "beta")
        .agg(
            count("*").alias("row_count"),
            rmse(col("alpha"), col("beta")).alias("rmse"),
            rmse(STANDARD_BPR_ALPHA, STANDARD_BPR_BETA).alias("textbook_rmse"),
        )
        .select(*_ROAD_CLASS_KEY, "row_count", "alpha", "beta", "rmse", "textbook_rmse")
    )


def _fit_bpr_curves(samples: DataFrame) -> DataFrame:
    """Fit a curve per road class on pre-aggregated loads, normalized by the class max (``top``)."""
    with WorkFolder(samples.sparkSession, "volume-delay") as work:
        loads = work.save(
            samples.groupBy(*_ROAD_CLASS_KEY, "load").agg(
                F.sum(col("free_flow") * col("delay")).alias("with_delay"),
                F.sum(col("free_flow") * col("free_flow")).alias("with_itself"),
            )
        )
        max_load = coalesce(nullif(F.max("load"), lit(0.0)), lit(1.0)).alias("top")
        initial_range = lit(MIN_BETA).alias("beta"), lit(MAX_BETA).alias("step")
        curves = work.save(loads.groupBy(_ROAD_CLASS_KEY).agg(max_load, *initial_range))
        for num_steps in _GRID_SEARCH_STEPS:
            curves = work.save(
                _refine_grid_search(
                    skew_join(loads, curves.drop("alpha"), _ROAD_CLASS_KEY), num_steps
                )
            )
        return materialize(
            curves.select(*_ROAD_CLASS_KEY, "alpha", "beta"), "delay-curves"
        )


def _refine_grid_search(loads: DataFrame, num_steps: int) -> DataFrame:
    """Return the best fit per road class on a grid within one ``step`` of its current ``beta``."""
    low = greatest(col("beta") - col("step"), lit(MIN_BETA))
    high = least(col("beta") + col("step"), lit(MAX_BETA))
    step = (high - low) / num_steps
    candidates = loads.withColumn(
        "place", explode(lit(list(range(num_steps + 1))))
    ).withColumns({"beta": least(low + col("place") * step, high), "step": step})

    load_term = F.pow(col("load") / col("top"), "beta")
    dot_product = greatest(F.sum(load_term * col("with_delay")), lit(0.0))
    scaled_alpha = zeroifnull(
        try_divide(dot_product, F.sum(load_term * load_term * col("with_itself")))
    )
    fitted = candidates.groupBy(*_ROAD_CLASS_KEY, "top", "step", "beta").agg(
        zeroifnull(try_divide(scaled_alpha, F.pow("top", "beta"))).alias("alpha"),
        (scaled_alpha * dot_product).alias("gain"),
    )
    best_params = max_by(struct("alpha", "beta"), struct("gain", -col("beta"))).alias(
        "best"
    )
    group_columns = [*_ROAD_CLASS_KEY, "top", "step"]
    return (
        fitted.groupBy(group_columns).agg(best_params).select(*group_columns, "best.*")
    )
