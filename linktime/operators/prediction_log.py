"""Evaluate models using their logged predictions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)

from linktime.columns import LABEL, PREDICTION, WINDOW_KEY
from linktime.functions.clock import hour_index
from linktime.functions.draws import hash_randint
from linktime.functions.numbers import zero_if_missing
from linktime.operators.distributions import QUANTILE_SKETCH, sketched_quantiles
from linktime.operators.evaluation import (
    extreme_errors,
    prefilter_top_k_candidates,
    filter_scorable,
    with_errors,
)
from linktime.operators.split import SEED
from linktime.settings import get_parallelism
from linktime.sources.scratch import materialize

LOG_KEY = ("model_name", *WINDOW_KEY)
ERROR_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RESAMPLES = 1000

_LINKS_PER_STRATUM = 512
_STRATA_PER_TASK = 256
_DRAW_COUNTS_SCHEMA = (
    "model_name string, stratum array<bigint>, resample int, picks array<bigint>"
)


def logged_errors(log: DataFrame) -> DataFrame:
    """Return scorable log rows with error columns. Duplicate and rescored rows are all kept."""
    return with_errors(filter_scorable(log))


def extreme_errors_report(log: DataFrame) -> DataFrame:
    """Return each model's ten worst, best, most over-predicted and most under-predicted rows."""
    keys = ["model_name"]
    return extreme_errors(prefilter_top_k_candidates(logged_errors(log), keys), by=keys)


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction for each model and window.

    Ties go to the greater prediction, then the greater label, with null lowest and NaN highest.
    """
    latest_record = F.max(struct("scored_at", PREDICTION, LABEL)).alias("newest")
    latest_df = log.groupBy(*LOG_KEY).agg(latest_record)
    return latest_df.select(
        *LOG_KEY, f"newest.{LABEL}", f"newest.{PREDICTION}", "newest.scored_at"
    )


def errors_by_road_and_hour(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each model's error metrics per ``bucket`` for each of lanes, free speed and hour.

    The log is pre-aggregated by link and hour so that high-traffic links do not skew the join.
    """
    abs_error = col("absErr")
    row_count = F.sum("row_count")
    hourly_totals = (
        logged_errors(log)
        .groupBy(
            "model_name",
            "link_id",
            hour_index("window_start").cast("double").alias("hour"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(LABEL).alias("labels"),
            F.sum(PREDICTION).alias("predictions"),
            F.sum(abs_error).alias("errors"),
            F.sum(abs_error * abs_error).alias("squares"),
        )
    )
    links = metadata.select(
        "link_id",
        *(zero_if_missing(col(name)).alias(name) for name in ("lanes", "free_speed")),
    )
    id_cols = ["model_name", "row_count", "labels", "predictions", "errors", "squares"]
    return (
        hourly_totals.join(links, "link_id")
        .unpivot(id_cols, ["lanes", "free_speed", "hour"], "dimension", "bucket")
        .groupBy("model_name", "dimension", "bucket")
        .agg(
            row_count.alias("row_count"),
            (F.sum("labels") / row_count).alias("mean_label"),
            (F.sum("predictions") / row_count).alias("mean_prediction"),
            (F.sum("errors") / row_count).alias("mae"),
            sqrt(F.sum("squares") / row_count).alias("rmse"),
        )
    )


def compare_models_paired(log: DataFrame) -> DataFrame:
    """Compare each pair of models on the windows that both have scored.

    The log is deduplicated to the latest scorable row per model and window, with ties going to the
    larger error, so duplicate and rescored rows cannot fan out the self-join.
    """
    latest_errors = (
        logged_errors(log)
        .groupBy(*LOG_KEY)
        .agg(F.max(struct("scored_at", "absErr"))["absErr"].alias("error"))
    )

    def rename_for_join(side: str) -> DataFrame:
        return latest_errors.withColumnsRenamed(
            {"model_name": f"model_{side}", "error": side}
        )

    error_a, error_b = col("a"), col("b")
    return (
        rename_for_join("a")
        .join(rename_for_join("b"), list(WINDOW_KEY))
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("shared_windows"),
            avg(error_a).alias("mae_a"),
            avg(error_b).alias("mae_b"),
            count_if(error_a < error_b).alias("wins_a"),
            count_if(error_b < error_a).alias("wins_b"),
            count_if(error_a == error_b).alias("draws"),
        )
    )


def approx_error_quantiles(log: DataFrame) -> DataFrame:
    """Estimate ``ERROR_PERCENTILES`` of each model's absolute and percent errors using sketches."""
    probabilities = [percentile / 100 for percentile in ERROR_PERCENTILES]
    errors = logged_errors(log).unpivot(
        "model_name", ["absErr", "percentErr"], "measure", "error"
    )
    keys = ["model_name", "measure"]
    partial_sketches = QUANTILE_SKETCH.in_parts(
        errors.filter(col("error").isNotNull()), keys, "error"
    )
    return (
        QUANTILE_SKETCH.merged(partial_sketches, keys)
        .withColumn("percentile", lit(list(ERROR_PERCENTILES)))
        .withColumn("error_value", sketched_quantiles(probabilities))
        .select(
            *keys,
            col("rows").alias("value_count"),
            inline(arrays_zip("percentile", "error_value")),
        )
        .select("model_name", "measure", "percentile", "value_count", "error_value")
    )


def bootstrap_error_intervals(
    log: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a cluster bootstrap confidence interval for each model's mean absolute error.

    Errors within a link are correlated, so whole links are resampled with replacement. To
    parallelize the work, a model's links are randomly assigned to strata of a few hundred, and a
    multinomial sample allocates each resample's draws across the strata. Every draw is therefore
    uniform over all links, regardless of their number.
    """
    link_errors = materialize(
        logged_errors(log)
        .groupBy("model_name", "link_id")
        .agg(F.sum("absErr").alias("errors"), count("*").alias("rows")),
        "link-errors",
    )
    mae = (F.sum("errors") / F.sum("rows")).alias("mae")
    model_stats = link_errors.groupBy("model_name").agg(
        count("*").alias("link_count"), mae
    )
    tail_probability = (1 - confidence) / 2
    bounds = (
        _resample_links(link_errors, model_stats, num_resamples, seed)
        .groupBy("model_name", "resample")
        .agg(mae)
        .groupBy("model_name")
        .agg(
            F.percentile("mae", tail_probability).alias("mae_low"),
            F.percentile("mae", 1 - tail_probability).alias("mae_high"),
        )
    )
    return model_stats.join(bounds, "model_name")


def _resample_links(
    links: DataFrame, model_stats: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Generate one row per bootstrap draw. The caller aggregates these rows before any shuffle."""
    num_partitions = max(
        get_parallelism(links.sparkSession),
        links.count() // (_LINKS_PER_STRATUM * _STRATA_PER_TASK),
    )
    stratum = hash_randint(
        ceil(col("link_count") / _LINKS_PER_STRATUM), seed, "link_id"
    )
    members = col("members")
    sampled_index = hash_randint(
        size(members), seed, "stratum", "resample", "draw"
    ).cast("int")
    stratified_df = links.join(
        model_stats.select("model_name", "link_count"), "model_name"
    )
    stratified_df = stratified_df.withColumn("stratum", stratum)
    keys = ["model_name", "stratum"]
    draw_counts = _allocate_draws_to_strata(
        stratified_df.groupBy(keys).count(), num_resamples, seed
    ).repartition(num_partitions, *keys)
    sampling_plans = draw_counts.groupBy(keys).agg(
        collect_list(struct("resample", "picks")).alias("plan")
    )
    return (
        stratified_df.repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(
            sort_array(collect_list(struct("link_id", "errors", "rows"))).alias(
                "members"
            )
        )
        .join(sampling_plans.hint("merge"), keys)
        .select(*keys, "members", inline("plan"))
        .withColumn("draw", explode(sequence(lit(1), "picks")))
        .select("model_name", "resample", get(members, sampled_index).alias("link"))
        .select("model_name", "resample", "link.errors", "link.rows")
    )


def _allocate_draws_to_strata(
    strata: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Sample draw counts (``picks``) per resample and stratum, weighted by ``count``; drop zeros."""

    def sample_draw_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stratum_sizes = (sizes.values.to_numpy() for sizes in batch["sizes"])
            draw_counts = [
                np.random.default_rng([abs(seed), resample]).multinomial(
                    sizes.sum(), sizes / sizes.sum()
                )
                for resample, sizes in zip(
                    batch["resample"].to_pylist(), stratum_sizes, strict=True
                )
            ]
            yield batch.drop_columns("sizes").append_column(
                "picks", pa.array(draw_counts)
            )

    sorted_strata = sort_array(collect_list(struct("stratum", "count")))
    return (
        strata.groupBy("model_name")
        .agg(
            sorted_strata["stratum"].alias("stratum"),
            sorted_strata["count"].alias("sizes"),
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .mapInArrow(sample_draw_counts, _DRAW_COUNTS_SCHEMA)
        .select("model_name", "resample", inline(arrays_zip("stratum", "picks")))
        .filter(col("picks") > 0)
    )
