"""Persist window statistics for reuse by later runs."""

from pyspark.sql import DataFrame, SparkSession

from linktime.columns import LABEL, LEVELS, WINDOW_KEY, window_stat_columns
from linktime.functions.clock import WINDOW_SECONDS, Duration, duration_seconds
from linktime.sources import files
from linktime.sources.published import publish, read_published
from linktime.sources.tables import write_parquet


def window_stats_folder(output_dir: str, duration: Duration, levels: int) -> str:
    """Return the statistics path under ``output_dir`` for this window duration and level count."""
    name = f"link_stats_{levels}_aggregated_{duration_seconds(duration)}_seconds"
    return files.join(output_dir, name)


def write_window_stats(
    stats_df: DataFrame,
    output_dir: str,
    duration: Duration = WINDOW_SECONDS,
    levels: int = LEVELS,
    *,
    single_file: bool = False,
    replace: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Publish window statistics under ``output_dir`` and return a DataFrame that reads them back.

    Fails if the statistics already exist, unless ``replace`` is set. ``single_file`` is for small
    exports: the statistics are still computed in parallel, but a single task writes them.
    ``source`` is the path of the input traversals, which ``find_window_stats`` matches against.
    """
    df = stats_df.selectExpr(
        *WINDOW_KEY, "window_end", LABEL, *window_stat_columns(levels)
    )
    return publish(
        df.repartition(1) if single_file else df,
        window_stats_folder(output_dir, duration, levels),
        replace=replace,
        settings=_settings(stats_df.sparkSession, duration, levels, source),
    )


def find_window_stats(
    spark: SparkSession,
    output_dir: str,
    duration: Duration = WINDOW_SECONDS,
    levels: int = LEVELS,
    source: str | None = None,
) -> DataFrame | None:
    """Return fully written statistics under ``output_dir`` that match the settings, or None."""
    folder = window_stats_folder(output_dir, duration, levels)
    return read_published(spark, folder, _settings(spark, duration, levels, source))


def write_stats_by_duration(stats_df: DataFrame, path: str) -> DataFrame:
    """Write statistics partitioned by duration and return a DataFrame that reads them back."""
    write_parquet(stats_df, path, "duration")
    return (
        stats_df.sparkSession.read.schema(stats_df.schema)
        .parquet(str(path))
        .select(stats_df.columns)
    )


def _settings(
    spark: SparkSession, duration: Duration, levels: int, source: str | None
) -> dict:
    source_path = source and files.qualify_path(spark, source)
    return {
        "seconds": duration_seconds(duration),
        "levels": levels,
        "source": source_path,
    }
