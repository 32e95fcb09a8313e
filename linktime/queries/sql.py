"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from linktime import columns

FINITE_TRAVERSALS = (
    "(SELECT * FROM traversals WHERE isfinite(leave_time) AND isfinite(travel_time))"
)

FREE_FLOW = """(
    SELECT link_id, length, length / free_speed AS free_flow_time FROM link_metadata
    WHERE isfinite(length) AND length > 0 AND isfinite(free_speed) AND free_speed > 0
)"""

LISTED_LINES = """(
    SELECT link_id FROM (
        SELECT TRY_CAST(id AS BIGINT) AS link_id
        FROM (SELECT trim(replace(line, chr(13), ''), ' ') AS id FROM link_list)
        WHERE regexp_full_match(id, '[+-]?[0-9]+')
    ) WHERE link_id IS NOT NULL
)"""

BUSIEST_LINK = "(SELECT link_id FROM traversals GROUP BY 1 ORDER BY count(*) DESC, link_id LIMIT 1)"

TRAFFIC_STATS = ", ".join(
    f"{stat}({name}) AS {stat}_{name}"
    for name in columns.traffic_columns()
    for stat in columns.WINDOW_STAT_NAMES
)

RATIOS = ", ".join(
    f"L{level}_TotalFlowCapacity_OutLinks / nullif(L{level}_TotalFlowCapacity_InLinks, 0) AS {name}"
    for level, name in enumerate(columns.ratio_columns(), 1)
)

CROSSINGS = """(
    SELECT DISTINCT vehicle_id, link_id, enter_time, leave_time FROM traversals
    WHERE vehicle_id <> '' AND isfinite(enter_time) AND isfinite(leave_time)
      AND enter_time <= leave_time
)"""

CROSSINGS_BY_TRIP = f"""(
    SELECT *, count(*) FILTER (sets_off) OVER in_order AS trip
    FROM (
        SELECT *, enter_time - max(leave_time) OVER (
            PARTITION BY vehicle_id ORDER BY enter_time, leave_time, link_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > 300 AS sets_off
        FROM {CROSSINGS}
    )
    WINDOW in_order AS (PARTITION BY vehicle_id ORDER BY enter_time, leave_time, link_id)
)"""


def window_start(seconds: int = 100) -> str:
    """Build an expression for the start of a traversal's tumbling window."""
    return f"floor(leave_time / {seconds})::BIGINT * {seconds}"


def window_stats(seconds: int = 100) -> str:
    """Build a subquery that aggregates traversals by link and window."""
    return f"""(
        SELECT link_id, window_start, window_start + {seconds} AS window_end,
               count(*) AS traversal_count, avg(travel_time) AS travel_time, {TRAFFIC_STATS}
        FROM (
            SELECT *, {window_start(seconds)} AS window_start FROM traversals
            WHERE isfinite(leave_time)
        )
        GROUP BY link_id, window_start
    )"""


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with null.

    Avoids ``isnan`` because DuckDB evaluates it from Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN isfinite({column}) OR isinf({column}) THEN {column} END"


def fill_zero(column: str) -> str:
    """Build an expression that replaces null and NaN with 0."""
    return f"coalesce({nan_to_null(column)}, 0)"


def doubles(expressions: Iterable[str]) -> str:
    """Build a ``DOUBLE[]`` list from SQL expressions."""
    return f"[{', '.join(expressions)}]::DOUBLE[]"


def metrics(label: str, prediction: str) -> str:
    """Build the select list for the regression metrics."""
    mse = f"avg(pow({label} - {prediction}, 2))"
    return f"""
        count(*) AS row_count, {mse} AS mse, sqrt({mse}) AS rmse,
        avg(abs({label} - {prediction})) AS mae,
        CASE WHEN min({label}) < max({label}) THEN 1 - {mse} / var_pop({label}) END AS r2
    """


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation expression that is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


FILLED_METADATA = "(SELECT link_id, {} FROM (SELECT *, {} FROM link_metadata))".format(
    ", ".join(
        f"{fill_zero(name)} AS {name}"
        for name in columns.attribute_columns() + columns.ratio_columns()
    ),
    RATIOS,
)
