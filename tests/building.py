"""Builders for small test DataFrames. Omitted columns are filled with safe defaults."""

import random

from pyspark.sql import DataFrame, SparkSession

from linktime import schemas
from linktime.sources.tables import create_local_dataframe


def traversals(spark: SparkSession, rows: list[dict], levels: int = 0) -> DataFrame:
    """Build traversals, defaulting to vehicle ``v``, link 1 and a ten-second travel time."""

    def fill_defaults(row: dict) -> tuple:
        row = {"link_id": 1, "vehicle_id": "v", "travel_time": 10.0} | row
        return tuple(row.get(name, 1.0) for name in schema.names)

    schema = schemas.traversal_schema(levels)
    return create_local_dataframe(spark, map(fill_defaults, rows), schema.toDDL())


def make_crossing(
    link_id: int,
    enter_time: float,
    leave_time: float,
    vehicle_id: str | None = "v",
    **overrides,
) -> dict:
    """Build a row for ``traversals`` with consistent enter, leave and travel times."""
    times = {
        "enter_time": enter_time,
        "leave_time": leave_time,
        "travel_time": leave_time - enter_time,
    }
    return {"link_id": link_id, "vehicle_id": vehicle_id, **times, **overrides}


def metadata(spark: SparkSession, links: dict[int, dict], levels: int = 0) -> DataFrame:
    """Build link metadata, defaulting to a free-flow time of ten seconds."""

    def fill_defaults(link_id: int, row: dict) -> tuple:
        row = {"link_id": link_id, "length": 100.0, "free_speed": 10.0} | row
        return tuple(row.get(name, 1) for name in schema.names)

    schema = schemas.metadata_schema(levels)
    return create_local_dataframe(
        spark, (fill_defaults(*entry) for entry in links.items()), schema.toDDL()
    )


def make_training_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build training traversals and metadata. Link 0 has no metadata row, and link 1 has two."""
    rng, rows = random.Random(1), []
    links = {
        link_id: {"length": rng.uniform(50, 900), "lanes": 1.0 + link_id % 3}
        for link_id in range(60)
    }
    for link_id in rng.choices(range(58), k=3000):
        enter_time = rng.uniform(38_000, 48_000)
        load = rng.expovariate(0.2)
        travel_time = (
            links[link_id]["length"] / 10 * (1 + load / 20 / links[link_id]["lanes"])
            + rng.random()
        )
        rows.append(
            make_crossing(
                link_id, enter_time, enter_time + travel_time, vehicles_on_road=load
            )
        )
    del links[0]
    metadata_df = metadata(spark, links).union(metadata(spark, {1: {"length": 333.0}}))
    return traversals(spark, rows), metadata_df


def link_nodes(spark: SparkSession, links: dict[int, tuple[int, int]]) -> DataFrame:
    """Build a road network from each link's start and end node."""
    rows = ((link_id, *endpoints) for link_id, endpoints in links.items())
    return create_local_dataframe(
        spark, rows, "link_id bigint, from_node bigint, to_node bigint"
    )
