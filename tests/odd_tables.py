"""Small synthetic tables with dirty data and skewed keys (a hot key holds a third of the rows).

Numbers are multiples of 0.25, so sums are exact in any order and ties are frequent.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from linktime import columns, schemas

HOT_LINK_ID = 2**40 + 1
LINKS = [HOT_LINK_ID, 0, -7, *range(1, 42)]
HUB_NODE_ID = 2**41

NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)


def write(output_dir: Path, seed: int = 5) -> str:
    """Write all eight tables as Parquet files and return the output directory."""
    rng = random.Random(seed)
    tables = {
        "traversals": (_traversals(rng), to_arrow_schema(schemas.traversal_schema())),
        "link_metadata": (_metadata(rng), to_arrow_schema(schemas.metadata_schema())),
        "link_nodes": (_link_nodes(rng), None),
        "link_list": (_link_list(), None),
        "hourly_raw": (_hourly_raw(rng), None),
        "hourly_typed": (_hourly_typed(rng), _hourly_schema()),
        "past_predictions": (
            _predictions(rng),
            to_arrow_schema(schemas.prediction_log_schema()),
        ),
        "road_changes": (_road_changes(), None),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_link_id(rng):
    return HOT_LINK_ID if rng.random() < 1 / 3 else rng.choice(LINKS[:-6])


def _maybe_corrupt(rng, value, probability, dirty_values=NULL_AND_NON_FINITE):
    return rng.choice(dirty_values) if rng.random() < probability else value


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _traversals(rng):
    vehicle_ids = ["fleet"] * 8 + [
        "a",
        "A",
        " a",
        "",
        None,
        "bus:Süd",
        *(f"car-{n}" for n in range(10)),
    ]
    neighbor_columns = schemas.traversal_schema().names[6:]
    rows = []
    for _ in range(160):
        vehicle_id = rng.choice(vehicle_ids)
        enter_time = rng.choice([-400, 3000, 7000, 28_000, 28_500, 57_000])
        enter_time += 25 * rng.randrange(40)
        for _ in range(rng.randint(1, 9)):
            duration = rng.choice(
                [0, 25, 100, 4000, *(rng.randrange(400) / 4 for _ in range(12))]
            )
            row = {
                name: _maybe_corrupt(rng, float(rng.randrange(9)), 0.003)
                for name in neighbor_columns
            }
            row |= {
                "link_id": _random_link_id(rng),
                "vehicle_id": vehicle_id,
                "travel_time": _maybe_corrupt(
                    rng, duration, 0.06, (*NULL_AND_NON_FINITE, -3.0, duration + 1.0)
                ),
                "enter_time": _maybe_corrupt(
                    rng,
                    enter_time,
                    0.04,
                    (*NULL_AND_NON_FINITE, -1e9, enter_time + 500.0),
                ),
                "leave_time": _maybe_corrupt(rng, enter_time + duration, 0.04),
                "vehicles_on_road": _maybe_corrupt(rng, float(rng.randrange(4)), 0.06),
            }
            rows.append(row)
            enter_time += duration
    return _with_duplicates(rng, rows)


def _metadata(rng):
    rows = []
    for link_id in [*LINKS[:10], *LINKS[13:], 999]:
        row = {
            name: _maybe_corrupt(rng, float(rng.randrange(6)), 0.05, (None, math.nan))
            for name in columns.attribute_columns()
        }
        row |= {
            name: _maybe_corrupt(rng, rng.randrange(5), 0.1, [None])
            for name in columns.NODE_DEGREE_COLUMNS
        }
        row |= {
            "link_id": link_id,
            "length": 64.0 * rng.randint(1, 5),
            "free_speed": 8.0,
        }
        if link_id != HOT_LINK_ID:
            for name in columns.LINK_ATTRIBUTE_COLUMNS:
                row[name] = _maybe_corrupt(
                    rng, row[name], 0.08, (*NULL_AND_NON_FINITE, 0.0, -1.0)
                )
        if rng.random() < 0.3:
            empty_level_columns = [
                f"L2_{statistic}Lanes_InLinks" for statistic in columns.LEVEL_STAT_NAMES
            ]
            row |= dict.fromkeys(empty_level_columns) | {empty_level_columns[0]: 0.0}
        rows.append(row)
    return rows


def _link_nodes(rng):
    nodes = [HUB_NODE_ID] * 5 + list(range(-2, 14))
    special_cases = [
        (3, HUB_NODE_ID),
        (4, 4),
        (5, 6),
        (5, 6),
        (6, 5),
        (70, 71),
        (HUB_NODE_ID, 80),
    ]
    endpoints = special_cases + [(rng.choice(nodes), rng.choice(nodes)) for _ in LINKS]
    mapped_link_ids = [link_id for link_id in LINKS if link_id != 20]
    return [
        {"link_id": link_id, "from_node": from_node, "to_node": to_node}
        for link_id, (from_node, to_node) in zip(
            mapped_link_ids, endpoints, strict=False
        )
    ]


def _link_list():
    valid_lines = [
        str(HOT_LINK_ID),
        "1\r",
        " 2 \r",
        "+3",
        "003",
        "-7",
        "9",
        "41",
        "12345",
    ]
    invalid_lines = ["", "\r", "# the bridge", "4.0", "5 6", "7x", "\t8", "9" * 20, "٣"]
    return [{"line": line} for line in valid_lines + invalid_lines + valid_lines[:2]]


def _hourly_schema():
    attribute_fields = [
        (name, pa.float64()) for name in ("length", "freespeed", "capacity")
    ]
    measurement_fields = [
        ("stat", pa.string()),
        ("volume", pa.float64()),
        ("traveltime", pa.float64()),
    ]
    return pa.schema(
        [
            ("link", pa.int64()),
            ("hour", pa.int32()),
            *attribute_fields,
            *measurement_fields,
        ]
    )


def _hourly_typed(rng):
    rows = []
    for _ in range(400):
        length = 64.0 * rng.randint(1, 5)
        volume = float(rng.randrange(40))
        numeric_values = {
            "length": length,
            "freespeed": rng.choice([8.0, 16.0]),
            "capacity": 600.0 * rng.randint(1, 3),
            "volume": volume,
            "traveltime": length / 8 + volume / 4 + rng.randrange(4),
        }
        row = {
            name: _maybe_corrupt(rng, x, 0.04, (*NULL_AND_NON_FINITE, 0.0))
            for name, x in numeric_values.items()
        }
        row["link"] = _maybe_corrupt(rng, _random_link_id(rng), 0.04, [None])
        row["hour"] = _maybe_corrupt(rng, rng.randrange(10), 0.06, [None, -1, 30])
        rows.append({name: row.get(name, "AVG") for name in _hourly_schema().names})
    zero_row = dict.fromkeys(_hourly_schema().names, 0) | {"stat": "AVG"}
    return _with_duplicates(rng, [*rows, zero_row])


def _hourly_raw(rng):
    dirty_numbers = [
        "",
        "n/a",
        "12,5",
        " 1.2E3 ",
        "NaN",
        "-Infinity",
        "12d",
        ".5",
        "7.",
    ]
    dirty_values = {
        "link": [*dirty_numbers, "9" * 20, "L17", "17.0"],
        "hour": [
            *dirty_numbers,
            "9" * 20,
            "0.0 - 30.0",
            "0.0-30.0",
            "7.0 - 8.0",
            "7.9",
            "-0.5",
        ],
        "stat": ["MIN", "MAX", "avg", "AVG ", "", None],
    }
    remarks = [
        None,
        "",
        ' say "when", twice ',
        "two\nlines",
        "back\\slash",
        "ü" * 3000,
        "#",
        '"',
    ]
    return [
        {
            name: _maybe_corrupt(
                rng,
                None if x is None else str(x),
                0.15,
                dirty_values.get(name, dirty_numbers),
            )
            for name, x in row.items()
        }
        | {"remark": rng.choice(remarks)}
        for row in _hourly_typed(rng)
    ]


def _predictions(rng):
    start = datetime(2024, 3, 1, tzinfo=UTC)
    rows = [
        {
            "link_id": _random_link_id(rng),
            "window_start": 1800 * rng.randrange(-1, 6),
            "model_name": rng.choices(
                ["boosted", "Boosted", "linear", "rare"], [60, 9, 30, 1]
            )[0],
            "travel_time": _maybe_corrupt(rng, float(rng.randrange(-1, 30)), 0.06),
            "Predictedtravel_time": _maybe_corrupt(
                rng, rng.randrange(-8, 120) / 4, 0.06
            ),
            "scored_at": start
            + timedelta(seconds=300 * rng.randrange(5), microseconds=-1),
        }
        for _ in range(900)
    ]
    return _with_duplicates(rng, rows)


def _road_changes():
    rows = [(1, 1, False), (1, 1, False), (2, None, True), (2, 2, None), (3, -9, False)]
    rows += [(99, 1, True)]
    return [
        dict(zip(("link_id", "added_lanes", "closed"), row, strict=True))
        for row in rows
    ]
