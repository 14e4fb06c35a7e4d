"""Test data factories. All aircraft, owners and malformed payloads are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlake import schemas
from flightlake.plans.layers import resolve_snapshot_time
from flightlake.sources.raw import RAW_TABLES

NAN, INF = math.nan, math.inf
START_TIME = datetime(2024, 2, 29, tzinfo=UTC)
START_EPOCH = int(START_TIME.timestamp())
HOUR, DAY = 3_600, 86_400


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def state(icao24: str | None = "abc001", seconds: float = 0, **fields) -> dict:
    """Build a Bronze state row for the snapshot at ``seconds``, extracted ten seconds later."""
    timestamps = {
        "server_timestamp": at(seconds),
        "extraction_timestamp": at(seconds + 10),
    }
    return {"icao24": icao24} | timestamps | fields


def make_response(response_id: int, seconds: int, *addresses: str | None) -> dict:
    """Build a raw API response row with an address-only state vector for each ICAO address."""
    body = {
        "time": START_EPOCH + seconds,
        "states": [[address] for address in addresses],
    }
    return {
        "response_id": response_id,
        "fetched_at": at(seconds + 10),
        "payload": json.dumps(body),
    }


def create_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable = ()
) -> DataFrame:
    """Create a DataFrame from rows in any format accepted by ``create_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the Bronze states schema."""
    return create_df(spark, schemas.BRONZE_STATES, rows)


def create_states_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a Bronze states DataFrame with the ``snapshot_time`` column that reports expect."""
    return resolve_snapshot_time(create_bronze_df(spark, rows))


def registry(spark: SparkSession, *entries: dict) -> DataFrame:
    """Create a Bronze registry DataFrame, assigning ``row_no`` in argument order."""
    rows = [{"row_no": row_no} | entry for row_no, entry in enumerate(entries)]
    return create_df(spark, schemas.STORED_REGISTRY, rows)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


_HOT_ADDRESS = "000001"
_EDGE_CASE_ADDRESSES = [
    None,
    "",
    " ",
    "\t",
    "nan",
    "ABC001",
    "abc001 ",
    "001234",
    "12e345",
    "ｚ",
    "😀",
]
_EDGE_CASE_ADDRESSES += [f"abc{number:03}" for number in range(8)]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "nan",
    "Acme",
    "ACME ",
    'Air "One", Ltd',
    "a\\",
    "two\r\nlines",
    "ｚ",
    "😀",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "1998",
    "1998-02-30",
    "1998-3-1",
    " 1998-03-01",
    "0000-01-01",
    "unknown",
]
_EDGE_CASE_DATES += [
    "1000-02-28",
    "1969-12-31",
    "1998-03-01",
    "2000-02-29",
    "2099-01-01",
]
_WRONG_TYPE_VALUES = [
    "n/a",
    "",
    "12.75",
    -3,
    "true",
    False,
    [1, "2"],
    {"a": 1},
    "[1]",
    2**40,
]
# Boundary coordinates (equator, poles, antimeridian), with neighbors close enough for encounters.
_EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (-0.0, -0.004),
    (90.0, 10.0),
    (89.995, -170.0),
    (-90.0, 0.0),
    (10.0, 180.0),
]
_EDGE_CASE_COORDINATES += [
    (10.0, -180.0),
    (10.004, 179.996),
    (-0.5, -0.5),
    (48.001, 2.001),
    (48.011, 2.012),
]
_EDGE_CASE_COORDINATES += [
    (48.021, 2.001),
    (48.04, 2.0),
    (91.0, 0.0),
    (0.0, 999.0),
    (None, 3.0),
    (NAN, 3.0),
]
_EDGE_CASE_COORDINATES += [(4.0, INF), (None, None)]
# Snapshot offsets around midnight and the maximum gap within a flight, then across two more days.
_EDGE_CASE_TIME_OFFSETS = [
    -1_801,
    -1,
    0,
    0.5,
    1,
    300,
    2_100,
    3_901,
    3_902,
    19 * HOUR,
    DAY - 1_500,
    DAY + 300,
]
_EDGE_CASE_TIME_OFFSETS += [
    DAY + 2_101,
    DAY + 5 * HOUR + 3_599,
    DAY + 6 * HOUR,
    2 * DAY + 5 * HOUR,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all raw tables from small pools of edge-case values to force collisions and ties.

    The data is skewed: one hot ICAO address accounts for about a third of the rows.
    """
    generator = _EdgeCaseGenerator(seed)
    state_rows = generator.with_copies([generator.state() for _ in range(700)])
    return {
        "state_vectors": state_rows,
        "state_backfill": generator.with_copies(
            [generator.state(offset) for offset in (0, 7) * 40]
        ),
        "snapshot_responses": generator.responses(),
        "aircraft_registry": [
            {"row_no": 50 - index} | generator.entry() for index in range(45)
        ],
        "registry_csv": generator.records(),
        "registry_updates": generator.with_copies(
            [generator.update(index) for index in range(90)]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def address(self) -> str | None:
        return (
            _HOT_ADDRESS if self.random() < 1 / 3 else self.choice(_EDGE_CASE_ADDRESSES)
        )

    def measure(self, *typical_values: float) -> float | None:
        return self.choice(typical_values * 3 + (None, NAN, INF, -INF, 0.0, -0.0))

    def state(self, offset_seconds: int = 0) -> dict:
        seconds = self.choice(_EDGE_CASE_TIME_OFFSETS) + offset_seconds
        epoch = START_EPOCH + int(seconds)
        latitude, longitude = self.choice(_EDGE_CASE_COORDINATES)
        return {
            "icao24": self.address(),
            "callsign": self.one_of(
                None, "", "        ", "nan", "AAA1    ", "AAA1", "aaa1"
            ),
            "origin_country": self.choice(_EDGE_CASE_NAMES),
            "time_position": self.one_of(
                epoch, epoch, epoch - 1, None, 0, -1, epoch * 1_000
            ),
            "last_contact": self.one_of(
                epoch, 9_223_372_036, -9_223_372_037, -(2**63), None
            ),
            "longitude": longitude,
            "latitude": latitude,
            "baro_altitude": self.measure(-30.5, 1_050.0, 1_200.0, 1_200.25, 99_999.0),
            "on_ground": self.one_of(True, True, False, False, False, None),
            "velocity": self.measure(-1.0, 0.25, 100.0, 230.5, 5_000.0),
            "true_track": self.measure(90.0),
            "vertical_rate": self.measure(-5.0, 5.0),
            "sensors": self.one_of(None, None, [], [1, 2], [2, 1]),
            "geo_altitude": self.measure(1_100.0, 1_250.0),
            "squawk": self.one_of(None, "nan", "0123", "7500", "7700", "7700", "7700 "),
            "spi": self.one_of(None, False),
            "position_source": self.one_of(None, 0),
            "server_timestamp": self.one_of(at(seconds), at(seconds), None),
            "extraction_timestamp": at(
                seconds + self.one_of(0.25, 0.25, 0.250001, 72_000)
            ),
        }

    def entry(self) -> dict:
        return {
            name: self.choice(_EDGE_CASE_NAMES) for name in schemas.REGISTRY_FIELDS
        } | {
            "icao24": self.address(),
            "registration": self.one_of(
                None, " ", "UNKNOWN", f"R-{self.randrange(9)}", "R-1"
            ),
            "built": self.choice(_EDGE_CASE_DATES),
            "engines": self.one_of(None, "2", "2 x turbofan"),
            "seat_layout": None,
            "modes": self.one_of(None, "false"),
        }

    def update(self, index: int) -> dict:
        changed_at = at(
            self.choice(_EDGE_CASE_TIME_OFFSETS) + self.one_of(0, 0, 0.000001, -0.25)
        )
        entry = self.one_of(self.entry(), {"icao24": self.address(), "model": "Swift"})
        return entry | {"update_id": index * 37 % 90, "changed_at": changed_at}

    def records(self) -> list[dict]:
        def format_csv_field(value: str | None) -> str:
            needs_quotes = (
                value and ('"' in value or "," in value) or self.random() < 0.3
            )
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        csv_records = [
            "",
            ",",
            '"abc001,open',
            'abc002,stray"quote',
            '"abc003"tail,x',
            "icao24x,R-7",
        ]
        csv_records += [
            ",".join(schemas.REGISTRY_FIELDS),
            '"ICAO24","A.b  C"," Reg.\tUntil ",ADS-B,,""',
        ]
        for _ in range(45):
            fields = [*self.entry().values(), "extra"][: self.one_of(3, 16, 16, 16, 17)]
            csv_records.append(",".join(map(format_csv_field, fields)))
        record_numbers = self.sample(range(len(csv_records)), len(csv_records))
        return [
            {"record_no": record_no, "record_text": text}
            for record_no, text in zip(record_numbers, csv_records)
        ]

    def vector(self) -> list:
        def make_payload_value(value):
            is_number = isinstance(value, int | float) and not isinstance(value, bool)
            if is_number and not abs(value) < 2**53:
                return "NaN"
            return self.choice(_WRONG_TYPE_VALUES) if self.random() < 0.1 else value

        values = [
            make_payload_value(value) for value in list(self.state().values())[:17]
        ]
        return [*values, 1][: self.one_of(0, 1, 9, 18, *[17] * 8)]

    def responses(self) -> list[dict]:
        payloads = [
            None,
            "",
            "{}",
            "[]",
            "null",
            "7",
            "<html>",
            '{"time": 1, "states": [["cut"',
        ]
        payloads += [
            '{"states": null}',
            '{"states": []}',
            '{"states": [[], 1]}',
            '{"states": 1}',
        ]
        payloads += ['{"states": [["a"], null]}', '{"time": "1", "states": [["a"]]}']
        payloads += ['{"time": 1.5, "states": [["a"]]}', '{"states": [["a"]]} trailing']
        payloads += [
            '[{"states": [["a"]]}]',
            '{"time": 99999999999, "states": [["a"]]}',
        ]
        for _ in range(30):
            time = self.one_of(
                None, *[START_EPOCH + int(self.choice(_EDGE_CASE_TIME_OFFSETS))] * 4
            )
            body = {
                "states": [self.vector() for _ in range(6)],
                "extra": [{}],
                "time": time,
            }
            payloads.append(json.dumps(body, indent=self.one_of(None, 1)))
        return [
            {
                "response_id": -index,
                "fetched_at": at(2 * DAY + index * 700.5),
                "payload": payload,
            }
            for index, payload in enumerate(self.with_copies(payloads))
        ]
