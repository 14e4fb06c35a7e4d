"""Explicit schemas for the inputs and the Bronze, Silver and Gold layers.

Schemas are never inferred: a column that is all null in one batch keeps its position and type, so
appends cannot cause schema drift.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build an all-nullable schema from ``base``, with ``columns`` overriding or adding fields."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The aircraft's transponder address, used as the join key across all tables.
ADDRESS = "icao24"

# State vector fields, in the order the position service returns them.
STATE_VECTOR = build_schema(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
)
STATE_STRING_FIELDS = tuple(
    field.name for field in STATE_VECTOR if field.dataType == STRING
)
STATE_EPOCH_FIELDS = tuple(
    field.name for field in STATE_VECTOR if field.dataType == LONG
)
STATE_MEASURE_FIELDS = tuple(
    field.name for field in STATE_VECTOR if field.dataType == DOUBLE
)
STATE_BOOLEAN_FIELDS = tuple(
    field.name for field in STATE_VECTOR if field.dataType == BOOLEAN
)
STATE_TIMESTAMP_FIELDS = ("server_timestamp", "extraction_timestamp")
# State fields that are often uninformative and are checked for constant values.
STATE_PRUNE_CANDIDATES = ("position_source", "sensors")

RESPONSES = build_schema(response_id=LONG, fetched_at=TIMESTAMP, payload=STRING)
BRONZE_STATES = build_schema(
    STATE_VECTOR, server_timestamp=TIMESTAMP, extraction_timestamp=TIMESTAMP
)
SILVER_STATES = build_schema(
    BRONZE_STATES,
    time_position=TIMESTAMP,
    last_contact=TIMESTAMP,
    snapshot_time=TIMESTAMP,
    snapshot_hour=STRING,
)

# The fields of a registry download, in file order.
REGISTRY_FIELDS = (
    "icao24",
    "registration",
    "manufacturername",
    "model",
    "typecode",
    "serial_number",
    "operator",
    "owner",
    "built",
    "reg_until",
    "engines",
    "seat_layout",
    "modes",
    "adsb",
    "acars",
    "notes",
)
# Registry fields that are considered for analysis and checked for constant values.
REGISTRY_PRUNE_CANDIDATES = (
    "icao24",
    "registration",
    "manufacturername",
    "model",
    "typecode",
    "operator",
    "owner",
    "built",
    "engines",
    "modes",
    "adsb",
    "acars",
)
# Registry fields retained in Silver, in addition to the address.
ENTRY_FIELDS = (
    "registration",
    "manufacturername",
    "model",
    "typecode",
    "owner",
    "built",
    "engines",
)
# Registry fields exposed in Gold.
DESCRIPTION_FIELDS = (
    "manufacturername",
    "model",
    "typecode",
    "built",
    "owner",
    "engines",
)

REGISTRY_RECORDS = build_schema(record_no=LONG, record_text=STRING)
STORED_REGISTRY = build_schema(row_no=LONG, **dict.fromkeys(REGISTRY_FIELDS, STRING))
REGISTRY_UPDATES = build_schema(
    update_id=LONG,
    changed_at=TIMESTAMP,
    icao24=STRING,
    **dict.fromkeys(ENTRY_FIELDS, STRING),
)
SILVER_AIRCRAFT = build_schema(
    icao24=STRING, **dict.fromkeys(ENTRY_FIELDS, STRING) | {"built": DATE}
)

# The columns of each published Gold layout.
GOLD_LAYOUTS = {
    "standard": (
        "icao24",
        "callsign",
        "origin_country",
        "snapshot_time",
        "snapshot_hour",
        "latitude",
        "longitude",
        "baro_altitude",
        "geo_altitude",
        "velocity",
        "true_track",
        "vertical_rate",
        "on_ground",
        "squawk",
        *DESCRIPTION_FIELDS,
    ),
    "compact": (
        "icao24",
        "callsign",
        "origin_country",
        "latitude",
        "longitude",
        "velocity",
        "baro_altitude",
        "geo_altitude",
        "on_ground",
        "snapshot_time",
        *DESCRIPTION_FIELDS,
    ),
    "all": (*SILVER_STATES.names, *ENTRY_FIELDS),
}


def gold_schema(layout: str) -> StructType:
    """Return the Gold schema for a layout in ``GOLD_LAYOUTS``."""
    column_types = {
        field.name: field.dataType for field in (*SILVER_STATES, *SILVER_AIRCRAFT)
    }
    return build_schema(**{name: column_types[name] for name in GOLD_LAYOUTS[layout]})


def infer_gold_layout(columns: Sequence[str]) -> str:
    """Return the name of the Gold layout that matches the given columns."""
    return {names: layout for layout, names in GOLD_LAYOUTS.items()}[tuple(columns)]
