"""Schema definitions for the raw tables and the clean, processed and modelling layers."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()

_SESSIONS = ("fp1", "fp2", "fp3", "quali", "sprint")


def schema(*inherited: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *inherited,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_SCHEMAS = {
    "race_results": schema(
        result_id=LONG,
        race_id=LONG,
        driver_id=LONG,
        constructor_id=LONG,
        number=TEXT,
        grid=LONG,
        position=TEXT,
        position_text=TEXT,
        position_order=LONG,
        points=DOUBLE,
        laps=LONG,
        time=TEXT,
        milliseconds=TEXT,
        fastest_lap=TEXT,
        rank=TEXT,
        fastest_lap_time=TEXT,
        fastest_lap_speed=TEXT,
        status_id=LONG,
    ),
    "races": schema(
        race_id=LONG,
        year=LONG,
        round=LONG,
        circuit_id=LONG,
        name=TEXT,
        date=TEXT,
        time=TEXT,
        url=TEXT,
        **{
            f"{session}_{suffix}": TEXT
            for session in _SESSIONS
            for suffix in ("date", "time")
        },
    ),
    "pit_stops": schema(
        race_id=LONG,
        driver_id=LONG,
        stop=LONG,
        lap=LONG,
        time=TEXT,
        duration=TEXT,
        milliseconds=LONG,
    ),
    "drivers": schema(
        driver_id=LONG,
        driver_ref=TEXT,
        number=TEXT,
        code=TEXT,
        forename=TEXT,
        surname=TEXT,
        dob=TEXT,
        nationality=TEXT,
        url=TEXT,
    ),
    "constructors": schema(
        constructor_id=LONG, constructor_ref=TEXT, name=TEXT, nationality=TEXT, url=TEXT
    ),
    "circuits": schema(
        circuit_id=LONG,
        circuit_ref=TEXT,
        name=TEXT,
        location=TEXT,
        country=TEXT,
        lat=DOUBLE,
        lng=DOUBLE,
        alt=TEXT,
        url=TEXT,
    ),
    "result_files": schema(
        file_id=LONG, file_name=TEXT, issued_at=TimestampNTZType(), content=TEXT
    ),
}

# Raw tables with names or other free text that may contain line breaks. The two fact tables have none.
FREE_TEXT_TABLES = ("races", "drivers", "constructors", "circuits", "result_files")

CLEAN_SCHEMAS = {
    "race_results": schema(
        race_id=LONG,
        driver_id=LONG,
        constructor_id=LONG,
        grid=LONG,
        position=LONG,
        position_text=TEXT,
        points=DOUBLE,
        status_id=LONG,
    ),
    "races": schema(race_id=LONG, year=LONG, circuit_id=LONG, race_name=TEXT),
    "pit_stops": schema(
        race_id=LONG,
        driver_id=LONG,
        stop=LONG,
        lap=LONG,
        duration=TEXT,
        milliseconds=LONG,
        duration_seconds=DOUBLE,
    ),
    "drivers": schema(
        driver_id=LONG,
        driver_ref=TEXT,
        number=LONG,
        code=TEXT,
        forename=TEXT,
        surname=TEXT,
        nationality=TEXT,
    ),
    "constructors": schema(
        constructor_id=LONG,
        constructor_ref=TEXT,
        constructor_name=TEXT,
        nationality=TEXT,
    ),
}

PROCESSED_SCHEMAS = {
    "results": schema(
        *CLEAN_SCHEMAS["race_results"], position_change=LONG, year=LONG, era=TEXT
    ),
    "driver_season": schema(
        driver_id=LONG,
        year=LONG,
        total_points=DOUBLE,
        races_started=LONG,
        points_per_race=DOUBLE,
    ),
    "team_season": schema(
        constructor_id=LONG,
        year=LONG,
        points_high=DOUBLE,
        points_low=DOUBLE,
        teammate_gap=DOUBLE,
    ),
    "avg_pit_stop": schema(
        constructor_id=LONG, year=LONG, avg_pit_stop_duration=DOUBLE
    ),
}

MODELING_SCHEMAS = {
    "frame": schema(
        year=LONG,
        grid=LONG,
        avg_pit_stop_duration=DOUBLE,
        constructor_id=LONG,
        circuit_id=LONG,
        era=TEXT,
        position=LONG,
    )
}

# Numeric surrogate key derived from a training row's content, since the layers do not store a result id.
ROW_KEY = "row_key"

# A clean result keyed by result id, as supplied in delivered files and referenced by corrections.
KEYED_RESULT_SCHEMA = schema(
    StructField("result_id", LONG), *CLEAN_SCHEMAS["race_results"]
)

# Lineage columns of a delivered result, in order of precedence for selecting its latest version.
ISSUE_METADATA_SCHEMA = schema(
    issued_at=TimestampNTZType(), source_file_id=LONG, record_no=LONG
)
ISSUED_RESULT_SCHEMA = schema(*KEYED_RESULT_SCHEMA, *ISSUE_METADATA_SCHEMA)

REJECTED_RECORD_SCHEMA = schema(
    file_id=LONG, record_no=LONG, reason=TEXT, raw_text=TEXT
)
