"""Table specs: the file format, schema and column mapping of each raw dataset."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Spark types by spec type name. Any other name, such as "time", maps to a string.
SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "varchar": StringType(),
    "float": FloatType(),
    "date": DateType(),
}


class FileFormat(StrEnum):
    """The format of a dataset's raw files."""

    CSV = "csv"
    CSV_WITH_HEADER = "csv_with_header"
    JSON_LINES = "json_lines"
    JSON_ARRAY = "json_array"

    @property
    def is_csv(self) -> bool:
        """Whether this is a CSV format. CSV fields are matched by position, JSON fields by key."""
        return self in (FileFormat.CSV, FileFormat.CSV_WITH_HEADER)


@dataclass(frozen=True)
class Field:
    """A mapping from a source field to a clean column.

    ``also_spelled`` lists JSON key aliases to try, in order, when ``source`` is null.
    """

    source: str
    name: str
    type: str
    also_spelled: tuple[str, ...] = ()

    @property
    def data_type(self) -> DataType:
        """The Spark type of the column."""
        return SPARK_TYPES.get(self.type, StringType())

    @property
    def spellings(self) -> tuple[str, ...]:
        """The source key and its aliases, in order of precedence."""
        return (self.source, *self.also_spelled)


@dataclass(frozen=True)
class TableSpec:
    """The file format and field mappings needed to clean one dataset."""

    name: str
    layout: FileFormat
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError(f"Spec {self.name} has no fields")
        if self.layout.is_csv and any(field.also_spelled for field in self.fields):
            raise ValueError(
                f"Spec {self.name} binds by position and cannot have other spellings"
            )
        for names in (self.columns, self.source_keys):
            if len({name.lower() for name in names}) < len(names):
                raise ValueError(f"Spec {self.name} repeats a name in {names}")

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableSpec:
        """Build a spec from parsed JSON or YAML whose keys are the attribute names."""
        fields = tuple(
            Field(
                item["source"],
                item["name"],
                item["type"],
                tuple(item.get("also_spelled", ())),
            )
            for item in data["fields"]
        )
        return cls(data["name"], FileFormat(data["layout"]), fields)

    @classmethod
    def from_file(cls, path: str | Path) -> TableSpec:
        """Load a spec from a JSON file."""
        return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def columns(self) -> list[str]:
        """The clean column names, in order."""
        return [field.name for field in self.fields]

    @property
    def source_keys(self) -> list[str]:
        """The source field names, including aliases."""
        return [key for field in self.fields for key in field.spellings]

    @property
    def renames(self) -> dict[str, str]:
        """The mapping from source field names to clean column names."""
        return {field.source: field.name for field in self.fields}

    @property
    def schema(self) -> StructType:
        """The schema of the clean table."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def source_schema(self) -> StructType:
        """The schema of a raw record, using the source field names."""
        return StructType(
            [StructField(key, f.data_type) for f in self.fields for key in f.spellings]
        )


# The eight racing datasets: source field, clean column and type, in file order. The spellings
# latitud, longitud, altitud and fastesLap match those used by the feed and the warehouse.
CIRCUITS = TableSpec(
    "circuits",
    FileFormat.CSV_WITH_HEADER,
    (
        Field("circuitId", "circuit_id", "bigint"),
        Field("circuitRef", "circuit_ref", "varchar"),
        Field("name", "circuit_name", "varchar"),
        Field("location", "location", "varchar"),
        Field("country", "country", "varchar"),
        Field("lat", "latitud", "float"),
        Field("lng", "longitud", "float"),
        Field("alt", "altitud", "int"),
        Field("url", "url", "varchar"),
    ),
)

RACES = TableSpec(
    "races",
    FileFormat.CSV_WITH_HEADER,
    (
        Field("raceId", "race_id", "bigint"),
        Field("year", "year", "int"),
        Field("round", "round", "int"),
        Field("circuitId", "circuit_id", "bigint"),
        Field("name", "race_name", "varchar"),
        Field("date", "race_date", "date"),
        Field("time", "race_time", "time"),
        Field("url", "url", "varchar"),
    ),
)

CONSTRUCTORS = TableSpec(
    "constructors",
    FileFormat.JSON_LINES,
    (
        Field("constructorId", "constructor_id", "bigint"),
        Field("constructorRef", "constructor_ref", "varchar"),
        Field("name", "name", "varchar"),
        Field("nationality", "nationality", "varchar"),
        Field("url", "url", "varchar"),
    ),
)

DRIVERS = TableSpec(
    "drivers",
    FileFormat.JSON_LINES,
    (
        Field("driverId", "driver_id", "bigint"),
        Field("driverRef", "driver_ref", "varchar"),
        Field("number", "number", "int"),
        Field("code", "code", "varchar"),
        Field("forename", "forename", "varchar"),
        Field("surname", "surname", "varchar"),
        Field("dob", "driver_birthdate", "date"),
        Field("nationality", "nationality", "varchar"),
        Field("url", "url", "varchar"),
    ),
)

RESULTS = TableSpec(
    "results",
    FileFormat.JSON_LINES,
    (
        Field("resultId", "result_id", "bigint"),
        Field("raceId", "race_id", "bigint"),
        Field("driverId", "driver_id", "bigint"),
        Field("constructorId", "constructor_id", "bigint"),
        Field("number", "number", "int"),
        Field("grid", "grid", "int"),
        Field("position", "position", "int"),
        Field("positionText", "position_text", "varchar"),
        Field("positionOrder", "position_order", "int"),
        Field("points", "points", "float"),
        Field("laps", "laps", "int"),
        Field("time", "time", "varchar"),
        Field("milliseconds", "milliseconds", "int"),
        Field("fastesLap", "fastest_lap", "int", also_spelled=("fastestLap",)),
        Field("rank", "rank", "int"),
        Field("fastestLapTime", "fastest_lap_time", "varchar"),
        Field("fastestLapSpeed", "fastest_lap_speed", "varchar"),
        Field("statusId", "status_id", "bigint"),
    ),
)

PIT_STOPS = TableSpec(
    "pit_stops",
    FileFormat.JSON_ARRAY,
    (
        Field("raceId", "race_id", "bigint"),
        Field("driverId", "driver_id", "bigint"),
        Field("stop", "stop", "int"),
        Field("lap", "lap", "int"),
        Field("time", "time", "time"),
        Field("duration", "duration", "varchar"),
        Field("milliseconds", "milliseconds", "int"),
    ),
)

LAP_TIMES = TableSpec(
    "lap_times",
    FileFormat.CSV,
    (
        Field("raceId", "race_id", "bigint"),
        Field("driverId", "driver_id", "bigint"),
        Field("lap", "lap", "int"),
        Field("position", "position", "int"),
        Field("time", "time", "varchar"),
        Field("milliseconds", "milliseconds", "int"),
    ),
)

QUALIFYING = TableSpec(
    "qualifying",
    FileFormat.JSON_ARRAY,
    (
        Field("qualifyId", "qualify_id", "bigint"),
        Field("raceId", "race_id", "bigint"),
        Field("driverId", "driver_id", "bigint"),
        Field("constructorId", "constructor_id", "bigint"),
        Field("number", "number", "int"),
        Field("position", "position", "int"),
        Field("q1", "q1_lap_time", "varchar"),
        Field("q2", "q2_lap_time", "varchar"),
        Field("q3", "q3_lap_time", "varchar"),
    ),
)

SPECS: Mapping[str, TableSpec] = {
    spec.name: spec
    for spec in (
        CIRCUITS,
        RACES,
        CONSTRUCTORS,
        DRIVERS,
        RESULTS,
        PIT_STOPS,
        LAP_TIMES,
        QUALIFYING,
    )
}

# Input schemas for the landing job, the stream producer and the stream consumer.
OBJECT_SCHEMA = "object_key string, modified_at timestamp, content binary"
FEED_SCHEMA = "line_no bigint, line string"
DELIVERY_SCHEMA = (
    "delivery_id bigint, sent_at timestamp, received_at timestamp, "
    "records array<struct<kinesis: struct<data: string>>>"
)

TABLE_SCHEMAS: Mapping[str, StructType | str] = {
    **{name: spec.schema for name, spec in SPECS.items()},
    "source_objects": OBJECT_SCHEMA,
    "lap_feed": FEED_SCHEMA,
    "lap_deliveries": DELIVERY_SCHEMA,
}

# An entry is one driver in one race.
ENTRY_KEY = ("race_id", "driver_id")
LAP_KEY = ("race_id", "driver_id", "lap")
