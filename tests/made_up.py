"""Raw table builders for tests. All names, results and corrupted values are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.sources.schemas import KEYED_RESULT_SCHEMA, RAW_SCHEMAS

HEADER = ",".join(KEYED_RESULT_SCHEMA.names)

EDGE_CASE_STRINGS = [
    " outer blanks ",
    "Zoë, Jr.",
    'the "Kid"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "carriage\rreturn",
    "#hash",
    "\ttab",
    "NA",
    "NULL",
    "A\\NB",
    "山田",
    "e\u0301",
    " ",
]

_result_ids = count(1)


def make_race(race_id: int, year: int, **other) -> dict:
    defaults = {
        "round": 1,
        "circuit_id": 1,
        "name": f"Race {race_id}",
        "date": f"{year}-06-01",
    }
    return {"race_id": race_id, "year": year, **defaults, **other}


def result(race_id: int, driver_id: int, constructor_id: int, **other) -> dict:
    keys = {
        "race_id": race_id,
        "driver_id": driver_id,
        "constructor_id": constructor_id,
    }
    defaults = {
        "grid": 1,
        "position": "1",
        "position_text": "1",
        "position_order": 1,
        "points": 0.0,
    }
    return {
        "result_id": next(_result_ids),
        **keys,
        **defaults,
        "laps": 50,
        "status_id": 1,
        **other,
    }


def make_pit_stop(
    race_id: int, driver_id: int, stop_number: int, milliseconds: int | None, **other
) -> dict:
    fields = {
        "race_id": race_id,
        "driver_id": driver_id,
        "stop": stop_number,
        "lap": 10 * stop_number,
        "time": "14:00:00",
    }
    duration = "\\N" if milliseconds is None else _format_duration(milliseconds)
    return {**fields, "duration": duration, "milliseconds": milliseconds, **other}


def _format_duration(milliseconds: int) -> str:
    minutes, remainder_ms = divmod(milliseconds, 60_000)
    return (
        f"{minutes}:{remainder_ms / 1000:06.3f}"
        if minutes
        else f"{remainder_ms / 1000:.3f}"
    )


def make_delivery(file_id: int, day: int, content: str | None) -> dict:
    return {
        "file_id": file_id,
        "file_name": "results.csv",
        "issued_at": datetime(2024, 1, day),
        "content": content,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in RAW_SCHEMAS:
        write_parquet(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_parquet(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table_name])), path
    )


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def export_csv(folder: str, output_dir: Path) -> str:
    """Simulate an external CSV export of ``folder``: one file per table, with placeholders for nulls."""
    output_dir.mkdir(exist_ok=True)
    (output_dir / "race_results.multiline").touch()
    for table_name in RAW_SCHEMAS.keys() - {"result_files"}:
        with open(
            output_dir / f"{table_name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(RAW_SCHEMAS[table_name].names)
            for row in read_rows(folder, table_name):
                writer.writerow(
                    "\\N" if value is None else value for value in row.values()
                )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a small dataset skewed toward one team, with every data quality issue the jobs must handle."""
    rng = random.Random(7)
    years = [
        year
        for year in (2009, 2010, 2012, 2013, 2014, 2020, 2021, 2022, 2024, 2025)
        for _ in range(6)
    ]
    races = [
        make_race(
            race_id,
            year,
            circuit_id=1 + race_id % 7,
            name=f"Cup, {race_id % 4} ",
            date=f"{year}-0{1 + race_id % 5}-01",
        )
        for race_id, year in enumerate(years, start=1)
    ]
    results, stops = [], []
    for race in races[:-8] + races[-7:]:
        results += _make_race_results(race["race_id"], rng)
        if race["year"] > 2010:
            stops += _make_race_pit_stops(race["race_id"], rng)

    edge_case_positions = [
        "3.0",
        " 3",
        "+4 ",
        "3.5",
        "3=",
        "R",
        "-",
        "",
        None,
        "3\n",
        "1e1",
        "٣",
        "9" * 20,
    ]
    results += [
        result(20, 30 + n, 7, position=text, grid=n)
        for n, text in enumerate(edge_case_positions)
    ]
    results += [
        result(21, 50, 8, position_text=text, position="\\N")
        for text in ("w", "W ", "\\N", "", "W", "F", "E")
    ]
    results += [
        result(22, 1, 1, points=5.5),
        result(22, 3, 9_000_000_000, points=1.0),
        result(23, 60, 9, position_text="D", grid=26),
        result(8, 1, 1),
        result(999, 1, 1),
    ]
    stops += [stops[0]] * 60 + [
        make_pit_stop(8, 1, 1, 21_000),
        make_pit_stop(20, 1, 7, 60_000),
        make_pit_stop(20, 1, 8, 59_999),
        make_pit_stop(20, 2, 7, None, duration="22.5"),
        make_pit_stop(20, 2, 8, 22_345, duration="22,345"),
        make_pit_stop(20, 3, 7, 22_345, duration="22.3455"),
        make_pit_stop(20, 3, 8, 22_345, duration="22.346"),
        make_pit_stop(38, 3, 7, None, duration=""),
        make_pit_stop(23, 60, 1, 900_000),
        make_pit_stop(20, 77, 1, 25_000),
        make_pit_stop(999, 1, 1, 25_000),
    ]
    return {
        "races": races,
        "race_results": results,
        "pit_stops": stops,
        "drivers": _make_drivers(),
        "constructors": [
            {
                "constructor_id": n,
                "constructor_ref": f"t{n}",
                "name": EDGE_CASE_STRINGS[n],
                "nationality": "\\N",
            }
            for n in (1, 2, 3, 5, 6, 7, 12)
        ],
        "circuits": [
            {"circuit_id": n, "circuit_ref": f"c{n}", "name": name, "alt": "12.5"}
            for n, name in enumerate(
                ["Ring", "Ring", "ring", "Ring ", "Öval", "Park"], start=1
            )
        ],
        "result_files": _make_deliveries(
            [row["result_id"] for row in results if row["race_id"] in (19, 23)]
        ),
    }


def _make_race_results(race_id: int, rng: random.Random) -> list[dict]:
    grid_order = sorted(
        rng.sample(range(1, 17), 14), key=lambda driver_id: driver_id + rng.gauss(0, 4)
    )
    finish_order = sorted(
        grid_order, key=lambda driver_id: grid_order.index(driver_id) + rng.gauss(0, 3)
    )
    rows = []
    for position, driver_id in enumerate(finish_order, start=1):
        dnf_code = rng.choice("RRRWN") if rng.random() < 0.15 else None
        rows.append(
            result(
                race_id,
                driver_id,
                max(1, (driver_id - 5) // 2),
                grid=0 if rng.random() < 0.03 else grid_order.index(driver_id) + 1,
                position="\\N" if dnf_code else str(position),
                position_text=dnf_code or str(position),
                points=0.0 if dnf_code else max(0.0, 10 - 1.5 * position),
                status_id=1 if position < 8 and not dnf_code else 11,
            )
        )
    return rows


def _make_race_pit_stops(race_id: int, rng: random.Random) -> list[dict]:
    return [
        make_pit_stop(
            race_id,
            driver_id,
            stop_number,
            rng.choice(
                [20_000 + 100 * (driver_id + rng.randrange(30))] * 15 + [964_250]
            ),
        )
        for driver_id in range(1, 15)
        for stop_number in range(1, rng.randint(2, 3))
    ]


def _make_drivers() -> list[dict]:
    driver_numbers = ["7", "7 ", "7.0", "7.5", "7T", "\\N", "", None]
    return [
        {
            "driver_id": n,
            "driver_ref": f"p{n}",
            "number": driver_numbers[n % len(driver_numbers)],
            "code": text,
            "forename": "Ana",
            "surname": text or "",
            "nationality": text,
        }
        for n, text in zip(
            [*range(2, 17), *range(30, 36), 900],
            [*EDGE_CASE_STRINGS, "\\N", "", None, "x", "never raced"],
        )
    ]


def _make_deliveries(result_ids: list[int]) -> list[dict]:
    first_id, second_id, *_, last_id = result_ids
    malformed_lines = [
        "1,2,3",
        f"{first_id},19,1,2,PL,1,1,25,1",
        "4.5,19,1,2,3,1,1,25,1",
        f"{first_id},19,1,2,3,1,1,,1",
        " ",
    ]
    return [
        make_delivery(
            1,
            5,
            f'{HEADER}\n{first_id},19,1,2,3,1,1,25,1\n900001,19,70,70,4,2.0,"2",0.5,1\n',
        ),
        make_delivery(
            2,
            4,
            f"\ufeff\r\n{HEADER}\r\n\r\n{first_id},19,1,3,3,1,1,99,1\r\n{second_id},19,2,1, 3,\\N,W,0,5",
        ),
        make_delivery(
            3,
            5,
            f"{HEADER}\n900001,19,70,70,4,2,2,7,1\n900001,19,70,70,4,2,\\N,8,1\n{last_id},1,60,9,1,1,1,0,1",
        ),
        make_delivery(4, 9, "\n".join([HEADER, *malformed_lines])),
        make_delivery(
            5,
            9,
            f'note,{",".join(reversed(KEYED_RESULT_SCHEMA.names))}\n"a, ""b""",1,2.5,"x,y",R,3,2,1,43,900002\n',
        ),
        make_delivery(6, 9, f"{HEADER.upper()}\n{first_id},19,1,2,3,1,1,25,1\n"),
        make_delivery(
            7,
            9,
            ",".join(RAW_SCHEMAS["race_results"].names)
            + "\n900003,44,1,1,,2,1,1,1,3,50,,,,,,,1\n",
        ),
        make_delivery(8, 9, HEADER),
        make_delivery(9, 9, "\n\n"),
        make_delivery(10, 9, None),
    ]
