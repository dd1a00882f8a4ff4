"""Small random tables with many nulls, duplicates, ties, extreme values and malformed strings.

All data is synthetic, including the corrupt records.
"""

from __future__ import annotations

import json
from datetime import date
from random import Random

from pitwall.specs import SPECS, FileFormat, TableSpec
from tests.support import delivery, make_delivery_record, make_source_object

INT_MAX = 2**31 - 1
RACES = [*range(1, 13), 2**40]
DRIVERS = [*range(1, 40), -3, 2**35]
TEAMS = [1, 2, 3, 4, 2**33]
CIRCUITS = [1, 2, 3]
TEXTS = [
    "Alpha",
    "alpha",
    "Alpha ",
    "",
    "  ",
    "\\N",
    "Émile, Jr",
    "Émile",
    "車😀",
    'a "b"',
]
TIMES = [
    "1:30.000",
    " 1:29.500 ",
    "1:29.500",
    "01:02:03.004",
    "0:00.000",
    "99:59:59.999",
]
BAD_TIMES = [
    "1:60.000",
    "1:30,000",
    "1:30.00",
    "100:00.000",
    "1:2:03.004",
    "١:٣٠.٠٠٠",
    "\\N",
    "",
]
SPEEDS = ["218.3", " 201.125 ", "\\N", "0", "199", "-4.5"]
POINTS = [0.0, 0.0, 0.5, 1.0, 10.0, -1.0, float("nan"), float("inf")]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all eleven tables, keyed by table name."""
    rng = Random(seed)
    clean_tables = _generate_clean_tables(rng)
    laps = [
        lap for lap in clean_tables["lap_times"] if lap["race_id"] in (1, 2, 3, 2**40)
    ]
    return {
        **clean_tables,
        "source_objects": _generate_source_objects(rng, _generate_clean_tables(rng)),
        "lap_feed": _generate_feed(rng, laps[:200]),
        "lap_deliveries": _generate_deliveries(rng, laps),
    }


def _generate_clean_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    tables = {
        "circuits": [{"circuit_id": key} for key in CIRCUITS],
        "constructors": [{"constructor_id": key} for key in TEAMS[1:] + TEAMS[:2]],
        "drivers": [{"driver_id": key} for key in [*DRIVERS[:30], 77, 2**35]],
        "races": [
            {
                "race_id": key,
                "year": 2015 + key % 7,
                "circuit_id": choice([*CIRCUITS, 1, 2, 9]),
            }
            for key in RACES
            if key != 12
        ],
        **{name: [] for name in ("results", "qualifying", "pit_stops", "lap_times")},
    }
    for race_id in RACES:
        # Race 1 is skewed: it includes every driver, most of them on the same team.
        for driver_id in (
            DRIVERS if race_id == 1 else rng.sample(DRIVERS[:9] + DRIVERS[-2:], 6)
        ):
            team_id = 1 if race_id == 1 and rng.random() < 0.7 else choice(TEAMS)
            _add_entry(
                rng, tables, {"race_id": race_id, "driver_id": driver_id}, team_id
            )
    return {
        name: _inject_dirty_data(rng, SPECS[name], rows)
        for name, rows in tables.items()
    }


def _add_entry(
    rng: Random, tables: dict[str, list[dict]], entry: dict, team_id: int
) -> None:
    choice = rng.choice
    laps = [
        *range(1, choice([3, 11, 11, 11])),
        *choice([[], [], [], [0], [-2], [INT_MAX]]),
    ]
    lap_times = []
    for lap in laps:
        slowdown_ms = 30_000 if lap in (4, 5, 8) else 0
        time_ms = 90_000 + slowdown_ms + choice([0, 0, 0, 100, 500, 1000, 6300])
        lap_times.append(choice([0, -1, INT_MAX]) if rng.random() < 0.02 else time_ms)
        time_text = choice(
            [f"{time_ms // 60_000}:{time_ms % 60_000 / 1000:06.3f}"] * 20
            + TIMES
            + BAD_TIMES
        )
        tables["lap_times"].append(
            {**entry, "lap": lap, "time": time_text, "milliseconds": lap_times[-1]}
        )
    for lap in rng.sample([*range(12), INT_MAX], choice([0, 1, 2, 3])):
        time_ms = choice([20_000, 21_000, 21_001, 25_000, 119_999, 120_000, 0])
        tables["pit_stops"].append({**entry, "lap": lap, "milliseconds": time_ms})
    entry = {**entry, "constructor_id": team_id}
    tables["results"].append(
        {
            **entry,
            "result_id": len(tables["results"]) + choice([0, 0, 0, 1, 2**34]),
            "position": choice([1, 1, 2, 3, 4, None, None]),
            "position_order": rng.randint(-1, 9),
            "points": choice(POINTS),
            "laps": choice([len(laps), len(laps), 0, 4, -1]),
            "milliseconds": choice([min(sum(lap_times), INT_MAX), 900_000, None]),
            "fastest_lap_speed": choice(SPEEDS),
        }
    )
    for _ in range(choice([0, 1, 1, 1, 1, 2])):
        stage_times = {
            f"q{stage}_lap_time": choice(TIMES + BAD_TIMES) for stage in (1, 2, 3)
        }
        tables["qualifying"].append(
            {**entry, **stage_times, "qualify_id": len(tables["qualifying"])}
        )


def _inject_dirty_data(rng: Random, spec: TableSpec, rows: list[dict]) -> list[dict]:
    """Fill the remaining columns, then inject duplicates, conflicting records and nulls."""
    values_by_type = {
        "int": [0, 1, 1, 2, 3],
        "bigint": [1, 2],
        "float": [-12.5, 0.0, 47.125],
        "date": [
            date(1999, 12, 31),
            date(2020, 2, 29),
            date(2021, 5, 1),
            date(2021, 5, 2),
        ],
    }

    def sample_value(type_name: str) -> object:
        return rng.choice(values_by_type.get(type_name, TEXTS))

    filled_rows = [
        {**{f.name: sample_value(f.type) for f in spec.fields}, **row} for row in rows
    ]
    dirty_rows = [dict.fromkeys(spec.columns)]
    for row in filled_rows:
        field = rng.choice([f for f in spec.fields if f.name != "fastest_lap_speed"])
        with_null = {**row, rng.choice(spec.columns): None}
        modified = {**row, field.name: rng.choice(filled_rows)[field.name]}
        dirty_rows += rng.choices(
            [[row], [row, row], [row, modified], [row, with_null], [with_null]],
            [70, 10, 9, 9, 2],
        )[0]
    rng.shuffle(dirty_rows)
    return dirty_rows


def _to_csv_line(rng: Random, values: list) -> str:
    cells = [
        (
            '"' + v.replace('"', '""') + '"'
            if isinstance(v, str)
            else "" if v is None else str(v)
        )
        for v in values
    ]
    if rng.random() < 0.15:
        dirty_values = [
            "\\N",
            "",
            "1.5",
            "n/a",
            "9" * 20,
            "2025-02-30",
            "31/05/2025",
            " 7",
            "07",
            '"3"',
        ]
        cells[rng.randrange(len(cells))] = rng.choice(dirty_values)
    return ",".join(
        rng.choices([cells, cells[:2], [*cells, '"x,y"', "7"]], [18, 1, 1])[0]
    )


def _to_json_text(rng: Random, spec: TableSpec, row: dict) -> str:
    record = {}
    for field in spec.fields:
        value = row[field.name]
        if isinstance(value, float) and not abs(value) < 1e9:
            value = 2
        if field.type in ("int", "bigint", "float") and rng.random() < 0.02:
            value = rng.choice(["\\N", "7", 1.5, True, [1], {"a": 1}])
        key = rng.choice(field.spellings)
        record[key.upper() if rng.random() < 0.01 else key] = value
    if rng.random() < 0.1:
        record["remark"] = {"forename": "Nested", "laps": [1, 2]}
    return json.dumps(record, default=str, ensure_ascii=rng.random() < 0.5)


def _to_file_text(rng: Random, spec: TableSpec, rows: list[dict]) -> str:
    if spec.layout.is_csv:
        lines = [_to_csv_line(rng, list(row.values())) for row in rows]
    else:
        lines = [_to_json_text(rng, spec, row) for row in rows]
    if spec.layout is FileFormat.JSON_ARRAY:
        return (
            "[\n"
            + ",\n".join(lines + rng.choice([[], ["5", "null", "[]", '"x"']]))
            + "\n]"
        )
    if spec.layout is FileFormat.JSON_LINES:
        lines += [
            "junk",
            '{"url": "cut',
            '{"url": "u"} tail',
            "{'url': 'u'}",
            "[{}, {}]",
            "{}",
        ]
    lines += ["", "  "]
    rng.shuffle(lines)
    if spec.layout is FileFormat.CSV_WITH_HEADER:
        lines.insert(0, "some,other,names")
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_source_objects(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    files: dict[str, str | bytes] = {
        ".hidden": "x",
        "Races/other_case.csv": "a\n1",
        "empty folder/": "",
        "lap_times/": "",
        "lap_times_old/part.csv": "9,9,9,9,9,9",
        "maps.v2/2025/überblick 1.bin": bytes(range(256)),
        "weather/readings.csv": 'a,b\n1,"10:00:00",20.5,31.25,true\n\\N,\\N,warm,,\n2',
        "pit_stops/cut_off.json": '[{"raceId": 1}, {"raceId": 2',
        "pit_stops/none.json": "[]\n",
        "qualifying/blank.json": " \n",
        "qualifying/with_tail.json": '[{"raceId": 1}] tail',
    }
    for name, spec in SPECS.items():
        rows = tables[name]
        if name == "lap_times":
            rows = [row for row in rows if row["race_id"] in (2, 5, 2**40, None)]
        rows = rows[: len(rows) * 2 // 3]
        keys = [f"{name}.txt", f"{name}/part 1+[a]%20.txt", f"{name}/year=2025/é:2.txt"]
        for index, key in enumerate(keys):
            files[key] = _to_file_text(rng, spec, rows[index::3] + rows[:2])
        for hidden_path in (
            "_temporary/0/part.txt",
            ".part.crc",
            "_stage=1/part.txt",
            "_metadata",
        ):
            files[f"{name}/{hidden_path}"] = files[keys[0]]
        files[f"{name}/empty.txt"] = ""
    return [
        make_source_object(key, content, rng.randrange(2))
        for key, content in files.items()
    ]


def _generate_feed(rng: Random, laps: list[dict]) -> list[dict]:
    lines = [_to_csv_line(rng, list(lap.values())) for lap in laps + laps[:40]] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    rows = [
        {"line_no": 7 * index - 20, "line": line} for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng: Random, laps: list[dict]) -> list[dict]:
    records = []
    for lap in rng.choices(laps, k=len(laps) * 2) + [laps[0]] * 40:
        message = {
            key: None if value is None else str(value) for key, value in lap.items()
        }
        key = rng.choice(list(message))
        if rng.random() < 0.15:
            message[key] = rng.choice(
                [None, "", "\\N", "+1", " 2", "03", "9" * 20, 4, "89000"]
            )
        elif rng.random() < 0.03:
            message[key.upper()] = message.pop(key)
        records.append(make_delivery_record(message))
    valid_json = json.dumps({"race_id": "1", "driver_id": "1", "lap": "1"}).encode()
    bad_payloads = [
        b"\xff" + valid_json,
        valid_json[:-1],
        valid_json + b" tail",
        valid_json + valid_json,
        b"[" + valid_json + b"]",
        b"5",
    ]
    records += [
        make_delivery_record(payload)
        for payload in [*bad_payloads, b"null", b" ", b"{}", b"{'lap': '1'}"]
    ]
    records += [
        {"kinesis": {"data": data}}
        for data in (None, "", "e30", "e3 0", "e30=\n", "====")
    ]
    records += [None, {"kinesis": None}]
    rng.shuffle(records)

    deliveries = [delivery(-5, None), delivery(-4, [])]
    while records:
        batch_size = rng.randint(1, 12)
        batch = records[:batch_size]
        records = records[batch_size:]
        sent_at = 150 * rng.randrange(14) + rng.choice([0, 0, 0.000001])
        delay = rng.choice([1.9, 600, 600.000001, 90_000, -0.5])
        deliveries.append(delivery(2**40 + 3 * len(deliveries), batch, sent_at, delay))
    rng.shuffle(deliveries)
    return deliveries
