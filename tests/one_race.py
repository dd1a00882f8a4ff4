"""Minimal source files that produce one fact row, and the expected row."""

SINGLE_RACE_FILES = {
    "circuits.csv": "header\n3",
    "races/2025.csv": "header\n1,2025,1,3",
    "constructors.json": '{"constructorId": 4, "name": "Arrow"}',
    "drivers.json": '{"driverId": 2}',
    "qualifying/1.json": '[{"qualifyId": 8, "raceId": 1, "driverId": 2, "position": 1}]',
    "results.json": (
        '{"resultId": 9, "raceId": 1, "driverId": 2, "constructorId": 4, "position": 1, '
        '"laps": 50, "fastestLapSpeed": "218.3"}'
    ),
    "weather.csv": "header",
}
EXPECTED_FACT_ROW = (9, 3, 1, 2025, 2, "Arrow", 1, 1, 50, 218.3, 1, 1, 0, 1)
