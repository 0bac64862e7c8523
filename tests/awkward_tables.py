"""Small tables of schema-valid edge cases: skewed keys, many ties, extreme values and malformed text.

All data is synthetic, including the corrupted files, logs and error messages.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.functions.csv import MISSING_TOKENS
from quayside.plans.customs.deliveries import DELIVERY_COLUMNS
from quayside.sources import tables

NAN, INF = float("nan"), float("inf")
NEW_YEAR = datetime.datetime(2019, 1, 1)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

ORIGINS = (
    ["CHN"] * 12
    + ["JPN"] * 4
    + ["USA", "USA", "chn", " CHN", "CHN\xa0", "", " ", "TOTAL", "ZZZ", "ñ", None]
)
UNICODE_ORIGINS = ["ﬁN", "\U0001f30f", "CHN\n", "ıDN"]
TEXTS = [
    "A, B",
    'SAY "HI"',
    '"',
    "TWO\nLINES",
    "\n\n",
    "C:\\",
    '\\"',
    " PIÑAS ",
    "NA",
    "#1",
    '\x85\t\0"',
    "",
    None,
]
UNICODE_TEXTS = ["CR\rLF\r\n", "€ \U0001f4e6", "X" * 30_000]
NUMBER_FIELDS = [
    "1",
    "-7",
    "+3",
    "5.",
    ".5",
    "1e3",
    "2.5E-2",
    "007",
    "1d",
    "1.2.3",
    "12,480.50",
    " 4",
    "1\n",
    "inf",
]


def write_table(table: tables.Table, rows: list[tuple], path: Path) -> None:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, table.schema.split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(
    folder: Path, rows_by_table: dict[tables.Table, list[tuple]], n_parts: int = 1
) -> str:
    for table, rows in rows_by_table.items():
        for part in range(n_parts):
            write_table(
                table,
                rows[part::n_parts],
                folder / f"{table.name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def generate_edge_case_rows(seed: int = 1) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    records = _random_records(rng)
    logs = [
        (run_id, _random_log(rng), _random_stderr(rng)) for run_id in range(-5, 145)
    ]
    rows_by_table = {
        tables.CUSTOMS_RECORDS: records,
        tables.CUSTOMS_FILES: _random_files(rng),
        tables.CUSTOMS_AMENDMENTS: _random_amendments(
            rng, [record[0] for record in records]
        ),
        tables.ORIGIN_CODES: [
            ("CHN", "East"),
            ("JPN", "East"),
            ("USA", "West"),
            ("FIN", "North"),
            ("IDN", "East"),
        ],
        tables.JOB_RUNS: [_random_run(rng, run_id) for run_id in range(150)],
        tables.RUN_LOGS: logs,
        tables.RUN_LOG_LINES: _random_log_lines(rng, logs[:40]),
        tables.RUN_CHECKPOINTS: _random_checkpoints(rng),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}


def format_csv_line(rng: random.Random, fields: list[str]) -> str:
    def format_field(field: str) -> str:
        must_quote = any(char in field for char in ',"\r\n') or fields == [""]
        return (
            '"' + field.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else field
        )

    return ",".join(map(format_field, fields))


def _random_timestamp(rng):
    return NEW_YEAR + datetime.timedelta(
        days=rng.choice([0, 30, 31, 68, 150, 364, 365]), hours=rng.randrange(24)
    )


def _random_value(rng):
    typical = round(rng.lognormvariate(6, 1), 2)
    return rng.choice(
        [typical] * 12
        + [500.0] * 10
        + [typical * 1e6, typical / 1e5, -typical, 0.0, -0.0, NAN, None]
    )


def _random_records(rng):
    def build_record(record_id, origin, value):
        line_key = rng.choice(
            [
                (10, 1),
                (rng.randrange(-10, 60), rng.randrange(3)),
                rng.choice([(None, 1), (3, None)]),
            ]
        )
        return (
            record_id,
            *line_key,
            rng.choice([_random_timestamp(rng)] * 9 + [None]),
            rng.choice(TEXTS),
            rng.choice([1, 2, 3, None]),
            rng.choice(["0101", "0101", "0101 ", "9999", "", "é", None]),
            rng.choice(TEXTS + UNICODE_TEXTS),
            origin,
            rng.choice([origin, "SGP", None]),
            rng.choice([True, False, None]),
            rng.choice([_random_value(rng), INF]),
            value,
            _random_value(rng),
        )

    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 2_000), 401)]
    edge_cases = [
        ("BIG", INF),
        ("BIG", 1.0),
        ("LOW", -INF),
        ("NIL", None),
        ("NIL", NAN),
        ("NET", 4.0),
        ("NET", -4.0),
    ]
    edge_cases += [("ONE", 0.1)] * 13
    random_cases = [
        (rng.choice(ORIGINS + UNICODE_ORIGINS), _random_value(rng))
        for _ in ids[len(edge_cases) :]
    ]
    return [
        build_record(record_id, *pair)
        for record_id, pair in zip(ids, random_cases + edge_cases)
    ]


def _random_files(rng):
    def random_field(name):
        choices = {
            "countryorigin_iso3": [origin or "" for origin in ORIGINS],
            "dutiablevaluephp": [f"{rng.uniform(1, 900):.2f}", "1000"] * 12
            + NUMBER_FIELDS,
            "preferential": ["True", "false", "TRUE"],
            "entry_id": ["1", "+2", "-9223372036854775808"],
            "item_no": ["1", "9223372036854775808"],
            "netmasskg": [*NUMBER_FIELDS, "25 kg", "1e999"],
            "importer_id": NUMBER_FIELDS,
            "never filled": [""],
        }.get(name, [text or "" for text in TEXTS] + ["CR\r\nLF"])
        return rng.choice(MISSING_TOKENS if rng.random() < 0.08 else choices)

    def build_csv(header, n_records):
        lines = [format_csv_line(rng, header)]
        for _ in range(n_records):
            fields = [random_field(name) for name in header]
            ragged_rows = [
                fields[: rng.randint(1, len(fields))],
                [*fields, ""],
                [*fields, "x"],
            ]
            lines += [format_csv_line(rng, rng.choice([fields] * 20 + ragged_rows))] + [
                ""
            ] * (rng.random() < 0.05)
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "", newline])
            + newline.join(lines)
            + rng.choice(["", newline])
        ).encode("latin-1")

    default_header = list(DELIVERY_COLUMNS)
    headers = [
        default_header,
        default_header[::-1],
        [
            *default_header,
            "remarks",
            "never filled",
            "a.b `c`",
            "Port",
            "row_id",
            "two\nlines",
        ],
        ["dutiablevaluephp", "countryorigin_iso3"],
        ["countryorigin_iso3", "port"],
        ["CountryOrigin_ISO3", "dutiablevaluephp"],
    ]
    contents = [build_csv(header, rng.randrange(3, 25)) for header in headers * 2]
    contents += [
        build_csv(default_header, 90),
        build_csv(default_header, 0),
        build_csv(["only here"], 0),
        b"",
        b"",
        b"\r\n\n",
        contents[0],
    ]
    ids = [-3, -20, 2**62, *rng.sample(range(120), len(contents) - 3)]
    names = ["same.csv", "../up.csv", "_hidden", ""]
    return [
        (file_id, rng.choice(names), NEW_YEAR, data)
        for file_id, data in zip(ids, contents)
    ]


def _random_amendments(rng, record_ids):
    targets = (
        [record_ids[5]] * 30
        + rng.sample(record_ids, 50)
        + record_ids[-20:]
        + [5_000, 5_001, 5_002] * 3
    )
    operations = ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
    rows = [
        (
            amendment_id,
            target,
            _random_timestamp(rng).replace(hour=0),
            rng.choice(operations),
            rng.choice(ORIGINS),
            _random_value(rng),
        )
        for amendment_id, target in enumerate(targets)
    ]
    return rows + rng.sample(rows, 20)


def _random_run(rng, run_id):
    settings = rng.choice(
        [
            (5, 1_000),
            (rng.choice([0, 1, 2, 3, 5]), rng.choice([0, 1_000, 50_000, None])),
        ]
    )
    return (
        run_id,
        _random_timestamp(rng).replace(hour=0),
        rng.choice(["oak", "elm", None]),
        *settings,
        rng.choice([0, 1, None]),
    )


def _random_log(rng):
    def random_duration():
        edge_cases = [
            "5.",
            ".5",
            "0.0000",
            "0.00005",
            rng.choice(["1.2.3", ".", "12", "0.3"]),
        ]
        return rng.choice(
            ["0.1000", "0.2000", "0.3000", f"{rng.uniform(0, 3):.4f}"] * 6 + edge_cases
        )

    def build_section(name):
        means = [
            "0  CHN  1.500000",
            "1  CHN  9.0",
            "2 JPN NaN",
            "3 USA -1.5e+03",
            "4  USA  -1500.0",
            " 5 KOR 1.0",
        ]
        totals = rng.sample(["0.6002", "0.6003", random_duration()], 2)
        return [
            f"{rng.choice(['', '', 'né '])}=== {name} Processing ===",
            *[
                f"> Task done in {random_duration()} seconds."
                for _ in range(rng.choice([3] * 25 + [2, 4]))
            ],
            *rng.sample(
                [
                    *means,
                    "6 THA 1.0 ",
                    "7 SGP 2.0\r\r",
                    "8 DEU 3.0\u2028",
                    "task done in 9 seconds",
                ],
                4,
            ),
            *[
                f"{name} Processing Time Total: {total} seconds."
                for total in totals[: rng.randrange(3)]
            ],
        ]

    workers = ["1", "2", "3", "4", "01", "0", "9", "9" * 30]
    lines = [f"DataFrame created in {random_duration()} seconds."] * rng.randrange(
        2
    ) + build_section("Sequential")
    lines += rng.choice([build_section("Parallel")] * 15 + [[]]) + [
        "DataFrame created in 0.0100 seconds."
    ]
    lines.append(
        "".join(
            f"Processor {w} has done Task {t}"
            for w in workers
            for t in "1234"
            if rng.random() < 0.9
        )
    )
    log = rng.choice(["\n", "\n", "\r\n", " "]).join(lines)
    return rng.choice([log] * 30 + [None, "", log * 5, log + "\n=== Parallel"])


def _random_stderr(rng):
    return rng.choice(
        [
            None,
            "",
            " \r\n\t\n",
            "warning\n  MemoryError: out\tof room \r\n \n",
            "a\rb\xa0",
        ]
    )


def _random_log_lines(rng, logs):
    lines = [
        (run_id, line_no * step, NEW_YEAR, text)
        for run_id, log, _ in logs
        for step in [rng.choice([1, 1, 1_000])]
        for line_no, text in enumerate((log or "").split("\n"))
        if rng.random() < 0.98
    ]
    return [
        *lines,
        *rng.sample(lines, 60),
        *[lines[3]] * 200,
        (999, 2**31 - 1, NEW_YEAR, "last"),
    ]


def _random_checkpoints(rng):
    def build_reading(checkpoint_id):
        process_key = rng.choice(
            [(1, 0), (rng.randrange(25), rng.randrange(-1, 4)), (2, rng.randrange(40))]
        )
        micros = rng.choice([0, 0, 49, 50, 150, 1_234_500_000, rng.randrange(10**10)])
        timestamp = datetime.datetime(2021, 3, 14, 1, 45) + datetime.timedelta(
            microseconds=micros
        )
        return (
            checkpoint_id,
            *process_key,
            rng.choice(["start", "sort", "Sort", "end"]),
            rng.choice([timestamp] * 9 + [None]),
        )

    readings = [build_reading(checkpoint_id) for checkpoint_id in range(300)]
    return [*readings, *rng.sample(readings, 30), *[readings[7]] * 150]
