"""Test reading and parsing of CSV export lines. The malformed lines are synthetic."""

import random
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.shops import write_export
from tillbook.operators.frames import create_small_dataframe
from tillbook.sources.csv_format import parse_lines
from tillbook.sources.exports import Export, read_lines
from tillbook.sources.schemas import (
    DATE,
    INTEGER,
    ORDERS,
    RAW_TABLES,
    REFUNDS,
    TEXT,
    TableSpec,
)

EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        '""""',
        " ",
        '"a,b"',
        '"a""b"',
        '""",""x"',
        "a\\",
        '"a\\"',
        "é😀",
        "a\rb",
    ],
    *['a"b', '"a', 'a"', '"a"b', ' "a"', '"a" ', '"""'],
    *["0001-01-01", "0000-01-01", "1582-10-10", "2024-02-29", "2025-02-29", "2026-1-5"],
    *["2026-01-05 ", "2026-01-05T00", "٢٠٢٦-01-05", '"9999-12-31"', "7\u2028"],
    *[
        "-0",
        "+1",
        "1.",
        ".5",
        "1.5",
        "1.505",
        "1e3",
        "١",
        "9" * 16,
        "9" * 17,
        "9" * 18,
        "9" * 19,
    ],
]


def reference_split(line: str) -> list[str] | None:
    fields, pending = [], []
    for token in line.split(","):
        pending.append(token)
        field = ",".join(pending)
        if field.count('"') % 2 == 0:
            is_quoted = field.startswith('"') and field.endswith('"')
            text = field[1:-1] if is_quoted else field
            if '"' in (text.replace('""', "") if is_quoted else text):
                return None
            fields.append(text.replace('""', '"'))
            pending = []
    return None if pending else fields


def reference_convert(text: str, data_type):
    if data_type == TEXT:
        return text
    pattern, convert = {
        DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
        INTEGER: (r"-?\d{1,18}", int),
    }.get(data_type, (r"-?\d{1,16}(\.\d\d?)?", Decimal))
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return convert(text)


def reference_parse(line: str, spec: TableSpec) -> tuple:
    """Return the typed values for a valid line, or (error reason, column) for an invalid one."""
    fields = reference_split(line)
    if fields is None:
        return "quoting", None
    if len(fields) != len(spec.columns):
        return "field_count", None
    raw_values = dict(zip(spec.columns, fields, strict=True))
    if missing := [
        name for name, text in raw_values.items() if name in spec.required and not text
    ]:
        return "required", missing[0]
    values = []
    for name, text in raw_values.items():
        try:
            values.append(reference_convert(text, spec.columns[name]) if text else None)
        except ValueError:
            return "type", name
    return tuple(values)


def parse_with_spark(spark, lines: list[str], spec: TableSpec) -> list[tuple]:
    lines_df = create_small_dataframe(
        spark, enumerate(lines, start=1), "line_no bigint, line string"
    )
    rows = parse_lines(lines_df, spec).orderBy("line_no").collect()
    return [tuple(row.fault or (row[name] for name in spec.columns)) for row in rows]


@pytest.mark.parametrize("spec", RAW_TABLES, ids=lambda spec: spec.name)
def test_parser_matches_reference_implementation(spark, spec):
    rng = random.Random(5)
    valid_fields = [
        {TEXT: "x", DATE: "2026-01-05"}.get(data_type, "12")
        for data_type in spec.columns.values()
    ]
    lines = [" ", ",", '"']
    for _ in range(1500):
        fields = [
            rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.3 else field
            for field in valid_fields
        ]
        lines.append(",".join(rng.choice([fields] * 10 + [fields[:-1], [*fields, ""]])))
    parsed = parse_with_spark(spark, ['any "header', "", *lines], spec)
    assert parsed == [reference_parse(line, spec) for line in lines]


def test_parses_very_long_lines_without_truncation(spark):
    reason = 'said "no", twice; ' * 50_000
    escaped = reason.replace('"', '""')
    lines = ["header", f'r1,o1,,,"{escaped}"', f'r2,o1,,,"{escaped}', '"",' * 50_000]
    assert parse_with_spark(spark, lines, REFUNDS) == [
        ("r1", "o1", None, None, reason),
        ("quoting", None),
        ("field_count", None),
    ]


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_line_numbers_are_independent_of_input_partitioning(
    spark, tmp_path, split_bytes
):
    lines = {
        "orders 1.csv": ["\ufeffheader", *("é" * (n % 17) for n in range(300)), "last"],
        "orders 2.csv": ["", "after an empty header", "x" * 3000, " ", "with\rreturn"],
        "orders 3.csv": ["header only"],
    }
    line_endings = {"orders 1.csv": "\n", "orders 2.csv": "\r\n", "orders 3.csv": ""}
    files = {name: line_endings[name].join(lines[name]) for name in lines}
    extra_files = {
        "orders 1.csv.log": "x",
        "Orders 4.csv": "x",
        "orders.csv": "x",
        "orders 5.csv": "",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    export = Export.open(
        session, write_export(tmp_path, "2026-05-01", files | extra_files)
    )

    assert collect_sorted_rows(read_lines(session, export.paths(ORDERS))) == [
        (date(2026, 5, 1), name, line_no, line.removeprefix("\ufeff"))
        for name in lines
        for line_no, line in enumerate(lines[name], start=1)
    ]
