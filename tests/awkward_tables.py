"""Small payment tables of edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txnlab.schema import KEY, LABEL, SCHEMAS, SPLITS, TIME

DOUBLE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    1.0,
    2.0,
    10.0,
    -1.0,
    -2.5,
    0.1,
    1e-7,
    5e8,
]
STRING_VALUES = [
    *(
        None,
        "",
        " ",
        "null",
        "NaN",
        "a",
        "A",
        " a",
        "a ",
        "a  b c",
        "a/b/c",
        "a/",
        "/",
        "a..b",
    ),
    *(
        "x.edu",
        "x.EDU",
        "x-edu",
        "x.edu ",
        ".edu",
        "a.b.c.d",
        "#x",
        "it's",
        "${env:HOME}",
    ),
    *(
        'say "hi", twice',
        '"',
        '""',
        "back\\slash\\",
        "tab\t",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
    ),
    # One letter in NFC and NFD form, and two characters whose sort order is reversed in UTF-16.
    *(chr(0xE9), "e" + chr(0x301), chr(0xFF21), chr(0x1F4F1), "long " * 900),
]
BIGINT_VALUES = [None, -3, 2, 10, 7351, 2**40]
_VALUES_BY_TYPE = {
    "double": DOUBLE_VALUES,
    "string": STRING_VALUES,
    "bigint": BIGINT_VALUES,
    "int": [0],
}

_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        "+7",
        "-7",
        "007",
        " 7",
        "7 ",
        "7.0",
        "7.",
        ".5",
        ".",
        "1e3",
        "1E-3",
        "1e",
    ),
    *(
        "inf",
        "-inf",
        "+inf",
        "Infinity",
        "NaN",
        "nan",
        "7d",
        "0x10",
        "1_0",
        chr(0x663),
        "word",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        '"1,5"',
        '"7',
        '7"',
        '"7"x',
    ),
]


def write_edge_case_tables(output_dir: Path, n_payments: int) -> str:
    """Write all six tables to ``output_dir``. All are empty if ``n_payments`` is 0."""
    rng = random.Random(7)
    tables = {}
    for split_index, split in enumerate(SPLITS):
        # Include negative IDs and IDs that lose precision when cast to double.
        ids = [
            -5 - i if i % 7 == 0 else 2**53 + i
            for i in range(split_index, n_payments + split_index)
        ]
        payments = _generate_random_rows(f"{split}_transaction", ids, rng)
        for row in payments:
            row[TIME] = rng.choice(
                [86_400, rng.randrange(-200_000, 6_000_000), 2_592_000 * split_index]
            )
            if LABEL in row:
                row[LABEL] = int(rng.random() < 0.2)
        identity_ids = [
            *ids[::2],
            *ids[::10],
            *ids[4:5] * (n_payments // 3),
            *range(n_payments // 50),
        ]
        identity_rows = _generate_random_rows(f"{split}_identity", identity_ids, rng)
        tables[f"{split}_transaction"] = payments
        tables[f"{split}_identity"] = identity_rows + identity_rows[::9]

    for name, rows in tables.items():
        rng.shuffle(rows)
        _write_parquet(output_dir, name, rows, to_arrow_schema(SCHEMAS[name]))
    submission_ids = [row[KEY] for row in tables["test_transaction"][3:]] + list(
        range(n_payments // 100)
    )
    template_schema = pa.schema([(KEY, pa.int64()), (LABEL, pa.float64())])
    _write_parquet(
        output_dir,
        "submission_template",
        [{KEY: key, LABEL: 0.5} for key in submission_ids],
        template_schema,
    )
    lines_schema = pa.schema(
        {
            "line_id": pa.int64(),
            "feed": pa.string(),
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "line_text": pa.string(),
        }
    )
    _write_parquet(
        output_dir,
        "csv_lines",
        _generate_deliveries(tables, rng) if n_payments else [],
        lines_schema,
    )
    return str(output_dir)


def _write_parquet(
    output_dir: Path, name: str, rows: list[dict], schema: pa.Schema
) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def _generate_random_rows(name: str, ids: list[int], rng: random.Random) -> list[dict]:
    """Generate one row per ID, with each column's skew ranging from uniform to constant."""
    rows = [{KEY: key} for key in ids]
    for field in SCHEMAS[name].fields[1:]:
        values = _VALUES_BY_TYPE[field.dataType.simpleString()]
        dominant_value = rng.choice(values)
        skew = rng.choice([0, 0, 0.3, 0.3, 0.6, 0.9, 1])
        for row in rows:
            row[field.name] = (
                dominant_value if rng.random() < skew else rng.choice(values)
            )
    return rows


def _format_csv_field(value) -> str:
    if value is None:
        return ""
    if not isinstance(value, str):
        return repr(value).replace("nan", "NaN")
    text = value.replace("\n", " ").replace("\r", " ")
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set('",') or not text
        else text
    )


def _generate_deliveries(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    files = {("mystery", "m.csv"): ["a,b,a", "1,x,2.5", '2,"",', "a,b,a", "3"]}
    for name, rows in tables.items():
        header = ",".join(SCHEMAS[name].names)
        header = header.replace("id_", "id-") if name == "test_identity" else header
        records = [
            [_format_csv_field(value) for value in row.values()] for row in rows[:20]
        ]
        valid_lines = [",".join(fields) for fields in records]
        edge_case_lines = [
            ",".join([*fields[:index], edge_case, *fields[index + 1 :]])
            for edge_case in _EDGE_CASE_CSV_FIELDS
            for index, fields in enumerate(rng.sample(records, 5))
        ]
        malformed_lines = [
            "",
            header,
            valid_lines[0] + ",",
            valid_lines[1].rpartition(",")[0],
            valid_lines[2][:30],
        ]
        files[name, "clean.csv"] = [header, *valid_lines, valid_lines[0], header]
        files[name, "dirty.csv"] = [header, *edge_case_lines, *malformed_lines]
        files[name, "bare.csv"] = [header]
        files[name, "headless.csv"] = ['"unclosed', valid_lines[3]]
    lines = [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line_text": text}
        for (feed, file_name), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
