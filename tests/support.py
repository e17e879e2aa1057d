"""Test helpers for building small tables and PDFs and comparing results."""

import base64
import datetime
import io
import os
import zlib
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.sources.schemas import SCHEMAS

DAY = datetime.date(2024, 3, 5)
NOON = datetime.datetime(2024, 3, 5, 12, tzinfo=datetime.UTC)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: object) -> None:
    raise Stopped


def append_rows(data_dir: Path | str, table: str, rows: Iterable[Sequence]) -> Path:
    """Append rows to a table as a new Parquet part file and return its path."""
    schema = to_arrow_schema(SCHEMAS[table])
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)
    return part_path


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table in ``SCHEMAS``, leaving unspecified tables empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def write_inbox(inbox_dir: Path, files: Iterable[Sequence]) -> str:
    """Write ``receipt_files`` rows as files on disk, preserving their modification times."""
    for path, modified_at, content in files:
        (inbox_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / path).write_bytes(content)
        os.utime(inbox_dir / path, (modified_at.timestamp(),) * 2)
    return str(inbox_dir)


def read_table(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with a small relative tolerance."""

    def sort_key(row: tuple) -> str:
        normalized = (
            int(value) if isinstance(value, Decimal) else value for value in row
        )
        return repr(
            [
                f"{value:.6g}" if isinstance(value, float) else value
                for value in normalized
            ]
        )

    def approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert sorted(map(tuple, actual_rows), key=sort_key) == [
        approx_row(row) for row in expected_rows
    ]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the larger of its shuffle write and shuffle read bytes."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_totals() -> tuple[int, int]:
        context.listenerBus().waitUntilEmpty()
        summary = context.statusStore().executorSummary("driver")
        return summary.totalShuffleWrite(), summary.totalShuffleRead()

    baseline = get_shuffle_totals()
    action()
    return max(
        after - before
        for after, before in zip(get_shuffle_totals(), baseline, strict=True)
    )


def receipt_text(
    name: str = "Botas", quantity: object = 10, day: str = "05-03-2024"
) -> str:
    return f"Producto: {name}\nCantidad: {quantity}\nFecha de Ingreso: {day}"


def build_content_stream(text: str) -> bytes:
    """Build a PDF content stream that renders each line of ``text``."""

    def escape_literal(line: str) -> bytes:
        safe_bytes = set(range(32, 127)) - set(b"()\\")
        return b"".join(
            bytes([b]) if b in safe_bytes else b"\\%03o" % b
            for b in line.encode("cp1252")
        )

    lines = enumerate(text.split("\n") if text else [])
    return b"".join(
        b"BT /F1 12 Tf 1 0 0 1 100 %d Tm (%b) Tj ET\n"
        % (760 - 20 * number, escape_literal(line))
        for number, line in lines
    )


def build_stream_object(data: bytes, encoding: str = "plain") -> bytes:
    filters, encoded = {
        "plain": (b"", data),
        "flate": (b"/Filter /FlateDecode", zlib.compress(data)),
        "ascii85": (
            b"/Filter [/ASCII85Decode /FlateDecode]",
            base64.a85encode(zlib.compress(data), wrapcol=72) + b"~>",
        ),
    }[encoding]
    return b"<< %b /Length %d >>\nstream\n%b\nendstream" % (
        filters,
        len(encoded),
        encoded,
    )


def build_pdf_from_objects(objects: dict[int, bytes]) -> bytes:
    """Serialize objects 1 to n as a PDF, in the given order. Object 1 is the document catalog."""
    body, offsets = b"%PDF-1.4\n", {}
    for number, content in objects.items():
        offsets[number] = len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (number, content)
    size = len(objects) + 1
    entries = b"".join(
        b"%010d 00000 n \n" % offsets[number] for number in sorted(offsets)
    )
    xref = b"xref\n0 %d\n0000000000 65535 f \n%b" % (size, entries)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n" % (
        size,
        len(body),
    )
    return body + xref + trailer + b"%%EOF\n"


def build_pdf(*pages: str | bytes, encoding: str = "flate") -> bytes:
    """Build a PDF with one page per text or raw content stream, stored in reverse page order."""
    object_numbers = [3 + 2 * position for position in range(len(pages))]
    kids = b" ".join(b"%d 0 R" % number for number in object_numbers)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Count %d /Kids [%b] >>" % (len(pages), kids),
    }
    for number, page in reversed(list(zip(object_numbers, pages, strict=True))):
        content = build_content_stream(page) if isinstance(page, str) else page
        objects[number] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            number + 1
        )
        objects[number + 1] = build_stream_object(content, encoding)
    return build_pdf_from_objects(objects)
