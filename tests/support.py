"""Helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskroute import schemas

START = datetime(2024, 7, 1, tzinfo=UTC)


def start_spark(checkpoint_dir: Path) -> SparkSession:
    """Start a local SparkSession that retries each failed task once.

    The time zone is deliberately unusual, since results must not depend on it.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return session


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, a Monday at midnight UTC."""
    return START + timedelta(**offset)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    folder: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Add one Parquet file to a directory, simulating an upstream feed."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_build_commands(folder: Path, *commands: tuple) -> None:
    """Append build commands given as ``(command_id, hour, kind, body)`` tuples."""
    rows = [
        {
            "command_id": command_id,
            "sent_at": at(hours=hour),
            "kind": kind,
            "body": body,
        }
        for command_id, hour, kind, body in commands
    ]
    append_parquet_file(folder, rows, schemas.BUILD_COMMAND_SCHEMA)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_formatted_plan(result: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    sql_utils = result.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(result._jdf.queryExecution(), "formatted")


def rows_of(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [dict(row) for row in table]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sort_key(row: dict) -> tuple:
    non_floats = [
        repr(str(v)) if v is not None else ""
        for v in row.values()
        if type(v) is not float
    ]
    return non_floats, [value for value in row.values() if type(value) is float]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
