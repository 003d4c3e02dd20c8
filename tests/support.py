"""Test helpers for building small tables and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsteward.plans.access.tables import ACCESS_LOG, DB_OBJECTS
from rowsteward.plans.campus.tables import CAMPUS_DUMP
from rowsteward.plans.catalog import Job, get_equivalent_sql
from rowsteward.plans.shop.tables import SHOP_TABLES
from rowsteward.plans.staffing.tables import EMPLOYEE_CHANGES, STAFFING_TABLES
from rowsteward.schema import Table, TableSpec

_INPUTS = [
    *STAFFING_TABLES,
    EMPLOYEE_CHANGES,
    *SHOP_TABLES,
    CAMPUS_DUMP,
    DB_OBJECTS,
    ACCESS_LOG,
]
INPUT_TABLES = {spec.name: spec for spec in _INPUTS}

Record = Mapping[str, Any]


def create_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence[Any]]) -> Table:
    return Table(spec, create_dataframe(spark, spec.ddl, rows))


def write_parquet(path: Path, spec: TableSpec, records: Iterable[Record]) -> None:
    """Write records to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(spec.ddl))
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_inputs(input_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to a directory. Tables not provided are written empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name, spec in INPUT_TABLES.items():
        write_parquet(input_dir / f"{name}.parquet", spec, tables.get(name, []))
    return str(input_dir)


def make_records(columns: str, *rows: Sequence[Any]) -> list[Record]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_employee_change(
    change_no: int, op: str = "insert", emp_id: int | None = None, **column_values: Any
) -> Record:
    """Build an employee change feed record that sets only the given columns."""
    metadata = {"change_no": change_no, "changed_at": datetime(2026, 1, 1), "op": op}
    return (
        metadata
        | {"emp_id": emp_id, "set_columns": list(column_values)}
        | column_values
    )


def read_records(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_multiset(rows: DataFrame | Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to an unordered multiset, rounding doubles to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def values(df: DataFrame, column: str) -> list[Any]:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()), key=lambda v: (v is None, v)
    )


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Map each key to its column value, or a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(input_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(job: Job, result: DataFrame, input_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's equivalent SQL in DuckDB."""
    expected = run_sql(input_dir, get_equivalent_sql(job))
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        to_multiset(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute the DataFrame and return each physical plan node's name and metrics in pre-order."""

    def iter_scala(collection: Any) -> Iterator[Any]:
        iterator = collection.iterator()
        while iterator.hasNext():
            yield iterator.next()

    def walk(node: Any) -> Iterator[tuple[str, dict[str, int]]]:
        yield node.nodeName(), {
            pair._1(): pair._2().value() for pair in iter_scala(node.metrics())
        }
        for child in iter_scala(node.children()):
            yield from walk(child)

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return list(walk(replanned_df._jdf.queryExecution().executedPlan()))
