"""Helpers to build input tables, run jobs on them and compare the results."""

import contextlib
import io
import os
import uuid
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftop import catalog
from rooftop.operators.cleaning import clean_listings
from rooftop.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_folder(scale_factor):
    """Return the sample data folder for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def parametrize_markets(*fixture_names):
    """Run a test once for each named market fixture, which it receives as `market`."""
    return pytest.mark.parametrize("market", fixture_names, indirect=True)


def make_raw_listing(listing_id=1, **fields):
    """Build a synthetic raw listing from valid defaults, overridden by `fields`."""
    defaults = {
        "title": "Appartement lumineux",
        "price": "900 000 DH",
        "city": "Rabat",
        "district": "Centre",
        "posted": "2024-03-01",
        "bedrooms": "2",
        "bathrooms": "1",
        "area": "80 m²",
        "url": f"https://adverts.example/{listing_id}",
        "deal": "vendre",
        "ptype": "appartements",
    }
    overrides = {
        k: str(v) if k in defaults and v is not None else v for k, v in fields.items()
    }
    return {"listing_id": listing_id, **defaults, **overrides}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples using the schema of `table_name`."""
    columns = TABLE_SCHEMAS[table_name]
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts or tuples using the schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_listings_df(spark, rows):
    """Build a DataFrame of cleaned listings from `make_raw_listing` rows."""
    return clean_listings(make_df(spark, "listings_raw", rows))


def add_file(folder, table_name, rows):
    """Append rows to `table_name` as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder, **tables):
    """Write all input tables, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return folder


class Market:
    """Test harness that runs Spark jobs and DuckDB queries on a folder of input tables."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self._results = {}
        self._database = duckdb.connect()
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
            )

    def run(self, job):
        """Run a job and return its rows, caching the result and registering it in DuckDB by job name."""
        if job not in self._results:
            self._results[job] = catalog.get_jobs()[job](
                self.spark, self.folder
            ).toArrow()
            self._database.register(job, self._results[job])
        return self._results[job].to_pylist()

    def expected(self, job):
        """Return the expected rows from the job's reference query."""
        return (
            self._database.sql(catalog.get_reference_queries()[job])
            .to_arrow_table()
            .to_pylist()
        )

    def sql(self, query):
        """Return the rows of a query, which may use the reference queries' shared definitions."""
        return (
            self._database.sql(catalog.with_shared_definitions(query))
            .to_arrow_table()
            .to_pylist()
        )

    def value(self, query):
        """Return the result of a scalar query."""
        ((value,),) = (row.values() for row in self.sql(query))
        return value


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def select_columns(rows, *columns):
    """Select the given columns from a list of dicts."""
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows and column order match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                column: _approx(value) for column, value in expected_row.items()
            }


def _approx(value):
    items = value if isinstance(value, list) else [value]
    has_doubles = any(isinstance(item, float) for item in items)
    return pytest.approx(value, rel=1e-8, abs=1e-8) if has_doubles else value


def _sort_key(row):
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    doubles = [value for value in row.values() if isinstance(value, float)]
    return exact_values, [float(f"{value:.6g}") for value in doubles], doubles
