"""Helpers for building small input tables and comparing results. All tickers, quotes and headlines are synthetic."""

import math
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemood.sources.outputs import Table, Workspace
from strikemood.sources.tables import SCHEMAS, table_path


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


class LandingZone:
    """A directory of input tables. Each ``add`` call writes a new Parquet file, with nulls for omitted columns."""

    def __init__(self, folder):
        self.path = str(folder)
        for name in SCHEMAS:
            Path(table_path(self.path, name)).mkdir(parents=True)

    def add(self, name, *rows):
        folder = Path(table_path(self.path, name))
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        target = folder / f"{len(list(folder.iterdir()))}.parquet"
        # Write to a name that Spark ignores, then rename, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / "_landing")
        (folder / "_landing").rename(target)
        return self

    def list_tickers(self, *tickers, **keywords):
        all_tickers = [*tickers, *keywords]
        return self.add(
            "underlyings",
            *(
                {"ticker": t, "sector": "Tech", "keywords": keywords.get(t)}
                for t in all_tickers
            ),
        )


def make_snapshot_row(row_id, **changes):
    """Build a snapshot row from valid defaults, overridden by ``changes``."""
    return {
        "row_id": row_id,
        "ticker": "AA",
        "option_type": "call",
        "sector": "Tech",
        "snapshot_date": date(2025, 10, 2),
        "source_file": "AA_calls_2025-10-02.csv",
        "loaded_at": parse_utc("2025-10-02 22:00"),
        "contract_symbol": "AA251121C00100000",
        "last_trade_ts": parse_utc("2025-10-01 15:00"),
        "expiration": date(2025, 11, 21),
        "strike": 100.0,
        "last_price": 4.0,
        "bid": 3.9,
        "ask": 4.1,
        "volume": 10.0,
        "implied_vol": 0.25,
        **changes,
    }


def article(article_id, title, seendate="20251001T120000Z", **changes):
    row = {
        "article_id": article_id,
        "title": title,
        "seendate": seendate,
        "lang": "English",
    }
    return {**row, "landed_at": parse_utc("2025-10-02 00:00"), **changes}


LEXICON = (
    {"token": "good", "token_kind": "word", "valence": 2.0},
    {"token": "bad", "token_kind": "word", "valence": -2.5},
    {"token": "okay", "token_kind": "word", "valence": 0.1},
    {"token": "flat", "token_kind": "word", "valence": 0.0},
    {"token": "vague", "token_kind": "word"},
    {"token": "very", "token_kind": "booster"},
    {"token": "barely", "token_kind": "dampener"},
    {"token": "not", "token_kind": "negator"},
)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (2, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns) if columns else df)
        ),
        key=_sort_key,
    )


def collect_column(df, name):
    return [value for (value,) in collect_sorted_tuples(df, name)]


def read_output(spark, output_dir, name):
    return Workspace(spark, output_dir).table(name).read()


@contextmanager
def stopping_after_write_to(name, batch_no=None):
    """Inject a failure right after the table (or its given batch) is committed, and assert that the block raises it."""
    original_publish = Table._publish

    def publish_then_fail(table, rows, retained_dirs, committed_batch_no):
        original_publish(table, rows, retained_dirs, committed_batch_no)
        if table.path.endswith(f"/{name}") and batch_no in (None, committed_batch_no):
            raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Table, "_publish", publish_then_fail)
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(found, expected):
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that two lists contain the same tuples, ignoring order and comparing floats with a 1e-9 tolerance."""
    assert len(found) == len(expected)
    approx_indices = {
        index
        for row in found
        for index, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def exact_columns_first(row):
        return _sort_key(
            [
                value
                for _, value in sorted(
                    enumerate(row), key=lambda cell: cell[0] in approx_indices
                )
            ]
        )

    for found_row, expected_row in zip(
        *(sorted(rows, key=exact_columns_first) for rows in (found, expected))
    ):
        assert _values_match(found_row, expected_row), f"{found_row} != {expected_row}"
