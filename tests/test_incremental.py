"""Tests for incremental and streaming jobs with late-arriving data, duplicates, interruptions and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from strikemood.plans import incremental
from strikemood.sources.outputs import Table
from strikemood.streaming import merges
from strikemood.streaming import news as news_streams
from strikemood.streaming import quotes as quote_streams
from strikemood.streaming.runner import TriggerConfig
from tests.helpers import (
    LEXICON,
    article,
    collect_column,
    make_snapshot_row,
    stopping_after_write_to,
    collect_sorted_tuples,
    parse_utc,
    read_output,
)

FIRST = date(2025, 10, 1)
SECOND = date(2025, 10, 2)
CUTOFFS = [date(2025, 11, 1)]
LATE = parse_utc("2025-11-01 00:00")
PUT = {"option_type": "put", "contract_symbol": "AA251121P00100000"}

ON_TIME_ROWS = (
    make_snapshot_row(2, snapshot_date=date(2025, 10, 3)),
    make_snapshot_row(3, volume=5.0, **PUT),
    make_snapshot_row(
        4, last_trade_ts=parse_utc("2025-10-02 15:00"), contract_symbol=None
    ),
)
# An older snapshot of the first trade with a different volume, and a duplicate of an already ingested trade.
LATE_ARRIVING_ROWS = (
    make_snapshot_row(9, volume=20.0, loaded_at=LATE),
    make_snapshot_row(10, volume=6.0, loaded_at=LATE, **PUT),
)


def test_late_file_updates_stored_quote_after_restart(spark, landing, output_dir):
    null_ts_row = make_snapshot_row(11, last_trade_ts=None, loaded_at=LATE)
    landing.add("option_snapshots", *ON_TIME_ROWS, *LATE_ARRIVING_ROWS, null_ts_row)
    with stopping_after_write_to("trades", 0):
        incremental.upsert_daily_quotes(
            spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir
        )
    assert collect_column(read_output(spark, output_dir, "trades"), "row_id") == [
        2,
        3,
        4,
    ]

    for _ in range(2):
        trades = incremental.upsert_daily_quotes(
            spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir
        )
        assert collect_sorted_tuples(
            trades, "row_id", "first_batch", "winning_batch", "last_snapshot_date"
        ) == [
            (3, 0, 0, SECOND),
            (4, 0, 0, SECOND),
            (9, 0, 1, date(2025, 10, 3)),
            (11, 1, 1, SECOND),
        ]
        assert collect_sorted_tuples(read_output(spark, output_dir, "merge_log")) == [
            (0, 3, 0),
            (1, 1, 1),
        ]


def test_put_call_ratio_change_updates_whole_day_and_rewrites_only_its_partition(
    spark, landing, output_dir
):
    landing.list_tickers("AA").add(
        "option_snapshots", *ON_TIME_ROWS, *LATE_ARRIVING_ROWS
    )
    features = incremental.refresh_feature_table(
        spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir
    )
    assert collect_sorted_tuples(features, "row_id", "pcr", "first_pcr") == [
        (3, 0.25, 0.5),
        (4, None, None),
        (9, 0.25, 0.25),
    ]
    assert [path.name for path in Path(output_dir).glob("features/version=2/*=*")] == [
        "trade_date=2025-10-01"
    ]


def test_late_articles_refresh_only_affected_partitions_after_empty_batch(
    spark, landing, output_dir
):
    landing.list_tickers(AA=["Acme"]).add("sentiment_lexicon", *LEXICON).add(
        "news_articles",
        *[article(1, "Acme good")] * 2,
        article(2, "Acme", "20251002T000000Z"),
        article(3, "Acme bad", landed_at=LATE),
        article(4, "Acme", landed_at=LATE),
        article(5, "no ticker", "20251002T000000Z", landed_at=LATE),
    )
    cutoffs = [date(2020, 1, 1), *CUTOFFS]
    daily = incremental.refresh_daily_sentiment(
        spark, landing.path, cutoffs=cutoffs, output_dir=output_dir
    )
    actual = collect_sorted_tuples(
        daily,
        "seen_date",
        "n_articles",
        "sentiment_median",
        "first_batch",
        "last_batch",
    )
    assert actual == [(FIRST, 3, 0.0, 1, 2), (SECOND, 1, 0.0, 1, 1)]
    assert collect_column(
        read_output(spark, output_dir, "article_scores"), "article_id"
    ) == [1, 2, 3, 4, 5]
    assert [
        path.name for path in Path(output_dir).glob("daily_statistics/version=3/*=*")
    ] == ["seen_date=2025-10-01"]


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_daily_quotes,
        incremental.refresh_feature_table,
        incremental.refresh_daily_sentiment,
    ],
)
def test_rerun_ingests_new_rows_and_matches_full_rebuild(
    spark, landing, output_dir, job
):
    landing.list_tickers(AA=["Acme"]).add("sentiment_lexicon", *LEXICON)
    landing.add("option_snapshots", *ON_TIME_ROWS, LATE_ARRIVING_ROWS[1]).add(
        "news_articles", article(1, "Acme good", landed_at=LATE)
    )
    before = collect_sorted_tuples(
        job(spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir)
    )

    backdated = make_snapshot_row(20, last_trade_ts=parse_utc("2025-10-06 15:00"))
    landing.add("option_snapshots", LATE_ARRIVING_ROWS[0], backdated).add(
        "news_articles", article(2, "Acme bad")
    )
    after = collect_sorted_tuples(
        job(spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir)
    )
    assert (
        before
        != after
        == collect_sorted_tuples(job(spark, landing.path, cutoffs=CUTOFFS))
    )


def test_backdated_row_updates_first_pcr_for_day_with_later_batches(
    spark, landing, output_dir
):
    def run(target_dir):
        features = incremental.refresh_feature_table(
            spark, landing.path, cutoffs=CUTOFFS, output_dir=target_dir
        )
        return collect_sorted_tuples(
            features, "row_id", "winning_batch", "first_pcr", "pcr"
        )

    landing.list_tickers("AA").add(
        "option_snapshots", *ON_TIME_ROWS[:2], *LATE_ARRIVING_ROWS
    )
    assert run(output_dir) == [(3, 0, 0.5, 0.25), (9, 1, 0.25, 0.25)]
    landing.add(
        "option_snapshots",
        make_snapshot_row(20, contract_symbol="AA251121C00110000", volume=30.0),
    )
    assert (
        run(output_dir)
        == run(None)
        == [(3, 0, 0.125, 0.1), (9, 1, 0.1, 0.1), (20, 0, 0.125, 0.1)]
    )


def test_upsert_handles_empty_initial_table_and_changed_cutoffs(
    spark, landing, output_dir
):
    assert (
        incremental.upsert_daily_quotes(
            spark, landing.path, cutoffs=CUTOFFS, output_dir=output_dir
        ).count()
        == 0
    )
    for rows, cutoffs in ((ON_TIME_ROWS, CUTOFFS), (LATE_ARRIVING_ROWS, [])):
        landing.add("option_snapshots", *rows)
        trades = incremental.upsert_daily_quotes(
            spark, landing.path, cutoffs=cutoffs, output_dir=output_dir
        )
    assert collect_column(trades, "row_id") == [3, 4, 9]


def test_rerun_skips_already_merged_files(spark, landing, output_dir):
    incremental.upsert_daily_quotes(
        spark,
        landing.add("option_snapshots", *ON_TIME_ROWS).path,
        cutoffs=[],
        output_dir=output_dir,
    )
    (merged_file,) = Path(landing.path).glob("option_snapshots.parquet/*")
    file_stat = merged_file.stat()
    # Deliberately corrupt the file while preserving its size and timestamps.
    merged_file.write_bytes(bytes(file_stat.st_size))
    os.utime(merged_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    landing.add("option_snapshots", *LATE_ARRIVING_ROWS)
    assert collect_column(
        incremental.upsert_daily_quotes(
            spark, landing.path, cutoffs=[], output_dir=output_dir
        ),
        "row_id",
    ) == [3, 4, 9]


def test_current_chain_writes_only_changed_rows_between_compactions(
    spark, landing, output_dir, monkeypatch
):
    monkeypatch.setattr(merges, "BATCHES_PER_COMPACTION", 2)
    n_written = []
    for first_id, n_contracts in ((0, 500), (1000, 7), (2000, 3)):
        landing.add(
            "option_snapshots",
            *(
                make_snapshot_row(first_id + n, contract_symbol=f"C{n}")
                for n in range(n_contracts)
            ),
        )
        chain = quote_streams.stream_latest_quotes(
            spark, landing.path, output_dir=output_dir
        )
        n_written.append(
            Table(spark, f"{output_dir}/current_chain").read_last_write().count()
        )
    assert n_written == [500, 7, 500]
    assert collect_column(chain, "row_id") == [
        *range(7, 500),
        *range(1003, 1007),
        *range(2000, 2003),
    ]


@pytest.mark.parametrize(
    ("job", "table", "columns", "expected"),
    [
        (
            quote_streams.stream_dedupe_quotes,
            "new_trades",
            ["row_id"],
            [(2,), (3,), (4,)],
        ),
        (
            quote_streams.stream_latest_quotes,
            "current_chain",
            ["row_id", "first_snapshot_date"],
            [(2, SECOND), (10, SECOND)],
        ),
        (
            quote_streams.stream_put_call_ratio,
            "counted_trades",
            [],
            [(FIRST, 2, 20, 5, 0.25), (SECOND, 1, 10, None, None)],
        ),
        (
            quote_streams.stream_mispricing_alerts,
            "alerts",
            ["row_id", "alert_kind"],
            [(3, "rich"), (4, "cheap"), (9, "cheap"), (10, "rich")],
        ),
    ],
)
def test_quote_stream_resumes_without_data_loss_or_duplicates(
    spark, landing, output_dir, job, table, columns, expected
):
    values = {"AA": 120, "^IRX": 4}
    closes = [
        {"symbol": symbol, "close_date": SECOND, "close_value": value}
        for symbol, value in values.items()
    ]
    landing.list_tickers("AA").add("market_closes", *closes * 2).add(
        "option_snapshots", *ON_TIME_ROWS * 2
    )
    with stopping_after_write_to(table, 0):
        job(spark, landing.path, output_dir=output_dir)
    landing.add("option_snapshots", *LATE_ARRIVING_ROWS, *ON_TIME_ROWS)
    assert (
        collect_sorted_tuples(job(spark, landing.path, output_dir=output_dir), *columns)
        == expected
    )


def test_dedupe_stream_emits_one_source_row_per_trade(spark, data_dir, duck):
    trades = quote_streams.stream_dedupe_quotes(spark, data_dir)
    source_rows = set(
        duck.sql(f"SELECT {', '.join(trades.columns)} FROM option_snapshots").fetchall()
    )
    actual = collect_sorted_tuples(trades)
    assert set(actual) <= source_rows
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        == len({row[:2] for row in source_rows})
    )


def test_state_stays_bounded_and_duplicates_are_dropped_after_eviction(
    spark, landing, monkeypatch
):
    state_sizes = []
    original_stop = StreamingQuery.stop

    def record_then_stop(query):
        state_sizes.extend(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_then_stop)
    initial_rows = [
        *ON_TIME_ROWS,
        make_snapshot_row(5, contract_symbol=None, last_trade_ts=None),
    ]
    landing.add("option_snapshots", *initial_rows)
    for first_id in range(100, 400, 50):
        landing.add(
            "option_snapshots",
            *(
                make_snapshot_row(n, contract_symbol=f"C{n}")
                for n in range(first_id, first_id + 50)
            ),
        )
    landing.add(
        "option_snapshots",
        *({**row, "row_id": 999} for row in initial_rows),
        make_snapshot_row(6, contract_symbol="new"),
    )
    for index, file in enumerate(
        sorted(Path(landing.path).glob("option_snapshots.parquet/*"))
    ):
        os.utime(file, (index, index))

    trades = quote_streams.stream_dedupe_quotes(
        spark, landing.path, pace=TriggerConfig(files_per_batch=1), memory_seconds=0.01
    )
    assert collect_column(trades, "row_id") == [2, 3, 4, 5, 6, *range(100, 400)]
    assert len(state_sizes) == 8 and max(state_sizes) == 100


def test_polling_stream_ingests_new_files_while_running(spark, landing, output_dir):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Table(spark, f"{output_dir}/new_trades").has_batch(batch_id):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    landing.add("option_snapshots", ON_TIME_ROWS[0])
    with ThreadPoolExecutor(1) as pool:
        options = {
            "pace": TriggerConfig(files_per_batch=1, poll_seconds=1),
            "output_dir": output_dir,
        }
        future = pool.submit(
            quote_streams.stream_dedupe_quotes, spark, landing.path, **options
        )
        try:
            wait_for_batch(0)
            landing.add("option_snapshots", *ON_TIME_ROWS)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert collect_column(future.result(), "row_id") == [2, 3, 4]


def test_stream_rejects_existing_table_without_checkpoint(spark, landing, output_dir):
    Table(spark, f"{output_dir}/new_trades").write(spark.range(1), mark=3)
    with pytest.raises(RuntimeError, match="is gone"):
        quote_streams.stream_dedupe_quotes(spark, landing.path, output_dir=output_dir)


def test_article_is_counted_once_per_sliding_window(spark, landing, output_dir):
    def run():
        return news_streams.stream_ticker_sentiment(
            spark, landing.path, output_dir=output_dir
        )

    landing.list_tickers(AA=["Acme"]).add("sentiment_lexicon", *LEXICON)
    assert run().count() == 0
    landing.add("news_articles", article(1, "Acme good"))
    with stopping_after_write_to("window_sentiment", 0):
        run()
    landing.add(
        "news_articles",
        article(1, "Acme good"),
        article(2, "Acme bad", "20250930T235959Z"),
    )
    actual = collect_sorted_tuples(
        run(), "window_end", "n_articles", "n_positive", "n_negative"
    )
    assert actual == [(date(2025, 9, 30), 1, 0, 1), (FIRST, 2, 1, 1), (SECOND, 1, 1, 0)]


def test_files_in_nested_directories_are_ingested_exactly_once(
    spark, landing, output_dir, tmp_path
):
    def write_snapshot_file(subdir):
        (tmp_path / "raw" / subdir).mkdir(parents=True)
        (tmp_path / "raw" / subdir / "AA_calls_2025-10-01.csv").write_text(
            "contractSymbol,volume\nA,2\nB,\ncut\n"
        )

    def run():
        root = str(tmp_path / "raw")
        return quote_streams.stream_snapshot_files(
            spark, landing.path, input_root=root, output_dir=output_dir
        )

    write_snapshot_file("Tech/desk 1")
    with stopping_after_write_to("ingested_quotes", 0):
        run()
    write_snapshot_file("Tech/desk 2/copy")
    assert collect_sorted_tuples(run()) == [("AA", FIRST, "call", 2, 4, 2, 4, None)]
    assert collect_column(
        read_output(spark, output_dir, "ingested_bad_lines"), "file_path"
    ) == [
        "Tech/desk 1/AA_calls_2025-10-01.csv",
        "Tech/desk 2/copy/AA_calls_2025-10-01.csv",
    ]
