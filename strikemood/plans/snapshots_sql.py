"""DuckDB SQL reference queries for the snapshot jobs, run against views named after the input tables."""

from strikemood.sources.snapshot_csv import HEADER_COLUMNS
from strikemood.sources.tables import COUNT_FIELDS, QUOTE_FIELDS

_NUMERIC_COLUMNS = [name for name, dtype in QUOTE_FIELDS.items() if dtype == "double"]
_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_COLUMNS
)
_COUNT_CASTS = ", ".join(f"{name}::BIGINT AS {name}" for name in COUNT_FIELDS)
_FETCHES = "SELECT DISTINCT ON (fetch_id) * FROM option_chains"

CHAIN_QUOTES = f"""
WITH fetched AS (SELECT * FROM ({_FETCHES}) WHERE fetch_error IS NULL),
elements AS (
    SELECT *, 'call' AS option_type, unnest(calls) AS quote FROM fetched
    UNION ALL
    SELECT *, 'put' AS option_type, unnest(puts) AS quote FROM fetched
),
quotes AS (SELECT fetch_id, ticker, snapshot_date, option_type, quote.*, expiration
    FROM elements WHERE quote IS NOT NULL),
finite AS (SELECT * REPLACE ({_NAN_TO_NULL}) FROM quotes)
SELECT * REPLACE ({_COUNT_CASTS}) FROM finite
"""

QUOTES_WITH_SECTOR = f"""
SELECT sector, snapshot_date, q.* EXCLUDE (fetch_id, snapshot_date)
FROM ({CHAIN_QUOTES}) q JOIN underlyings USING (ticker)
QUALIFY count(DISTINCT option_type) OVER (PARTITION BY ticker, snapshot_date) = 2
"""

SNAPSHOT_INVENTORY = f"""
SELECT snapshot_date, sector, ticker, option_type, count(*) AS n_quotes, count(DISTINCT expiration) AS n_expiries
FROM ({QUOTES_WITH_SECTOR}) GROUP BY ALL
"""

CHAIN_COVERAGE = f"""
WITH sides AS (
    SELECT fetch_id, count(*) FILTER (option_type = 'call') AS calls, count(*) FILTER (option_type = 'put') AS puts
    FROM ({CHAIN_QUOTES}) GROUP BY ALL
),
downloads AS (
    SELECT ticker, snapshot_date, count(fetch_id) AS n_fetches, count(fetch_error) AS n_failed,
        count(DISTINCT expiration) AS n_expiries,
        coalesce(sum(sides.calls), 0)::BIGINT AS n_calls, coalesce(sum(sides.puts), 0)::BIGINT AS n_puts
    FROM underlyings LEFT JOIN ({_FETCHES}) USING (ticker) LEFT JOIN sides USING (fetch_id) GROUP BY ALL
)
SELECT *, CASE WHEN n_fetches = 0 THEN 'never_fetched' WHEN n_expiries = 0 THEN 'no_expiries'
    WHEN n_calls = 0 OR n_puts = 0 THEN 'empty_side' WHEN n_failed > 0 THEN 'partial' ELSE 'ok' END AS coverage
FROM downloads
"""

FILE_METADATA = r"""
SELECT file_path, split_part(file_path, '/', -1) AS source_file,
    if(contains(file_path, '/'), split_part(file_path, '/', 1), NULL) AS sector,
    try_cast(regexp_extract(source_file, '\d{4}-\d\d-\d\d') AS DATE) AS snapshot_date,
    split_part(source_file, '_', 1) AS ticker, if(contains(source_file, 'call'), 'call', 'put') AS option_type
FROM snapshot_files
"""

TICKER_FILES = f"""
SELECT u.ticker, file_path, source_file, f.ticker = u.ticker AS own_file
FROM ({FILE_METADATA}) f JOIN underlyings u USING (sector)
WHERE contains(lower(file_path), lower(u.ticker)) AND lower(split_part(file_path, '.', -1)) IN ('csv', 'xlsx', 'xls')
"""

# SQL expression for the non-blank lines of file_text, and a regex for numeric literals.
TEXT_LINES = """
list_filter(string_split(replace(replace(file_text, chr(65279), ''), chr(13), ''), chr(10)), lambda l: trim(l) <> '')
"""
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_FILE_HEADERS = f"SELECT file_path, {TEXT_LINES} AS lines, string_split(lines[1], ',') AS names FROM snapshot_files"
_FIELD_FORMATS = {
    **dict.fromkeys(_NUMERIC_COLUMNS, (NUMBER_PATTERN, "DOUBLE")),
    "last_trade_ts": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d", "TIMESTAMPTZ"),
    "in_the_money": ("True|False", "BOOLEAN"),
    "expiration": (r"\d{4}-\d\d-\d\d", "DATE"),
}
_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{header}')], '') AS {column}"
    for header, column in HEADER_COLUMNS.items()
)
_TYPED_FIELDS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}"
    for name, (_, dtype) in _FIELD_FORMATS.items()
)
_ALL_FIELDS_VALID = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') AND try_cast({name} AS {dtype}) IS NOT NULL)"
    for name, (pattern, dtype) in _FIELD_FORMATS.items()
)
_FILE_LINES = f"""
WITH bodies AS (
    SELECT file_path, names, string_split(unnest(lines[2:]), ',') AS fields,
        generate_subscripts(lines[2:], 1) AS line_no
    FROM ({_FILE_HEADERS}) WHERE ends_with(file_path, '.csv') AND list_contains(names, 'contractSymbol')
),
checked AS (SELECT *, len(fields) = len(names) AND fields <> names AND {_ALL_FIELDS_VALID} AS good
    FROM (SELECT *, {_FIELDS} FROM bodies))
SELECT * EXCLUDE (names, fields) REPLACE ({_TYPED_FIELDS}) FROM checked
"""

NUMBERED_FILE_QUOTES = f"""
SELECT * EXCLUDE (good) REPLACE ({_COUNT_CASTS})
FROM ({FILE_METADATA}) JOIN ({_FILE_LINES}) USING (file_path) WHERE good
"""

FILE_QUOTES = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_FILE_QUOTES})"

FILE_REPORT = f"""
WITH counts AS (
    SELECT file_path, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad
    FROM ({_FILE_LINES}) GROUP BY ALL
),
checked AS (
    SELECT *, {list(HEADER_COLUMNS)} AS usual,
        CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored' WHEN lines IS NULL THEN 'unreadable'
            WHEN len(lines) = 0 THEN 'empty' WHEN NOT list_contains(names, 'contractSymbol') THEN 'bad_header'
            WHEN coalesce(good, 0) = 0 THEN 'no_rows' WHEN bad > 0 THEN 'partial' ELSE 'ok' END AS file_status,
        file_status IN ('no_rows', 'partial', 'ok') AS loads
    FROM ({_FILE_HEADERS}) LEFT JOIN counts USING (file_path)
)
SELECT file_path, file_status, if(loads, coalesce(good, 0), NULL) AS n_good, if(loads, coalesce(bad, 0), NULL) AS n_bad,
    if(loads, len(list_filter(usual, lambda n: NOT list_contains(names, n))), NULL)::INT AS n_missing_columns,
    if(loads, len(list_filter(names, lambda n: NOT list_contains(usual, n))), NULL)::INT AS n_extra_columns
FROM checked
"""

UNIONED_QUOTES = f"""
SELECT 'loaded' AS origin, * REPLACE ({_COUNT_CASTS}) FROM option_snapshots
UNION ALL BY NAME SELECT 'file' AS origin, * FROM ({NUMBERED_FILE_QUOTES})
UNION ALL BY NAME SELECT 'chain' AS origin, * FROM ({CHAIN_QUOTES})
"""
