"""Extract metadata from snapshot file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index, when

from strikemood.functions.parsing import ISO_DATE_PATTERN, parse_iso_date


def parse_path_columns(path: Column) -> dict[str, Column]:
    """Parse metadata columns from ``<sector>/.../<ticker>_<calls|puts>_[all_for_]<date>.csv``.

    File names without a lower-case ``call`` are treated as puts. The date is null if the name has none.
    """
    file_name = substring_index(path, "/", -1)
    return {
        "source_file": file_name,
        "sector": when(path.contains("/"), substring_index(path, "/", 1)),
        "snapshot_date": parse_iso_date(regexp_extract(file_name, ISO_DATE_PATTERN, 0)),
        "ticker": substring_index(file_name, "_", 1),
        "option_type": when(file_name.contains("call"), "call").otherwise("put"),
    }
