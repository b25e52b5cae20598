"""Submit independent Spark jobs concurrently from a bounded thread pool."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strikemood.session import new_scratch_path

# Session config for the maximum number of concurrent calls. Each may hold a model in the application's memory.
CONCURRENCY_SETTING = "spark.strikemood.concurrentFits"
DEFAULT_CONCURRENCY = 20

Item, Result = TypeVar("Item"), TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Apply ``func`` to the items concurrently, with bounded prefetching, and yield results in input order.

    Threads inherit the caller's job group and tags, so cancellation propagates to them. On the first failure,
    pending calls are cancelled and the exception is raised once the running calls finish.
    """
    n_threads = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    pool = ThreadPoolExecutor(n_threads)
    futures = deque()
    try:
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(futures) > 2 * n_threads:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)


def map_to_table(
    spark: SparkSession,
    func: Callable[[Item], DataFrame],
    items: Iterable[Item],
    schema: StructType | str,
) -> DataFrame:
    """Write each item's DataFrame to shared storage concurrently and read them back as one table."""
    scratch_dir = new_scratch_path(spark)

    def write_item(indexed_item: tuple[int, Item]) -> None:
        func(indexed_item[1]).write.parquet(f"{scratch_dir}/{indexed_item[0]}")

    n_written = sum(1 for _ in map_concurrently(spark, write_item, enumerate(items)))
    return spark.read.schema(schema).load(
        [scratch_dir] if n_written else [], "parquet", recursiveFileLookup=True
    )
