"""Replay stored tables through a streaming job, to backfill it or validate it against historical data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor
from pyspark.sql.streaming import StreamingQuery

from storetide.session import default_settings, run_concurrently
from storetide.sources.folders import iter_child_names, make_folder, move, scheme_of
from storetide.sources.scratch import temporary_folder
from storetide.streaming.sinks import await_all

# Each delivery is one micro-batch; this keeps the input and added state per task at a moderate size.
_ROWS_PER_CORE = 500_000

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


@dataclass(frozen=True)
class ReplayFeed:
    """A source that replays stored ``rows`` in order of the integer column ``arrival``.

    Only ``columns`` are delivered. They are written as Parquet files, or as text files if ``read_text``
    is provided to open a folder of them as a stream.
    """

    rows: DataFrame
    arrival: Column
    columns: Sequence[str]
    read_text: Callable[[str], DataFrame] | None = None

    def pack(self, folder: str, deliveries: int | None) -> list[str]:
        """Partition the rows into ``deliveries`` equal periods in one write and return the subfolder names in order."""
        row_count, min_arrival, max_arrival = self.rows.agg(
            count("*"), F.min(self.arrival), F.max(self.arrival)
        ).first()
        if not row_count:
            return []
        spark = self.rows.sparkSession
        deliveries = deliveries or max(
            2,
            math.ceil(
                row_count / (_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
            ),
        )
        delivery = floor(
            (self.arrival - min_arrival)
            / ((max_arrival - min_arrival) // deliveries + 1)
        ).alias("delivery")
        writer = self.rows.select(*self.columns, delivery).write.partitionBy("delivery")
        writer.save(folder, format="text" if self.read_text else "parquet")
        partition_names = iter_child_names(spark, folder, "delivery=*")
        return sorted(
            partition_names, key=lambda name: int(name.removeprefix("delivery="))
        )

    def watch(self, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame of the files delivered to ``input_dir``."""
        make_folder(self.rows.sparkSession, input_dir)
        if self.read_text:
            return self.read_text(input_dir)
        reader = self.rows.sparkSession.readStream.schema(
            self.rows.select(*self.columns).schema
        )
        return reader.parquet(input_dir, recursiveFileLookup=True)


def replay(
    start: Callable[..., Sequence[StreamingQuery]],
    *feeds: ReplayFeed,
    deliveries: int | None = None,
) -> None:
    """Replay the feeds through the job ``start(*streams, every=...)``, one micro-batch per delivery.

    By default the number of deliveries scales with the row count. The job must never see a partial
    delivery, so on file systems without atomic folder renames it is stopped and restarted for each one.
    """
    spark = feeds[0].rows.sparkSession

    def start_job(
        streams: Sequence[DataFrame], every: str | None
    ) -> Sequence[StreamingQuery]:
        # Use one partition per core: deliveries are sized by core count, and Spark never coalesces state partitions.
        with default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            return start(*streams, every=every)

    with temporary_folder(spark, "replay") as root:
        folders = [f"{root}/{index}" for index in range(len(feeds))]
        staging_jobs = [
            partial(feed.pack, f"{folder}/packed", deliveries)
            for feed, folder in zip(feeds, folders)
        ]
        schedule = list(zip_longest(*run_concurrently(spark, *staging_jobs))) or [()]
        streams = [
            feed.watch(f"{folder}/inbox") for feed, folder in zip(feeds, folders)
        ]
        queries: Sequence[StreamingQuery] = []
        try:
            for step, partition_names in enumerate(schedule):
                for folder, name in zip(folders, partition_names):
                    if name:
                        move(spark, f"{folder}/packed/{name}", f"{folder}/inbox/{step}")
                if scheme_of(spark, root) not in _ATOMIC_RENAME_SCHEMES:
                    await_all(start_job(streams, None))
                    continue
                queries = queries or start_job(streams, "0 seconds")
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
