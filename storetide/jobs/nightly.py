"""Tables updated incrementally from the nightly loads of the visit table.

Commits are versioned, and each table has a checkpoint table that records the ``loaded_at`` watermark of each commit.
A run resumes from that watermark. A batch may have ended partway through that load, or failed before checkpointing,
so loads can be read twice. Reprocessing is idempotent because only changed rows are committed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    greatest,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from storetide.functions import sum_columns
from storetide.functions.clock import day_to_date, epoch_day, timestamp_ntz_literal
from storetide.functions.stays import STAY_TOTALS, is_entry, stay_rates, stay_totals
from storetide.operators.changes import compute_new_returning_deltas
from storetide.plans.records import filter_entry_records, load_records
from storetide.session import persisted
from storetide.sources.keyed_table import KeyedTable
from storetide.sources.scratch import new_scratch_path, materialize

_CUSTOMER_KEYS = ["shop_id", "mac"]


def process_incremental_loads(
    records: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame], None],
    batches: int,
    backfill: bool,
) -> None:
    """Apply the rows at or after the watermark of ``table`` (all rows with ``backfill``) in equal time ranges."""
    if batches < 1:
        raise ValueError(f"batches must be positive, got {batches}")
    spark = records.sparkSession
    loaded_at = col("loaded_at")
    checkpoints = KeyedTable(
        spark, f"{table.path}_loads", "loaded_at timestamp_ntz", ["loaded_at"]
    )
    if table.version() and not backfill:
        if (
            watermark := checkpoints.read(before=table.version() + 1)
            .agg(F.max(loaded_at))
            .first()[0]
        ):
            records = materialize(
                records.filter(loaded_at >= timestamp_ntz_literal(watermark)), "pending"
            )
    min_loaded_at, max_loaded_at = records.agg(
        F.min(loaded_at), F.max(loaded_at)
    ).first()
    if min_loaded_at is None:
        return
    pending = records
    for batch_end in sorted(
        {
            min_loaded_at + (max_loaded_at - min_loaded_at) * (i + 1) // batches
            for i in range(batches)
        }
    ):
        apply_batch(pending.filter(loaded_at <= timestamp_ntz_literal(batch_end)))
        checkpoints.commit(
            table.version() or 0,
            spark.range(1, numPartitions=1).select(
                timestamp_ntz_literal(batch_end).alias("loaded_at")
            ),
        )
        pending = records.filter(loaded_at > timestamp_ntz_literal(batch_end))


def _commit_if_not_empty(table: KeyedTable, df: DataFrame) -> bool:
    """Commit ``df`` as the next version, or return False if it is empty. It is read twice, so cache it first."""
    return not df.isEmpty() and table.commit((table.version() or 0) + 1, df)


class CustomerRegistry:
    """One row per known customer, used to distinguish new from returning customers without scanning the history."""

    _SCHEMA = (
        "mac string, first_in bigint, last_in bigint, first_shop_id bigint, last_shop_id bigint, "
        "longest_stay bigint, known_since date"
    )

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.customers = KeyedTable(
            spark, f"{output_dir}/customers", self._SCHEMA, ["mac"]
        )

    def catch_up(
        self, records: DataFrame, batches: int = 1, backfill: bool = False
    ) -> DataFrame:
        """Apply new and partially processed loads, and return the updated registry."""
        process_incremental_loads(
            records, self.customers, self.apply, batches, backfill
        )
        return self.customers.read()

    def apply(self, batch: DataFrame) -> None:
        """Upsert the customers changed by one batch. Idempotent, because every field is a min or max aggregate."""
        incoming = filter_entry_records(batch).selectExpr(
            "mac",
            "in_time AS first_in",
            "in_time AS last_in",
            "shop_id AS first_shop_id",
            "shop_id AS last_shop_id",
            "stay_time AS longest_stay",
            "date(loaded_at) AS known_since",
        )
        value_struct = struct(*incoming.drop("mac").columns)
        existing = self.customers.read(
            matching=incoming.select("mac").distinct()
        ).withColumn("stored", value_struct)
        merged = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy("mac")
            .agg(
                F.min("first_in").alias("first_in"),
                F.max("last_in").alias("last_in"),
                F.min(struct("first_in", "first_shop_id"))["first_shop_id"].alias(
                    "first_shop_id"
                ),
                F.min(struct(-col("last_in"), "last_shop_id"))["last_shop_id"].alias(
                    "last_shop_id"
                ),
                F.max("longest_stay").alias("longest_stay"),
                F.min("known_since").alias("known_since"),
                F.max("stored").alias("stored"),
            )
        )
        with persisted(
            merged.filter(~value_struct.eqNullSafe(col("stored")))
        ) as upserts:
            _commit_if_not_empty(self.customers, upserts)


class ShopDayReport:
    """Daily report per shop, updated incrementally for late-arriving and restated visits.

    Each batch is first committed to the visit table, reading only the dates in that batch. ``shop_customers`` is then
    updated with each customer's entry dates, and the commit's deltas are added to the report.
    This also reclassifies a customer from new to returning on a later day when an earlier visit arrives.
    """

    _COUNTERS = (*STAY_TOTALS, "new_num", "old_num")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        customer_key_schema = "shop_id bigint, mac string"
        visit_keys = [*_CUSTOMER_KEYS, "visit_date", "in_time"]
        visit_schema = f"{customer_key_schema}, visit_date date, in_time bigint, loaded_at timestamp_ntz, stay_time bigint"
        customer_schema = (
            f"{customer_key_schema}, dates array<date>, former_dates array<date>"
        )
        report_schema = "shop_id bigint, visit_date date, jump_out_rate double, deep_in_rate double, avg_stay_time double, "
        report_schema += ", ".join(f"{name} bigint" for name in self._COUNTERS)
        day_partition = col("visit_date")
        week_partition = trunc("visit_date", "week")
        self.visits = KeyedTable(
            spark,
            f"{output_dir}/loaded_visits",
            visit_schema,
            visit_keys,
            day_partition,
        )
        self.customers = KeyedTable(
            spark, f"{output_dir}/shop_customers", customer_schema, _CUSTOMER_KEYS
        )
        self.report = KeyedTable(
            spark,
            f"{output_dir}/shop_days",
            report_schema,
            ["shop_id", "visit_date"],
            week_partition,
        )

    def catch_up(
        self, records: DataFrame, batches: int = 1, backfill: bool = False
    ) -> DataFrame:
        """Apply new and partially processed loads, and return the updated report."""
        self._follow_visits()
        process_incremental_loads(records, self.visits, self.apply, batches, backfill)
        return self.read()

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of visits, deduplicated by latest load then longest stay, and update the derived tables."""
        self._follow_visits()
        version = (self.visits.version() or 0) + 1
        valid_visits = batch.dropna(subset=["mac", "in_time", "stay_time"])
        valid_visits = valid_visits.withColumn(
            "visit_date", day_to_date(epoch_day("in_time"))
        )
        with self._compared(valid_visits, version) as visits:
            if _commit_if_not_empty(self.visits, visits.filter("is_changed")):
                self._follow_commit(version, visits)

    def read(self) -> DataFrame:
        """Return the published columns of the report table; ``customer_num`` counts visits."""
        return (
            self.report.read()
            .withColumn("customer_num", col("visit_num"))
            .drop(*STAY_TOTALS)
        )

    @contextmanager
    def _compared(self, incoming: DataFrame, version: int) -> Iterator[DataFrame]:
        """Yield all visits for the shop days in ``incoming`` as of ``version``, cached within the context.

        ``former_stay`` is null for a new visit, and ``is_changed`` marks the rows that the version writes.
        """
        keys = self.visits.keys
        value_struct = struct("loaded_at", "stay_time")
        with persisted(
            incoming.select("shop_id", "visit_date").distinct()
        ) as shop_days:
            existing = self.visits.read(before=version, matching=shop_days)
            visits = (
                incoming.groupBy(*keys)
                .agg(F.max(value_struct).alias("arrived"))
                .join(
                    existing.select(*keys, value_struct.alias("stored")), keys, "full"
                )
                .withColumn("newest", greatest("arrived", "stored"))
                .withColumn("is_changed", ~col("newest").eqNullSafe(col("stored")))
                .select(
                    *keys,
                    "newest.*",
                    col("stored.stay_time").alias("former_stay"),
                    "is_changed",
                )
            )
            with persisted(visits):
                yield visits

    def _follow_visits(self) -> None:
        """Sync the derived tables with the visit table, which an interrupted run may have left one commit ahead."""
        version = self.visits.version()
        if version is None or self.report.has(version):
            return
        with self._compared(self.visits.changes(version), version) as visits:
            self._follow_commit(version, visits)

    def _follow_commit(self, version: int, visits: DataFrame) -> None:
        """Propagate a version's changes in ``visits`` (from ``_compared``) to the customer and report tables."""
        signed_stays = self._device_day_changes(visits)
        with persisted(self._date_flips(signed_stays)) as date_changes:
            self.customers.commit(version, self._changed_customers(date_changes))
        new_returning_deltas = compute_new_returning_deltas(
            self.customers.changes(version), ["shop_id"]
        )
        report_deltas = (
            signed_stays.filter("is_changed")
            .groupBy(*self.report.keys, "sign")
            .agg(*stay_totals())
            .withColumns({name: col("sign") * col(name) for name in STAY_TOTALS})
            .unionByName(new_returning_deltas, allowMissingColumns=True)
            .groupBy(*self.report.keys)
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in self._COUNTERS))
            .filter(greatest(*(F.abs(name) for name in self._COUNTERS)) > 0)
        )
        self.report.add(version, report_deltas, stay_rates())

    def _device_day_changes(self, visits: DataFrame) -> DataFrame:
        """Emit signed stays by shop, MAC and date: ``sign`` -1 retracts the old value and 1 adds the current one."""
        stack_expr = "stack(2, former_stay, -1, stay_time, 1) AS (stay_time, sign)"
        return visits.selectExpr(
            *_CUSTOMER_KEYS, "visit_date", "is_changed", stack_expr
        ).dropna(subset=["stay_time"])

    def _date_flips(self, signed_stays: DataFrame) -> DataFrame:
        """Return the customers whose entry dates changed.

        A date in both ``gained`` and ``lost`` is retained. Array sizes are bounded by the number of distinct dates.
        """
        added_dates, retracted_dates = (
            sort_array(collect_set(when(col("sign") == sign, col("visit_date"))))
            for sign in (1, -1)
        )
        entries = signed_stays.filter(is_entry())
        return (
            entries.groupBy(*_CUSTOMER_KEYS)
            .agg(added_dates.alias("gained"), retracted_dates.alias("lost"))
            .filter("gained != lost")
        )

    def _changed_customers(self, date_changes: DataFrame) -> DataFrame:
        """Return the customers in ``date_changes`` with their updated and previous entry dates."""
        previous_dates = coalesce("dates", array().cast("array<date>"))
        updated_dates = sort_array(
            array_union(array_except(previous_dates, "lost"), "gained")
        )
        joined = date_changes.join(
            self.customers.read(matching=date_changes.select(*_CUSTOMER_KEYS)),
            _CUSTOMER_KEYS,
            "left",
        )
        return joined.select(
            *_CUSTOMER_KEYS,
            updated_dates.alias("dates"),
            previous_dates.alias("former_dates"),
        )


def run_registry(
    records: DataFrame, output_dir: str, batches: int = 1, backfill: bool = False
) -> DataFrame:
    """Upsert the loads at or after the watermark into the ``customers`` registry, and return the registry.

    With ``backfill``, all loads are reprocessed to pick up rows added to older loads.
    """
    return CustomerRegistry(records.sparkSession, output_dir).catch_up(
        records, batches, backfill
    )


def run_shop_days(
    records: DataFrame, output_dir: str, batches: int = 1, backfill: bool = False
) -> DataFrame:
    """Incrementally update ``loaded_visits`` and the ``shop_days`` report, and return the report.

    With ``backfill``, all loads are reprocessed to pick up rows added to older loads.
    """
    return ShopDayReport(records.sparkSession, output_dir).catch_up(
        records, batches, backfill
    )


def customer_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer registry from the stored visits in two incremental batches.

    One row per mac: first_in and last_in with their first_shop_id and last_shop_id, longest_stay, and
    known_since, the date the customer was first loaded.
    """
    return run_registry(
        load_records(spark, data_dir), new_scratch_path(spark, "registry"), batches=2
    )


def shop_day_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report for each shop from the stored visits in two incremental batches.

    One row per shop_id and visit_date: jump_out_rate, deep_in_rate, avg_stay_time, new and returning customers
    as new_num and old_num, and visits as customer_num. A restated visit uses its most recently loaded values.
    """
    return run_shop_days(
        load_records(spark, data_dir), new_scratch_path(spark, "shop-days"), batches=2
    )
