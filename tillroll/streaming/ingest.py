"""Streaming ingest of export files, with the batch cleaning rules and running tables.

Export files land in a folder; a Structured Streaming file source reads them
oldest first (by modification time, the order the shop produced them) and
hands each micro-batch to ``ExportStream.process_batch`` through
``foreachBatch``. The micro-batch is cleaned with the batch rules and merged
into the fact table: a line equal (in the duplicate sense) to one of this or
any earlier arrival is dropped, so the first arrival wins.

Exactly once, across stops and restarts:

* the file source's offset log fixes which files make up micro-batch ``n``,
  so a batch that was running when the job stopped is replayed with the
  same files;
* every table a batch writes is partitioned by ``batch_id`` and a batch
  overwrites its own partitions, so a replay replaces its own partial
  output instead of adding to it;
* a batch only ever reads state written by earlier batch ids.

State kept between batches (all Parquet under ``state_dir``):

* ``seen``          -- duplicate keys of every dated line so far, partitioned
                       by invoice month, so a batch's anti-join reads only the
                       months its lines fall in;
* ``sales_clean`` / ``cancellations`` -- the merged fact tables;
* ``counts``        -- per-batch cleaning counts (they add up);
* ``daily``         -- per-batch daily revenue under the lateness limit;
* ``high_water``    -- latest clean invoice time after each batch;
* ``monthly`` / ``month_invoices`` -- per-batch monthly revenue deltas and the
                       (month, invoice) pairs seen so far, partitioned by month.

* ``customer_delta`` / ``customer_invoices`` / ``invoices`` / ``clean_high``
                    -- per-batch customer deltas, the (customer, invoice)
                       pairs and invoices seen so far, and the latest clean
                       time of each batch;
* ``export_times`` / ``late_lines`` -- when the files so far were exported, and the
                       late lines of each batch's files by invoice month;
* ``batch``         -- the lines of the batch at work, overwritten by the next one.

Every running table is kept from per-batch deltas, so a batch never rescans
the merged fact table: the cleaning log, monthly and daily revenue add up;
customer metrics combine with max and sum, with distinct invoices checked
against the narrow pair state. Segments are rescored over all customers
after each batch (quartiles move as customers arrive), which costs work in
proportion to the customers, not the lines.

Results never depend on how files are grouped into micro-batches: inside a
batch, arrivals are ordered by (exported_at, export_id) and every rule that
depends on order (first arrival wins, the lateness limit of each file) is
evaluated per arrival.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tillroll.functions.columns import BUSINESS_COLUMNS, apply_na_tokens, elapsed_days, is_blank
from tillroll.operators import cleaning, kpis, rfm
from tillroll.plans.storage import read_written

EXPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in BUSINESS_COLUMNS]
    + [
        StructField("export_id", LongType()),
        StructField("line_no", LongType()),
        StructField("exported_at", TimestampNTZType()),
    ]
)

# Running tables a stream can keep current after every batch.
RUNNING_TABLES = (
    "cleaning_log",
    "monthly_revenue",
    "rfm_metrics",
    "conversion_funnel",
    "customer_segments",
    "daily_revenue",
    "late_line_alerts",
)

LATENESS_HOURS = 72


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


class ExportStream:
    """Clean export files as they arrive and keep the fact table and running tables current."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        state_dir: str,
        *,
        files_per_trigger: int = 1,
        running: tuple[str, ...] = (),
        lateness_hours: int = LATENESS_HOURS,
        parallel_jobs: int = 4,
    ):
        unknown = set(running) - set(RUNNING_TABLES)
        if unknown:
            raise ValueError(f"unknown running tables: {sorted(unknown)}")
        self.spark = spark
        self.source_dir = source_dir
        self.state = state_dir.rstrip("/")
        self.files_per_trigger = files_per_trigger
        self.running = running
        self.lateness_hours = lateness_hours
        self.parallel_jobs = parallel_jobs
        self._schemas: dict[str, StructType] = {}
        self._filled: set[str] = set()

    # Running the stream.

    def start(self):
        """Start the streaming query over the files present now; returns the query handle."""
        arrivals = (
            self.spark.readStream.schema(EXPORT_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_trigger)
            # By default files a week older than the newest one seen would be left out for good.
            .option("maxFileAge", "36500d")
            .parquet(self.source_dir)
        )
        return (
            arrivals.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.state}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def run(self) -> "ExportStream":
        """Process every file that has arrived, then stop."""
        query = self.start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self

    # State access.

    def _path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _schema(self, name: str) -> StructType | None:
        """The schema a state table was first written with; None before that."""
        if name not in self._schemas:
            try:
                text = self.spark.read.text(self._path(f"_schemas/{name}")).first()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None
            self._schemas[name] = StructType.fromJson(json.loads(text[0]))
        return self._schemas[name]

    def _read(self, name: str, before_batch: int | None = None) -> DataFrame | None:
        """A state table, with the schema it was first written with; None before that."""
        schema = self._schema(name)
        if schema is None:
            return None
        df = self.spark.read.schema(schema).parquet(self._path(name))
        if name not in self._filled:
            if df.inputFiles():
                self._filled.add(name)
            else:
                # Batches without rows leave no partition folders, which Spark needs to find the batch ids.
                df = self.spark.createDataFrame([], schema)
        if before_batch is not None:
            df = df.filter(F.col("batch_id") < before_batch)
        return df

    def _write(self, df: DataFrame, name: str, batch_id: int, by_month: bool = False) -> None:
        """Replace what a batch adds to a state table; ``by_month`` splits it by ``_month``, too."""
        if by_month:
            # Few rows a month and batch: one file each, unless they are many.
            (
                df.hint("rebalance", "_month")
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_month", "batch_id")
                .parquet(self._path(name))
            )
        else:
            df.write.mode("overwrite").parquet(self._path(f"{name}/batch_id={batch_id}"))
        if self._schema(name) is None:
            schema = StructType([*df.schema.fields, StructField("batch_id", LongType())])
            text = self.spark.createDataFrame([(schema.json(),)], "value string")
            text.coalesce(1).write.mode("overwrite").text(self._path(f"_schemas/{name}"))

    def _replace(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(self._path(f"current/{name}"))

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of the current batch, in place of the last batch's, and read it back.

        What is built on it then has a short plan, which Spark compiles in a fraction of the time.
        """
        folder = self._path(f"batch/{name}")
        df.write.mode("overwrite").parquet(folder)
        return read_written(df, folder)

    # One micro-batch.

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Clean one micro-batch of arrivals and merge it into the state."""
        typed = cleaning.typed_lines(apply_na_tokens(batch), keep=["exported_at", "export_id"])
        arrival = F.struct(F.col("exported_at"), F.col("export_id"))
        # Lines with a bad date have no InvoiceDate here; they are only counted.
        groups = (
            typed.groupBy(*cleaning.KEY_COLUMNS)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.max("_fate_code").alias("_fate_code"),
                F.min(arrival).alias("_arrival"),
            )
            .withColumn("_month", _month_index(F.col("InvoiceDate")))
        )
        self._merge(batch.select("exported_at", "export_id"), self._stage(groups, "arrived"), batch_id)
        self._refresh(batch_id)

    def _merge(self, arrived: DataFrame, groups: DataFrame, batch_id: int) -> None:
        # One row per calendar day among the batch's invoice times, and one for bad dates.
        days = groups.groupBy(F.to_date("InvoiceDate").alias("day")).agg(F.sum("copies").alias("rows")).collect()
        raw_rows = sum(r.rows for r in days)
        bad_date = sum(r.rows for r in days if r.day is None)
        dates = [r.day for r in days if r.day is not None]
        months = sorted({d.year * 12 + d.month - 1 for d in dates})
        seen = self._read("seen", before_batch=batch_id)
        new = groups.filter(F.col("InvoiceDate").isNotNull())
        if seen is not None and months:
            # Equal lines have the same day.
            earlier = seen.filter(F.col("_month").isin(months) & F.to_date("InvoiceDate").isin(dates))
            earlier = earlier.select(*cleaning.KEY_COLUMNS)
            cond = [new[c].eqNullSafe(earlier[c]) for c in cleaning.KEY_COLUMNS]
            new = new.join(earlier, cond, "left_anti")
        new = self._stage(new.withColumn("fate", cleaning.fate_label(F.col("_fate_code"))), "new")
        clean_rows = cleaning.clean_from_groups(new)
        # The writes of one batch do not depend on each other: run them as
        # concurrent jobs so that small batches do not wait on each other.
        tasks = [
            lambda: self._write(new.select(*cleaning.KEY_COLUMNS, "_month"), "seen", batch_id, by_month=True),
            lambda: self._write(clean_rows, "sales_clean", batch_id),
            lambda: self._write(cleaning.cancellations_from_groups(new), "cancellations", batch_id),
            lambda: self._write(self._batch_counts(raw_rows, bad_date, new), "counts", batch_id),
        ]
        if "daily_revenue" in self.running:
            tasks.append(lambda: self._write_daily(arrived, new, batch_id))
        if "late_line_alerts" in self.running:
            tasks.append(lambda: self._write_late_lines(arrived, new, batch_id))
        if "monthly_revenue" in self.running:
            pairs = self._new_month_invoices(clean_rows, months, batch_id)
            tasks += [
                lambda: self._write(pairs, "month_invoices", batch_id, by_month=True),
                lambda: self._write(self._monthly_delta(clean_rows, pairs), "monthly", batch_id),
            ]
        if {"rfm_metrics", "conversion_funnel", "customer_segments"} & set(self.running):
            high = clean_rows.agg(F.max("InvoiceDate").alias("high"))
            bought = self._new_customer_invoices(clean_rows, batch_id)
            tasks += [
                lambda: self._write(bought, "customer_invoices", batch_id),
                lambda: self._write(self._customer_delta(clean_rows, bought), "customer_delta", batch_id),
                lambda: self._write_invoices(clean_rows, batch_id),
                lambda: self._write(high, "clean_high", batch_id),
            ]
        with ThreadPoolExecutor(max_workers=self.parallel_jobs) as pool:
            for future in [pool.submit(task) for task in tasks]:
                future.result()

    @staticmethod
    def _batch_counts(raw_rows: int, bad_date: int, new: DataFrame) -> DataFrame:
        fate = F.col("fate")
        return new.agg(
            F.lit(raw_rows).cast("long").alias("raw_rows"),
            F.lit(bad_date).cast("long").alias("bad_date"),
            (F.lit(raw_rows - bad_date) - F.count(F.lit(1))).alias("duplicate"),
            F.count_if(fate == "cancellation").alias("cancellation"),
            F.count_if(fate == "bad_price").alias("bad_price"),
            F.count_if(fate == "bad_quantity").alias("bad_quantity"),
            F.count_if((fate == "clean") & is_blank("CustomerID")).alias("guest_rows"),
            F.count_if(fate == "clean").alias("clean_rows"),
        )

    def _write_daily(self, arrived: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Daily revenue of this batch under the lateness limit of each arriving file.

        The limit of a file is the latest clean invoice time of all earlier
        arrivals minus the lateness; the first file has none. Files of the
        batch are few (at most ``files_per_trigger`` arrivals), so ordering
        them in one window is bounded.
        """
        clean = self._clean_with_arrival(new)
        files = arrived.select(F.struct("exported_at", "export_id").alias("_arrival")).distinct()
        per_file = clean.groupBy("_arrival").agg(F.max("InvoiceDate").alias("_file_max"))
        prior = self._read("high_water", before_batch=batch_id)
        prior_max = (
            prior.agg(F.max("high_water").alias("_prior")) if prior is not None
            else self.spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("_prior"))
        )
        earlier = Window.orderBy("_arrival").rowsBetween(Window.unboundedPreceding, -1)
        limits = (
            files.join(per_file, "_arrival", "left")
            .crossJoin(prior_max)
            .withColumn("_before", F.max("_file_max").over(earlier))
            .withColumn(
                "_limit",
                F.greatest(F.col("_prior"), F.col("_before")) - F.make_interval(hours=F.lit(self.lateness_hours)),
            )
            .select("_arrival", "_limit")
        )
        assessed = clean.join(F.broadcast(limits), "_arrival", "left").withColumn(
            "_late", F.coalesce(F.col("InvoiceDate") < F.col("_limit"), F.lit(False))
        )
        daily = assessed.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
            F.sum(F.when(~F.col("_late"), F.col("Revenue")).otherwise(F.lit(0))).alias("revenue"),
            F.count_if(~F.col("_late")).alias("lines"),
            F.count_if(F.col("_late")).alias("late_lines"),
        )
        self._write(daily, "daily", batch_id)
        high = clean.agg(F.max("InvoiceDate").alias("high_water")).crossJoin(prior_max).select(
            F.greatest("high_water", "_prior").alias("high_water")
        )
        self._write(high, "high_water", batch_id)

    def _write_late_lines(self, arrived: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Sales and cancellations of this batch's files that are older than the file's limit.

        A file's limit is the latest export time before its own minus the lateness; the first
        file has none. Invoice times don't move it, so a misdated line can't make others late.
        """
        files = arrived.distinct()
        times = files.select(F.col("exported_at").alias("_time")).distinct()
        earlier = self._read("export_times", before_batch=batch_id)
        known = times if earlier is None else times.unionByName(earlier.select("_time"))
        # At most files_per_trigger files are in a batch.
        limits = (
            known.join(F.broadcast(files), F.col("_time") < F.col("exported_at"))
            .groupBy("exported_at", "export_id")
            .agg((F.max("_time") - F.make_interval(hours=F.lit(self.lateness_hours))).alias("_limit"))
        )
        cancelled = F.col("fate") == "cancellation"
        kept = new.filter(cancelled | (F.col("fate") == "clean"))
        lines = cleaning.typed_from_groups(kept, F.col("_arrival.*"), cancelled.alias("_cancelled"))
        month = F.trunc("InvoiceDate", "month")
        late = (
            cleaning.line_revenue(lines)
            .join(F.broadcast(limits), ["exported_at", "export_id"])
            .filter(F.col("InvoiceDate") < F.col("_limit"))
            .groupBy("export_id", "exported_at", F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month"))
            .agg(
                F.count_if(~F.col("_cancelled")).alias("late_lines"),
                F.sum(F.when(~F.col("_cancelled"), F.col("Revenue")).otherwise(F.lit(0))).alias("late_revenue"),
                F.count_if("_cancelled").alias("late_cancellations"),
                F.bool_and(F.add_months(month, 1).cast("timestamp_ntz") <= F.col("_limit")).alias("reopened"),
            )
        )
        self._write(late, "late_lines", batch_id)
        self._write(times, "export_times", batch_id)

    def _new_month_invoices(self, clean_rows: DataFrame, months: list[int], batch_id: int) -> DataFrame:
        """The (month, invoice) pairs that this batch sees first.

        An invoice counts once per month: the pairs seen so far are kept
        partitioned by month, so the batch reads only the months it touches.
        """
        month = _month_index(F.make_date(F.col("Year"), F.col("Month"), F.lit(1)))
        invoices = clean_rows.filter(F.col("InvoiceNo").isNotNull())
        pairs = invoices.select("Year", "Month", "InvoiceNo", month.alias("_month")).distinct()
        earlier = self._read("month_invoices", before_batch=batch_id)
        if earlier is None or not months:
            return pairs
        known = earlier.filter(F.col("_month").isin(months)).select("Year", "Month", "InvoiceNo")
        return pairs.join(known, ["Year", "Month", "InvoiceNo"], "left_anti")

    @staticmethod
    def _monthly_delta(clean_rows: DataFrame, new_pairs: DataFrame) -> DataFrame:
        """Monthly revenue, units and newly seen invoices of this batch; they add up across batches."""
        orders = new_pairs.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("orders"))
        sums = clean_rows.groupBy("Year", "Month", "MonthName").agg(
            F.sum("Revenue").alias("revenue"), F.sum("Quantity").alias("items")
        )
        return sums.join(orders, ["Year", "Month"], "left").fillna(0, ["orders"])

    def _new_customer_invoices(self, clean_rows: DataFrame, batch_id: int) -> DataFrame:
        """The (customer, invoice) pairs of registered customers that this batch sees first."""
        registered = clean_rows.filter((F.col("CustomerType") == "Registered") & F.col("InvoiceNo").isNotNull())
        pairs = registered.select("CustomerID", "InvoiceNo").distinct()
        earlier = self._read("customer_invoices", before_batch=batch_id)
        if earlier is None:
            return pairs
        return pairs.join(earlier.select("CustomerID", "InvoiceNo"), ["CustomerID", "InvoiceNo"], "left_anti")

    @staticmethod
    def _customer_delta(clean_rows: DataFrame, new_pairs: DataFrame) -> DataFrame:
        """Latest time, revenue and newly seen invoices per registered customer; they combine with max and sum."""
        new_invoices = new_pairs.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("new_invoices"))
        sums = clean_rows.filter(F.col("CustomerType") == "Registered").groupBy("CustomerID").agg(
            F.max("InvoiceDate").alias("last"), F.sum("Revenue").alias("revenue")
        )
        return sums.join(new_invoices, "CustomerID", "left").fillna(0, ["new_invoices"])

    def _write_invoices(self, clean_rows: DataFrame, batch_id: int) -> None:
        """Invoices this batch sees first, or first with revenue on one of their lines."""
        invoices = (
            clean_rows.filter(F.col("InvoiceNo").isNotNull())
            .groupBy("InvoiceNo")
            .agg(F.max(F.col("Revenue") > 0).alias("paid"))
        )
        earlier = self._read("invoices", before_batch=batch_id)
        if earlier is not None:
            known = earlier.groupBy("InvoiceNo").agg(F.max("paid").alias("_was_paid"))
            invoices = (
                invoices.join(known, "InvoiceNo", "left")
                .filter(F.col("_was_paid").isNull() | (F.col("paid") & ~F.col("_was_paid")))
                .select("InvoiceNo", "paid", F.col("_was_paid").isNull().alias("first_seen"))
            )
        else:
            invoices = invoices.withColumn("first_seen", F.lit(True))
        self._write(invoices, "invoices", batch_id)

    def rfm_metrics(self) -> DataFrame:
        """Customer recency, frequency and spend over everything seen so far, from the deltas."""
        snapshot = self._read("clean_high").agg((F.max("high") + F.expr("INTERVAL 1 DAY")).alias("_snapshot"))
        per_customer = self._read("customer_delta").groupBy("CustomerID").agg(
            F.max("last").alias("_last"),
            F.sum("new_invoices").cast("long").alias("Frequency"),
            F.sum("revenue").cast("decimal(28,2)").alias("Monetary"),
        )
        return per_customer.crossJoin(F.broadcast(snapshot)).select(
            "CustomerID",
            elapsed_days("_last", "_snapshot").alias("Recency"),
            "Frequency",
            "Monetary",
        )

    def conversion_funnel(self, metrics: DataFrame) -> DataFrame:
        """The four funnel stages over everything seen so far."""
        invoices = self._read("invoices").agg(
            F.count_if(F.col("first_seen")).alias("s1"),
            F.count_if(F.col("paid")).alias("s2"),
        )
        customers = metrics.agg(
            F.count(F.lit(1)).alias("s3"),
            F.count_if(F.col("Frequency") > 1).alias("s4"),
        )
        return kpis.funnel_from_counts(invoices.crossJoin(customers))

    def monthly_revenue(self) -> DataFrame:
        """Monthly revenue over everything seen so far, from the per-batch deltas."""
        return (
            self._read("monthly")
            .groupBy("Year", "Month", "MonthName")
            .agg(
                F.sum("revenue").cast("decimal(28,2)").alias("Total_Revenue"),
                F.sum("orders").cast("long").alias("Orders"),
                F.sum("items").alias("Items_Sold"),
            )
            .orderBy("Year", "Month")
        )

    @staticmethod
    def _clean_with_arrival(new: DataFrame) -> DataFrame:
        """Clean lines of the batch with their revenue and first arrival."""
        kept = new.filter(F.col("fate") == "clean")
        return cleaning.line_revenue(cleaning.typed_from_groups(kept, F.col("_arrival")))

    # Running tables.

    def _refresh(self, batch_id: int) -> None:
        if not self.running:
            return
        if "cleaning_log" in self.running:
            self._replace(self.cleaning_log(), "cleaning_log")
        if "monthly_revenue" in self.running:
            self._replace(self.monthly_revenue(), "monthly_revenue")
        if {"rfm_metrics", "conversion_funnel", "customer_segments"} & set(self.running):
            self._replace(self.rfm_metrics(), "rfm_metrics")
            metrics = self.current("rfm_metrics")
            if "conversion_funnel" in self.running:
                self._replace(self.conversion_funnel(metrics), "conversion_funnel")
            if "customer_segments" in self.running:
                self._replace(rfm.customer_segments(metrics), "customer_segments")
        if "daily_revenue" in self.running:
            self._replace(self.daily_revenue(), "daily_revenue")
        if "late_line_alerts" in self.running:
            self._replace(self.late_line_alerts(), "late_line_alerts")

    # Reading results.

    def fact(self) -> DataFrame:
        """The merged fact table: the rows of ``sales_clean`` over everything seen so far."""
        df = self._read("sales_clean")
        if df is None:
            raise FileNotFoundError("no batch has been processed yet")
        return df.select(*cleaning.SALES_CLEAN_COLUMNS)

    def cancellations(self) -> DataFrame:
        """Cancellation lines over everything seen so far."""
        return self._read("cancellations").select(*cleaning.CANCELLATION_COLUMNS)

    def cleaning_log(self) -> DataFrame:
        """The cleaning audit over everything seen so far (per-batch counts add up)."""
        counts = self._read("counts")
        names = ["raw_rows", "bad_date", "duplicate", "cancellation", "bad_price", "bad_quantity", "guest_rows", "clean_rows"]
        totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
        return cleaning.cleaning_log_from_counts(totals)

    def daily_revenue(self) -> DataFrame:
        """Per invoice day: kept revenue and lines, and lines dropped as too late."""
        daily = self._read("daily")
        return (
            daily.groupBy("day")
            .agg(
                F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                F.sum("lines").cast("long").alias("lines"),
                F.sum("late_lines").cast("long").alias("late_lines"),
            )
            .orderBy("day")
        )

    def late_line_alerts(self) -> DataFrame:
        """Per file and invoice month: late lines, and whether they reopen a month that was over.

        A file that arrives again with further lines adds to its own rows.
        """
        return (
            self._read("late_lines")
            .groupBy("export_id", "exported_at", "Year", "Month")
            .agg(
                F.sum("late_lines").alias("late_lines"),
                F.sum("late_revenue").cast("decimal(28,2)").alias("late_revenue"),
                F.sum("late_cancellations").alias("late_cancellations"),
                F.bool_and("reopened").alias("reopened"),
            )
            .orderBy("exported_at", "export_id", "Year", "Month")
        )

    def current(self, name: str) -> DataFrame:
        """A running table as last replaced after a batch."""
        return self.spark.read.parquet(self._path(f"current/{name}"))

