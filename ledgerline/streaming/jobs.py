"""Structured Streaming jobs over a landing folder of transaction files and a change feed.

Every job reads files with Spark's file source, which records the files of each micro-batch
in its checkpoint, so a restart resumes after the last committed batch and never reads a file
twice. Sinks are exactly-once: the Parquet file sink commits each batch to its metadata log
(readers never see a half-written batch), and ``foreachBatch`` sinks write one folder per batch
id, so a replayed batch overwrites its own output instead of adding to it.

Stateful jobs keep their state in the checkpoint's state store: running aggregates for the
contract counts and region means, the latest sale per address as a ``max`` over an ordered
struct (a late, older row can never replace a newer one), each transaction's winning change,
and the txn_ids already seen for first-delivery dedupe. Keyed results are written as
change logs: a batch appends only the keys it changed, and readers take the newest entry per
key, so writing costs the batch, not the whole state. Small results (contract counts, region
means) and results that must be re-ranked as a whole (the top three latest sales) are published
as versioned snapshots, one per batch.

A query can run continuously (``trigger={"processingTime": "1 minute"}``) or catch up on
demand (the default ``{"availableNow": True}``) in batches of ``files_per_batch`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.cleaning import clean_measure
from ledgerline.functions.timecols import epoch_to_date, epoch_to_event_time, epoch_to_time, valid_epoch
from ledgerline.operators.aggregates import decimal_mean
from ledgerline.operators.changes import normalize_op
from ledgerline.operators.dedupe import first_delivery_per_batch
from ledgerline.plans.changes import CHANGED_FIELDS, merge_changes
from ledgerline.plans.silver import clean_to_silver
from ledgerline.quality import contract as qc
from ledgerline.quality.rules import Rule
from ledgerline.sources.files import RAW_SCHEMA, folder_names

AVAILABLE_NOW = {"availableNow": True}

#: Where streams keep their state, unless the session names a store: on executors' disks, as keys only grow in
#: number. Spark's default store holds all state in memory. A restarted stream keeps the store it began with.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("receiving_address", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("location_region", T.StringType()),
        T.StructField("risk_score", T.StringType()),
    ]
)


# Sources and snapshots ------------------------------------------------------------------------


def landed_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    schema: T.StructType = RAW_SCHEMA,
    fmt: str = "parquet",
    max_file_age: str = "36500d",
) -> DataFrame:
    """A stream of rows from files as they land in ``landing_dir``, oldest file first.

    Files older than the newest one by over ``max_file_age`` are never read. Backfills bring files of
    any age, so the default leaves none out.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def backlog_batches(spark: SparkSession, landing_dir: str, batches: int = 8, least: int = 100) -> int:
    """Files per batch that work off the files in ``landing_dir`` in at most ``batches`` batches.

    Every batch has a cost of its own, so a long backlog of small files needs larger batches, not more of
    them. Short backlogs are cut into batches of ``least`` files.
    """
    return max(least, -(-len(folder_names(spark, landing_dir)) // batches))


def write_snapshot(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Publish ``df`` as version ``batch_id`` of a snapshot table (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{out_dir}/version={batch_id:012d}")


def read_snapshot(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of a snapshot table (older than ``before`` if given).

    Returns ``None`` when no such version exists yet. Only that version is opened, however many there are.
    """
    versions = [int(n.removeprefix("version=")) for n in folder_names(spark, out_dir) if n.startswith("version=")]
    for version in sorted(versions, reverse=True):
        folder = f"{out_dir}/version={version:012d}"
        if (before is None or version < before) and any(n.startswith("part-") for n in folder_names(spark, folder)):
            return spark.read.parquet(folder)
    return None


def _start(spark: SparkSession, writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    chosen = spark.conf.getAll
    store = {} if next(iter(STATE_STORE)) in chosen else {k: v for k, v in STATE_STORE.items() if k not in chosen}
    try:
        for key, value in store.items():
            spark.conf.set(key, value)
        # A started stream has its own copy of the settings.
        return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()
    finally:
        for key in store:
            spark.conf.unset(key)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a catch-up query has processed everything available and stopped."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# Silver ingest --------------------------------------------------------------------------------


def start_silver_ingest(
    spark: SparkSession, landing_dir: str, silver_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Clean every landed row into an append-only Silver Parquet table."""
    silver = clean_to_silver(landed_stream(spark, landing_dir, files_per_batch))
    writer = silver.writeStream.format("parquet").outputMode("append").option("path", silver_dir)
    return _start(spark, writer, checkpoint_dir, trigger)


# Contract counts and region means -------------------------------------------------------------


def start_contract_metrics(
    spark: SparkSession, landing_dir: str, rules: list[Rule], out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running row-rule counts of a suite, published as one row per rule after every batch."""
    stream = landed_stream(spark, landing_dir, files_per_batch)
    aggs, structs = qc.row_rule_aggregates(stream, rules)
    running = stream.groupBy().agg(*aggs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(qc.explode_row_results(batch, structs), out_dir, batch_id)

    writer = running.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def start_risk_by_region(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running mean cleaned risk and rows per delivered region text."""
    stream = landed_stream(spark, landing_dir, files_per_batch)
    running = stream.withColumn("__risk", clean_measure("risk_score")).groupBy("location_region").agg(
        decimal_mean("__risk").alias("__mean8"), F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("location_region", F.col("__mean8").cast("decimal(38,4)").alias("avg_risk_score"), "rows")
        write_snapshot(out, out_dir, batch_id)

    writer = running.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def start_windowed_risk(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    window: str = "1 hour", watermark: str = "2 days", most_ahead: str = "1 day",
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Event-time windows of mean risk per region, appended once the watermark closes them.

    Rows whose event time is older than the watermark when they land are left out, which is
    what lets state for closed windows be dropped. Rows dated over ``most_ahead`` after they landed are
    left out as well: one of them would close the windows of all rows to come.
    """
    stream = landed_stream(spark, landing_dir, files_per_batch).withColumns({
        "event_time": epoch_to_event_time("timestamp"),
        "__risk": clean_measure("risk_score"),
    }).where(F.col("event_time") <= F.col("landed_at") + F.expr(f"INTERVAL {most_ahead}"))
    windows = (
        stream.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "location_region")
        .agg(decimal_mean("__risk").cast("decimal(38,4)").alias("avg_risk_score"),
             F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "location_region", "avg_risk_score", "rows")
    )
    writer = windows.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(spark, writer, checkpoint_dir, trigger)


# Latest sale per address ----------------------------------------------------------------------


def _latest_sales(stream: DataFrame) -> DataFrame:
    # The greatest struct is the newest sale: valid epoch first (null sorts lowest), then txn_id.
    sales = stream.where(F.col("transaction_type") == "sale")
    newest = F.max(F.struct(
        valid_epoch("timestamp").alias("epoch"),
        F.col("txn_id"),
        F.col("timestamp"),
        F.col("amount"),
    )).alias("latest")
    return sales.groupBy("receiving_address").agg(newest)


def _latest_columns(batch: DataFrame) -> DataFrame:
    return batch.select(
        "receiving_address",
        F.col("latest.txn_id").alias("txn_id"),
        clean_measure(F.col("latest.amount")).alias("amount"),
        epoch_to_date(F.col("latest.timestamp")).alias("transaction_date"),
        epoch_to_time(F.col("latest.timestamp")).alias("transaction_time"),
    )


def write_changes(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Append one micro-batch's updated keys to a change log (rewritten if the batch is replayed)."""
    df.write.mode("overwrite").parquet(f"{out_dir}/log/batch={batch_id:012d}")


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All entries of a change log written by :func:`write_changes`."""
    return spark.read.parquet(f"{out_dir}/log").drop("batch")


def start_latest_sale_per_address(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Each address's latest sale by event time, however late its rows land.

    Each batch appends only the addresses it changed, with their new latest sale, to a change
    log; :func:`read_latest_sales` takes the newest entry per address. Writing costs the size
    of the batch, not of all addresses.
    """
    running = _latest_sales(landed_stream(spark, landing_dir, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, out_dir, batch_id)

    writer = running.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_latest_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current latest sale per address from the change log (greatest entry per address)."""
    log = read_changes(spark, out_dir)
    current = log.groupBy("receiving_address").agg(F.max("latest").alias("latest"))
    return _latest_columns(current)


def _sale_key(row) -> tuple:
    # Ascending key of the top-sales order: amount descending (null last), address ascending
    # (null last).
    amount, address = row["amount"], row["receiving_address"]
    return (amount is None, amount.copy_negate() if amount is not None else 0, address is None, address or "")


def start_top_latest_sales(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, k: int = 3,
    files_per_batch: int | None = None, trigger: dict | None = None, keep: int = 50,
) -> StreamingQuery:
    """The ``k`` latest sales with the largest amounts, republished after every batch.

    Each batch touches only the addresses it changed. The job keeps an exact prefix of at most
    ``keep`` leaders: the leaders a batch did not change keep their places, changed addresses are
    ranked from the batch alone, and every candidate ranked at or above the last kept leader is
    still exact, because an address outside the kept list was below it and did not change. When
    fewer than ``k`` exact leaders remain, the leaders are recomputed from the change log of all
    latest sales. The change log and the leaders are rewritten if a batch is replayed.
    """
    from ledgerline.operators.ranking import top_k
    from ledgerline.plans.gold import gold2_order

    running = _latest_sales(landed_stream(spark, landing_dir, files_per_batch))
    columns = ["receiving_address", "amount", "transaction_date", "transaction_time"]
    leaders_dir = f"{out_dir}/leaders"

    def best(df: DataFrame, n: int) -> list:
        return top_k(df.select(*columns), gold2_order(), n).collect()

    def incremental(previous: DataFrame, changed: DataFrame) -> tuple[list, bool] | None:
        rows = previous.orderBy("rank").collect()
        complete = bool(rows[0]["complete"]) if rows else True
        known = F.lit(False)
        for r in rows:
            known = known | F.col("receiving_address").eqNullSafe(F.lit(r["receiving_address"]))
        touched = {r["receiving_address"] for r in changed.where(known).select("receiving_address").collect()}
        kept = [r for r in rows if r["receiving_address"] not in touched]
        changed_top = best(changed, keep + 1)
        candidates = sorted(kept + changed_top, key=_sale_key)
        if complete:
            # Every address was a leader, so the candidates are all addresses but changed ones
            # ranked below ``keep`` others.
            still_complete = len(changed_top) <= keep and len(candidates) <= keep
            return candidates[:keep], still_complete
        edge = _sale_key(rows[-1])
        exact = [r for r in candidates if _sale_key(r) <= edge][:keep]
        return (exact, False) if len(exact) >= k else None

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_changes(batch, out_dir, batch_id)
        # Read back, because every further use of the batch would compute its state again.
        changed = session.read.schema(batch.schema).parquet(f"{out_dir}/log/batch={batch_id:012d}")
        previous = read_snapshot(session, leaders_dir, before=batch_id)
        result = None if previous is None else incremental(previous, _latest_columns(changed))
        if result is None:
            everything = best(read_latest_sales(session, out_dir), keep + 1)
            result = (everything[:keep], len(everything) <= keep)
        leaders, complete = result
        table = session.createDataFrame(
            [(i + 1, *[r[c] for c in columns], complete) for i, r in enumerate(leaders)],
            "rank int, receiving_address string, amount decimal(38,4), transaction_date date, "
            "transaction_time string, complete boolean")
        write_snapshot(table, leaders_dir, batch_id)

    writer = running.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_top_latest_sales(spark: SparkSession, out_dir: str, k: int = 3) -> DataFrame:
    """The current ``k`` latest sales with the largest amounts, ranked 1..k."""
    leaders = read_snapshot(spark, f"{out_dir}/leaders")
    return leaders.where(F.col("rank") <= k).select(
        "rank", "receiving_address", "amount", "transaction_date", "transaction_time")


# First-delivery dedupe ------------------------------------------------------------------------


def start_dedupe(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each transaction's first delivery exactly once, across batches and restarts.

    A txn_id is new in the batch that brings its first row, whatever landed before or lands
    later, and is emitted there with the earliest delivery (the smallest ``(landed_at,
    source_file)``) that the batch holds. The state keeps the txn_ids alone, not their rows. Rows go to
    ``<out_dir>/rows/batch=<id>``, rewritten on replay, so a restarted batch never emits twice.
    """
    new = first_delivery_per_batch(landed_stream(spark, landing_dir, files_per_batch)).dropDuplicates(["txn_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id:012d}")

    writer = new.writeStream.outputMode("append").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows emitted by :func:`start_dedupe`."""
    return spark.read.parquet(f"{out_dir}/rows").drop("batch")


# Quarantine -----------------------------------------------------------------------------------


def start_quarantine(
    spark: SparkSession, landing_dir: str, rules: list[Rule], out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Route each landed row to ``route=quarantine`` (with the rules it broke) or ``route=accepted``."""
    stream = landed_stream(spark, landing_dir, files_per_batch)
    tagged = qc.failed_rules(stream, rules).withColumn(
        "route", F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("accepted")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("route").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = tagged.writeStream.foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_routed(spark: SparkSession, out_dir: str, route: str) -> DataFrame:
    """All rows routed to ``route`` by :func:`start_quarantine`."""
    return spark.read.parquet(out_dir).where(F.col("route") == route).drop("route", "batch")


# Change feed ----------------------------------------------------------------------------------


def _winning_changes(stream: DataFrame) -> DataFrame:
    # Out-of-order and repeated changes: the greatest (changed_at, change_id) struct wins.
    usable = stream.withColumn("op", normalize_op("op")).where(F.col("op").isNotNull())
    best = F.max(F.struct("changed_at", "change_id", "op", *CHANGED_FIELDS)).alias("w")
    return usable.groupBy("txn_id").agg(best)


def start_change_apply(
    spark: SparkSession, changes_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Track each transaction's winning change as the change feed lands.

    The state keeps, per txn_id, the greatest ``(changed_at, change_id)`` change seen, so a
    change arriving after a newer one never wins. Each batch appends the txn_ids it changed,
    with their current winner, to a change log; :func:`read_changed_silver` merges the winners
    into the keyed Silver table when read.
    """
    stream = landed_stream(spark, changes_dir, files_per_batch, schema=CHANGE_SCHEMA)
    winners = _winning_changes(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, out_dir, batch_id)

    writer = winners.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_changed_silver(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """The keyed Silver table ``base`` with every txn_id's winning change applied."""
    log = read_changes(spark, out_dir)
    current = log.groupBy("txn_id").agg(F.max("w").alias("w")).select("txn_id", "w.*")
    return merge_changes(base, current)


# Orphan changes -------------------------------------------------------------------------------


def start_orphan_changes(
    spark: SparkSession, landing_dir: str, changes_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Follow which changes of the source still lack their transaction.

    Both streams meet in one state per txn_id: whether a row of it has landed, and its changes, copies once.
    A transaction can land at any time before or after its changes, so nothing expires. Each batch appends
    the transactions with changes that it touched to a change log; :func:`read_orphan_changes` gives
    what is missing at that moment.
    """
    landed = landed_stream(spark, landing_dir, files_per_batch).select(
        "txn_id", F.lit(True).alias("landed"), F.lit(None).cast("struct<change_id:bigint,op:string,changed_at:timestamp>").alias("change"))
    feed = landed_stream(spark, changes_dir, files_per_batch, schema=CHANGE_SCHEMA).withColumn("op", normalize_op("op"))
    changed = feed.where(F.col("op").isNotNull()).select(
        "txn_id", F.lit(False).alias("landed"), F.struct("change_id", "op", "changed_at").alias("change"))
    running = landed.unionByName(changed).groupBy("txn_id").agg(
        F.max("landed").alias("landed"), F.collect_set("change").alias("changes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.where(F.size("changes") > 0), out_dir, batch_id)

    writer = running.writeStream.outputMode("update").foreachBatch(publish)
    return _start(spark, writer, checkpoint_dir, trigger)


def read_orphan_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The changes whose transaction has not landed so far: ``change_id, txn_id, op, changed_at``."""
    newest = spark.read.parquet(f"{out_dir}/log").groupBy("txn_id").agg(F.max_by(F.struct("landed", "changes"), "batch").alias("now"))
    return newest.where("NOT now.landed").select("txn_id", F.inline("now.changes")).select("change_id", "txn_id", "op", "changed_at")


__all__ = [
    "AVAILABLE_NOW",
    "CHANGE_SCHEMA",
    "backlog_batches",
    "landed_stream",
    "read_changed_silver",
    "read_changes",
    "read_first_deliveries",
    "read_latest_sales",
    "read_orphan_changes",
    "read_routed",
    "read_top_latest_sales",
    "read_snapshot",
    "run_to_end",
    "start_change_apply",
    "start_contract_metrics",
    "start_dedupe",
    "start_latest_sale_per_address",
    "start_orphan_changes",
    "start_quarantine",
    "start_risk_by_region",
    "start_silver_ingest",
    "start_top_latest_sales",
    "start_windowed_risk",
    "write_changes",
    "write_snapshot",
]
