"""The monthly production run: Silver and both Gold tables kept up to date from one month's input.

A run reads only the rows that landed and the changes that happened in its month. Its store holds one
folder per run under each table, so a run that is interrupted leaves nothing that later runs see:

- ``silver``: the transactions that the run changed, as they then stood. A deleted one stays as a row
  marked ``deleted``, so that a later delivery does not bring it back. ``before`` and ``before_run``
  hold what the row replaced; rows that nothing replaced are the current Silver.
- ``region_sums``: sums and counts per region. Each run adds what its rows are and takes off what they
  replaced, so the Gold risk table needs no pass over Silver.
- ``latest_sales``: each address's latest sale, looked up again only for addresses whose latest sale the run
  replaced.
- ``quarantined_rows``, ``quarantined_changes``, ``quality_report``, ``gold_risk_by_region`` and
  ``gold_top_latest_sales``: the results of the run.
- ``runs``: written last; a month with a row here is done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import clean_measure
from ledgerline.functions.timecols import epoch_to_date, epoch_to_time
from ledgerline.operators.aggregates import STORED_TYPE, mean_of_sum
from ledgerline.operators.changes import latest_changes, normalize_op
from ledgerline.operators.dedupe import first_delivery
from ledgerline.plans.changes import CHANGED_FIELDS
from ledgerline.plans.contracts import RAW_SUITE
from ledgerline.plans.gold import SALE, latest_sales, write_gold_top_sales
from ledgerline.plans.silver import MEASURES, clean_to_silver
from ledgerline.quality import contract as qc
from ledgerline.quality.rules import Rule, suite_from_table
from ledgerline.session import checkpoint_root, work_dir
from ledgerline.sources.files import RAW_SCHEMA, read_parquet_optional, read_table, write_ordered, write_parquet

#: Columns that only a delivered row fills; changes of the source leave them as they are.
DELIVERED = [f.name for f in RAW_SCHEMA if f.name not in ("txn_id", *CHANGED_FIELDS)]
COLUMNS = ["txn_id", *CHANGED_FIELDS, *DELIVERED]
BEFORE = ["location_region", "risk_score", "receiving_address"]
#: Up to so many keys are sent to the rows they look up, so that those stay where they are.
SENT = 2_000_000


def _type(name: str) -> T.DataType:
    return T.DecimalType(38, 4) if name in MEASURES else RAW_SCHEMA[name].dataType


STATE = T.StructType([
    *[T.StructField(c, _type(c)) for c in COLUMNS],
    T.StructField("change_id", T.LongType()), T.StructField("deleted", T.BooleanType()),
    T.StructField("before", T.StructType([T.StructField(c, _type(c)) for c in BEFORE])),
    T.StructField("before_run", T.DateType()), T.StructField("run", T.DateType())])


def _month(at: str) -> Column:
    return F.trunc(epoch_to_date(F.unix_seconds(at)), "month")


def _within(at: str, month: dt.date) -> Column:
    """Whether a time lies in a UTC month, stated so that files of other months are skipped."""
    following = (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    start, end = (dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc) for m in (month, following))
    return (F.col(at) >= F.lit(start)) & (F.col(at) < F.lit(end))


def months_with_input(raw: DataFrame, changes: DataFrame) -> list[dt.date]:
    """First days of the UTC months in which rows landed or changes happened, in order."""
    months = raw.select(_month("landed_at").alias("m")).union(changes.select(_month("changed_at").alias("m"))).distinct()
    return sorted(r["m"] for r in months.collect() if r["m"] is not None)


def finished_runs(spark: SparkSession, store: str) -> list[dt.date]:
    """First days of the months whose runs are done, in order."""
    runs = read_parquet_optional(spark, f"{store}/runs")
    return sorted(r["run"] for r in runs.select("run").collect()) if runs is not None else []


def _read(spark: SparkSession, store: str, table: str, runs: Sequence[dt.date]) -> DataFrame:
    """What these runs, at least one, stored in ``table``."""
    return spark.read.option("basePath", f"{store}/{table}").parquet(*[f"{store}/{table}/run={r}" for r in runs])


def current_versions(spark: SparkSession, store: str, runs: Sequence[dt.date]) -> DataFrame:
    """One row per transaction that these runs, the first to any later one, have seen, deleted ones included."""
    if not runs:
        return spark.createDataFrame([], STATE)
    versions = _read(spark, store, "silver", runs)
    replaced = versions.where("before_run IS NOT NULL").select("txn_id", F.col("before_run").alias("run"))
    return versions.join(replaced, ["txn_id", "run"], "left_anti")


def _sent(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= SENT else keys


def _live(versions: DataFrame) -> DataFrame:
    live = versions.where("NOT deleted").select(COLUMNS)
    return live.withColumns({"transaction_date": epoch_to_date("timestamp"), "transaction_time": epoch_to_time("timestamp")})


def current_silver(spark: SparkSession, store: str, runs: Sequence[dt.date]) -> DataFrame:
    """Silver as it stood after the last of these runs, the first to any later one."""
    return _live(current_versions(spark, store, runs))


def changed_versions(old: DataFrame, arrived: DataFrame) -> DataFrame:
    """The new versions of the transactions that a month's input changes.

    ``arrived`` has ``txn_id``, ``row`` (its first delivery, cleaned) and ``change`` (its last change), either
    of them null; ``old`` has the versions before. The first delivery counts, and the last change
    overrides its fields or deletes the transaction, whichever of the two comes first.
    """
    known = old.select("txn_id", F.struct(*old.columns).alias("old"))
    both = arrived.join(known, "txn_id", "left")
    changed, seen, based = (F.col(c).isNotNull() for c in ("change", "old", "old.landed_at"))

    def field(name: str) -> Column:
        value = clean_measure(F.col(f"change.{name}")) if name in MEASURES else F.col(f"change.{name}")
        return F.when(changed, value).when(seen, F.col(f"old.{name}")).otherwise(F.col(f"row.{name}")).alias(name)

    news = both.where(changed | ~seen | ~based)
    return news.select(
        "txn_id",
        *map(field, CHANGED_FIELDS),
        *[F.when(based, F.col(f"old.{c}")).otherwise(F.col(f"row.{c}")).alias(c) for c in DELIVERED],
        F.coalesce("change.change_id", "old.change_id").alias("change_id"),
        F.when(changed, F.col("change.op") == "D").otherwise(F.coalesce("old.deleted", F.lit(False))).alias("deleted"),
        F.when(seen & ~F.col("old.deleted"), F.struct(*[F.col(f"old.{c}").alias(c) for c in BEFORE])).alias("before"),
        F.col("old.run").alias("before_run"))


def month_versions(spark: SparkSession, store: str, done: Sequence[dt.date], arrived: DataFrame) -> DataFrame:
    """The new versions after a month's input, see :func:`changed_versions`.

    Few transactions of a month were known before. They are found by their ids alone, so that neither the rest
    of Silver nor the rest of the month's rows are moved.
    """
    if not done:
        return changed_versions(current_versions(spark, store, done).limit(0), arrived)
    versions = _read(spark, store, "silver", done)
    seen = versions.select("txn_id", "run").join(arrived.select("txn_id"), "txn_id", "left_semi")
    known = _sent(seen.groupBy("txn_id").agg(F.max("run").alias("run")).checkpoint())
    old = versions.join(known, ["txn_id", "run"], "left_semi")
    again = changed_versions(old, arrived.join(known, "txn_id", "left_semi"))
    return again.union(changed_versions(old.limit(0), arrived.join(known, "txn_id", "left_anti")))


def month_latest_sales(spark: SparkSession, store: str, done: Sequence[dt.date], month: dt.date) -> DataFrame:
    """Each address's latest sale after the run of ``month``, whose Silver is stored."""
    news = _read(spark, store, "silver", [month])
    sales = _live(news)
    if done:
        before = _read(spark, store, "latest_sales", done[-1:]).drop("run")
        replaced = _sent(news.where("before_run IS NOT NULL").select("txn_id"))
        lost = before.join(replaced, "txn_id", "left_semi").select(F.col("receiving_address").alias("lost"))
        same = F.col("receiving_address").eqNullSafe(F.col("lost"))
        past = _read(spark, store, "silver", done).where(F.col("transaction_type") == SALE).join(_sent(lost.checkpoint()), same, "left_semi")
        gone = _read(spark, store, "silver", [*done, month]).where("before_run IS NOT NULL").select("txn_id", F.col("before_run").alias("run"))
        others = _live(past.join(_sent(gone), ["txn_id", "run"], "left_anti"))
        sales = sales.unionByName(before.join(replaced, "txn_id", "left_anti")).unionByName(others)
    return latest_sales(sales)


def region_sums(previous: DataFrame | None, news: DataFrame) -> DataFrame:
    """Sum and number of risk scores, and rows, per region: ``previous`` with ``news`` in place of what they replace."""
    def signed(region: str, risk: str, sign: int) -> list[Column]:
        return [F.col(region).alias("location_region"), (F.col(risk) * sign).cast(STORED_TYPE).alias("total"),
                F.when(F.col(risk).isNotNull(), sign).otherwise(0).cast("long").alias("scores"), F.lit(sign).cast("long").alias("rows")]

    parts = news.where("NOT deleted").select(signed("location_region", "risk_score", 1)).union(
        news.where("before IS NOT NULL").select(signed("before.location_region", "before.risk_score", -1)))
    if previous is not None:
        parts = parts.union(previous.select("location_region", "total", "scores", "rows"))
    summed = parts.groupBy("location_region").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(STORED_TYPE).alias("total"), F.sum("scores").alias("scores"), F.sum("rows").alias("rows"))
    return summed.where("rows > 0")


def run_month(spark: SparkSession, store: str, raw: DataFrame, changes: DataFrame, rules: Sequence[Rule], month: dt.date) -> bool:
    """Bring ``store`` up to date with the input of one month; False if that month is already done.

    Rows that break a row rule, and updates and inserts whose new values do, are put aside with the
    rules they broke and have no other effect. Months must come in order: a month before a finished one
    raises ``ValueError``. A run that broke off is simply repeated.
    """
    checkpoint_root(spark)
    done = finished_runs(spark, store)
    if month in done:
        return False
    if done and month < done[-1]:
        raise ValueError(f"the run of {done[-1]} is done, so that of {month} comes too late")

    def target(table: str) -> str:
        return f"{store}/{table}/run={month}"

    landed = raw.where(_within("landed_at", month))
    write_parquet(qc.quality_report(qc.validate(landed, rules, RAW_SUITE), f"run_{month}"), target("quality_report"), files=1)
    rows = qc.failed_rules(landed, rules)
    write_parquet(rows.where("size(failed_rules) > 0"), target("quarantined_rows"))
    happened = qc.failed_rules(changes.where(_within("changed_at", month)), rules)
    bad = (F.size("failed_rules") > 0) & normalize_op("op").isin("I", "U")
    write_parquet(happened.where(bad), target("quarantined_changes"))

    good = clean_to_silver(first_delivery(rows.where("size(failed_rules) = 0"))).select(
        "txn_id", F.struct(*CHANGED_FIELDS, *DELIVERED).alias("row"))
    winners = latest_changes(happened.where(~F.coalesce(bad, F.lit(False)))).select(
        "txn_id", F.struct("change_id", "op", *CHANGED_FIELDS).alias("change"))
    write_parquet(good.join(winners, "txn_id", "full_outer"), target("arrived"))
    arrived = spark.read.parquet(target("arrived"))

    write_parquet(month_versions(spark, store, done, arrived), target("silver"))
    news = _read(spark, store, "silver", [month])

    previous = _read(spark, store, "region_sums", done[-1:]) if done else None
    write_parquet(region_sums(previous, news), target("region_sums"), files=1)
    mean = mean_of_sum("total", "scores")
    gold = spark.read.parquet(target("region_sums")).select(
        "location_region", mean.cast(STORED_TYPE).alias("avg_risk_score"), "rows", mean.alias("__mean8"))
    write_ordered(gold, target("gold_risk_by_region"), [F.desc_nulls_last("__mean8"), F.asc_nulls_last("location_region")], drop=["__mean8"])

    write_parquet(month_latest_sales(spark, store, done, month), target("latest_sales"))
    write_gold_top_sales(spark.read.parquet(target("latest_sales")), target("gold_top_latest_sales"))
    write_parquet(spark.range(1).select(F.current_timestamp().alias("finished_at")), target("runs"), files=1)
    return True


def incremental_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold risk table as it stood after the run of every month with input."""
    raw, changes = read_table(spark, data_dir, "txn_raw"), read_table(spark, data_dir, "txn_changes")
    rules = suite_from_table(read_table(spark, data_dir, "dq_rules"), RAW_SUITE)
    store = work_dir(spark, "monthly")
    months = months_with_input(raw, changes)
    for month in months:
        run_month(spark, store, raw, changes, rules, month)
    if not months:
        return spark.createDataFrame([], "run_month date, location_region string, avg_risk_score decimal(38,4), rows long")
    return spark.read.parquet(f"{store}/gold_risk_by_region").select(
        F.col("run").alias("run_month"), "location_region", "avg_risk_score", "rows")
