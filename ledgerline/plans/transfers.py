"""Monitoring of transfers between addresses: funds that come straight back, and sender bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.cycles import timed_cycles
from ledgerline.session import checkpoint_root
from ledgerline.sources.files import read_table

HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS
WEEK_MICROS = 7 * 24 * HOUR_SECONDS * 1_000_000


def single_transfers(feed: DataFrame) -> DataFrame:
    """The feed without repeated copies of a ``transfer_id``."""
    return feed.dropDuplicates(["transfer_id"])


def round_trips(feed: DataFrame, within: int = WEEK_MICROS) -> DataFrame:
    """Transfers that the receiver answers with one to the sender at most ``within`` microseconds later.

    The answer is the first transfer back that is strictly later, of equal times that with the
    smaller id. Transfers of a pair of addresses are looked through in slices of time as long as
    ``within``, each with the next slice's transfers as possible answers, so a busy pair is spread
    over tasks. Transfers without a time or an address, or from an address to itself, have no part.
    """
    sender, receiver = F.col("sending_address"), F.col("receiving_address")
    usable = single_transfers(feed.where(F.col("sent_at").isNotNull() & (sender != receiver)))
    us = F.unix_micros("sent_at")
    slice_ = F.floor(us / within)
    placed = usable.withColumns({
        "us": us, "forth": sender < receiver, "own": slice_,
        "low": F.least(sender, receiver), "high": F.greatest(sender, receiver),
    }).withColumn("slice", F.explode(F.array("own", F.col("own") - 1)))

    later = Window.partitionBy("low", "high", "slice").orderBy(-F.col("us")).rangeBetween(Window.unboundedPreceding, -1)
    this = F.struct("us", "transfer_id", "amount_cents")
    answer = F.when(F.col("forth"), F.min(F.when(~F.col("forth"), this)).over(later)).otherwise(
        F.min(F.when(F.col("forth"), this)).over(later))
    answered = placed.withColumn("answer", answer).where(
        (F.col("slice") == F.col("own")) & (F.col("answer.us") - F.col("us") <= within))
    return answered.select(
        "transfer_id", "sending_address", "receiving_address", "sent_at", "amount_cents",
        F.col("answer.transfer_id").alias("return_id"),
        F.timestamp_micros("answer.us").alias("returned_at"),
        F.col("answer.amount_cents").alias("returned_cents"))


def sender_bursts(feed: DataFrame, factor: int = 10, least: int = 5) -> DataFrame:
    """Hours in which a sender makes over ``factor`` times its usual number of transfers.

    The usual rate is the sender's transfers per clock hour (UTC) from its first to its last, idle
    hours included. Hours with fewer than ``least`` transfers are not reported. Transfers are
    counted per hour before the hours of a sender are compared.
    """
    hour = F.floor(F.unix_seconds("sent_at") / HOUR_SECONDS)
    sent = single_transfers(feed.where("sent_at IS NOT NULL AND sending_address IS NOT NULL"))
    hourly = sent.groupBy("sending_address", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("transaction_type").isin("scam", "phishing")).alias("scam_transfers"))
    sender = Window.partitionBy("sending_address")
    known = hourly.withColumns({
        "total": F.sum("transfers").over(sender),
        "hours": F.max("hour").over(sender) - F.min("hour").over(sender) + 1,
    })
    bursts = known.where((F.col("transfers") >= least) & (F.col("transfers") * F.col("hours") > factor * F.col("total")))
    rate = F.col("total") / F.col("hours")
    return bursts.select(
        "sending_address", F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start"),
        "transfers", "scam_transfers", rate.alias("usual_rate"), (F.col("transfers") / rate).alias("ratio"))


def money_cycles(feed: DataFrame, within: int = WEEK_MICROS) -> DataFrame:
    """Funds that return to their sender through two or three other addresses ``within`` microseconds.

    Transfers without a time or an address, or from an address to itself, have no part.
    """
    usable = single_transfers(feed.where("sent_at IS NOT NULL AND sending_address != receiving_address"))
    edges = usable.select(
        F.col("transfer_id").alias("id"), F.unix_micros("sent_at").alias("us"),
        F.col("sending_address").alias("src"), F.col("receiving_address").alias("dst"))
    cycles = timed_cycles(edges, within).withColumns({"first": F.get("ids", F.lit(0)), "last": F.element_at("ids", -1)})
    for end, at, cents in (("first", "started_at", "first_cents"), ("last", "returned_at", "returned_cents")):
        named = usable.select(F.col("transfer_id").alias(end), F.col("sent_at").alias(at), F.col("amount_cents").alias(cents))
        cycles = cycles.join(named, end)
    return cycles.select(
        F.col("ids").alias("transfer_ids"), F.col("nodes").alias("addresses"), "started_at", "returned_at", "first_cents", "returned_cents")


def sender_sessions(feed: DataFrame, pause: int = HOUR_MICROS) -> DataFrame:
    """Runs of transfers of a sender with no pause of over ``pause`` microseconds: ``sender, start, end``.

    Each day of a sender is cut into runs first, and only those are joined over midnight, so a sender
    with a large share of the transfers is spread over tasks.
    """
    us = F.unix_micros("sent_at")
    sent = single_transfers(feed.where("sent_at IS NOT NULL AND sending_address IS NOT NULL")).select(
        F.col("sending_address").alias("sender"), us.alias("start"), us.alias("end"), F.floor(us / DAY_MICROS).alias("day"))

    def joined(runs: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start", "end")
        # Null for the first run, which begins a session as well.
        goes_on = F.col("start") - F.lag("end").over(order) <= pause
        marked = runs.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        numbered = marked.withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "session").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("session")

    return joined(joined(sent, ["sender", "day"]), ["sender"])


def overlapping_sessions(sessions: DataFrame, bucket: int = HOUR_MICROS) -> DataFrame:
    """Pairs of sessions of different senders with more than an instant in common.

    A session meets those that are active in the ``bucket`` of time in which it starts, so every pair
    comes up once, where the later of the two begins.
    """
    lasting = sessions.where("end > start")
    slot = F.floor(F.col("start") / bucket)
    later = lasting.select(*[F.col(c).alias(f"x_{c}") for c in ("sender", "start", "end")], slot.alias("slot"))
    active = lasting.select("*", F.explode(F.sequence(slot, F.floor(F.col("end") / bucket))).alias("slot"))
    first = (F.col("start") < F.col("x_start")) | ((F.col("start") == F.col("x_start")) & (F.col("sender") < F.col("x_sender")))
    met = later.join(active, "slot").where(first & (F.col("sender") != F.col("x_sender")) & (F.col("end") > F.col("x_start")))
    in_order = F.col("sender") < F.col("x_sender")

    def side(name: str, swap: bool) -> Column:
        return F.when(in_order != F.lit(swap), F.col(name)).otherwise(F.col(f"x_{name}"))

    return met.select(
        side("sender", False).alias("sender_a"), F.timestamp_micros(side("start", False)).alias("a_started_at"),
        side("sender", True).alias("sender_b"), F.timestamp_micros(side("start", True)).alias("b_started_at"),
        F.timestamp_micros("x_start").alias("overlap_start"), F.timestamp_micros(F.least("end", "x_end")).alias("overlap_end"))


def tainted_transfers(feed: DataFrame, within: int = DAY_MICROS, most_steps: int = 10_000) -> DataFrame:
    """Transfers that pass scam money on, with ``steps``: 0 for the scam itself, then one more for each hand.

    A transfer passes on what its sender received before it, at most ``within`` microseconds earlier. Each round
    finds the next hand. Of the tainted transfers that an address receives, the first and the last in each
    slice of time decide for all that it sends, so a busy address costs two rows per slice.
    """
    checkpoint_root(feed.sparkSession)
    us = F.unix_micros("sent_at")
    single = single_transfers(feed.where("sent_at IS NOT NULL"))
    scam = F.col("transaction_type").isin("scam", "phishing")
    now = single.select("transfer_id", "sending_address", "receiving_address", us.alias("us"), F.floor(us / within).alias("slice"),
                        F.when(scam, 0).alias("steps")).checkpoint()
    for step in range(1, most_steps):
        received = now.where((F.col("steps") == step - 1) & F.col("receiving_address").isNotNull()).groupBy(
            F.col("receiving_address").alias("by"), F.col("slice").alias("slot")).agg(F.min("us").alias("first"), F.max("us").alias("last"))
        none = F.lit(None).cast("long")
        # What came in the same slice counts from the first on; what came in the one before, while the last is near enough.
        reach = received.select("by", "slot", "first", none.alias("last")).union(
            received.select("by", F.col("slot") + 1, none, "last")).groupBy("by", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        passed = (F.col("us") > F.col("first")) | (F.col("us") <= F.col("last") + within)
        now = now.join(reach, (F.col("sending_address") == F.col("by")) & (F.col("slice") == F.col("slot")), "left").withColumn(
            "steps", F.coalesce("steps", F.when(passed, step))).drop(*reach.columns).checkpoint()
        if now.where(F.col("steps") == step).isEmpty():
            break
    else:
        raise RuntimeError(f"scam money went on for over {most_steps} hands")
    return single.join(now.where("steps IS NOT NULL").select("transfer_id", "steps"), "transfer_id").select(
        "transfer_id", "sent_at", "sending_address", "receiving_address", "transaction_type", "amount_cents", "steps")


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds that the receiver sends back within a week, a sign of wash trading or laundering."""
    return round_trips(read_table(spark, data_dir, "transfer_feed"))


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds of ``transfer_feed`` that return to their sender through two or three others within a week."""
    return money_cycles(read_table(spark, data_dir, "transfer_feed"))


def scam_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer of ``transfer_feed`` that passes scam money on within a day, through any number of addresses."""
    return tainted_transfers(read_table(spark, data_dir, "transfer_feed"))


def sender_session_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders of ``transfer_feed`` that are active at the same times."""
    return overlapping_sessions(sender_sessions(read_table(spark, data_dir, "transfer_feed")))


def sender_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a sender makes far more transfers than usual, a sign of scams."""
    return sender_bursts(read_table(spark, data_dir, "transfer_feed"))


ROUND_TRIP_TRANSFERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfer_feed WHERE sent_at IS NOT NULL AND sending_address <> receiving_address)
SELECT f.transfer_id, f.sending_address, f.receiving_address, f.sent_at, f.amount_cents,
       r.transfer_id AS return_id, r.sent_at AS returned_at, r.amount_cents AS returned_cents
FROM t f JOIN t r ON r.sending_address = f.receiving_address AND r.receiving_address = f.sending_address
  AND r.sent_at > f.sent_at AND r.sent_at <= f.sent_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY f.transfer_id ORDER BY r.sent_at, r.transfer_id) = 1
"""

SENDER_BURST_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfer_feed WHERE sent_at IS NOT NULL AND sending_address IS NOT NULL),
usual AS (
  SELECT sending_address, count(*) / (date_diff('hour', date_trunc('hour', min(sent_at)), date_trunc('hour', max(sent_at))) + 1) AS rate
  FROM t GROUP BY ALL),
hourly AS (
  SELECT sending_address, date_trunc('hour', sent_at) AS hour_start, count(*) AS transfers,
         count(*) FILTER (transaction_type IN ('scam', 'phishing')) AS scam_transfers
  FROM t GROUP BY ALL)
SELECT sending_address, hour_start, transfers, scam_transfers, rate AS usual_rate, transfers / rate AS ratio
FROM hourly JOIN usual USING (sending_address)
WHERE transfers >= 5 AND transfers > 10 * rate
"""

TRANSFER_CYCLES_SQL = """
WITH t AS (SELECT DISTINCT transfer_id AS id, sent_at AS at, sending_address AS a, receiving_address AS b, amount_cents AS c
           FROM transfer_feed WHERE sent_at IS NOT NULL AND sending_address <> receiving_address),
three AS (
  SELECT x.id AS i, y.id AS j, z.id AS k, x.a AS p, y.a AS q, z.a AS r, z.b AS s, x.at AS began, z.at AS ended, x.c AS first, z.c AS last
  FROM t x JOIN t y ON y.a = x.b AND y.at > x.at AND y.at <= x.at + INTERVAL 168 HOUR
  JOIN t z ON z.a = y.b AND z.at > y.at AND z.at <= x.at + INTERVAL 168 HOUR
  WHERE y.b <> x.a)
SELECT [i, j, k] AS transfer_ids, [p, q, r] AS addresses, began AS started_at, ended AS returned_at,
       first AS first_cents, last AS returned_cents FROM three WHERE s = p
UNION ALL
SELECT [i, j, k, t.id], [p, q, r, t.a], began, t.at, first, t.c
FROM three JOIN t ON t.a = s AND t.b = p AND t.at > ended AND t.at <= began + INTERVAL 168 HOUR
WHERE s NOT IN (p, q)
"""

SENDER_SESSION_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT transfer_id, sent_at AS sent, sending_address AS s FROM transfer_feed
           WHERE sent_at IS NOT NULL AND sending_address IS NOT NULL),
marked AS (SELECT s, sent, coalesce(sent - lag(sent) OVER w > INTERVAL 1 HOUR, true)::INT AS begins FROM t WINDOW w AS (PARTITION BY s ORDER BY sent)),
numbered AS (SELECT s, sent, sum(begins) OVER (PARTITION BY s ORDER BY sent) AS n FROM marked),
sessions AS (SELECT s, min(sent) AS began, max(sent) AS ended FROM numbered GROUP BY s, n HAVING max(sent) > min(sent))
SELECT a.s AS sender_a, a.began AS a_started_at, b.s AS sender_b, b.began AS b_started_at,
       greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM sessions a JOIN sessions b ON a.s < b.s AND a.began < b.ended AND b.began < a.ended
"""
