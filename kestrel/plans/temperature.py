"""Jobs over the temperature sensor feed (``temperatures``: id, ts in
seconds, temperature, seq) and the raw temperature text file
(``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_reading, split_nonempty
from ..operators import alerts, joins, scan, topn, transforms, udf
from ..sources import read_feed



def _temps(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "temperatures")


# ---- raw text file ---------------------------------------------------------

def parsed_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the raw file with its parse: line_no, line, id, ts_raw,
    ts_ms, temperature, valid."""
    sl = read_feed(spark, base, "sensor_lines")
    return sl.select("line_no", "line", parse_reading("line").alias("p")).select(
        "line_no", "line", "p.*")


def sensor_lines_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings from the raw file; lines that do not parse go to
    :func:`sensor_lines_quarantine` instead."""
    p = parsed_sensor_lines(spark, base)
    return p.where("valid").select("line_no", "id", "ts_ms", "temperature")


def sensor_lines_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the raw file that do not parse, with their number and text."""
    return parsed_sensor_lines(spark, base).where(~F.col("valid")).select("line_no", "line")


# ---- running aggregates (arrival order per sensor) ---------------------------

def temperature_running_count(spark: SparkSession, base: str) -> DataFrame:
    """Readings seen so far per sensor, after every reading."""
    x = scan.row_index(_temps(spark, base).select("id", "seq"), ["id"], ["seq"], "cnt")
    return x.select("seq", "id", F.col("cnt").cast("long"))


def temperature_running_avg(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative mean temperature per sensor (null readings skipped)."""
    x = scan.running(_temps(spark, base), ["id"], ["seq"], {
        "_s": ("sum", F.col("temperature").cast("double")), "_n": ("count", F.col("temperature"))})
    return x.select("seq", "id", F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
                    .alias("avg_temperature"))


def temperature_running_max(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum temperature; the other fields stay those of the
    sensor's first reading."""
    x = scan.running(_temps(spark, base), ["id"], ["seq"], {
        "temperature_max": ("max", F.col("temperature")),
        "_first": ("min", F.struct(F.col("seq"), F.col("ts")))})
    return x.select("seq", "id", F.col("_first.ts").alias("ts"),
                    F.col("temperature_max").alias("temperature"))


def _running_extreme(spark: SparkSession, base: str, highest: bool, ties: str) -> DataFrame:
    # The holding row maximises (temperature, +-seq): -seq keeps the earliest
    # of equal values, +seq the latest. For the minimum, temperature is negated.
    t = F.col("temperature") if highest else -F.col("temperature")
    tb = -F.col("seq") if ties == "first" else F.col("seq")
    best = F.when(F.col("temperature").isNotNull(),
                  F.struct(t.alias("_v"), tb.alias("_t"), F.col("seq").alias("hold_seq"),
                           F.col("ts").alias("hold_ts"), F.col("temperature").alias("hold_t")))
    return scan.running(_temps(spark, base), ["id"], ["seq"], {"_b": ("max", best)})


def temperature_running_max_by(spark: SparkSession, base: str, ties: str = "first") -> DataFrame:
    """After every reading, the whole reading holding the sensor's highest
    temperature so far (``ties``: 'first' keeps the earliest, 'last' the latest)."""
    x = _running_extreme(spark, base, True, ties)
    return x.select("seq", "id", F.col("_b.hold_seq").alias("max_seq"),
                    F.col("_b.hold_ts").alias("ts"), F.col("_b.hold_t").alias("temperature"))


def temperature_running_min_by(spark: SparkSession, base: str, ties: str = "first") -> DataFrame:
    """After every reading, the whole reading holding the lowest temperature so far."""
    x = _running_extreme(spark, base, False, ties)
    return x.select("seq", "id", F.col("_b.hold_seq").alias("min_seq"),
                    F.col("_b.hold_ts").alias("ts"), F.col("_b.hold_t").alias("temperature"))


def temperature_running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Running reduce: highest temperature so far, with the current row's ts."""
    x = scan.running(_temps(spark, base), ["id"], ["seq"], {
        "_m": ("max", F.col("temperature"))})
    return x.select("seq", "id", "ts", F.col("_m").alias("temperature"))


def temperature_running_top3(spark: SparkSession, base: str) -> DataFrame:
    """After every reading, the sensor's three highest readings so far
    (earlier wins ties; repeats count separately)."""
    t = _temps(spark, base).select("id", "seq", "temperature")
    r = topn.running_top_n(t, ["id"], "seq", "temperature", 3, ["temperature"])
    return r.select("seq", "id", "rk", "top_seq", "temperature")


# ---- alerts and labels ---------------------------------------------------------

def temperature_jump_alerts(spark: SparkSession, base: str, inclusive: bool = True,
                            threshold: float = 10.0) -> DataFrame:
    """Alert when a reading differs from the sensor's previous non-null
    reading by at least 10 degrees (more than 10 when not inclusive)."""
    t = _temps(spark, base).select("id", "seq", "temperature")
    a = alerts.jump_alerts(t, ["id"], "seq", "temperature", threshold, inclusive)
    return a.select("seq", "id", "prev_temperature", "temperature")


def temperature_control_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label each reading by the operator switch in force at its time: '1'
    when that flag is exactly '1', else 'other' (also before any switch)."""
    ctl = read_feed(spark, base, "control_flags")
    x = joins.asof_label(_temps(spark, base), ctl, "ts", "ts", "flag", "_flag")
    return x.select("seq", "id", "ts", "temperature",
                    F.when(F.col("_flag") == "1", F.lit("1")).otherwise(F.lit("other"))
                    .alias("label"))


# ---- UDF surface ------------------------------------------------------------------

def temperature_avg_udaf(spark: SparkSession, base: str) -> DataFrame:
    """Mean temperature per sensor through a user-defined aggregate that is
    registered by name and called from SQL (see :mod:`kestrel.operators.udf`)."""
    udf.register_mean(spark)
    udf.register_mean_aggregate(spark)
    _temps(spark, base).createOrReplaceTempView("temperature_feed")
    return spark.sql(udf.SQL_MEAN_BY_SENSOR)


def temperature_top2_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Table aggregate: each sensor's two highest temperatures (repeats
    counted separately) with their rank."""
    t = _temps(spark, base).where(F.col("temperature").isNotNull())
    r = topn.top_n(t, ["id"], [F.col("temperature").desc()], 2)
    return r.select("id", F.col("rk").cast("int"), "temperature")


def sensor_id_hash(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor id, the classic 32-bit string hash times 13, through a SQL
    function registered by name."""
    udf.register_string_hash(spark)
    _temps(spark, base).select("id").distinct().createOrReplaceTempView("sensor_ids")
    return spark.sql("SELECT id, string_hash13(id) AS hash FROM sensor_ids")


def sensor_id_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Lateral split of each distinct sensor id on '_' into (pos, word, length)."""
    ids = _temps(spark, base).select("id").distinct()
    x = ids.select("id", F.posexplode(split_nonempty("id", "_")).alias("pos", "word"))
    return x.select("id", F.col("pos").cast("int"), "word",
                    F.length("word").cast("int").alias("length"))


def temperature_rich_map(spark: SparkSession, base: str) -> DataFrame:
    """Map each reading with per-partition setup and teardown, tagging the
    task: the resource (here a per-task record of rows seen) is opened once
    per partition and closed at the end, also when the task fails."""
    return transforms.rich_map(_temps(spark, base).select("seq", "id", "temperature"),
                               setup=transforms.TaskTally, teardown=transforms.TaskTally.close)


# ---- projections and routing -----------------------------------------------------------

def temperature_scalar_columns(spark: SparkSession, base: str) -> DataFrame:
    """String, arithmetic and event-time columns derived per reading."""
    t = _temps(spark, base)
    return t.select(
        "seq",
        F.length("id").cast("int").alias("id_length"),
        F.replace(F.col("id"), F.lit("_"), F.lit("-")).alias("id_dash"),
        F.try_element_at(F.split("id", "_", -1), F.lit(2)).alias("id_part2"),
        F.timestamp_seconds("ts").alias("event_time"),
        F.pmod(F.col("ts"), F.lit(60)).cast("long").alias("ts_mod_60"),
        F.abs(F.col("temperature") - F.lit(20)).alias("abs_delta"))


def temperature_split_outputs(spark: SparkSession, base: str, keep_main: bool = False) -> DataFrame:
    """Route readings above 30 degrees to output 'high', the rest to 'main'
    (with ``keep_main`` routed rows stay in 'main' too). One row per (row, output)."""
    t = _temps(spark, base).select("seq", "id", "ts", "temperature")
    return transforms.split_outputs(t, {"high": F.col("temperature") > 30}, keep_main)


def temperature_streams_union(spark: SparkSession, base: str) -> DataFrame:
    """The temperature feed and the parsed text file as one stream, keeping duplicates."""
    feed = _temps(spark, base).select(F.lit("feed").alias("source"), "id", "ts", "temperature")
    file = sensor_lines_ingest(spark, base).select(
        F.lit("file").alias("source"), "id",
        F.floor(F.col("ts_ms") / 1000).cast("long").alias("ts"), "temperature")
    return transforms.union_all(feed, file)


def temperature_water_co_map(spark: SparkSession, base: str) -> DataFrame:
    """The temperature and water-level feeds mapped into one shape."""
    t = _temps(spark, base).select(F.lit("temperature").alias("kind"), "id",
                                   (F.col("ts") * 1000).alias("ts_ms"),
                                   F.col("temperature").alias("value"), "seq")
    w = read_feed(spark, base, "water_levels").select(
        F.lit("water").alias("kind"), "id", F.col("ts").alias("ts_ms"),
        F.col("vc").alias("value"), "seq")
    return transforms.co_map(t, w)


def keyed_process_state(spark: SparkSession, base: str) -> DataFrame:
    """General keyed user logic per sensor (arrival order): value, list,
    map, reducing and aggregating state, an idle timer, an 'alert' side
    output and state expiry; see :class:`kestrel.operators.keyed.SensorProcessor`.
    One 'main' row per reading, plus 'alert' and 'timer' rows."""
    from ..operators import keyed
    return keyed.process(_temps(spark, base), "id", "seq")
