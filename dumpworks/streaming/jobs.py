"""Streaming jobs. Library functions take the input stream and explicit
output and checkpoint folders; ``run_*`` helpers start a query, and the
``(spark, data_dir)`` jobs run it over everything available and return the
resulting table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dumpworks.functions.dates import lenient_date
from dumpworks.functions.search import matches_term
from dumpworks.operators import dump_quality
from dumpworks.operators.reports import DEFAULT_SEARCH_TERM
from dumpworks.session import fresh_dir
from dumpworks.sources import tables
from dumpworks.sources.dumps import parse_dumps
from dumpworks.sources.tables import USER_FIELDS
from dumpworks.streaming.sources import stream_table


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- running counts ------------------------------------------------------------

def running_counts(
    stream: DataFrame, key: Column, key_name: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain ``COUNT(*)`` per key as rows stream in.

    The aggregation state lives in the checkpoint; every batch appends the
    keys it changed, with their new totals, to a changelog folder under
    ``out_dir``. :func:`latest_counts` reads the current table from it.
    Nothing is dropped for lateness: there is no watermark.
    """
    counts = stream.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("Count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def latest_counts(spark: SparkSession, out_dir: str, key_name: str) -> DataFrame:
    """Current counts from a changelog written by :func:`running_counts`:
    per key, the total of the latest batch that changed it."""
    log = spark.read.parquet(out_dir)
    return log.groupBy(key_name).agg(F.max_by("Count", "batch_id").alias("Count"))


def _run_counts(spark: SparkSession, data_dir: str, key: Column, key_name: str, label: str) -> DataFrame:
    root = fresh_dir(spark, label)
    q = running_counts(stream_table(spark, data_dir, "user_profiles"), key, key_name, f"{root}/counts", f"{root}/checkpoint")
    q.awaitTermination()
    return latest_counts(spark, f"{root}/counts", key_name)


def streaming_registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registration counts maintained over a stream of user records."""
    return _run_counts(spark, data_dir, F.date_format(lenient_date("CreationDate"), "yyyy-MM"), "MonthYear",
                       "stream_months")


def streaming_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location user counts maintained over a stream of user records."""
    return _run_counts(spark, data_dir, F.col("Location"), "Location", "stream_locations")


# --- matches ---------------------------------------------------------------------

def matching_profiles(
    stream: DataFrame, term: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every streamed record whose profile matches ``term`` to a
    parquet table; the file sink's commit log makes each match appear once
    across restarts."""
    hits = stream.where(matches_term("AboutMe", term)).select("DisplayName", "AboutMe", "site")
    return _start(hits.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  checkpoint, available_now)


STREAMING_ABOUT_ME_MATCHES_SQL = """
SELECT DisplayName, AboutMe, site FROM user_profiles WHERE lower(AboutMe) LIKE '%readytohelp%'"""


def streaming_about_me_matches(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Profile-search matches emitted as user records stream in."""
    root = fresh_dir(spark, "stream_matches")
    q = matching_profiles(stream_table(spark, data_dir, "user_profiles"), term, f"{root}/matches", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/matches")


# --- event-time windows -------------------------------------------------------

def site_windows(
    stream: DataFrame, out_dir: str, checkpoint: str, window: str = "30 days", delay: str = "90 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Registrations per site in tumbling event-time windows of CD.

    The watermark trails the latest registration seen by ``delay``; records
    older than that are dropped and their windows' state is released, so
    state stays bounded however long the stream runs. Records without a
    registration date have no event time and are not counted. Updated window
    counts go to a changelog like :func:`running_counts`.
    """
    events = stream.select("site", F.to_timestamp(lenient_date("CreationDate")).alias("event_time"))
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy("site", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .select("site", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "Count")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def streaming_site_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site registration counts in 30-day event-time windows, with late
    records beyond a 90-day watermark dropped."""
    root = fresh_dir(spark, "stream_windows")
    stream = stream_table(spark, data_dir, "user_profiles")
    site_windows(stream, f"{root}/windows", f"{root}/checkpoint").awaitTermination()
    log = spark.read.parquet(f"{root}/windows")
    return log.groupBy("site", "window_start", "window_end").agg(F.max_by("Count", "batch_id").alias("Count"))


# --- dump ingest and validation --------------------------------------------------

def _batch_files(batch: DataFrame) -> list[str]:
    """File names announced in one micro-batch (bounded by the trigger size)."""
    return [r["dump_file"] for r in batch.select("dump_file").distinct().collect()]


INGESTED_COLUMNS = ["site", "snapshot_date", "dump_file", "line_no", *USER_FIELDS]


def ingest_dumps(
    announcements: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each announced dump file once, in arrival order of the stream.

    Re-announced files are dropped by streaming de-duplication on the file
    name (state: one key per file). Each batch's good records go to
    ``out_dir/records/batch_id=<n>`` and bad records to
    ``out_dir/quarantine/batch_id=<n>``; lines are read with a filter on the
    batch's file names, which reaches the parquet scan.
    """
    firsts = announcements.dropDuplicates(["dump_file"])

    def write(batch: DataFrame, batch_id: int) -> None:
        names = _batch_files(batch)
        if not names:
            return
        parsed = parse_dumps(lines.where(F.col("dump_file").isin(names)), batch)
        parsed.good_records(with_file_info=True).select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/records", batch_id))
        parsed.bad_records().write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))

    return _start(firsts.writeStream.foreachBatch(write), checkpoint, available_now)


INGESTED_SCHEMA = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("snapshot_date", T.DateType()),
     T.StructField("dump_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.LongType() if f in tables.NUMERIC_USER_FIELDS else T.StringType()) for f in USER_FIELDS]
)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested records table (empty when nothing was ingested yet)."""
    path = f"{out_dir}/records"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.parquet(path).select(*INGESTED_COLUMNS)


def incremental_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of every announced dump file, ingested from a stream of
    announcements; each file once."""
    root = fresh_dir(spark, "ingest")
    ingest_dumps(stream_table(spark, data_dir, "dump_files"), tables.dump_lines(spark, data_dir),
                 root, f"{root}/checkpoint").awaitTermination()
    return read_ingested(spark, root)


def validate_dumps(
    announcements: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Completeness status per dump file, updated as announcements arrive.

    Every announcement is kept under ``out_dir/announcements``; for the files
    of a batch the check is recomputed from all their announcements so far
    (latest declared_rows wins) and written to ``out_dir/status``. A file
    announced again is re-checked, not counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        names = _batch_files(batch)
        if not names:
            return
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/announcements", batch_id))
        seen = batch.sparkSession.read.parquet(f"{out_dir}/announcements").where(F.col("dump_file").isin(names))
        seen = seen.where(F.col("batch_id") <= batch_id).drop("batch_id")
        file_lines = lines.where(F.col("dump_file").isin(names))
        status = dump_quality.completeness(parse_dumps(file_lines, seen), file_lines, seen)
        status.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/status", batch_id))

    return _start(announcements.writeStream.foreachBatch(write), checkpoint, available_now)


def latest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/status")
    latest = F.max_by(F.struct("declared_rows", "parsed_rows", "bad_records", "closed", "status"), "batch_id")
    return log.groupBy("dump_file").agg(latest.alias("s")).select(
        "dump_file", "s.declared_rows", "s.parsed_rows", "s.bad_records", "s.closed", "s.status")


def streaming_dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness status per dump file, maintained from a stream of announcements."""
    root = fresh_dir(spark, "validation")
    validate_dumps(stream_table(spark, data_dir, "dump_files"), tables.dump_lines(spark, data_dir),
                   root, f"{root}/checkpoint").awaitTermination()
    return latest_status(spark, root)
