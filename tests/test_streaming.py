"""Streaming jobs stopped and restarted mid-stream give the batch results."""

import os

from pyspark.sql import functions as F

from dumpworks.functions.dates import lenient_date
from dumpworks.operators import dump_quality, reports
from dumpworks.sources import tables
from dumpworks.sources.dumps import parse_dumps
from dumpworks.streaming import jobs
from dumpworks.streaming.sources import stream_table
from tests.conftest import data_root


def _split_table(df, folder, parts, order=None):
    """Write ``df`` as ``parts`` parquet files under two folders: the first
    half of the files now, the rest later."""
    ordered = df.orderBy(*order) if order else df
    ordered.repartitionByRange(parts, *(order or [F.monotonically_increasing_id()])).write.mode("overwrite").parquet(
        folder + "/_all")
    files = sorted(f for f in os.listdir(folder + "/_all") if f.endswith(".parquet"))
    return [os.path.join(folder, "_all", f) for f in files]


def _stage(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        dst = os.path.join(target, os.path.basename(f))
        if not os.path.exists(dst):
            with open(f, "rb") as src, open(dst, "wb") as out:
                out.write(src.read())


def test_counts_survive_restart(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    users = tables.user_profiles(spark, d)
    root = os.path.join(scratch, "stream_counts")
    files = _split_table(users, root, 6)
    live = os.path.join(root, "in", "user_profiles.parquet")
    key = F.date_format(lenient_date("CreationDate"), "yyyy-MM")
    for batch in (files[:3], files[3:]):
        _stage(batch, live)
        stream = stream_table(spark, os.path.join(root, "in"), "user_profiles", max_files_per_trigger=1)
        jobs.running_counts(stream, key, "MonthYear", root + "/out", root + "/cp").awaitTermination()
    got = {r.MonthYear: r.Count for r in jobs.latest_counts(spark, root + "/out", "MonthYear").collect()}
    want = {r.MonthYear: r.Count for r in reports.users_by_month(users).collect()}
    assert got == want


def test_matches_once_across_restart(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    users = tables.user_profiles(spark, d)
    root = os.path.join(scratch, "stream_matches")
    files = _split_table(users, root, 4)
    live = os.path.join(root, "in", "user_profiles.parquet")
    for batch in (files[:2], files[2:], []):
        _stage(batch, live)
        stream = stream_table(spark, os.path.join(root, "in"), "user_profiles", max_files_per_trigger=1)
        jobs.matching_profiles(stream, "readytohelp", root + "/out", root + "/cp").awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(root + "/out").select("DisplayName", "AboutMe").collect()), key=repr)
    want = sorted(map(tuple, reports.search_about_me(users).collect()), key=repr)
    assert got == want


def test_ingest_and_validation_match_batch(spark, scratch):
    d = os.path.join(data_root(), "sf0.1")
    manifest = tables.dump_files(spark, d)
    lines = tables.dump_lines(spark, d)
    root = os.path.join(scratch, "ingest")
    files = _split_table(manifest, root, 4, order=["arrived_at"])
    live = os.path.join(root, "in", "dump_files.parquet")
    for batch in (files[:2], files[2:]):
        _stage(batch, live)
        stream = stream_table(spark, os.path.join(root, "in"), "dump_files", max_files_per_trigger=1)
        jobs.ingest_dumps(stream, lines, root + "/ingest", root + "/cp_ingest").awaitTermination()
        stream = stream_table(spark, os.path.join(root, "in"), "dump_files", max_files_per_trigger=1)
        jobs.validate_dumps(stream, lines, root + "/valid", root + "/cp_valid").awaitTermination()
    parsed = parse_dumps(lines, manifest)
    cols = jobs.INGESTED_COLUMNS
    got = sorted(map(tuple, jobs.read_ingested(spark, root + "/ingest").select(cols).collect()), key=repr)
    want = sorted(map(tuple, parsed.good_records(with_file_info=True).select(cols).collect()), key=repr)
    assert got == want
    got_status = sorted(map(tuple, jobs.latest_status(spark, root + "/valid").collect()), key=repr)
    want_status = sorted(map(tuple, dump_quality.completeness(parsed, lines, manifest).collect()), key=repr)
    assert got_status == want_status


def test_watermark_drops_only_late_records(spark, scratch):
    # Made-up registrations arriving in two files: the second carries one
    # record far older than the watermark and one just inside it.
    root = os.path.join(scratch, "stream_windows")
    live = os.path.join(root, "in", "user_profiles.parquet")
    schema = "Id long, CreationDate string, site string"
    first = [(1, "2020-06-01T00:00:00.000", "s"), (2, "2020-06-20T00:00:00.000", "s"), (3, "2020-09-30T00:00:00.000", "s")]
    second = [(4, "2010-01-01T00:00:00.000", "s"), (5, "2020-08-15T00:00:00.000", "s"), (6, "junk", "s")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(root, f"part{i}")) if f.endswith(".parquet")][0]
        _stage([os.path.join(root, f"part{i}", src)], live)
        stream = stream_table(spark, os.path.join(root, "in"), "user_profiles")
        jobs.site_windows(stream, root + "/out", root + "/cp").awaitTermination()
    log = spark.read.parquet(root + "/out")
    counted = log.groupBy("window_start").agg(F.max_by("Count", "batch_id").alias("c")).agg(F.sum("c")).first()[0]
    assert counted == 4
