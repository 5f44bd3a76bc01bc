"""Jobs over the raw user dumps (``dump_lines`` + ``dump_files``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write (exports, quarantines, reshaped documents) write under a fresh folder of
:func:`dumpworks.session.output_root` unless given ``out_dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.operators import dump_quality, snapshots
from dumpworks.operators.xml_schema import schema_rows
from dumpworks.plans.report_batch import run_report_batch, run_site_report_batch
from dumpworks.session import fresh_dir
from dumpworks.sources import tables
from dumpworks.sources.dumps import ParsedDumps, parse_dumps


def _parsed(spark: SparkSession, data_dir: str, form: str | None = None) -> tuple[ParsedDumps, DataFrame, DataFrame]:
    lines = tables.dump_lines(spark, data_dir)
    files = tables.dump_files(spark, data_dir)
    if form is not None:
        files = files.where(F.col("form") == form)
    return parse_dumps(lines, files), lines, files


def xml_scan_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user records of the element-form dump files, one row per good
    ``<user>`` element, with file and line of its opening tag."""
    parsed, _, _ = _parsed(spark, data_dir, "element")
    return parsed.good_records()


def xml_scan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user records of the attribute-form dump files, read directly from
    the ``<row .../>`` lines without rewriting the files first."""
    parsed, _, _ = _parsed(spark, data_dir, "attribute")
    return parsed.good_records()


def user_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema of the element-form user dumps, inferred over every record:
    field name, Spark type and nullability."""
    parsed, _, _ = _parsed(spark, data_dir, "element")
    return schema_rows(parsed.records.where("well_formed"))


def dump_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file and field: records, records carrying it, records carrying
    it empty; follows schema drift between snapshots."""
    parsed, _, files = _parsed(spark, data_dir)
    return dump_quality.field_presence(parsed, files)


def dump_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each announced dump file against its manifest: declared, parsed and bad
    records, closing tag, status."""
    parsed, lines, files = _parsed(spark, data_dir)
    return dump_quality.completeness(parsed, lines, files)


def dump_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that belong neither to a good record nor to the document frame,
    written to a quarantine table and returned."""
    parsed, _, _ = _parsed(spark, data_dir)
    target = out_dir or fresh_dir(spark, "line_quarantine")
    parsed.quarantined_lines().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def user_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six-report batch over the element-form dumps; rows written per report."""
    parsed, _, _ = _parsed(spark, data_dir, "element")
    return run_report_batch(parsed.good_records().drop("dump_file", "line_no"), out_dir or fresh_dir(spark, "reports"))


def dump_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six-report batch straight from every dump file, either form; bad
    records are quarantined with file and line number."""
    parsed, _, _ = _parsed(spark, data_dir)
    target = out_dir or fresh_dir(spark, "dump_reports")
    # Parse once: the quarantine and the six reports read the same records.
    parsed.records = parsed.records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.bad_records().write.mode("overwrite").parquet(f"{target}/_bad_records")
        return run_report_batch(parsed.good_records().drop("dump_file", "line_no"), target)
    finally:
        parsed.records.unpersist()


def newest_snapshot_records(parsed: ParsedDumps, files: DataFrame) -> DataFrame:
    """Good records of each site's newest snapshot (all files of the site with
    its largest snapshot_date)."""
    newest = files.groupBy("site").agg(F.max("snapshot_date").alias("snapshot_date"))
    return parsed.good_records(with_file_info=True).join(newest, ["site", "snapshot_date"])


def loaded_users_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table of each site's newest snapshot, in the layout of ``user_profiles``."""
    parsed, _, files = _parsed(spark, data_dir)
    return newest_snapshot_records(parsed, files).select(*tables.USER_COLUMNS)


def dump_users_by_location_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per snapshot and folded location, with the spellings found."""
    parsed, _, _ = _parsed(spark, data_dir)
    return snapshots.locations_by_snapshot(parsed.good_records(with_file_info=True))


def site_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six reports per site over the site's newest snapshot."""
    parsed, _, files = _parsed(spark, data_dir)
    users = newest_snapshot_records(parsed, files).drop("snapshot_date", "dump_file", "line_no")
    sites = [r["site"] for r in files.select("site").distinct().collect()]
    return run_site_report_batch(users, out_dir or fresh_dir(spark, "site_reports"), sites=sites)


def _snapshot_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed, _, files = _parsed(spark, data_dir)
    return parsed.good_records(with_file_info=True), files


def snapshot_upsert_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every snapshot into the users table at ``table`` (a new one by
    default) and return the current users per (site, Id), newest values
    winning regardless of arrival order."""
    records, files = _snapshot_records(spark, data_dir)
    return snapshots.upsert_users_table(records, files, table or fresh_dir(spark, "users"))


def user_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the history table at ``table`` (a new one by default) up to date
    with all snapshots and return it: the versions of each user."""
    records, files = _snapshot_records(spark, data_dir)
    target = table or fresh_dir(spark, "user_history")
    snapshots.refresh_user_history(records, files, target)
    schema = snapshots.user_history(records, files).schema
    return spark.read.schema(schema).parquet(target).select(schema.names)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users added, removed, changed and unchanged between consecutive snapshots."""
    records, files = _snapshot_records(spark, data_dir)
    return snapshots.snapshot_changes(records, files)


def snapshot_gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete user tables per snapshot: users missing between two snapshots that hold them are restored."""
    records, files = _snapshot_records(spark, data_dir)
    return snapshots.filled_snapshots(records, files)


def reputation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation growth of each user between first and last snapshot holding it."""
    records, _ = _snapshot_records(spark, data_dir)
    return snapshots.reputation_growth(records)


LATE_DUMP_DELIVERIES_SQL = """
WITH f AS (SELECT dump_file, arg_min(site, arrived_at) AS site, arg_min(snapshot_date, arrived_at) AS snapshot_date,
                  min(arrived_at) AS first_arrival, COUNT(*) AS announcements
           FROM dump_files GROUP BY dump_file)
SELECT a.dump_file, a.site, a.snapshot_date, a.first_arrival, a.announcements,
       COUNT(b.dump_file) > 0 AS late, COUNT(b.dump_file) AS newer_before
FROM f a LEFT JOIN f b
  ON a.site = b.site AND b.snapshot_date > a.snapshot_date AND b.first_arrival < a.first_arrival
GROUP BY ALL"""


def late_dump_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files that arrived after a newer snapshot of their site, and files
    announced more than once."""
    return snapshots.late_deliveries(tables.dump_files(spark, data_dir))


def registrations_by_year_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per year of CD over every good record of every dump
    file: parse, derive the date, aggregate."""
    from dumpworks.operators.reports import users_by_year

    parsed, _, _ = _parsed(spark, data_dir)
    return users_by_year(parsed.good_records())


def site_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six reports for every site and every snapshot (not
    only the newest), to chart each community's growth from the dumps."""
    from dumpworks.plans.report_batch import report_sizes_by_snapshot

    records, _ = _snapshot_records(spark, data_dir)
    return report_sizes_by_snapshot(records)
