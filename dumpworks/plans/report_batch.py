"""The report batch: load users once, write the six CSV reports, return the
number of data rows each report wrote.

The loaded table is persisted once and feeds all six writes, so the XML is
parsed once, not once per report. Row counts come from ``observe`` on the
written DataFrames: they are counted by the write itself, with no extra pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dumpworks.functions.dates import with_registration_date
from dumpworks.functions.search import matches_term
from dumpworks.operators import reports
from dumpworks.sinks.csv import read_csv_records, write_csv, write_single_csv
from dumpworks.sources.xml_files import read_dump_documents


def run_report_batch(users: DataFrame, out_dir: str, term: str = reports.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Write the six reports under ``out_dir/<report file name>/`` (replacing
    earlier exports of the same names); return (report, rows)."""
    spark = users.sparkSession
    base = with_registration_date(users).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        for name, report in reports.standard_reports(base, term):
            obs = Observation(name)
            write_csv(report.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}")
            written.append((name, int(obs.get["rows"])))
    finally:
        base.unpersist()
    return spark.createDataFrame(written, "report string, rows bigint")


def deliver_reports(users: DataFrame, out_dir: str, term: str = reports.DEFAULT_SEARCH_TERM) -> DataFrame:
    """Write the six reports as one named file each, ``out_dir/<report>``, and return the records read back.

    Returned are ``report``, ``position`` (0 for the header; null for rows of reports without an order) and ``fields``.
    """
    base = with_registration_date(users).persist(StorageLevel.MEMORY_AND_DISK)
    back = []
    try:
        for name, report in reports.standard_reports(base, term):
            path = write_single_csv(report, out_dir, name)
            records = read_csv_records(users.sparkSession, path, len(report.columns))
            if name not in reports.ORDERED_FILES:
                records = records.withColumn("position", F.when(F.col("position") == 0, F.col("position")))
            back.append(records.select(F.lit(name).alias("report"), "position", "fields"))
    finally:
        base.unpersist()
    return reduce(DataFrame.unionByName, back)


def per_site_reports(users: DataFrame, term: str = reports.DEFAULT_SEARCH_TERM) -> list[tuple[str, DataFrame]]:
    """The six reports computed separately for every site (``site`` column
    first); sorted reports are sorted by site, then the report's own order."""
    base = users if "CD" in users.columns else with_registration_date(users)
    count = F.count(F.lit(1)).alias("Count")
    year = F.year("CD").alias("Year")
    month = F.date_format("CD", "yyyy-MM").alias("MonthYear")
    by_rep = base.select("site", "DisplayName", "Reputation").orderBy(
        "site", F.col("Reputation").asc_nulls_first(), F.col("DisplayName").asc_nulls_first()
    )
    return [
        ("AllUsers.csv", base),
        ("AllUsersOrderedByReputation.csv", by_rep),
        ("UsersCountByLocation.csv", base.groupBy("site", "Location").agg(count)),
        ("SearchAboutMe.csv", base.where(matches_term("AboutMe", term)).select("site", "DisplayName", "AboutMe")),
        ("UsersGroupedByRegistrationYear.csv",
         base.groupBy("site", year).agg(count).orderBy("site", F.col("Year").asc_nulls_first())),
        ("UsersGroupedByRegistrationMonthYear.csv",
         base.groupBy("site", month).agg(count).orderBy("site", F.col("MonthYear").asc_nulls_first())),
    ]


def run_site_report_batch(
    users: DataFrame, out_dir: str, term: str = reports.DEFAULT_SEARCH_TERM, sites: list[str] | None = None
) -> DataFrame:
    """Write the six reports per site (``<report>/site=<site>/``) and return
    (site, report, rows) for every site of ``sites`` (default: the sites
    present in ``users``) and every report. A report without rows counts 0 and
    still gets its file, which holds the header alone.
    The per-site counts (six per site) are the job's summary and are gathered
    on the driver; the reports themselves are not."""
    spark = users.sparkSession
    base = with_registration_date(users).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        if sites is None:
            sites = [r["site"] for r in base.select("site").distinct().collect()]
        for name, report in per_site_reports(base, term):
            write_csv(report, f"{out_dir.rstrip('/')}/{name}", partition_by=["site"])
            per_site = {r["site"]: int(r["rows"]) for r in report.groupBy("site").agg(F.count(F.lit(1)).alias("rows")).collect()}
            for site in set(sites) - set(per_site):
                folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString("site", site)
                write_csv(spark.createDataFrame([], report.drop("site").schema), f"{out_dir.rstrip('/')}/{name}/{folder}")
            written.extend((site, name, per_site.get(site, 0)) for site in sorted(set(sites) | set(per_site)))
    finally:
        base.unpersist()
    return spark.createDataFrame(written, "site string, report string, rows bigint")


def report_xml_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load all user dumps stored as XML files under ``path`` and deliver the six reports over them.

    The reports are written to ``out_dir`` and returned as by :func:`deliver_reports`; malformed and cut-off
    records are listed with their file in the table ``out_dir/_bad_records``.
    """
    parsed = read_dump_documents(spark, path)
    parsed.records = parsed.records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.bad_records().write.mode("overwrite").parquet(f"{out_dir}/_bad_records")
        return deliver_reports(parsed.good_records().drop("dump_file", "line_no"), out_dir)
    finally:
        parsed.records.unpersist()


def report_sizes_by_snapshot(users: DataFrame, term: str = reports.DEFAULT_SEARCH_TERM) -> DataFrame:
    """The row counts the six reports would have, per site and snapshot,
    without writing them: records, distinct locations, search matches,
    distinct years and months of CD (a NULL key counting as one row).

    One grouped aggregate over (site, snapshot_date); the three distinct
    counts are planned together, so the records are shuffled once.
    """
    base = users if "CD" in users.columns else with_registration_date(users)

    def groups(col):
        return (F.countDistinct(col) + F.max(col.isNull().cast("int"))).cast("bigint")

    sizes = base.groupBy("site", "snapshot_date").agg(
        F.count(F.lit(1)).alias("records"),
        groups(F.col("Location")).alias("locations"),
        F.count(F.when(matches_term("AboutMe", term), 1)).alias("matches"),
        groups(F.year("CD")).alias("years"),
        groups(F.date_format("CD", "yyyy-MM")).alias("months"),
    )
    names = dict(zip(reports.REPORT_FILES, ["records", "records", "locations", "matches", "years", "months"]))
    pairs = ", ".join(f"'{name}', {col}" for name, col in names.items())
    return sizes.selectExpr("site", "snapshot_date", f"stack({len(names)}, {pairs}) AS (report, rows)")
