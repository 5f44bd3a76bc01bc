"""dumpworks: Spark jobs that turn Q&A-site user dumps and XML book catalogs
into typed tables, reports and exports.

Subpackages
-----------
functions   column expressions (lenient dates, search patterns, text cleanup)
sources     readers: parquet tables, XML dump lines, book catalog entries
operators   DataFrame -> DataFrame transformations (reports, snapshots, sketches)
sinks       CSV and XML writers
plans       end-to-end jobs taking ``(spark, data_dir)``
streaming   Structured Streaming versions of the ingest and report jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
