"""Turn a table of documents into packed training sequences.

``run`` applies the stages in order. Each takes the session, the documents that the
stage before kept, and the data folder; each result is stored before the next stage
reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm import language, ngram_join, packing, phrases, pii
from dumpworks.llm.common import scratch, small, stored
from dumpworks.sources.tables import read_table

BROADCAST_ROWS = 1_000_000
"""Most ids of rejected documents that are sent to every task."""


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters and fill in missing languages.

    If no document is labelled, no language can be learnt, and all become ``und``.
    """
    lettered = (F.col("lang_pred") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    aside = {c: f"document {c}" for c in docs.columns if c in ("lang_pred", "score", "spans")}  # names that the operator uses
    found = language.identify_languages(docs.withColumnsRenamed(aside), language.train(docs)).where(lettered)
    found = found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score", "spans")
    return found.withColumnsRenamed({new: old for old, new in aside.items()}).select([f"`{c}`" for c in docs.columns])


def _without(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``rejected`` (doc_id)."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), key.alias("key"))
    return rows.join(small(rejected, BROADCAST_ROWS), F.col("key") == F.col("doc_id"), "left_anti").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 5-word shingles with a similarity of 0.8 or more."""
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    key = F.col("doc_id")
    if rows != ids:  # ids are missing or repeated
        docs, key = docs.dropDuplicates(["doc_id", "text"]), F.xxhash64("doc_id", "text")
    groups = ngram_join.similar_documents(docs.select(key.alias("doc_id"), "text"))
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return _without(docs, key, copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is made of benchmark passages."""
    key = F.xxhash64("doc_id", "text")
    found = phrases.contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return _without(docs, key, stored(found.where("contaminated").select("doc_id"), "contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms under the key ``spark.dumpworks.pii.key``."""
    return pii.pseudonymize(docs, pii.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2,048."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``. Only the last stage's table is kept."""
    docs = read_table(spark, data_dir, "documents")
    with scratch(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"), keep=stage is STAGES[-1][1])
    return docs
