"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm import alignment, language, manifest, neighbours, ngram_join, packing, phrases, pii, records, repeats, secrets, simhash, warc
from dumpworks.llm.common import shared_path, tokenizer_file
from dumpworks.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"), width=4, similar=(85, 100))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the other two thirds' labels or, for those, their own share."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced by keyed pseudonyms.

    Set a secret key as ``spark.dumpworks.pii.key`` to get the same pseudonyms in every run.
    """
    return pii.pseudonymize(read_table(spark, data_dir, "documents"), pii.session_key(spark))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found by patterns and by models trained on the patterns' finds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_tokens(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["name"], x["start"], x["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["name"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("secrets", lambda x: x["name"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, how many of their words these cover, and items that they may hold edited."""
    found = phrases.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), near=True)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "near_item_ids",
    )


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as record files in the checkpoint folder and read them back."""
    folder = shared_path(spark, "token-records")
    return records.token_digests(records.write_token_records(read_table(spark, data_dir, "documents"), folder), folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    return packing.pack(read_table(spark, data_dir, "documents")).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives in the checkpoint folder and read these back."""
    folder = shared_path(spark, "archives")
    found = warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages"), folder), folder, payloads=False)
    return found.where("record_type is not null").select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occurred before."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary align in every document."""
    files = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
    found = alignment.align_tokens(read_table(spark, data_dir, "documents"), *files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove for every document that the manifest holds it; of every third, check a copy whose text was lower-cased.

    The altered copies show that a manifest detects a changed text: they lead to another root.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in docs.columns]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.record_digest(*fields[:-1], lowered))
    leaves = docs.select("doc_id", "lang", manifest.record_digest(*fields).alias("leaf"), altered.alias("claim"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest.prove(leaves, claim_col="claim").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.similar_documents(read_table(spark, data_dir, "documents"))
