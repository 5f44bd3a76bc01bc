"""Near-duplicate profile texts by MinHash locality-sensitive hashing.

Every profile's distinct word set gets ``bands * rows`` MinHash values (see
:mod:`dumpworks.functions.minhash`). Profiles agreeing on all values of
some band become candidates; every candidate's exact Jaccard similarity is
then computed from the word sets and only pairs at or above
``min_similarity`` are kept, so no returned pair is below the threshold.

With 12 bands of 8 rows a pair of similarity 0.9 is a candidate with
probability above 0.9998 and one of 0.5 below 0.05. Identical word sets are
collapsed first, so LSH runs over distinct sets; pairs inside a group of
identical sets (similarity 1) are part of the answer and are produced by a
join on the set's hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.functions.minhash import minhash_signature
from dumpworks.session import checkpoint_dir

BANDS = 12
ROWS = 8
MIN_WORDS = 10


def profile_word_sets(profiles: DataFrame, words_col: str = "words") -> DataFrame:
    """(site, Id, words, set_id) for profiles with at least ``MIN_WORDS``
    distinct words; ``set_id`` identifies the exact word set."""
    ws = F.array_sort(F.array_distinct(F.col(words_col)))
    return (
        profiles.select("site", "Id", ws.alias("words"))
        .where(F.size("words") >= MIN_WORDS)
        .withColumn("set_id", F.xxhash64(F.array_join("words", "\u0001")))
    )


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(set_id, band, band_key) for every distinct word set."""
    hashed = sets.select("set_id", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    keyed = hashed.select("set_id", minhash_signature("h", bands * rows).alias("sig"))
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("key"))
        for b in range(bands)
    ])
    return keyed.select("set_id", F.explode(band_keys).alias("bk")).select("set_id", "bk.band", "bk.key")


def near_duplicate_pairs(profiles: DataFrame, min_similarity: float = 0.8, words_col: str = "words") -> DataFrame:
    """Pairs (site_a, id_a) < (site_b, id_b) with exact Jaccard similarity of
    their word sets at or above ``min_similarity``."""
    checkpoint_dir(profiles.sparkSession)
    # The word sets feed the signatures, the candidate check and both member
    # joins; checkpointing them computes the text cleanup once.
    members = profile_word_sets(profiles, words_col).checkpoint(eager=True)
    sets = members.select("set_id", "words").distinct()
    bands = minhash_bands(sets)
    cand = (
        bands.alias("a").join(bands.alias("b"), ["band", "key"])
        .where(F.col("a.set_id") < F.col("b.set_id"))
        .select(F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb"))
        .distinct()
    )
    sa = sets.select(F.col("set_id").alias("sa"), F.col("words").alias("wa"))
    sb = sets.select(F.col("set_id").alias("sb"), F.col("words").alias("wb"))
    scored = (
        cand.join(sa, "sa").join(sb, "sb")
        .withColumn("similarity", F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb")))
        .where(F.col("similarity") >= min_similarity)
    )
    # Members are matched on the hash and the word set itself, so a hash
    # collision between two different sets cannot pair the wrong profiles.
    ma = members.select(F.col("set_id").alias("sa"), F.col("words").alias("wa"),
                        F.col("site").alias("s1"), F.col("Id").alias("i1"))
    mb = members.select(F.col("set_id").alias("sb"), F.col("words").alias("wb"),
                        F.col("site").alias("s2"), F.col("Id").alias("i2"))
    across = scored.join(ma, ["sa", "wa"]).join(mb, ["sb", "wb"]).select("s1", "i1", "s2", "i2", "similarity")
    same = (
        ma.join(mb, (ma.sa == mb.sb) & (ma.wa == mb.wb))
        .where(F.struct("s1", "i1") < F.struct("s2", "i2"))
        .select("s1", "i1", "s2", "i2", F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(same)
    first = F.struct("s1", "i1") <= F.struct("s2", "i2")
    return both.select(
        F.when(first, F.col("s1")).otherwise(F.col("s2")).alias("site_a"),
        F.when(first, F.col("i1")).otherwise(F.col("i2")).alias("id_a"),
        F.when(first, F.col("s2")).otherwise(F.col("s1")).alias("site_b"),
        F.when(first, F.col("i2")).otherwise(F.col("i1")).alias("id_b"),
        F.col("similarity").cast("double").alias("similarity"),
    )
