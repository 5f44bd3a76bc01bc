"""MinHash signatures of word sets.

Word hashes come from Spark (``xxhash64``); the signature is the minimum,
over a set's words, of ``num_hashes`` multiply-shift hash functions
``(a * x + b) >> 32`` on 64-bit unsigned integers (wrapping arithmetic). The
arithmetic is vectorised with numpy inside an Arrow-batched pandas UDF: one
matrix operation per set instead of one interpreted expression per hash and
word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SEED = 20240611
"""Seed of the hash-function coefficients (fixed so signatures are stable)."""


def _coefficients(num_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    a = rng.integers(1, np.iinfo(np.int64).max, size=num_hashes, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, np.iinfo(np.int64).max, size=num_hashes, dtype=np.int64).astype(np.uint64)
    return a, b


def minhash_signature(hashes: Column | str, num_hashes: int) -> Column:
    """array<bigint> of ``num_hashes`` MinHash values of an array of word hashes."""
    a, b = _coefficients(num_hashes)

    @pandas_udf("array<bigint>")
    def signature(col: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for arr in col:
                x = np.asarray(arr, dtype=np.int64).astype(np.uint64)
                if x.size == 0:
                    out.append(None)
                    continue
                vals = (a[:, None] * x[None, :] + b[:, None]) >> np.uint64(32)
                out.append(vals.min(axis=1).astype(np.int64))
        return pd.Series(out)

    return signature(F.col(hashes) if isinstance(hashes, str) else hashes)
