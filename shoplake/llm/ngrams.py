"""Character n-grams of whole texts, hashed into a fixed number of buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def ngram_buckets(text: str, sizes: range, bits: int) -> np.ndarray:
    """The bucket, below ``2**bits``, of every n-gram of the lower-cased text, for each size.

    A blank is put before and after the text, so its first and last word look like any other.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    found, rolled = [], np.zeros(len(chars), np.uint32)
    for n in range(1, sizes.stop):
        rolled = (rolled[:len(chars) - n + 1] if n == 1 else rolled[:-1]) * np.uint32(0x01000193) + chars[n - 1:]
        if n in sizes:
            spread = (rolled ^ (rolled >> np.uint32(15)) ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            found.append(spread >> np.uint32(32 - bits))
        if len(rolled) < 2:
            break
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def fold(key: Column, folds: int = 5) -> Column:
    """A fixed fold for each key, from the CRC-32 of its text; fold 0 is held out of training."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))
