"""A fixed-size bitmap of 64-bit keys, small enough to ship to every task whatever the key count.

It never misses a key that was added. Others pass with the probability that their bit is taken, so
it only saves work before an exact join. Growing key sets make it less selective, never larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stepflow.llm.textarrays import mix

WORDS = 1 << 17


def key_bitmap(keys: DataFrame, key: Column, words: int = WORDS) -> np.ndarray:
    """The bitmap (8 bytes a word, 1 MiB unless told otherwise) of a long column.

    At most `words` rows reach the driver.
    """

    def places(batches):
        for batch in batches:
            word, bit = _place(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), words)
            yield pa.record_batch([pa.array(word.astype(np.int32)), pa.array(bit.view(np.int64))], ["word", "bits"])

    taken = keys.select(key.cast("long").alias("k")).where("k is not null").mapInArrow(places, "word int, bits long")
    rows = taken.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(words, np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def bitmap_of(keys: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The bitmap of unsigned 64-bit keys that are at hand."""
    bitmap = np.zeros(words, np.uint64)
    np.bitwise_or.at(bitmap, *_place(keys, words))
    return bitmap


def _place(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(keys.astype(np.uint64, copy=False))
    return (h >> np.uint64(6)) % np.uint64(words), np.uint64(1) << (h & np.uint64(63))


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys (as unsigned 64-bit values) may have been added."""
    word, bit = _place(keys, len(bitmap))
    return (bitmap[word] & bit) != 0
