"""Text and sampling helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of the key's text, modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``; smaller tables stay whole.

    Only models are fitted on such samples, never counts or searches.
    """
    total = rows.count()
    if total <= limit:
        return rows
    share = int(limit / total * (1 << 30))
    return rows.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < share)


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, split at ASCII white space only; null has none."""
    return text.encode("utf-8", "replace").split() if isinstance(text, str) else []


def texts(batch: pd.DataFrame, column: str = "text") -> Iterator[str]:
    """The texts of a batch, with null as the empty text."""
    for value in batch[column]:
        yield value if isinstance(value, str) else ""


REMEMBERED = 1_000_000  #: words whose hashes one process remembers


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, sequence: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, sequence), np.uint64, len(sequence))
