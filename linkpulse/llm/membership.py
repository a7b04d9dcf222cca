"""Whether a key is on a list, without a join.

The list is held as a cascade of Bloom filters: the first encodes the listed
keys, the second those other keys of the table that the first takes for listed,
the third the listed keys that the second takes for others, and so on until no
mistake is left. As the cascade is built over every key there is, its answers
are exact. Long texts can so be chosen by key where they are read.

All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage

HASHES = 5
BITS_PER_KEY = 10
#: A filter travels to every executor, so its size is limited; longer lists are joined instead.
MAX_FILTER_BITS = 1 << 29


class BloomCascade:
    """Exact membership in ``listed(key)`` for every key of ``universe(key)``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = stage(listed.join(universe, "key", "left_semi").distinct(), "membership")
        outside = stage(universe.join(inside, "key", "left_anti").distinct(), "membership")
        self.levels: list[tuple[Column, int]] = []
        while (keys := inside.count()) > 0:
            self._add_level(inside, keys)
            inside, outside = stage(outside.where(self._in_level(F.col("key"), len(self.levels) - 1)), "membership"), inside

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: levels alternate between listed keys and mistakes of the level before."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._in_level(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer

    def _add_level(self, keys: DataFrame, count: int) -> None:
        words = -(-count * BITS_PER_KEY // 64)
        bits = keys.select(F.explode(F.array(*self._places(F.col("key"), len(self.levels), words * 64))).alias("place"))
        bits = bits.groupBy(F.floor(F.col("place") / 64).alias("id")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
        )
        filled = keys.sparkSession.range(words).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
        one_row = stage(filled.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("words")).select("words.bits"), "membership")
        self.levels.append((one_row.scalar(), words * 64))

    @staticmethod
    def _places(key: Column, level: int, size: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(size)) for i in range(HASHES)]

    def _in_level(self, key: Column, level: int) -> Column:
        table, size = self.levels[level]
        found = F.lit(True)
        for place in self._places(key, level, size):
            word = F.get(table, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def having_key(rows: DataFrame, column: str, listed: DataFrame, universe: DataFrame, there: bool = True) -> DataFrame:
    """Those of ``rows`` whose ``column`` is in ``listed(key)``, or with ``there`` false the others; null is never listed.

    ``universe(key)`` has every key of ``rows``.
    """
    listed = stage(listed.where("key is not null").distinct(), "membership")
    if listed.count() * BITS_PER_KEY > MAX_FILTER_BITS:
        return rows.join(listed.withColumnRenamed("key", column), column, "left_semi" if there else "left_anti").select(*rows.columns)
    found = F.col(column).isNotNull() & BloomCascade(listed, universe.where("key is not null")).contains(F.col(column))
    return rows.where(found if there else ~found)
