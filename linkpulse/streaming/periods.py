"""Tables that follow a stream by working out anew only the stretches of time it touches.

A micro-batch first stores its rows, split by the period their time falls into.
Then the results of those periods, and of no others, are derived from all rows
stored for them and replace the earlier ones. So an event counts however late it
comes, nothing is kept in streaming state, and the cost of a micro-batch depends
on the periods it touches and not on how long the stream has run.

Each micro-batch has folders of its own among the stored rows. One that runs
again after a failure replaces them, and no message counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpulse.session import PARQUET_TIMESTAMPS, session_conf
from linkpulse.sources.snapshots import path_exists

PERIOD = "period"
_BATCH = "batch_id"
_FOUND = "has_results"


@dataclass(frozen=True)
class PeriodTable:
    """A derived table under ``root``, in periods of ``seconds``.

    ``reduce`` turns the events of a micro-batch into the rows to store; they keep
    a ``time``. ``derive`` turns stored rows into results; it must treat each
    value of the column ``period`` by itself and keep that column.
    """

    root: str
    seconds: int
    reduce: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    def follow(self, events: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start keeping the table current from a stream of events; those without a time are left out.

        Started again with the same ``root``, it goes on where it stopped.
        """
        stream = events.where(F.col("time").isNotNull()).writeStream.foreachBatch(self.add)
        return stream.option("checkpointLocation", f"{self.root}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start()

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch and replace the results of the periods they fall into."""
        spark = events.sparkSession
        start = F.floor(F.unix_seconds("time") / self.seconds) * self.seconds
        rows = self.reduce(events).withColumn(PERIOD, start.cast("long")).withColumn(_BATCH, F.lit(batch_id).cast("long"))
        _replace_folders(rows, self.rows, PERIOD, _BATCH)
        if not path_exists(spark, self.rows):
            return
        stored = spark.read.schema(rows.schema).parquet(self.rows)
        touched = [row[0] for row in stored.where(F.col(_BATCH) == batch_id).select(PERIOD).distinct().collect()]
        if touched:
            results = self.derive(stored.where(F.col(PERIOD).isin(touched)).drop(_BATCH)).withColumn(_FOUND, F.lit(True))
            periods = spark.createDataFrame([(period,) for period in touched], f"{PERIOD} long")
            _replace_folders(periods.join(results, PERIOD, "left"), self.results, PERIOD)

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The given columns of the results so far; empty before the first micro-batch."""
        if not path_exists(spark, self.results):
            return spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField(_FOUND, T.BooleanType())])
        return spark.read.schema(stored).parquet(self.results).where(_FOUND).select(*schema.fieldNames())


def _replace_folders(rows: DataFrame, table: str, *split_by: str) -> None:
    """Write ``rows`` into one folder per value of ``split_by``, replacing those folders only."""
    with session_conf(rows.sparkSession, PARQUET_TIMESTAMPS):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*split_by).parquet(table)
