"""The command-line launcher drives the same jobs."""

import os

from pyspark.sql import functions as F

from linkpulse.__main__ import main
from linkpulse.plans import period_jobs
from tests.compare import spark_rows
from tests.conftest import data_root


def test_report_writes_the_period_answers(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    out = f"{scratch}/report"
    main(["report", "--data", data_dir, "--start", "02/03/2026 07:10:00", "--end", "2/3/2026 7:20:0", "--out", out])
    expected = period_jobs.period_report(spark, data_dir, ("02/03/2026 07:10:00", "02/03/2026 07:20:00"))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_replay_publishes_then_resumes_with_nothing_left(spark, scratch, capsys):
    data_dir = f"{data_root()}/sf0.001"
    args = ["replay", "--data", data_dir, "--staging", f"{scratch}/staging", "--topic", f"{scratch}/topic",
            "--start", "02/03/2026 07:00:00"]
    main(args)
    main(args)
    printed = capsys.readouterr().out
    assert "published 0 chunk(s)" in printed.splitlines()[-1]
    published = spark.read.parquet(f"{scratch}/topic/chunk-*")
    assert published.count() > 0
    assert published.where(F.col("value").isNull()).count() == 0
    assert os.path.isdir(f"{scratch}/topic")


def test_compact_command_folds_the_change_table(spark, scratch, capsys):
    from linkpulse.functions.codec import decode_events
    from linkpulse.operators.stats import link_stats
    from linkpulse.sources import tables
    from linkpulse.sources.topic import stream_messages
    from linkpulse.streaming import ingest as I

    data_dir = f"{data_root()}/sf0.001"
    layout = I.IngestLayout(f"{scratch}/ingest")
    I.ingest_available(stream_messages(spark, tables.table_path(data_dir, "position_topic")), layout)
    main(["compact", "--root", layout.root, "--compacted", f"{scratch}/compacted"])
    assert "through-" in capsys.readouterr().out
    expected = link_stats(decode_events(tables.position_topic(spark, data_dir)))
    assert spark_rows(I.current_stats(spark, layout.stats_changes, f"{scratch}/compacted")) == spark_rows(expected)
