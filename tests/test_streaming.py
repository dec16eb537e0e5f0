import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import folder
from heartflow.plans import detection, fleet
from heartflow.schema import LOG_SCHEMA
from heartflow.sinks.tables import DailyTable, VersionedTable
from heartflow.sinks.transport import dry_run_factory
from heartflow.sources.tables import stream_table
from heartflow.streaming import jobs
from heartflow.streaming.runner import run_to_end


def _split_log(src: str, dst: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files sorted by timestamp; copies of a row
    can fall in different files."""
    table = pq.read_table(f"{src}/heartbeat_log.parquet").sort_by("timestamp")
    os.makedirs(f"{dst}/heartbeat_log.parquet", exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{dst}/heartbeat_log.parquet/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(chunk, path + ".staged")
    return paths


def _publish(path: str) -> None:
    os.rename(path + ".staged", path)


def test_detection_stream_restarts_without_loss_or_duplicates(spark, scratch):
    src = folder("odd")
    paths = _split_log(src, f"{scratch}/in", 3)
    for p in paths[:2]:
        _publish(p)
    sink, cp = f"{scratch}/out", f"{scratch}/cp"

    def run():
        log = stream_table(spark, f"{scratch}/in", "heartbeat_log", LOG_SCHEMA, max_files_per_trigger=1)
        run_to_end(jobs.detection_stream(spark, log, sink, cp, dry_run_factory("alert_post"), once=True))

    run()
    _publish(paths[2])
    run()
    run()
    alerts = DailyTable(spark, f"{sink}/alerts", jobs.POSITION_KEYS).read()
    assert alerts.count() == alerts.select("partition", "offset").distinct().count()
    expected = detection.detect_alerts(spark, src)
    assert alerts.exceptAll(expected).count() == 0 and expected.exceptAll(alerts).count() == 0
    rejected = DailyTable(spark, f"{sink}/rejected", jobs.POSITION_KEYS).read().select("partition", "offset", "reason")
    want = detection.rejected_readings(spark, src).select("partition", "offset", "reason")
    assert rejected.exceptAll(want).count() == 0 and want.exceptAll(rejected).count() == 0
    posted = spark.read.parquet(f"{sink}/attempts").where("message_id is not null")
    assert posted.count() == posted.select("partition", "offset").distinct().count() == expected.count()


def test_status_streams_match_batch_views(spark, scratch):
    src = folder("odd")
    for p in _split_log(src, f"{scratch}/in", 4)[::-1]:
        _publish(p)
    log = stream_table(spark, f"{scratch}/in", "heartbeat_log", LOG_SCHEMA, max_files_per_trigger=1)
    run_to_end(jobs.latest_reading_stream(log, f"{scratch}/status", f"{scratch}/cp1", once=True))
    got = VersionedTable(spark, f"{scratch}/status", ["DEVICE_ID"]).read()
    want = fleet.latest_reading(spark, src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    log = stream_table(spark, f"{scratch}/in", "heartbeat_log", LOG_SCHEMA, max_files_per_trigger=1)
    run_to_end(jobs.ingest_rate_stream(log, f"{scratch}/minutes", f"{scratch}/cp2", once=True))
    rates = VersionedTable(spark, f"{scratch}/minutes", ["minute", "topic", "partition"]).read()
    assert rates.agg(F.sum("records")).first()[0] == spark.read.parquet(f"{src}/heartbeat_log.parquet").count()

    log = stream_table(spark, f"{scratch}/in", "heartbeat_log", LOG_SCHEMA, max_files_per_trigger=1)
    run_to_end(jobs.alert_counts_stream(log, f"{scratch}/ac", f"{scratch}/cp3", once=True))
    minutes = VersionedTable(spark, f"{scratch}/ac/minutes", ["minute"]).read()
    assert minutes.agg(F.sum("alerts")).first()[0] == detection.detect_alerts(spark, src).count()


@pytest.mark.parametrize("scale", ["odd"])
def test_monitor_stream_prints_every_row_once(spark, scratch, scale):
    src = folder(scale)
    for p in _split_log(src, f"{scratch}/in", 2):
        _publish(p)
    log = stream_table(spark, f"{scratch}/in", "heartbeat_log", LOG_SCHEMA, max_files_per_trigger=1)
    run_to_end(jobs.monitor_stream(log, f"{scratch}/cp", record=f"{scratch}/printed", once=True))
    printed = spark.read.parquet(f"{scratch}/printed").drop("batch_id")
    want = detection.monitor_readings(spark, src)
    assert printed.exceptAll(want).count() == 0 and want.exceptAll(printed).count() == 0


def test_upsert_twice_keeps_one_row_per_alert(spark):
    from heartflow.plans import streams

    src = folder("odd")
    table = streams.upsert_alerts_table(spark, src, passes=2)
    want = detection.detect_alerts(spark, src)
    assert table.count() == want.count() == table.select("alert_id").distinct().count()
    assert table.select(*want.columns).exceptAll(want).count() == 0
