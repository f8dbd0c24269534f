"""Jobs that sort the feed in memory read it in small tasks, and leave the caller's session alone."""

import pytest

from feed_rows import feed as feed_of
from feed_rows import row
from tradelens.plans import jobs
from tradelens.sources import tables

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("job", [jobs.report_inputs, jobs.report_bundle, jobs.clean_flow_records])
def test_feed_is_cleaned_in_small_tasks(spark, tmp_path, monkeypatch, job):
    rows = feed_of(spark, [row("AAA", "BBB", "M", "07", 2023, value) for value in range(50)])
    rows.coalesce(1).write.parquet(str(tmp_path / "flow_records.parquet"))
    monkeypatch.setattr(tables, "SMALL_READ_BYTES", 1000)
    tasks = []
    clean_feed = jobs.clean_feed

    def watched(session, records, *paths):
        tasks.append(records.rdd.getNumPartitions())
        return clean_feed(session, records, *paths)

    monkeypatch.setattr(jobs, "clean_feed", watched)
    before = spark.conf.get(SETTING)
    job(spark, str(tmp_path))
    assert tasks[0] > 1
    assert spark.conf.get(SETTING) == before


@pytest.mark.parametrize("own, used", [("16m", 16 << 20), ("65536", 65536), ("1GB", 32 << 20), ("134217728b", 32 << 20)])
def test_smaller_reads_of_the_caller_and_other_settings_are_kept(spark, own, used):
    caller = spark.newSession()
    caller.conf.set(SETTING, own)
    caller.conf.set("spark.sql.shuffle.partitions", "13")
    caller.conf.set("fs.made.up.setting", "kept")
    session = tables.small_read_session(caller)
    assert session.conf.get(SETTING) == str(used)
    assert session.conf.get("spark.sql.shuffle.partitions") == "13"
    assert session.conf.get("fs.made.up.setting") == "kept"
    assert caller.conf.get(SETTING) == own
