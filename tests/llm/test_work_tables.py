"""Steps that are finished leave nothing behind that later steps would have to share the disk with."""

import os
import time
from glob import glob

from tradelens.llm.storage import WorkTables


def test_shuffle_files_of_earlier_tables_go_when_the_next_is_written(spark):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    tables = WorkTables(spark)

    def shuffle_files():
        return {path for folder in local.split(",") for path in glob(f"{folder}/blockmgr-*/*/shuffle_*.data")}

    def write(name):
        assert tables.write(spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count(), name).count() == 100

    before = shuffle_files()
    write("first")
    earlier = shuffle_files() - before
    assert earlier
    write("second")
    end = time.monotonic() + 10
    while shuffle_files() & earlier and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() & earlier
    tables.remove("first", "second")
