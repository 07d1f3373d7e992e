"""Parsers of raw documents, on small documents made up for the test."""

from __future__ import annotations

import json
import os

from fleetscope.operators import retention
from fleetscope.sources.tables import read_system_table


def test_folder_inventory_and_system_table(spark, scratch):
    for name, data in (("binlog-001", b"abc"), ("binlog-002", b""), ("other.txt", b"x")):
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    got = {os.path.basename(r.path): r.size for r in retention.folder_inventory(spark, scratch, r"binlog-[0-9]+").collect()}
    assert got == {"binlog-001": 3}
    spark.createDataFrame([("a", 1), ("b", 2)], "table_schema string, n bigint").write.parquet(os.path.join(scratch, "sys"))
    assert read_system_table(spark, scratch, "sys", schemas=["b"]).count() == 1
