"""Odd bytes in files and conflicting merges."""

import pytest
from pyspark.sql import functions as F

from orderwright.operators.merge import merge_sync, upsert
from orderwright.sources.export_files import clean_physical_lines, whole_files_to_lines


def test_invalid_bytes_do_not_stop_a_file(spark):
    """The damaged content is made up for the test."""
    files = spark.createDataFrame([("f/a.csv", bytearray(b"ok\nb\xffd\r\r\n"))], "path string, content binary")
    lines = clean_physical_lines(whole_files_to_lines(files)).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["ok", "b�d\r"]


@pytest.mark.parametrize("job", [merge_sync, upsert])
def test_conflicts_fail_whatever_is_read(spark, job):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    for read in (lambda d: d.count(), lambda d: d.select("v").collect(), lambda d: d.agg(F.max("k")).collect()):
        with pytest.raises(Exception, match="merge conflict"):
            read(job(target, source, "k"))
