"""Line numbers of text files read in parallel splits."""

import os
import tempfile

from gridstats.sources.text import read_text_lines


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="gridstats-text-")
    expected = []
    for name, n in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 1500)):
        lines = [f"{name},{i},{'x' * (i % 37)}" + ("\r" if i % 5 == 0 else "") for i in range(1, n + 1)]
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
        expected += [(name, i, line) for i, line in enumerate(lines, start=1)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected)
