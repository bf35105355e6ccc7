"""The command-line entry on a small landing folder made up for the test."""

import os
import tempfile

from gridstats.__main__ import main
from gridstats.sinks.point_store import PointStore
from tests.test_dirty_csv import IT_LINES, SE_LINES


def test_reports_from_command_line(spark):
    root = tempfile.mkdtemp(prefix="gridstats-cli-")
    landing = os.path.join(root, "hourly")
    os.makedirs(landing)
    for name, lines in (("IT_2021_1.csv", IT_LINES), ("SE_2021_2.csv", SE_LINES)):
        with open(os.path.join(landing, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    out = os.path.join(root, "reports")
    main(["yearly", "--csv", landing, "--out", out])
    main(["monthly", "--csv", landing, "--out", out])
    main(["extremes", "--csv", landing, "--out", out])
    names = sorted(n for n in os.listdir(out) if not n.startswith("."))
    assert names == ["query1_IT.csv", "query1_SE.csv", "query2_IT_full.csv", "query2_IT_rk.csv"]
    with open(os.path.join(out, "query1_IT.csv")) as f:
        assert f.read().splitlines()[1] == "2021,IT,170.000000,50.000000,400.000000,50.000000,10.000000,100.000000"
    with open(os.path.join(out, "query2_IT_full.csv")) as f:
        assert f.read().splitlines() == [
            "date,carbon_intensity,cfe", "2021_01,100.000000,70.000000", "2021_02,300.000000,20.000000",
            "2021_03,50.000000,70.000000", "2022_01,10.000000,90.000000",
        ]
    with open(os.path.join(out, "query2_IT_rk.csv")) as f:
        assert len(f.read().splitlines()) == 17
    main(["publish", "--csv", landing, "--out", os.path.join(root, "published"), "--store", os.path.join(root, "store")])
    with open(os.path.join(root, "published", "query1_IT.csv")) as f, open(os.path.join(out, "query1_IT.csv")) as g:
        assert f.read() == g.read()
    points = PointStore(spark, os.path.join(root, "store")).read().groupBy("bucket").count().collect()
    assert {r.bucket for r in points} == {"Q1", "Q2"} and {r["count"] for r in points if r.bucket == "Q2"} == {4}
