"""Brute-force checks: CSV splitting against Python's csv module, and merging partial states."""

import csv
import io
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridstats.functions import csv_fields
from gridstats.operators.stats import merge_partial_stats, finish_stats, partial_stats, summary_stats

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é₂\t;x0Łą')), max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_fields_match_python_csv(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        expected = next(csv.reader([line])) if line else [""]
        assert got[i] == expected, line


def test_partial_states_merge_to_direct_statistics(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["IT", "SE", "IT "]), rnd.choice([2021, 2022]), rnd.randrange(1, 13),
             round(rnd.uniform(0, 500), 2), round(rnd.uniform(0, 100), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "zone_id string, year int, month int, carbon_direct double, cfe_pct double")
    direct = {(r["year"], r["zone_id"]): r for r in summary_stats(df, ["year", "zone_id"]).collect()}
    for chunks in (1, 3, 17):
        chunked = df.withColumn("chunk", (F.rand(chunks) * chunks).cast("int"))
        partial = partial_stats(chunked, ["year", "zone_id", "month", "chunk"])
        merged = finish_stats(merge_partial_stats(partial, ["year", "zone_id"]), ["year", "zone_id"])
        for r in merged.collect():
            d = direct[(r["year"], r["zone_id"])]
            for c in ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max"):
                assert math.isclose(r[c], d[c], rel_tol=1e-12), (c, r[c], d[c])


def test_exact_means_do_not_depend_on_partitioning(spark):
    from gridstats.operators.stats import summary_stats

    rnd = random.Random(5)
    rows = [(rnd.choice(["A", "B"]), round(rnd.uniform(0, 1000), 2), round(rnd.uniform(0, 100), 3)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "zone_id string, carbon_direct double, cfe_pct double")
    runs = []
    for n in (1, 7, 13):
        out = summary_stats(df.repartition(n), ["zone_id"], exact=True).orderBy("zone_id").collect()
        runs.append([(r["carbon_mean"], r["cfe_mean"]) for r in out])
    assert runs[0] == runs[1] == runs[2]
    plain = {r["zone_id"]: r["carbon_mean"] for r in summary_stats(df, ["zone_id"]).collect()}
    for (c, _), z in zip(runs[0], ["A", "B"]):
        assert math.isclose(c, plain[z], rel_tol=1e-12)


def _python_number(text):
    """The number rule stated in plain Python: trimmed decimal text with a finite value."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,3})? *\Z"),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+- naNif/")), max_size=8),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_parse_double_matches_rule(spark, texts):
    from gridstats.functions import parse_double

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_double("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_number(t), t
