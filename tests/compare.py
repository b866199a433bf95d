"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import Row

from trailframe.operators import trails as TR
from trailframe.sources import tables as SRC


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def add_normalized(con, spark, folder, scratch):
    """The view ``normalized``: what comes after normalisation starts from its rows.

    tests/test_trail_rules.py has those worked out by hand.
    """
    rows = TR.normalize_colours(TR.trail_candidates(SRC.read_lines(spark, folder)))
    rows.coalesce(1).write.parquet(f"{scratch}/normalized")
    [part] = [f for f in os.listdir(f"{scratch}/normalized") if f.endswith(".parquet")]
    con.execute(f"CREATE VIEW normalized AS SELECT * FROM read_parquet('{scratch}/normalized/{part}')")


def spark_rows(df, digits=6):
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(norm(x, digits) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}"
    )
