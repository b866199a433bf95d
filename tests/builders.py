"""Small hand-built tables for golden tests."""

from trailframe import schema as S


def line_rows(spark, rows):
    """A line table from dicts of column values; unspecified columns are NULL.

    Every row gets its own two-point geometry unless one is given, so tests can
    check that geometry reaches the output unchanged.
    """
    out = []
    for i, r in enumerate(rows):
        way = r.get("way", [(float(i), 0.0), (float(i), 1.0)])
        values = {"osm_id": r["osm_id"], "way": [tuple(p) for p in way] if way is not None else None}
        out.append(tuple(values.get(f.name, r.get(f.name)) for f in S.LINE_SCHEMA.fields))
    return spark.createDataFrame(out, S.LINE_SCHEMA)


def rel_rows(spark, rels):
    """A relation member table from {relation id: parts}."""
    data = [(rid, 0, len(parts), list(parts), [], []) for rid, parts in rels.items()]
    return spark.createDataFrame(data, S.RELS_SCHEMA)
