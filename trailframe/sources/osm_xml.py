"""Read OSM XML extracts, each file by many tasks at once.

An extract is a file (or many) with ``<node>``, ``<way>`` and ``<relation>``
elements under ``<osm>``.  Spark's text source splits a file anywhere and reads
it tag by tag, since every tag ends with ``>``.  Each task joins the tags of its
splits to whole elements.  What a cut leaves over at the ends of a split is
little, and is put together afterwards.  Spark then parses each element by an
explicit schema.  Comments must not contain elements.

The result has the same columns as the stored version tables (``osm_nodes``,
``osm_ways``, ``osm_relations``), tags as a list of (k, v).  Extracts without
history carry no ``visible`` attribute; such objects are visible.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailframe import schema as S
from trailframe.runtime import stage

_COMMON = [
    T.StructField("_id", T.LongType()),
    T.StructField("_version", T.IntegerType()),
    T.StructField("_visible", T.BooleanType()),
    T.StructField("_timestamp", T.StringType()),
    T.StructField("_changeset", T.LongType()),
    T.StructField("_uid", T.LongType()),
    T.StructField("_user", T.StringType()),
]
_TAG = T.ArrayType(T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())]))

NODE_XML_SCHEMA = T.StructType(
    _COMMON + [T.StructField("_lat", T.DoubleType()), T.StructField("_lon", T.DoubleType()), T.StructField("tag", _TAG)]
)
WAY_XML_SCHEMA = T.StructType(
    _COMMON
    + [
        T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
        T.StructField("tag", _TAG),
    ]
)
RELATION_XML_SCHEMA = T.StructType(
    _COMMON
    + [
        T.StructField(
            "member",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_type", T.StringType()),
                        T.StructField("_ref", T.LongType()),
                        T.StructField("_role", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("tag", _TAG),
    ]
)

_SCHEMAS = {"node": NODE_XML_SCHEMA, "way": WAY_XML_SCHEMA, "relation": RELATION_XML_SCHEMA}


_FOUND = "file long, block long, kind string, xml string"


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole elements of the tags, which come in file order within each split.

    What lies before a split's first element, and an element that it doesn't
    end, come without a ``kind``, in this order.
    """
    import re
    from itertools import batched, groupby

    import pyarrow as pa

    opening = re.compile(r"\s*<(node|way|relation)[\s/]")
    closing = re.compile(r"\s*</(node|way|relation)\s*$")
    # While a quoted value is open, a ">" is part of the value and doesn't end the tag.
    ended = re.compile(r"""(?:[^"']+|"[^"]*"|'[^']*')*+""")

    def cut(tags: Iterator[str]) -> Iterator[tuple[str | None, str]]:
        before, held = [], []
        kind, started, open_tag = None, False, False
        for tag in tags:
            if not open_tag and (found := opening.match(tag)):
                held, kind, started, open_tag = [tag], found[1], True, True
            elif held:
                held.append(tag)
            elif not started:
                before.append(tag)
                started = closing.match(tag) is not None
                continue
            else:
                continue
            if open_tag:
                text = tag if len(held) == 1 else ">".join(held)
                open_tag = not ended.fullmatch(text)
                done = not open_tag and text.endswith("/")
            else:
                done = closing.match(tag) is not None
            if done:
                yield kind, ">".join(held) + ">"
                held = []
        yield None, "".join(tag + ">" for tag in before + held)

    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "block", "value"))))
    found = ((*split, *element) for split, tags in groupby(rows, lambda r: r[:2]) for element in cut(t for _, _, t in tags))
    for some in batched(found, 5000):
        columns = zip([pa.int64(), pa.int64(), pa.string(), pa.string()], zip(*some))
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns], ["file", "block", "kind", "xml"])


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Every element of the files at ``path`` as text: ``kind`` (node, way or relation) and ``xml``.

    The elements are stored once, in the shared folder.
    """
    tags = spark.read.text(path, lineSep=">").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    found = stage(tags.mapInArrow(_elements, _FOUND), "osm-elements")
    # For each split of a file there is one row of leftovers, no longer than an element or two.
    left = found.filter("kind IS NULL").groupBy("file").agg(F.array_sort(F.collect_list(F.struct("block", "xml"))).alias("pieces"))
    text = F.array_join(F.col("pieces.xml"), "")
    again = left.select("file", F.lit(0).cast("long").alias("block"), F.explode(F.split(text, ">")).alias("value"))
    return found.unionByName(again.mapInArrow(_elements, _FOUND)).filter("kind IS NOT NULL").select("kind", "xml")


def _common() -> list:
    return [
        F.col("_id").alias("id"),
        F.coalesce(F.col("_version"), F.lit(1)).alias("version"),
        F.coalesce(F.col("_visible"), F.lit(True)).alias("visible"),
        F.try_to_timestamp(F.col("_timestamp")).alias("edited_at"),
        F.col("_changeset").alias("changeset"),
        F.col("_uid").alias("uid"),
        F.col("_user").alias("user"),
    ]


def _tags() -> F.Column:
    # Struct casts rename the attribute fields by position: _k, _v -> k, v.
    return F.coalesce(F.col("tag").cast(S.TAGS), F.array().cast(S.TAGS))


def _objects(elements: DataFrame, kind: str) -> DataFrame:
    options = {"attributePrefix": "_", "ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
    parsed = F.from_xml("xml", _SCHEMAS[kind], options).alias("object")
    df = elements.filter(F.col("kind") == kind).select(parsed).select("object.*")
    if kind == "node":
        return df.select(*_common(), F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), _tags().alias("tags"))
    if kind == "way":
        refs = F.coalesce(F.col("nd").getField("_ref"), F.array().cast("array<bigint>"))
        return df.select(*_common(), refs.alias("refs"), _tags().alias("tags"))
    members = F.coalesce(F.col("member").cast(S.MEMBERS), F.array().cast(S.MEMBERS))
    return df.select(*_common(), members.alias("members"), _tags().alias("tags"))


def read_osm_extract(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The node, way and relation tables of the OSM XML files at ``path``, by kind."""
    elements = read_elements(spark, path)
    return {kind: _objects(elements, kind) for kind in _SCHEMAS}


def read_osm_xml(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Nodes, ways or relations (``kind``) of the OSM XML files at ``path``."""
    if kind not in _SCHEMAS:
        raise ValueError(f"unknown OSM object kind {kind!r}")
    return _objects(read_elements(spark, path), kind)
