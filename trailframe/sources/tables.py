"""Readers for the input tables, each with an explicit schema.

A source folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Every reader projects and types its columns up front so that Catalyst can prune
the scan to the columns a job uses and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailframe import schema as S


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema``, in its order, cast to its types (with its field metadata)."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]
    )


def read_source(
    spark: SparkSession,
    source: str,
    table: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one table with an explicit schema from a folder of datasets or from any Spark source.

    * file formats (``parquet``, ``orc``, ``json``, ...): ``<source>/<table>.<fmt>``,
      with the schema applied at the scan so pruning and pushdown work;
    * ``jdbc``: ``source`` is the connection URL and ``table`` the database
      table; the loaded columns are conformed to the schema.
    """
    options = dict(options or {})
    if fmt == "jdbc":
        loaded = spark.read.format("jdbc").options(url=source, dbtable=table, **options).load()
        return conform(loaded, schema)
    return spark.read.format(fmt).schema(schema).options(**options).load(table_path(source, table, fmt))


def _stored_field_metadata(spark: SparkSession, path: str, field: str) -> dict:
    """Metadata that a Spark-written Parquet footer keeps for one field, if any."""
    try:
        stored = spark.read.parquet(path).schema
    except Exception:  # a missing or foreign footer simply has no metadata
        return {}
    return dict(stored[field].metadata) if field in stored.fieldNames() else {}


def read_lines(
    spark: SparkSession, folder: str, table: str = "osm_line", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The line table: ways (positive id) and route relations (negative id) with their tags.

    The geometry column carries the table's own metadata when a Parquet file
    has it, otherwise the map's default projection.
    """
    metadata = _stored_field_metadata(spark, table_path(folder, table), "way") if fmt == "parquet" else {}
    return read_source(spark, folder, table, S.line_schema(metadata or None), fmt, options)


def read_relation_parts(
    spark: SparkSession, folder: str, table: str = "osm_rels", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The relation member table: relation id, member offsets and the member id list."""
    return read_source(spark, folder, table, S.RELS_SCHEMA, fmt, options)


def read_contours(
    spark: SparkSession, folder: str, table: str = "contour_lines", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Traced contour lines: gid, height, geometry."""
    return read_source(spark, folder, table, S.CONTOUR_SCHEMA, fmt, options)


def read_nodes(
    spark: SparkSession, folder: str, table: str = "osm_nodes", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Node versions with edit history."""
    return read_source(spark, folder, table, S.NODES_SCHEMA, fmt, options)


def read_ways(
    spark: SparkSession, folder: str, table: str = "osm_ways", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Way versions with their node references."""
    return read_source(spark, folder, table, S.WAYS_SCHEMA, fmt, options)


def read_relations(
    spark: SparkSession, folder: str, table: str = "osm_relations", fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Relation versions with typed members."""
    return read_source(spark, folder, table, S.RELATIONS_SCHEMA, fmt, options)


def read_elevation_samples(
    spark: SparkSession, folder: str, table: str = "elevation_samples", fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Raw terrain samples on 3-arc-second tile grids."""
    return read_source(spark, folder, table, S.ELEVATION_SCHEMA, fmt, options)


def trail_columns(lines: DataFrame) -> DataFrame:
    """The id, geometry and the nineteen tag columns that the trail jobs read."""
    return lines.select("osm_id", "way", *S.TRAIL_INPUT_COLUMNS[1:])


def with_geometry_metadata(df: DataFrame, source: DataFrame, column: str = "way", source_column: str = "way") -> DataFrame:
    """Give ``df.column`` the geometry metadata of ``source.source_column``.

    Unions and conditional expressions can lose field metadata; this restores
    the line table's projection, dimension and geometry type on an output.
    """
    metadata = dict(source.schema[source_column].metadata)
    return df.withMetadata(column, metadata) if metadata else df
