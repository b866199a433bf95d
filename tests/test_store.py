"""Versioned tables: a rewrite replaces the table, an unfinished write is never visible."""

import pytest
from pyspark.sql import functions as F

from trailframe.sources.store import TableNotFound, read_table, store_table, write_table


def test_rewrite_replaces(spark, scratch):
    root = f"{scratch}/t"
    with pytest.raises(TableNotFound):
        read_table(spark, root)
    write_table(spark.range(3), root)
    write_table(spark.range(5), root)
    assert read_table(spark, root).count() == 5


def test_unlogged_version_is_ignored(spark, scratch):
    root = f"{scratch}/t"
    write_table(spark.range(3), root)
    # A run stopped after writing data but before logging it.
    spark.range(100).write.parquet(f"{root}/data/version=99999999T000000000000Z-stopped")
    assert read_table(spark, root).count() == 3


def test_metadata_survives_the_store(spark, scratch):
    df = spark.range(2).withMetadata("id", {"srid": 2180})
    write_table(df, f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").schema["id"].metadata == {"srid": 2180}


def test_sources_read_other_formats_with_the_same_schema(spark, sf0001, scratch):
    from trailframe.sources import tables as SRC

    lines = SRC.read_lines(spark, sf0001)
    lines.write.orc(f"{scratch}/osm_line.orc")
    from_orc = SRC.read_lines(spark, scratch, fmt="orc")
    assert from_orc.schema.simpleString() == lines.schema.simpleString()
    assert from_orc.exceptAll(lines).isEmpty() and lines.exceptAll(from_orc).isEmpty()
    # Conforming reorders columns and casts them to the schema's types.
    loose = spark.read.orc(f"{scratch}/osm_line.orc").select(F.col("osm_id").cast("string"), "name")
    conformed = SRC.conform(loose.select("name", "osm_id"), lines.select("osm_id", "name").schema)
    assert conformed.columns == ["osm_id", "name"] and conformed.schema["osm_id"].dataType.typeName() == "long"


def test_overlapping_runs_read_their_own_tables(spark, scratch):
    first = store_table(spark.range(3), f"{scratch}/t")
    second = store_table(spark.range(5), f"{scratch}/t")
    assert (first.count(), second.count()) == (3, 5)
