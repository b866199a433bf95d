"""OSM import jobs: current objects, typed tables, quality checks and trails from raw objects.

The import runs over the *current* objects (newest version per id, deletions
removed).  Each current table is computed once per job and reused by every
table built from it.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.functions.projection import POLAND_1992, TransverseMercator, utm, with_projection
from trailframe.operators import areas as AR
from trailframe.operators import history as H
from trailframe.operators import importer as I
from trailframe.operators import quality as Q
from trailframe.operators import relations as REL
from trailframe.operators import sections as SE
from trailframe import schema as S
from trailframe.plans import tracks as TP
from trailframe.runtime import output_root, scratch_root, stage
from trailframe.sources import tables as SRC
from trailframe.sources.osm_xml import read_osm_extract
from trailframe.sources.store import store_table
from trailframe.streaming.current_nodes import CurrentNodeStore, node_version_stream, start_current_node_stream
from trailframe.streaming.way_geometries import WayGeometryStore, start_way_geometry_stream, version_stream


def current_nodes_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.current_nodes(SRC.read_nodes(spark, folder))


def current_ways_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.current_ways(SRC.read_ways(spark, folder))


def current_relations_query(spark: SparkSession, folder: str) -> DataFrame:
    return H.current_relations(SRC.read_relations(spark, folder))


def project_node_coordinates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every node row with coordinates, projected into the map's metres."""
    nodes = SRC.read_nodes(spark, folder).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return with_projection(nodes.select("id", "version", "lon", "lat")).select("id", "version", "x", "y")


def node_points_query(spark: SparkSession, folder: str) -> DataFrame:
    return I.node_points(current_nodes_query(spark, folder))


def way_geometries_query(spark: SparkSession, folder: str) -> DataFrame:
    return I.way_geometries(current_ways_query(spark, folder), current_nodes_query(spark, folder))


def classify_ways_query(spark: SparkSession, folder: str) -> DataFrame:
    return I.classify_ways(I.way_tag_columns(current_ways_query(spark, folder))).select("osm_id", "kind")


def polygon_areas_query(spark: SparkSession, folder: str) -> DataFrame:
    return I.polygon_areas(current_ways_query(spark, folder), current_nodes_query(spark, folder))


def relation_way_parts_query(spark: SparkSession, folder: str) -> DataFrame:
    return I.relation_way_parts(current_relations_query(spark, folder))


def trail_sections_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken sections of every trail relation, to find trails with gaps."""
    relations = stage(current_relations_query(spark, folder), "current-relations")
    trails = TP.trail_rows(I.route_relation_lines(relations)).select((-F.col("osm_id")).alias("rel_id"))
    ways = current_ways_query(spark, folder)
    members = stage(SE.relation_ways(I.relation_way_parts(relations), trails, ways), "trail-ways")
    return SE.trail_sections(members, projected_points_of(members, SRC.read_nodes(spark, folder)))


def projected_points_of(members: DataFrame, node_versions: DataFrame) -> DataFrame:
    """Projected points of the ways of ``members`` (``way_id``, ``refs``); only their own nodes are looked up."""
    ways = members.filter("refs IS NOT NULL").select(F.col("way_id").alias("id"), "refs").dropDuplicates(["id"])
    refs = stage(ways.select(F.explode("refs").alias("osm_id")).distinct(), "nodes-of-members")
    nodes = H.current_nodes(REL.rows_with_ids(node_versions, "id", refs))
    return I.way_points(ways, I.projected_nodes(nodes), "x", "y")


def relation_areas_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Rings, gaps and area of every multipolygon and boundary; the whole ones are stored as polygons for the map."""
    relations = stage(AR.area_relations(current_relations_query(spark, folder)), "area-relations")
    members = stage(AR.area_members(relations, current_ways_query(spark, folder)), "area-members")
    points = projected_points_of(members, SRC.read_nodes(spark, folder))
    areas = stage(AR.relation_areas(relations, members, points), "relation-areas")
    store_table(AR.area_polygons(areas), f"{out_root or output_root(spark, 'relation_areas')}/polygons")
    return areas.drop("outer", "inner", "tags")


def osm_quality_issues_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Issues of the current objects, also stored as a quarantine table beside the import."""
    # Several checks look at the nodes, the largest table, so their newest versions are found once.
    nodes = stage(current_nodes_query(spark, folder), "current-nodes")
    issues = Q.osm_quality_issues(nodes, current_ways_query(spark, folder), current_relations_query(spark, folder))
    return store_table(issues, f"{out_root or output_root(spark, 'import_osm')}/quality_issues")


def store_current_objects(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame, root: str, crs: TransverseMercator = POLAND_1992
) -> dict[str, DataFrame]:
    """Store the current objects and the way points (in metres of ``crs``) once; every import table is built from them.

    The current nodes and the node join are the largest shuffles of an
    import; storing them means each runs once, and a lost executor only costs
    the stage it was running.
    """
    tables = {
        "current_nodes": H.current_nodes(nodes),
        "current_ways": H.current_ways(ways),
        "current_relations": H.current_relations(relations),
    }
    stored = {name: store_table(table, f"{root}/{name}") for name, table in tables.items()}
    projected = I.projected_nodes(stored["current_nodes"], crs)
    stored["way_points"] = store_table(I.way_points(stored["current_ways"], projected, "x", "y"), f"{root}/way_points")
    stored["way_geometries"] = I.geometries_from_points(stored["way_points"])
    return stored


def store_import(
    nodes: DataFrame,
    ways: DataFrame,
    relations: DataFrame,
    root: str,
    crs: TransverseMercator = POLAND_1992,
    style: S.Style = S.STYLE,
) -> dict[str, DataFrame]:
    """Store the map tables of an import under ``root``: points, lines, polygons, rels and quality_issues.

    ``crs`` is the map system of every geometry, and its EPSG code is kept as
    the tables' ``srid``.  ``style`` lists the tags that become columns.
    """
    current = store_current_objects(nodes, ways, relations, f"{root}/stage", crs)
    cur_nodes, cur_ways, cur_rels = current["current_nodes"], current["current_ways"], current["current_relations"]
    geometries = current["way_geometries"]
    tables = {
        "points": I.import_points(cur_nodes, crs, style),
        "lines": I.import_lines(cur_ways, cur_nodes, cur_rels, crs, geometries, style),
        "polygons": I.import_polygons(cur_ways, cur_nodes, crs, geometries, style),
        "rels": I.relation_way_parts(cur_rels),
        "quality_issues": Q.osm_quality_issues(cur_nodes, cur_ways, cur_rels, current["way_points"]),
    }
    return {name: store_table(table, f"{root}/{name}") for name, table in tables.items()}


def _row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    counts = [t.groupBy().count().select(F.lit(name).alias(label), "count") for name, t in tables.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def import_osm_job(nodes: DataFrame, ways: DataFrame, relations: DataFrame, root: str) -> DataFrame:
    """Store every import table under ``root``; return the stored row count per table."""
    return _row_counts(store_import(nodes, ways, relations, root), "table")


def _raw_objects(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return SRC.read_nodes(spark, folder), SRC.read_ways(spark, folder), SRC.read_relations(spark, folder)


def import_in_utm_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Import into UTM zone 33 with the sources of objects kept, for users whose maps lie in that system.

    Returns every imported object with its layer, id, map system, name, source and points.
    """
    style = (*S.STYLE, S.StyleColumn(("node", "way"), "source"))
    root = out_root or output_root(spark, "import_in_utm")
    tables = store_import(*_raw_objects(spark, folder), root, utm(33), style)
    x, y = F.col("x"), F.col("y")
    points = tables["points"].withColumn("way", F.when(x.isNotNull() & y.isNotNull(), F.array(F.struct(x, y))))
    layers = {"point": (points, "x"), "line": (tables["lines"], "way"), "polygon": (tables["polygons"], "way")}
    rows = [
        table.select(
            F.lit(layer).alias("layer"),
            "osm_id",
            F.lit(table.schema[placed].metadata["srid"]).cast("int").alias("srid"),
            "name",
            "source",
            F.col("way").cast(S.GEOMETRY).alias("way", metadata={}),
        )
        for layer, (table, placed) in layers.items()
    ]
    return functools.reduce(DataFrame.unionByName, rows)


def import_osm_query(spark: SparkSession, folder: str) -> DataFrame:
    return import_osm_job(*_raw_objects(spark, folder), output_root(spark, "import_osm"))


def load_osm_xml_job(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Read an OSM XML extract and store its node, way and relation version tables."""
    stored = {kind: store_table(table, f"{root}/{kind}s") for kind, table in read_osm_extract(spark, path).items()}
    return _row_counts(stored, "kind")


def import_trail_inputs(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Import the line and relation-member tables from raw objects, store them, and read them back.

    Storing the import is the hand-over point between the import and the
    track build, as in production: it cuts the lineage of the import plan.
    """
    current = store_current_objects(*_raw_objects(spark, folder), f"{root}/stage")
    lines = I.import_lines(
        current["current_ways"], current["current_nodes"], current["current_relations"],
        geometries=current["way_geometries"],
    )
    return store_table(lines, f"{root}/lines"), store_table(
        I.relation_way_parts(current["current_relations"]), f"{root}/rels"
    )


def tracks_from_osm_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Import lines and relation members from raw objects, then build and store the full track table."""
    root = out_root or output_root(spark, "tracks_from_osm")
    lines, rels = import_trail_inputs(spark, folder, f"{root}/import")
    return TP.write_tracks(TP.build_tracks_staged(lines, rels), f"{root}/tracks")


def tracks_simple_from_osm_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Import from raw objects, then build and store the simple track table."""
    root = out_root or output_root(spark, "tracks_simple_from_osm")
    lines, rels = import_trail_inputs(spark, folder, f"{root}/import")
    return TP.write_tracks(TP.build_tracks_simple_staged(lines, rels), f"{root}/tracks")


def stream_current_nodes_job(
    spark: SparkSession,
    folder: str,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Stream the node versions in ``folder`` into a current-node store at ``root``, then read it.

    Rerunning with the same ``root`` resumes from the stream checkpoint: only
    files that arrived since are read.
    """
    store = CurrentNodeStore(spark, f"{root}/table", compact_every)
    stream = node_version_stream(spark, folder, file_glob, max_files_per_trigger)
    query = start_current_node_stream(stream, store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.read()


def stream_current_nodes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's node table through a fresh store and return the current nodes."""
    # Written as a pattern, the path of the table may be one file or a folder of part files.
    table = SRC.table_path(folder, "osm_node[s]")
    return stream_current_nodes_job(spark, table, scratch_root(spark, "stream_current_nodes"))


def stream_way_geometries_job(spark: SparkSession, nodes: str, ways: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the node and way versions at two paths into way geometries stored at ``root``, then read them.

    Rerunning with the same ``root`` resumes from the stream checkpoint.
    """
    store = WayGeometryStore(spark, f"{root}/table")
    streams = [version_stream(spark, path, schema, max_files_per_trigger) for path, schema in ((nodes, S.NODES_SCHEMA), (ways, S.WAYS_SCHEMA))]
    start_way_geometry_stream(*streams, store, f"{root}/checkpoint").awaitTermination()
    return store.read()


def stream_way_geometries_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's nodes and ways through a fresh store and return the way geometries."""
    paths = (SRC.table_path(folder, name) for name in ("osm_node[s]", "osm_way[s]"))
    return stream_way_geometries_job(spark, *paths, scratch_root(spark, "stream_way_geometries"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------


def _sql_current(table: str, columns: str) -> str:
    return (
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn "
        f"FROM {table}) WHERE rn = 1 AND visible"
    )


_SQL_NODE_COLS = "id, version, edited_at, changeset, uid, \"user\", lon, lat, tags"
_SQL_WAY_COLS = "id, version, edited_at, changeset, uid, \"user\", refs, tags"
_SQL_REL_COLS = "id, version, edited_at, changeset, uid, \"user\", members, tags"

CURRENT_NODES_SQL = _sql_current("osm_nodes", _SQL_NODE_COLS)
CURRENT_WAYS_SQL = _sql_current("osm_ways", _SQL_WAY_COLS)
CURRENT_RELATIONS_SQL = _sql_current("osm_relations", _SQL_REL_COLS)

RELATION_WAY_PARTS_SQL = f"""WITH cur AS ({CURRENT_RELATIONS_SQL}),
p AS (SELECT id, list_transform(list_filter(members, lambda m: m.type = 'way'), lambda m: m.ref) AS parts FROM cur)
SELECT id, 0 AS way_off, len(parts)::INTEGER AS rel_off, parts FROM p"""

WAY_GEOMETRIES_SQL = f"""WITH nodes AS ({CURRENT_NODES_SQL}), ways AS ({CURRENT_WAYS_SQL}),
refs AS (SELECT id AS osm_id, UNNEST(refs) AS ref, generate_subscripts(refs, 1) AS pos FROM ways),
located AS (SELECT r.osm_id, r.pos, n.id AS node, n.lon, n.lat FROM refs r LEFT JOIN nodes n ON n.id = r.ref),
grouped AS (
  SELECT osm_id, list({{'x': lon, 'y': lat}} ORDER BY pos) FILTER (WHERE node IS NOT NULL) AS way,
         count(*) FILTER (WHERE node IS NULL)::INTEGER AS skipped
  FROM located GROUP BY osm_id)
SELECT osm_id, way, skipped FROM grouped WHERE len(way) >= 2"""


def _sql_keys(keys) -> str:
    return ", ".join("'" + k + "'" for k in keys)


_SQL_TAGS_CLEAN = "list_filter(tags, lambda t: NOT (t.k = 'natural' AND t.v = 'coastline'))"


def _sql_first(key: str) -> str:
    return f"list_filter(tags, lambda t: t.k = '{key}')[1].v"


CLASSIFY_WAYS_SQL = f"""WITH ways AS ({CURRENT_WAYS_SQL}),
clean AS (SELECT id, refs, {_SQL_TAGS_CLEAN} AS tags FROM ways),
kept AS (SELECT * FROM clean WHERE len(list_filter(tags, lambda t: t.k IN ({_sql_keys(I.tag_keys("way").values())}))) > 0)
SELECT id AS osm_id,
  CASE WHEN len(refs) >= 4 AND refs[1] = refs[len(refs)]
        AND (len(list_filter(tags, lambda t: t.k IN ({_sql_keys(S.style_for(c).tag for c in S.POLYGON_COLUMNS)})
                                          AND t.v IS NOT NULL)) > 0
             OR {_sql_first('area')} IN ('1', 'yes'))
       THEN 'polygon' ELSE 'line' END AS kind
FROM kept"""


def _sql_node_column(column: str) -> str:
    if column not in I.tag_keys("node"):
        return f"CAST(NULL AS INTEGER) AS {column}"
    value = _sql_first(I.tag_keys("node")[column])
    if column == "population":
        return f"CASE WHEN regexp_matches(trim({value}), '^-?[0-9]+$') THEN TRY_CAST(trim({value}) AS INTEGER) END AS population"
    return f"{value} AS \"{column}\""


NODE_POINTS_SQL = f"""WITH nodes AS ({CURRENT_NODES_SQL}),
clean AS (SELECT id, lon, lat, {_SQL_TAGS_CLEAN} AS tags FROM nodes),
kept AS (SELECT * FROM clean WHERE len(list_filter(tags, lambda t: t.k IN ({_sql_keys(I.tag_keys("node").values())}))) > 0)
SELECT id AS osm_id, lon, lat, {", ".join(_sql_node_column(c) for c in S.NODE_TAG_COLUMNS)} FROM kept"""

OSM_QUALITY_ISSUES_SQL = f"""WITH nodes AS ({CURRENT_NODES_SQL}), ways AS ({CURRENT_WAYS_SQL}),
rels AS ({CURRENT_RELATIONS_SQL}),
way_refs AS (
  SELECT w.id, count(r.ref) FILTER (WHERE n.id IS NULL) AS missing, count(n.id) AS present
  FROM ways w LEFT JOIN (SELECT id, UNNEST(refs) AS ref FROM ways) r ON r.id = w.id
  LEFT JOIN nodes n ON n.id = r.ref GROUP BY w.id),
objects AS (SELECT 'node' AS type, id FROM nodes UNION ALL SELECT 'way', id FROM ways
            UNION ALL SELECT 'relation', id FROM rels),
rel_members AS (
  SELECT r.id, count(m.ref) FILTER (WHERE o.id IS NULL) AS missing, count(m.ref) AS members
  FROM rels r LEFT JOIN (SELECT id, UNNEST(members, recursive := true) FROM rels) m ON m.id = r.id
  LEFT JOIN objects o ON o.type = m.type AND o.id = m.ref GROUP BY r.id),
pop AS (SELECT id, {_sql_first('population')} AS v, len(list_filter(tags, lambda t: t.k = 'population')) AS n
        FROM nodes)
SELECT 'way' AS kind, id, 'missing_node' AS issue, missing::INTEGER AS count FROM way_refs WHERE missing > 0
UNION ALL SELECT 'way', id, 'short_way', present::INTEGER FROM way_refs WHERE present < 2
UNION ALL SELECT 'relation', id, 'missing_member', missing::INTEGER FROM rel_members WHERE missing > 0
UNION ALL SELECT 'relation', id, 'empty_relation', 0 FROM rel_members WHERE members = 0
UNION ALL SELECT 'node', id, 'bad_population', 1 FROM pop
  WHERE n > 0 AND (v IS NULL OR NOT regexp_matches(trim(v), '^-?[0-9]+$') OR TRY_CAST(trim(v) AS INTEGER) IS NULL)"""


def import_points_query(spark: SparkSession, folder: str) -> DataFrame:
    """The point table of an import: current nodes with listed keys, projected, typed tag columns."""
    return I.import_points(current_nodes_query(spark, folder))


def import_polygons_query(spark: SparkSession, folder: str) -> DataFrame:
    """The polygon table of an import: closed areal ways, projected rings, tag columns and planar area."""
    return I.import_polygons(current_ways_query(spark, folder), current_nodes_query(spark, folder))
