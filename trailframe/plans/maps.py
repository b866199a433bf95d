"""Contour, elevation, window and report jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.functions.geometry import Window
from trailframe.operators import contour_lines as CL
from trailframe.operators import contours as C
from trailframe.operators import elevation as E
from trailframe.operators import graph as G
from trailframe.operators import quality as Q
from trailframe.operators import spatial as SP
from trailframe.operators.dem_gaps import fill_gaps
from trailframe.operators.profiles import line_climbs
from trailframe.operators.relations import relation_members, relation_trails, rows_with_ids
from trailframe.plans import tracks as TP
from trailframe.runtime import output_root, stage
from trailframe.schema import KCT
from trailframe.sources import tables as SRC
from trailframe.sources.store import store_table, write_table

# The map tile used by the window lookups: projected metres, edges included.
DEFAULT_WINDOW = Window(195000.0, 160000.0, 215000.0, 180000.0)
# Scale denominator of that tile.
DEFAULT_SCALE = 25000


def contour_levels_query(spark: SparkSession, folder: str) -> DataFrame:
    return C.contour_levels(SRC.read_contours(spark, folder))


def contour_layer_query(spark: SparkSession, folder: str, layer: int) -> DataFrame:
    return C.contour_layer(SRC.read_contours(spark, folder), layer)


def contours_10_query(spark: SparkSession, folder: str) -> DataFrame:
    return contour_layer_query(spark, folder, 10)


def contours_20_query(spark: SparkSession, folder: str) -> DataFrame:
    return contour_layer_query(spark, folder, 20)


def contours_50_query(spark: SparkSession, folder: str) -> DataFrame:
    return contour_layer_query(spark, folder, 50)


def contours_100_query(spark: SparkSession, folder: str) -> DataFrame:
    return contour_layer_query(spark, folder, 100)


def contour_layers_query(spark: SparkSession, folder: str) -> DataFrame:
    return C.contour_layers(SRC.read_contours(spark, folder))


def contour_style_bands_query(spark: SparkSession, folder: str) -> DataFrame:
    return C.contour_style_bands(SRC.read_contours(spark, folder))


def contour_features_query(spark: SparkSession, folder: str, scale: int = DEFAULT_SCALE) -> DataFrame:
    return C.contour_features(SRC.read_contours(spark, folder), scale)


def contours_in_window_query(spark: SparkSession, folder: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    return C.contours_in_window(SRC.read_contours(spark, folder), window)


def contour_features_in_window_query(
    spark: SparkSession, folder: str, scale: int = DEFAULT_SCALE, window: Window = DEFAULT_WINDOW
) -> DataFrame:
    return C.contour_features_in_window(SRC.read_contours(spark, folder), scale, window)


def link_contour_pieces_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.link_contour_pieces(SRC.read_contours(spark, folder))


def regrid_dem_query(spark: SparkSession, folder: str, cell: float = 100.0) -> DataFrame:
    return E.regrid_dem(SRC.read_elevation_samples(spark, folder), cell)


def filled_dem_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The elevation grid with small gaps filled, stored so that the contour jobs can read it in place of the other."""
    grid = stage(regrid_dem_query(spark, folder), "grid")
    return store_table(fill_gaps(grid), f"{out_root or output_root(spark, 'filled_dem')}/grid")


def trace_contours_query(spark: SparkSession, folder: str, interval: float = 10.0) -> DataFrame:
    return E.trace_contours(regrid_dem_query(spark, folder), interval)


def dem_sample_checks_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Per-tile checks; unusable samples are stored in a quarantine table."""
    samples = SRC.read_elevation_samples(spark, folder)
    root = out_root or output_root(spark, "elevation")
    write_table(E.unusable_samples(samples), f"{root}/quarantine")
    return E.dem_sample_checks(samples)


def dem_to_contours_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Samples to a stored contour line table (gid, height, the_geom), grid checkpointed in between."""
    samples = SRC.read_elevation_samples(spark, folder)
    root = out_root or output_root(spark, "elevation")
    write_table(E.unusable_samples(samples), f"{root}/quarantine")
    grid = store_table(E.regrid_dem(samples), f"{root}/grid")
    return store_table(E.contour_table(E.traced_segments(grid), E.grid_corner(grid)), f"{root}/contour_lines")


def contour_lines_from_dem_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Samples to a stored table of whole contour lines, laid out for window lookups."""
    root = out_root or output_root(spark, "contour_lines")
    grid = store_table(E.regrid_dem(SRC.read_elevation_samples(spark, folder)), f"{root}/grid")
    lines = stage(CL.contour_lines(grid), "whole-contours")
    return SP.store_by_extent(lines, f"{root}/lines", "the_geom").select("gid", "height", "the_geom")


def map_tile_features_query(
    spark: SparkSession, folder: str, side: float = 2000.0, scale: int = DEFAULT_SCALE, out_root: str | None = None
) -> DataFrame:
    """Trails and styled contours on every map tile, stored so that one tile is read on its own."""
    lines, rels = SRC.read_lines(spark, folder), SRC.read_relation_parts(spark, folder)
    trails = TP.build_tracks_staged(lines, rels).select(
        F.lit("trail").alias("layer"), F.col("osm_id").alias("id"), "name", *KCT, F.col("way").alias("geom", metadata={})
    )
    contours = C.contour_features(SRC.read_contours(spark, folder), scale).select(
        F.lit("contour").alias("layer"), F.col("gid").alias("id"), "stroke", "stroke_width", "label", F.col("the_geom").alias("geom")
    )
    # Stored first: laying rows out by range reads them twice.
    features = stage(trails.unionByName(contours, allowMissingColumns=True), "map-features")
    tiles = SP.on_tiles(features, side, "geom").select(
        "tile_x", "tile_y", "layer", "id", "name", *KCT, "stroke", "stroke_width", "label", "geom"
    )
    return SP.store_by_tile(tiles, out_root or output_root(spark, "map_tiles"), ["layer", "id"])


def line_extents_query(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Store line extents with their geometry clustered by 10 km cell; return the stored extents."""
    root = out_root or output_root(spark, "line_extents")
    lines = SRC.read_lines(spark, folder).select("osm_id", "way")
    return SP.store_by_extent(lines, root, "way").select("osm_id", "xmin", "ymin", "xmax", "ymax")


def lines_in_window_query(spark: SparkSession, folder: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    return SP.lines_in_window(SRC.read_lines(spark, folder), window).select("osm_id", "way")


def tracks_in_window_query(spark: SparkSession, folder: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    lines, rels = SRC.read_lines(spark, folder), SRC.read_relation_parts(spark, folder)
    return SP.lines_in_window(TP.build_tracks_staged(lines, rels), window)


def _trail_relations_with_offsets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines, rels = SRC.read_lines(spark, folder), SRC.read_relation_parts(spark, folder)
    return relation_trails(TP.trail_rows(lines), rels, keep_offsets=True), lines


def dangling_members_query(spark: SparkSession, folder: str) -> DataFrame:
    rel_trails, lines = _trail_relations_with_offsets(spark, folder)
    return Q.dangling_members(rel_trails, lines)


def trail_relation_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    rel_trails, lines = _trail_relations_with_offsets(spark, folder)
    return Q.trail_relation_summary(rel_trails, lines)


def trail_climb_query(spark: SparkSession, folder: str) -> DataFrame:
    """Length, climb and height range of every trail relation."""
    relations, lines = _trail_relations_with_offsets(spark, folder)
    relations = stage(relations, "trail-relations")
    lengths = Q.trail_relation_summary(relations, lines).select("rel_id", "length_m")
    members = stage(relation_members(relations).select("rel_id", F.col("member_id").alias("osm_id")).distinct(), "trail-members")
    grid = stage(regrid_dem_query(spark, folder), "grid")
    own = rows_with_ids(lines.select("osm_id", "way"), "osm_id", members.select("osm_id").distinct())
    climbs = members.join(line_climbs(own, grid), "osm_id").groupBy("rel_id").agg(
        F.sum("known_m").alias("known_m"), F.sum("climb_m").alias("climb_m"),
        F.min("lowest_m").alias("lowest_m"), F.max("highest_m").alias("highest_m"),
    )
    return lengths.join(climbs, "rel_id", "left").select(
        "rel_id", "length_m", F.coalesce("known_m", F.lit(0.0)).alias("known_m"), "climb_m", "lowest_m", "highest_m"
    )


def trail_length_by_colour_query(spark: SparkSession, folder: str) -> DataFrame:
    lines, rels = SRC.read_lines(spark, folder), SRC.read_relation_parts(spark, folder)
    return Q.trail_length_by_colour(TP.build_tracks_staged(lines, rels))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------

_SQL_LEVEL = "TRY_CAST(round(height) AS INTEGER)"
_SQL_CONTOUR_LEVELS = f"contours AS (SELECT gid, height, the_geom, {_SQL_LEVEL} AS level FROM contour_lines)"
_SQL_LAYERS = f"""{_SQL_CONTOUR_LEVELS},
layers AS (
  SELECT gid, height, the_geom, 10 AS layer FROM contours WHERE level % 10 = 0 AND level % 50 <> 0 AND level % 100 <> 0
  UNION ALL SELECT gid, height, the_geom, 20 FROM contours WHERE level % 20 = 0 AND level % 100 <> 0
  UNION ALL SELECT gid, height, the_geom, 50 FROM contours WHERE level % 50 = 0 AND level % 100 <> 0
  UNION ALL SELECT gid, height, the_geom, 100 FROM contours WHERE level % 100 = 0),
rules(layer, min_scale, max_scale, stroke_width, linejoin, labelled) AS (VALUES
  (10, 5000, 25000, 0.5, NULL, false), (20, 25000, 50000, 0.5, 'round', false),
  (50, 50000, 200000, 0.6, 'round', false), (50, 5000, 25000, 0.6, 'round', true),
  (100, 50000, 200000, 1.0, 'round', true), (100, 5000, 50000, 1.2, 'round', true)),
bands AS (
  SELECT l.gid, l.height, l.the_geom, l.layer, r.min_scale, r.max_scale, '#b58000' AS stroke,
         CAST(r.stroke_width AS DOUBLE) AS stroke_width, CAST(r.linejoin AS VARCHAR) AS linejoin,
         CASE WHEN r.labelled THEN l.height END AS label
  FROM layers l JOIN rules r ON r.layer = l.layer)"""
_SQL_BBOX_MEETS = """(the_geom IS NOT NULL AND len(the_geom) > 0
  AND list_min(list_transform(the_geom, lambda p: p.x)) <= 215000
  AND list_max(list_transform(the_geom, lambda p: p.x)) >= 195000
  AND list_min(list_transform(the_geom, lambda p: p.y)) <= 180000
  AND list_max(list_transform(the_geom, lambda p: p.y)) >= 160000)"""

CONTOUR_LEVELS_SQL = f"SELECT gid, height, {_SQL_LEVEL} AS level FROM contour_lines"
CONTOURS_10_SQL = f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom FROM layers WHERE layer = 10"
CONTOURS_20_SQL = f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom FROM layers WHERE layer = 20"
CONTOURS_50_SQL = f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom FROM layers WHERE layer = 50"
CONTOURS_100_SQL = f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom FROM layers WHERE layer = 100"
CONTOUR_LAYERS_SQL = f"WITH {_SQL_LAYERS} SELECT gid, layer, height FROM layers"
CONTOUR_STYLE_BANDS_SQL = (
    f"WITH {_SQL_LAYERS} SELECT gid, layer, min_scale, max_scale, stroke, stroke_width, linejoin, label FROM bands"
)
CONTOUR_FEATURES_AT_25000_SQL = (
    f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom, layer, stroke, stroke_width, linejoin, label "
    "FROM bands WHERE min_scale <= 25000 AND 25000 < max_scale"
)
CONTOURS_IN_WINDOW_SQL = f"SELECT gid, height, the_geom FROM contour_lines WHERE {_SQL_BBOX_MEETS}"
CONTOUR_FEATURES_IN_WINDOW_SQL = (
    f"WITH {_SQL_LAYERS} SELECT gid, height, the_geom, layer, stroke, stroke_width, linejoin, label "
    f"FROM bands WHERE min_scale <= 25000 AND 25000 < max_scale AND {_SQL_BBOX_MEETS}"
)
LINES_IN_WINDOW_SQL = (
    "SELECT osm_id, way FROM osm_line WHERE " + _SQL_BBOX_MEETS.replace("the_geom", "way")
)
LINE_EXTENTS_SQL = """SELECT osm_id,
  list_min(list_transform(way, lambda p: p.x)) AS xmin, list_min(list_transform(way, lambda p: p.y)) AS ymin,
  list_max(list_transform(way, lambda p: p.x)) AS xmax, list_max(list_transform(way, lambda p: p.y)) AS ymax
FROM osm_line WHERE way IS NOT NULL AND len(way) > 0"""

_SQL_LENGTH = """COALESCE(list_sum(list_transform(range(1, len({g})),
  lambda i: sqrt(pow({g}[i + 1].x - {g}[i].x, 2) + pow({g}[i + 1].y - {g}[i].y, 2)))), 0.0)"""

DEM_SAMPLE_CHECKS_SQL = """
WITH points AS (
  SELECT tile, col, row, count(*) AS n,
         count(*) FILTER (WHERE z = -32768) AS voids,
         count(*) FILTER (WHERE z IS NULL OR isnan(z)) AS missing,
         min(z) FILTER (WHERE z IS NOT NULL AND NOT isnan(z) AND z <> -32768) AS zmin,
         max(z) FILTER (WHERE z IS NOT NULL AND NOT isnan(z) AND z <> -32768) AS zmax
  FROM elevation_samples GROUP BY tile, col, row)
SELECT tile, sum(n)::BIGINT AS samples, sum(voids)::BIGINT AS voids, sum(missing)::BIGINT AS missing,
       count(*) FILTER (WHERE n > 1) AS doubled,
       count(*) FILTER (WHERE n > 1 AND zmin <> zmax) AS conflicting
FROM points GROUP BY tile"""

TRACKS_IN_WINDOW_SQL = (
    f"WITH {TP._SQL_TRAIL_CTES}, {TP._SQL_OVERLAY_CTES.strip()}, "
    f"tracks AS (SELECT osm_id, way, route, name, ref, network, complete, abandoned, {TP._SQL_COLLAPSED} FROM overlaid) "
    "SELECT * FROM tracks WHERE " + _SQL_BBOX_MEETS.replace("the_geom", "way")
)
TRAIL_LENGTH_BY_COLOUR_SQL = (
    f"WITH {TP._SQL_TRAIL_CTES}, {TP._SQL_OVERLAY_CTES.strip()}, "
    f"tracks AS (SELECT osm_id, way, {TP._SQL_COLLAPSED} FROM overlaid), "
    "graded AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS colour, kct_{c} AS grade, osm_id, {_SQL_LENGTH.format(g='way')} AS len "
        f"FROM tracks WHERE kct_{c} IS NOT NULL"
        for c in ("yellow", "red", "green", "blue", "black")
    )
    + ") SELECT colour, grade, count(*) AS track_rows, count(DISTINCT osm_id) AS ways, sum(len) AS length_m "
    "FROM graded GROUP BY colour, grade"
)
DANGLING_MEMBERS_SQL = f"""WITH {TP._SQL_TRAIL_CTES},
relations AS (SELECT DISTINCT rel_id, parts, way_off, rel_off FROM rel),
occ AS (SELECT rel_id, way_off, rel_off, UNNEST(parts) AS member_id, generate_subscripts(parts, 1) - 1 AS pos
        FROM relations)
SELECT rel_id, member_id, count(*)::INTEGER AS occurrences,
       CASE WHEN min(pos) < min(way_off) THEN 'node' WHEN min(pos) < min(rel_off) THEN 'way' ELSE 'relation' END
         AS member_type
FROM occ WHERE member_id NOT IN (SELECT osm_id FROM osm_line)
GROUP BY rel_id, member_id"""
TRAIL_RELATION_SUMMARY_SQL = f"""WITH {TP._SQL_TRAIL_CTES},
relations AS (SELECT DISTINCT rel_id, parts, way_off, rel_off FROM rel),
members AS (SELECT DISTINCT rel_id, UNNEST(parts) AS member_id FROM relations),
lengths AS (SELECT osm_id, sum({_SQL_LENGTH.format(g='way')}) AS len FROM osm_line GROUP BY osm_id),
per_rel AS (
  SELECT m.rel_id, count(l.osm_id) AS found, count(*) FILTER (WHERE l.osm_id IS NULL) AS missing,
         COALESCE(sum(l.len), 0.0) AS length_m
  FROM members m LEFT JOIN lengths l ON l.osm_id = m.member_id GROUP BY m.rel_id)
SELECT r.rel_id, len(r.parts)::INTEGER AS parts, (r.rel_off - r.way_off)::INTEGER AS way_parts,
       COALESCE(p.found, 0)::INTEGER AS found, COALESCE(p.missing, 0)::INTEGER AS missing,
       COALESCE(p.length_m, 0.0) AS length_m
FROM relations r LEFT JOIN per_rel p ON p.rel_id = r.rel_id"""
