"""Import of raw OSM objects into the map's typed tables.

Tags arrive as a list of (k, v) pairs.  The import style (``schema.STYLE``)
names the keys that become columns; a key is read by exact, case-sensitive
match and its first value counts.  The pair natural=coastline is discarded
before anything else.  Objects with none of their listed keys left are not
imported.

Way geometry is assembled by exploding node references with their position,
joining them to the current nodes (the largest shuffle of the import,
projected to id and coordinates only) and re-collecting each way's points in
reference order.  For map tables the nodes are projected before the join, so
each node is projected once, in generated code.  A way's reference list is bounded by OSM's per-way node
limit, so each collected group is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailframe import schema as S
from trailframe.functions.geometry import ring_area
from trailframe.functions.projection import POLAND_1992, TransverseMercator, with_projection


def without_coastline(tags: Column) -> Column:
    """The tag list without natural=coastline pairs.

    Only lists that hold such a pair are filtered, so almost every row takes
    the generated-code path.
    """
    coastline = F.struct(F.lit("natural").alias("k"), F.lit("coastline").alias("v"))
    filtered = F.filter(
        tags, lambda t: ~(t.getField("k").eqNullSafe("natural") & t.getField("v").eqNullSafe("coastline"))
    )
    return F.when(F.coalesce(F.array_contains(tags, coastline), F.lit(False)), filtered).otherwise(tags)


def tag_value(tags: Column, key: str) -> Column:
    """Value of the first pair with exactly this key; NULL when absent."""
    return F.get(tags.getField("v"), F.array_position(tags.getField("k"), F.lit(key)).cast("int") - 1)


def parse_int32(value: Column) -> Column:
    """An optional minus sign and digits, trimmed of surrounding blanks, within 32 bits; else NULL."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(r"^-?[0-9]+$"), trimmed.try_cast("int"))


def has_any_key(tags: Column, keys: tuple[str, ...]) -> Column:
    """True when some pair has one of the keys."""
    return F.coalesce(F.arrays_overlap(tags.getField("k"), F.array(*[F.lit(k) for k in keys])), F.lit(False))


def tag_keys(kind: str, style: S.Style = S.STYLE) -> dict[str, str]:
    """Column name -> tag key of the columns that ``kind`` ("node" or "way") reads from its tags."""
    return {s.column: s.tag for s in style if kind in s.kinds and not s.computed}


def with_tag_columns(df: DataFrame, kind: str, style: S.Style, *keep: str) -> DataFrame:
    """``keep`` columns plus one column per style column of ``kind``, read from the ``tags`` column.

    All keys are looked up into one array of values, which is then split into
    columns; one projected array instead of one expression per key keeps the
    plan small for the optimizer.
    """
    keys = tag_keys(kind, style)
    columns = S.node_tag_columns(style) if kind == "node" else S.line_tag_columns(style)
    listed = [c for c in columns if c in keys]
    lookup = F.array(*[tag_value(F.col("tags"), keys[c]) for c in listed])
    staged = df.select(*keep, lookup.alias("_values"))
    out = []
    for c in columns:
        if c not in keys:
            out.append(F.lit(None).cast(S.spark_type(c, style)).alias(c))
            continue
        value = F.get(F.col("_values"), listed.index(c))
        out.append((parse_int32(value) if S.spark_type(c, style).typeName() == "integer" else value).alias(c))
    return staged.select(*keep, *out)


def node_points(current_nodes: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """Typed point table: one column per node key; nodes without any listed key dropped."""
    tagged = current_nodes.select(
        F.col("id").alias("osm_id"), "lon", "lat", without_coastline(F.col("tags")).alias("tags")
    )
    kept = tagged.filter(has_any_key(F.col("tags"), tuple(tag_keys("node", style).values())))
    return with_tag_columns(kept, "node", style, "osm_id", "lon", "lat")


def way_tag_columns(current_ways: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """Current ways with a listed way key: id, refs and the text tag columns."""
    tagged = current_ways.select(F.col("id").alias("osm_id"), "refs", without_coastline(F.col("tags")).alias("tags"))
    kept = tagged.filter(has_any_key(F.col("tags"), tuple(tag_keys("way", style).values())))
    return with_tag_columns(kept, "way", style, "osm_id", "refs")


def is_closed(refs: Column) -> Column:
    """At least four references with the first equal to the last."""
    return (F.size(refs) >= 4) & (F.get(refs, 0) == F.element_at(refs, -1))


def classify_ways(way_tags: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """'polygon' for closed ways with a polygon key or area in ('1', 'yes'); else 'line'."""
    polygon_key = F.lit(False)
    for s in style:
        if s.polygon:
            polygon_key = polygon_key | F.col(s.column).isNotNull()
    areal = polygon_key | F.col("area").isin("1", "yes")
    kind = F.when(F.coalesce(is_closed(F.col("refs")) & areal, F.lit(False)), F.lit("polygon")).otherwise(F.lit("line"))
    return way_tags.withColumn("kind", kind)


def way_points(current_ways: DataFrame, current_nodes: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Every current way's known points in reference order, and its count of unknown refs.

    Points take the node columns ``x`` and ``y`` (longitude and latitude by
    default; pass projected nodes to get map coordinates).  One row per
    current way, also for ways with fewer than two known points, so the same
    join serves geometry assembly and reference checks.
    """
    refs = current_ways.select(F.col("id").alias("osm_id"), F.posexplode_outer("refs").alias("pos", "ref"))
    coords = current_nodes.select(
        F.col("id").alias("ref"), F.col(x).alias("px"), F.col(y).alias("py"), F.lit(True).alias("known")
    )
    located = refs.join(coords, "ref", "left")
    point = F.when(F.col("known"), F.struct("pos", F.col("px").alias("x"), F.col("py").alias("y")))
    grouped = located.groupBy("osm_id").agg(
        F.sort_array(F.collect_list(point)).alias("points"),
        F.count(F.when(F.col("ref").isNotNull() & F.col("known").isNull(), F.lit(1))).cast("int").alias("skipped"),
    )
    way = F.arrays_zip(F.col("points").getField("x"), F.col("points").getField("y")).cast(S.GEOMETRY)
    return grouped.select("osm_id", way.alias("way"), "skipped")


def projected_nodes(current_nodes: DataFrame, crs: TransverseMercator = POLAND_1992) -> DataFrame:
    """Node ids with their position in map metres (x, y)."""
    return with_projection(current_nodes.select("id", "lon", "lat"), crs=crs).select("id", "x", "y")


def geometries_from_points(points: DataFrame) -> DataFrame:
    """Ways with at least two known points: osm_id, way, skipped."""
    return points.filter(F.size("way") >= 2)


def way_geometries(current_ways: DataFrame, current_nodes: DataFrame) -> DataFrame:
    """Each way's points (x = lon, y = lat) in reference order and the count of unknown refs.

    Ways with fewer than two known points are absent.
    """
    return geometries_from_points(way_points(current_ways, current_nodes))


def polygon_ways(current_ways: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """``id`` and ``refs`` of the ways that are polygons, told by their own rows alone."""
    classified = classify_ways(way_tag_columns(current_ways, style), style)
    return classified.filter(F.col("kind") == "polygon").select(F.col("osm_id").alias("id"), "refs")


def polygon_areas(current_ways: DataFrame, current_nodes: DataFrame, crs: TransverseMercator = POLAND_1992) -> DataFrame:
    """Planar area in square metres of each polygon way with a geometry, in map coordinates.

    Only polygon ways are joined to their nodes.
    """
    rings = projected_geometries(polygon_ways(current_ways), current_nodes, crs)
    return rings.select("osm_id", ring_area(F.col("way")).alias("way_area"))


def projected_geometries(
    current_ways: DataFrame, current_nodes: DataFrame, crs: TransverseMercator = POLAND_1992
) -> DataFrame:
    """Way geometries in map metres: nodes are projected first, then assembled."""
    return geometries_from_points(way_points(current_ways, projected_nodes(current_nodes, crs), "x", "y"))


def relation_way_parts(current_relations: DataFrame) -> DataFrame:
    """Relation member table: way members' ids in member order, repeats kept."""
    parts = F.transform(
        F.filter("members", lambda m: m.getField("type") == F.lit("way")), lambda m: m.getField("ref")
    )
    return current_relations.select("id", parts.alias("parts")).select(
        "id", F.lit(0).alias("way_off"), F.size("parts").cast("int").alias("rel_off"), "parts"
    )


def route_relation_lines(current_relations: DataFrame, style: S.Style = S.STYLE) -> DataFrame:
    """One line row per route relation: negative id, no geometry, tags as columns."""
    routes = current_relations.filter(tag_value(F.col("tags"), "type") == F.lit("route")).select(
        (-F.col("id")).alias("osm_id"), without_coastline(F.col("tags")).alias("tags")
    )
    return with_tag_columns(routes, "way", style, "osm_id").select(
        "osm_id",
        F.lit(None).cast(S.GEOMETRY).alias("way"),
        *S.line_tag_columns(style),
        F.lit(None).cast("int").alias("z_order"),
        F.lit(None).cast("float").alias("way_area"),
    )


def _line_rows(classified: DataFrame, geometries: DataFrame, kind: str) -> DataFrame:
    rows = classified.filter(F.col("kind") == kind).drop("refs", "kind")
    return rows.join(geometries.select("osm_id", "way"), "osm_id", "inner")


def import_lines(
    current_ways: DataFrame,
    current_nodes: DataFrame,
    current_relations: DataFrame,
    crs: TransverseMercator = POLAND_1992,
    geometries: DataFrame | None = None,
    style: S.Style = S.STYLE,
) -> DataFrame:
    """The line table of an import: line ways with projected geometry, then route relations.

    ``geometries`` (from ``projected_geometries``, in map metres) may be
    passed when it is already computed or stored, so the node join runs once
    per import; they must be in ``crs``.
    """
    geometries = projected_geometries(current_ways, current_nodes, crs) if geometries is None else geometries
    ways = _line_rows(classify_ways(way_tag_columns(current_ways, style), style), geometries, "line").select(
        "osm_id",
        "way",
        *S.line_tag_columns(style),
        F.lit(None).cast("int").alias("z_order"),
        F.lit(None).cast("float").alias("way_area"),
    )
    return ways.unionByName(route_relation_lines(current_relations, style)).withMetadata(
        "way", {**S.DEFAULT_GEOMETRY_METADATA, "srid": crs.srid}
    )


def import_polygons(
    current_ways: DataFrame,
    current_nodes: DataFrame,
    crs: TransverseMercator = POLAND_1992,
    geometries: DataFrame | None = None,
    style: S.Style = S.STYLE,
) -> DataFrame:
    """The polygon table: polygon ways with projected rings and their planar area."""
    if geometries is None:
        geometries = projected_geometries(polygon_ways(current_ways, style), current_nodes, crs)
    projected = _line_rows(classify_ways(way_tag_columns(current_ways, style), style), geometries, "polygon")
    return projected.select(
        "osm_id", "way", *S.line_tag_columns(style),
        F.lit(None).cast("int").alias("z_order"),
        ring_area(F.col("way")).cast("float").alias("way_area"),
    ).withMetadata("way", {**S.DEFAULT_GEOMETRY_METADATA, "srid": crs.srid, "geometry_type": "POLYGON"})


def import_points(
    current_nodes: DataFrame, crs: TransverseMercator = POLAND_1992, style: S.Style = S.STYLE
) -> DataFrame:
    """The point table: typed node columns with the projected position."""
    points = with_projection(node_points(current_nodes, style), crs=crs)
    return points.select(
        "osm_id", F.col("x").alias("x", metadata={"srid": crs.srid}), F.col("y").alias("y", metadata={"srid": crs.srid}),
        *S.node_tag_columns(style),
    )
