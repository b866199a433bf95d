"""Table schemas and the import style.

Every table is read with an explicit schema: nothing is inferred, so a file
with a drifting type fails fast instead of silently changing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(POINT)
TAGS = T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())]))
MEMBERS = T.ArrayType(
    T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField("ref", T.LongType()),
            T.StructField("role", T.StringType()),
        ]
    )
)

# Geometry metadata given to a line table that carries none of its own: the
# map's projected system (EPSG:2180, transverse Mercator on GRS80), two
# dimensions, line strings.
DEFAULT_GEOMETRY_METADATA = {
    "srid": 2180,
    "coord_dimension": 2,
    "geometry_type": "LINESTRING",
    "encoding": "array<struct<x,y>>",
}


@dataclass(frozen=True)
class StyleColumn:
    """One declaration of the import style: which objects, which tag, which type, and whether it marks a polygon."""

    kinds: tuple[str, ...]
    tag: str
    dtype: str = "text"
    polygon: bool = False

    @property
    def column(self) -> str:
        """Column name in the tables: ':' becomes '_'."""
        return self.tag.replace(":", "_")

    @property
    def computed(self) -> bool:
        """Columns filled by the importer itself, never read from tags."""
        return self.tag in ("z_order", "way_area")


def _decl(kinds: str, tag: str, dtype: str, flag: str = "") -> StyleColumn:
    return StyleColumn(tuple(kinds.split(",")), tag, dtype, flag == "polygon")


Style = tuple[StyleColumn, ...]

# The map's import style: object kinds, tag, storage type and polygon flag of
# each column.  Import jobs take another style, such as this one with more keys.
STYLE = (
    _decl("node,way", "admin_level", "text"),
    _decl("node,way", "addr:housenumber", "text", "polygon"),
    _decl("node,way", "aerialway", "text"),
    _decl("node,way", "aeroway", "text", "polygon"),
    _decl("node,way", "amenity", "text", "polygon"),
    _decl("node,way", "area", "text"),
    _decl("node,way", "barrier", "text"),
    _decl("node,way", "bicycle", "text"),
    _decl("node,way", "bridge", "text"),
    _decl("node,way", "boundary", "text"),
    _decl("node,way", "building", "text", "polygon"),
    _decl("node", "capital", "text"),
    _decl("node,way", "construction", "text"),
    _decl("node,way", "denomination", "text", "polygon"),
    _decl("node,way", "disused", "text"),
    _decl("node", "ele", "text"),
    _decl("node,way", "heritage", "text", "polygon"),
    _decl("node,way", "highway", "text"),
    _decl("node,way", "historic", "text", "polygon"),
    _decl("node,way", "information", "text", "polygon"),
    _decl("node,way", "landuse", "text", "polygon"),
    _decl("node,way", "leisure", "text", "polygon"),
    _decl("node,way", "man_made", "text", "polygon"),
    _decl("node,way", "military", "text", "polygon"),
    _decl("node,way", "mountain_pass", "text"),
    _decl("node,way", "name", "text"),
    _decl("node,way", "natural", "text", "polygon"),
    _decl("node,way", "oneway", "text"),
    _decl("node", "population", "int4"),
    _decl("node,way", "power", "text", "polygon"),
    _decl("node,way", "place", "text"),
    _decl("node,way", "railway", "text"),
    _decl("node,way", "ref", "text"),
    _decl("node,way", "religion", "text"),
    _decl("node,way", "route", "text"),
    _decl("node,way", "shop", "text", "polygon"),
    _decl("node,way", "sport", "text", "polygon"),
    _decl("node,way", "surface", "text"),
    _decl("node,way", "smoothness", "text"),
    _decl("node,way", "tourism", "text", "polygon"),
    _decl("way", "tracktype", "text"),
    _decl("node,way", "tunnel", "text"),
    _decl("node,way", "type", "text"),
    _decl("node,way", "waterway", "text", "polygon"),
    _decl("node,way", "wetland", "text", "polygon"),
    _decl("node,way", "wood", "text"),
    _decl("node,way", "z_order", "int4"),
    _decl("way", "way_area", "real"),
    _decl("way", "kct_yellow", "text"),
    _decl("way", "kct_red", "text"),
    _decl("way", "kct_green", "text"),
    _decl("way", "kct_blue", "text"),
    _decl("way", "kct_black", "text"),
    _decl("way", "complete", "text"),
    _decl("way", "abandoned", "text"),
    _decl("way", "marked_trail", "text"),
    _decl("way", "marked_trail_yellow", "text"),
    _decl("way", "marked_trail_red", "text"),
    _decl("way", "marked_trail_green", "text"),
    _decl("way", "marked_trail_blue", "text"),
    _decl("way", "marked_trail_black", "text"),
    _decl("way", "colour", "text"),
    _decl("way", "osmc:symbol", "text"),
    _decl("way", "network", "text"),
    _decl("way", "iwn", "text"),
)

_SPARK_TYPE = {"text": T.StringType(), "int4": T.IntegerType(), "real": T.FloatType()}


def _shared_columns(style: Style) -> list[str]:
    """Keys of nodes and ways: those that mark polygons, then the others."""
    shared = [s for s in style if s.kinds == ("node", "way") and not s.computed]
    return [s.column for s in sorted(shared, key=lambda s: not s.polygon)]


def line_tag_columns(style: Style) -> tuple[str, ...]:
    """Tag columns of a line or polygon table, in stored order: the shared keys, then the way-only ones."""
    return tuple(_shared_columns(style) + [s.column for s in style if s.kinds == ("way",) and not s.computed])


def node_tag_columns(style: Style) -> tuple[str, ...]:
    """Tag columns of a point table, in stored order: text keys, then the typed ones."""
    nodes = [s for s in style if s.kinds == ("node",)]
    text, typed = ([s.column for s in nodes if (s.dtype == "text") == is_text] for is_text in (True, False))
    return tuple(_shared_columns(style) + text + ["z_order"] + typed)


LINE_TAG_COLUMNS = line_tag_columns(STYLE)
NODE_TAG_COLUMNS = node_tag_columns(STYLE)
POLYGON_COLUMNS = tuple(s.column for s in STYLE if s.polygon)


def style_for(column: str, style: Style = STYLE) -> StyleColumn:
    for s in style:
        if s.column == column:
            return s
    raise KeyError(column)


def spark_type(column: str, style: Style = STYLE) -> T.DataType:
    return _SPARK_TYPE[style_for(column, style).dtype]


def line_schema(metadata: dict | None = None) -> T.StructType:
    """Schema of a line table: id, geometry, the 62 text tags, z_order, way_area."""
    return T.StructType(
        [T.StructField("osm_id", T.LongType(), False),
         T.StructField("way", GEOMETRY, True, metadata or DEFAULT_GEOMETRY_METADATA)]
        + [T.StructField(c, T.StringType()) for c in LINE_TAG_COLUMNS]
        + [T.StructField("z_order", T.IntegerType()), T.StructField("way_area", T.FloatType())]
    )


LINE_SCHEMA = line_schema()

RELS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("way_off", T.ShortType()),
        T.StructField("rel_off", T.ShortType()),
        T.StructField("parts", T.ArrayType(T.LongType())),
        T.StructField("members", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

CONTOUR_SCHEMA = T.StructType(
    [
        T.StructField("gid", T.LongType(), False),
        T.StructField("height", T.DoubleType()),
        T.StructField("the_geom", GEOMETRY),
    ]
)

_HISTORY = [
    T.StructField("id", T.LongType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("visible", T.BooleanType(), False),
    T.StructField("edited_at", T.TimestampType(), False),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user", T.StringType()),
]

NODES_SCHEMA = T.StructType(
    _HISTORY + [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()), T.StructField("tags", TAGS)]
)
WAYS_SCHEMA = T.StructType(_HISTORY + [T.StructField("refs", T.ArrayType(T.LongType())), T.StructField("tags", TAGS)])
RELATIONS_SCHEMA = T.StructType(_HISTORY + [T.StructField("members", MEMBERS), T.StructField("tags", TAGS)])

ELEVATION_SCHEMA = T.StructType(
    [
        T.StructField("tile", T.StringType(), False),
        T.StructField("col", T.IntegerType(), False),
        T.StructField("row", T.IntegerType(), False),
        T.StructField("lon", T.DoubleType(), False),
        T.StructField("lat", T.DoubleType(), False),
        T.StructField("z", T.DoubleType()),
        T.StructField("source", T.StringType(), False),
    ]
)

# Columns of the track tables.
COLOURS = ("yellow", "red", "green", "blue", "black")
KCT = tuple(f"kct_{c}" for c in COLOURS)
IDENTITY = ("route", "name", "ref", "network")
STATUS = ("complete", "abandoned")
TRACK_COLUMNS = ("osm_id", "way") + IDENTITY + STATUS + KCT
SIMPLE_TRACK_COLUMNS = ("way", "osm_id", "name") + KCT
MARKING_COLUMNS = (
    KCT
    + ("marked_trail",)
    + tuple(f"marked_trail_{c}" for c in COLOURS)
    + ("osmc_symbol", "colour")
)
TRAIL_INPUT_COLUMNS = ("osm_id",) + IDENTITY + STATUS + MARKING_COLUMNS
