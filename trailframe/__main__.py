"""Run one job from the command line, for example with spark-submit.

    spark-submit trailframe/__main__.py build-tracks --source /data/map --out /data/out/tracks
    python -m trailframe contours-at-scale --source /data/map --scale 25000 --out /data/out/c25k

Every job reads the tables of ``--source`` and stores its result as a new
version of the table at ``--out`` (see ``trailframe.sources.store``).
"""

from __future__ import annotations

import argparse
import os
import sys


def _jobs():
    from trailframe.operators import contour_lines as CL
    from trailframe.operators import contours as C
    from trailframe.operators import elevation as E
    from trailframe.operators import graph as G
    from trailframe.plans import osm as O
    from trailframe.plans import tracks as T
    from trailframe.runtime import stage
    from trailframe.sources import tables as SRC
    from trailframe.sources.store import write_table

    def tracks(spark, args):
        T.build_tracks_job(spark, args.source, args.out)

    def tracks_simple(spark, args):
        T.build_tracks_simple_job(spark, args.source, args.out)

    def import_osm(spark, args):
        O.import_osm_job(
            SRC.read_nodes(spark, args.source), SRC.read_ways(spark, args.source),
            SRC.read_relations(spark, args.source), args.out,
        ).show()

    def tracks_from_osm(spark, args):
        O.tracks_from_osm_query(spark, args.source, args.out)

    def contours_from_dem(spark, args):
        samples = SRC.read_elevation_samples(spark, args.source)
        write_table(CL.contour_lines(stage(E.regrid_dem(samples, args.cell), "grid"), args.interval), args.out)

    def contours_at_scale(spark, args):
        write_table(C.contour_features(SRC.read_contours(spark, args.source), args.scale), args.out)

    def link_contours(spark, args):
        write_table(G.link_contour_pieces(SRC.read_contours(spark, args.source)), args.out)

    return {
        "build-tracks": tracks,
        "build-tracks-simple": tracks_simple,
        "import-osm": import_osm,
        "tracks-from-osm": tracks_from_osm,
        "contours-from-dem": contours_from_dem,
        "contours-at-scale": contours_at_scale,
        "link-contours": link_contours,
    }


def main(argv: list[str] | None = None) -> int:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="trailframe", description="Run one trailframe job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--source", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="root of the versioned output table")
    parser.add_argument("--scale", type=int, default=25000, help="map scale denominator")
    parser.add_argument("--cell", type=float, default=100.0, help="elevation grid cell in metres")
    parser.add_argument("--interval", type=float, default=10.0, help="contour interval in metres")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"trailframe {args.job}").getOrCreate()
    jobs[args.job](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
