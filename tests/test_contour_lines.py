"""Whole contour lines: the segments that they are made of, their ends, and a closed line."""

import random
from collections import Counter

from tests.test_elevation import _grid
from trailframe.operators import contour_lines as CL
from trailframe.operators import elevation as E


def _pairs(lines):
    return Counter(
        (r["height"], *sorted([tuple(p), tuple(q)])) for r in lines for p, q in zip(r["the_geom"], r["the_geom"][1:])
    )


def test_a_peak_gives_one_closed_line(spark):
    heights = {(c, r): 0.0 for c in range(3) for r in range(3)} | {(1, 1): 20.0}
    line = CL.contour_lines(_grid(spark, heights)).collect()
    assert len(line) == 1 and line[0]["height"] == 10.0
    points = [tuple(p) for p in line[0]["the_geom"]]
    assert points[0] == points[-1] and len(points) == 5
    assert set(points) == {(0.5, 1.0), (1.0, 0.5), (1.5, 1.0), (1.0, 1.5)}


def test_lines_hold_every_segment_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(CL, "BLOCK", 4)
    rnd = random.Random(11)
    # Whole tens make cuts fall on grid points, where segments have no length.
    heights = {(c, r): float(rnd.choice([0, 7, 10, 13, 20, 26])) for c in range(14) for r in range(11)}
    del heights[(5, 5)]
    grid = _grid(spark, heights).cache()
    lines = CL.contour_lines(grid).collect()
    expected = Counter(
        (s["height"], *sorted([(s["x1"], s["y1"]), (s["x2"], s["y2"])])) for s in E.trace_contours(grid).collect()
    )
    assert _pairs(lines) == expected
    assert len({r["gid"] for r in lines}) == len(lines)
    # An open line ends only at the border of the grid or of its hole.
    for r in lines:
        first, last = tuple(r["the_geom"][0]), tuple(r["the_geom"][-1])
        for x, y in (first, last) if first != last else ():
            assert x in (0, 13) or y in (0, 10) or (4 <= x <= 6 and 4 <= y <= 6)
