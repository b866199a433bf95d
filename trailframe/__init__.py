"""trailframe: Spark jobs that prepare the data behind a hiking and cycling map.

The package turns OpenStreetMap objects into typed tables, normalises the
regional trail-marking conventions into five colour columns, merges route
relations onto the ways they follow, derives contour lines from elevation
samples, and selects and styles those contours by map scale.  Every operator is
a function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``sources``   -- readers with explicit schemas and the versioned table writer.
* ``functions`` -- Column builders: tag rules, colour rules, geometry, projection.
* ``operators`` -- DataFrame-to-DataFrame operators (trails, relations, contours,
  OSM history, import, elevation, graph linking, spatial windows, quality).
* ``plans``     -- end-to-end jobs that read tables from a folder and write results.
* ``streaming`` -- the Structured Streaming job that maintains current nodes.
"""

__version__ = "0.1.0"
