"""OSM XML files cut at any place give every element once."""

import pytest

from trailframe.sources.osm_xml import read_osm_extract, read_osm_xml

# Made-up objects: single quotes, ">" inside values, entities, several elements on one line, children spread over lines.
EXTRACT = """<?xml version='1.0' encoding='UTF-8'?>
<osm version="0.6" generator="by hand">
 <bounds minlat="50.0" minlon="15.0" maxlat="51.0" maxlon="16.0"/>
 <node id="1" version="2" lat="50.5" lon="15.5" user="a &gt; b"/><node id="2" lat="50.6" lon="15.6" visible="false"></node>
 <node id='3' lat='50.7' lon='15.7' user='it is "c"'>
  <tag k='name' v='x > y / z'/>
  <tag k="note" v="&lt;node id=&quot;9&quot;/&gt; é"/>
 </node>
 <node id="4" user="up > there" lat="50.8" lon="15.8" />
 <way id="5" version="1"><nd ref="1"/><nd
   ref="3"/><tag k="highway" v="path"/></way>
 <way id="6"/>
 <relation id="7"><member type="way" ref="5" role=""/><member type="node" ref="1" role="guidepost"/><tag k="type" v="route"/></relation>
</osm>
"""


@pytest.fixture
def split_bytes(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}

    def split(size):
        for name in names:
            spark.conf.set(name, str(size))

    yield split
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [37, 150, 1 << 20])
def test_elements_across_cuts(spark, tmp_path, split_bytes, size):
    for name in ("a.osm", "b.osm"):
        (tmp_path / name).write_text(EXTRACT, encoding="utf-8")
    split_bytes(size)
    assert size > 200 or spark.read.text(str(tmp_path / "a.osm"), lineSep=">").rdd.getNumPartitions() > 4
    tables = read_osm_extract(spark, str(tmp_path / "*.osm"))
    nodes = tables["node"].collect()
    assert sorted(r["id"] for r in nodes) == [1, 1, 2, 2, 3, 3, 4, 4]
    by_id = {r["id"]: r for r in nodes}
    assert by_id[1]["user"] == "a > b" and by_id[1]["version"] == 2 and not by_id[2]["visible"]
    assert by_id[3]["user"] == 'it is "c"' and by_id[4]["user"] == "up > there" and by_id[4]["lat"] == 50.8
    assert [tuple(t) for t in by_id[3]["tags"]] == [("name", "x > y / z"), ("note", '<node id="9"/> é')]
    assert sorted((r["id"], r["refs"]) for r in tables["way"].collect()) == [(5, [1, 3])] * 2 + [(6, [])] * 2
    [relation, other] = tables["relation"].collect()
    assert relation == other and [tuple(m) for m in relation["members"]] == [("way", 5, ""), ("node", 1, "guidepost")]


def test_unknown_kind(spark):
    with pytest.raises(ValueError):
        read_osm_xml(spark, "anywhere", "changeset")
