"""Properties over generated values: decoding undoes encoding for values
free of delimiters, and replace-mode updates are idempotent.

Each Hypothesis example is a whole batch of rows, so one Spark job checks
many generated values at once."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import changes as ch
from quire.operators import fields as fd

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))

# Text without the subdelimiter, the '%%' and ':' separators, and without
# outer white space (cells are stripped when decoded).
piece = st.text(alphabet=st.characters(blacklist_characters="|%:,\\", blacklist_categories=("Cs", "Zs", "Cc")),
                min_size=1, max_size=8)


def _dedupe(values):
    out = []
    for v in values:
        if v not in out:
            out.append(v)
    return out


@SETTINGS
@given(st.lists(st.lists(st.tuples(piece, piece), min_size=1, max_size=4), min_size=1, max_size=20))
def test_links_round_trip(spark, batch):
    rows = [(i, [{"uri": u, "title": t} for u, t in values]) for i, values in enumerate(batch)]
    df = spark.createDataFrame(rows, "k int, links array<struct<uri:string,title:string>>")
    back = df.select("k", fd.decode_links(fd.encode_links("links")).alias("links")).collect()
    got = {r.k: [(x.uri, x.title) for x in r.links] for r in back}
    assert got == {i: _dedupe(values) for i, values in enumerate(batch)}


@SETTINGS
@given(st.lists(st.lists(st.tuples(piece, piece, piece), min_size=1, max_size=4), min_size=1, max_size=20))
def test_authority_links_round_trip(spark, batch):
    rows = [(i, [{"source": s, "uri": u, "title": t} for s, u, t in values]) for i, values in enumerate(batch)]
    df = spark.createDataFrame(rows, "k int, a array<struct<source:string,uri:string,title:string>>")
    back = df.select("k", fd.decode_authority_links(fd.encode_authority_links("a")).alias("a")).collect()
    got = {r.k: [(x.source, x.uri, x.title) for x in r.a] for r in back}
    assert got == {i: _dedupe(values) for i, values in enumerate(batch)}


@SETTINGS
@given(st.lists(st.lists(st.tuples(piece, piece), min_size=1, max_size=4), min_size=1, max_size=20))
def test_geolocations_round_trip(spark, batch):
    rows = [(i, [{"lat": a, "lng": b} for a, b in values]) for i, values in enumerate(batch)]
    df = spark.createDataFrame(rows, "k int, g array<struct<lat:string,lng:string>>")
    back = df.select("k", fd.decode_geolocations(fd.encode_geolocations("g")).alias("g")).collect()
    got = {r.k: [(x.lat, x.lng) for x in r.g] for r in back}
    assert got == {i: _dedupe(values) for i, values in enumerate(batch)}


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=5),
                min_size=1, max_size=20))
def test_integers_round_trip(spark, batch):
    rows = [(i, values) for i, values in enumerate(batch)]
    df = spark.createDataFrame(rows, "k int, v array<bigint>")
    values, invalid = fd.decode_integers(fd.encode_values("v"))
    back = df.select("k", values.alias("v"), invalid.alias("bad")).collect()
    assert {r.k: list(r.v) for r in back} == {i: _dedupe(v) for i, v in enumerate(batch)}
    assert all(r.bad == [] for r in back)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), piece), st.one_of(st.none(), piece),
                          st.sampled_from([None, "", "1", "0", "true", "FALSE", "maybe"])),
                min_size=1, max_size=25))
def test_replace_update_is_idempotent(spark, updates):
    # made-up nodes and update rows for this property
    nodes = spark.createDataFrame(
        [(n, f"title {n}", [f"id-{n}"], True, [101]) for n in range(1, 6)],
        "node_id long, title string, field_identifier array<string>, status boolean, field_subject array<long>")
    nodes = nodes.withColumn("revision_log", F.lit(None).cast("string"))
    terms = spark.createDataFrame([(101, "subject", "Maps", None)], "term_id long, vocab string, name string, uri string")
    sheet = spark.createDataFrame(
        [("u.csv", i + 1, str(n), title, ident, pub, None, None) for i, (n, title, ident, pub) in enumerate(updates)],
        "sheet string, row_no long, node_id string, title string, field_identifier string, published string, "
        "field_subject string, revision_log string")
    cols = ["node_id", "title", "field_identifier", "status", "field_subject"]
    once = ch.update_replace(sheet, nodes, terms).output
    once_rows = sorted(tuple(r) for r in once.select(*cols).collect())
    applied = nodes.join(once.select(*cols), "node_id", "left_anti").unionByName(
        once.select(*cols, "revision_log"))
    twice = ch.update_replace(sheet, applied, terms).output
    assert sorted(tuple(r) for r in twice.select(*cols).collect()) == once_rows
