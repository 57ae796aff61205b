"""Value vectors for cleaning, parsing, validation and naming rules, each
run as a one-column DataFrame built here. The cells are examples for the tests;
date forms, fingerprints and numbered names are those that the rules prescribe."""

import pytest
from pyspark.sql import functions as F

from quire.functions import text
from quire.operators import fields as fd


def one(spark, rows, expr, schema="v string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_clean_cell(spark):
    cells = ["  two masts ", "the ship’s ‘log’", "\t\nfirst line\n", "a   wide  gap", "||deck| ", "hold|| ", None, " порт | "]
    assert one(spark, cells, text.clean_cell(F.col("v"))) == [
        "two masts", "the ship's 'log'", "first line", "a wide gap", "deck", "hold", None, "порт"]


def test_clean_cell_is_idempotent(spark):
    cells = ["| a |", "  “x”  y ", "|\n|z||", "a  |  b"]
    once = one(spark, cells, text.clean_cell(F.col("v")))
    assert one(spark, once, text.clean_cell(F.col("v"))) == once


def test_normalize_name_matches_pairs(spark):
    got = one(spark, ["foo", "Foo#~^.", "Lastname,Firstname", "Lastname, Firstname", "Σοφία  Ω"],
              text.normalize_name(F.col("v")))
    assert got[0] == got[1] and got[2] == got[3]
    assert got[4] == "σοφία ω"


def test_decode_geolocation_keeps_sign_and_zeros(spark):
    got = one(spark, ["\\+49.16667, -123.93333|+49.16667,-123.93333|nocomma|1.10,2.00"],
              fd.decode_geolocations(F.col("v"), 2))
    assert [(p["lat"], p["lng"]) for p in got[0]] == [("+49.16667", "-123.93333"), ("1.10", "2.00")]


def test_decode_links_default_title(spark):
    got = one(spark, ["http://a%%A|http://b|http://c%%|http://a%%A"], fd.decode_links(F.col("v")))
    assert [(x["uri"], x["title"]) for x in got[0]] == [("http://a", "A"), ("http://b", "http://b"),
                                                       ("http://c", "http://c")]


def test_decode_authority_missing_title(spark):
    got = one(spark, ["viaf%%http://v/1|lcsh%%http://l/2%%Title"], fd.decode_authority_links(F.col("v")))
    assert [tuple(x) for x in got[0]] == [("viaf", "http://v/1", ""), ("lcsh", "http://l/2", "Title")]


def test_typed_relation_keeps_colons_in_target(spark):
    got = one(spark, ["relators:pbl:London: Bar Press|bad:one"], fd.split_typed_relations(F.col("v")))
    assert [tuple(x) for x in got[0]] == [("relators:pbl", "London: Bar Press")]


def test_media_track_path_keeps_colons(spark):
    got = one(spark, ["Foo:subtitles:en:c:/path/to/file"], fd.decode_media_tracks(F.col("v")))
    assert got[0][0]["file_path"] == "c:/path/to/file"


def test_integers_dedupe_after_cast(spark):
    vals, bad = fd.decode_integers(F.col("v"))
    df = spark.createDataFrame([("05|5| 7 |n200|999-1000|-3",)], "v string")
    row = df.select(vals.alias("a"), bad.alias("b")).first()
    assert row["a"] == [5, 7, -3] and row["b"] == ["n200", "999-1000"]


def test_array_distinct_keeps_first_occurrence_order(spark):
    got = one(spark, ["c|a|c|b|a"], text.dedupe(text.split_parts(F.col("v"))))
    assert got[0] == ["c", "a", "b"]


def test_cap_keeps_first_values(spark):
    got = one(spark, ["a|a|b|c"], fd.cap(text.dedupe(text.split_parts(F.col("v"))), 2))
    assert got[0] == ["a", "b"]


def test_fingerprint_vector(spark):
    from quire.operators.prepare import fingerprint_rows
    df = spark.createDataFrame([("eijco87we ", "jjjclsle300sloww", "pppzzffr46wkkw", "", "5")], "a string, b string, "
                               "c string, d string, e string")
    assert fingerprint_rows(df, ["a", "b", "c", "d", "e"]).first()["fingerprint"] == "bda4013d3695a98cd56d4d2b6a66fb4c"
