"""Checks of create sheets, alone and as one batch."""

from pyspark.sql import functions as F

from quire.operators import quality as q
from quire.plans import quality

CELLS = list(quality.CHECKED_COLUMNS[2:])


def sheet(spark, *rows):
    """Sheet rows from ``(sheet, row_no, cells)``; cells left out are NULL."""
    schema = "sheet string, row_no long, " + ", ".join(f"{c} string" for c in CELLS)
    return spark.createDataFrame([(s, n, *(cells.get(c) for c in CELLS)) for s, n, cells in rows], schema)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def reads(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_checks_of_several_fields_read_their_rows_once(spark):
    rows = sheet(spark,
                 ("a.csv", 1, {"langcode": "xx", "created": "2020-01-01", "field_weight": "3", "title": "long title"}),
                 ("a.csv", 2, {"langcode": " ", "created": "", "field_weight": "x", "field_subject": "p| |q|r"}),
                 ("a.csv", 3, {"field_related_link": "ftp://a|https://b", "field_authority": "|viaf%%http://c|lc%%d"}),
                 ("a.csv", 4, {}))
    base = q.check_base_fields(rows)
    limits = q.check_limits(rows, 5, {"field_subject": 2, "field_coordinates": 1})
    links = q.check_links(rows, ["viaf"])
    assert found(base) == [("a.csv", 1, "created", "2020-01-01"), ("a.csv", 1, "langcode", "xx"),
                           ("a.csv", 2, "field_weight", "x")]
    assert found(limits) == [("a.csv", 1, "title", 10), ("a.csv", 2, "field_subject", 3)]
    assert found(links) == [("a.csv", 3, "field_authority", 3, "lc%%d"), ("a.csv", 3, "field_related_link", 1, "ftp://a")]
    assert [reads(df) for df in (base, limits, links)] == [1, 1, 1]


def test_validation_summary_needs_no_second_look_at_the_sheets(spark, scratch):
    good, bad = {"id": "1", "title": "t"}, {"id": "2", "field_edtf_date": "soon", "field_weight": "x"}
    rows = sheet(spark, ("a.csv", 1, good), ("a.csv", 2, bad), ("a.csv", 2, bad), ("a.csv", 3, {"id": "#3", "langcode": "xx"}),
                 ("a.csv", 4, {"title": "no key"}), ("b.csv", 1, good), ("c.csv", 1, {"id": None}))
    rows.write.parquet(f"{scratch}/sheet_rows.parquet")
    spark.createDataFrame([], "term_id long, vocab string, name string, uri string").write.parquet(
        f"{scratch}/vocab_terms.parquet")
    spark.createDataFrame([("repository_item", "title", 255, 1, None)],
                          "bundle string, field_name string, max_length int, cardinality int, authority_sources array<string>"
                          ).write.parquet(f"{scratch}/field_specs.parquet")
    checked = quality.validate_sheets(spark, scratch)
    assert found(checked.summary) == [("a.csv", 2, 1, False), ("b.csv", 1, 0, True), ("c.csv", 0, 0, True)]
    assert found(checked.issues.groupBy("rule").agg(F.count("*"))) == [
        ("blank_key", 2), ("invalid_base_field", 2), ("invalid_edtf", 1)]
    assert not [f for f in checked.summary.inputFiles() if "sheet_rows" in f]
