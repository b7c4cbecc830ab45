"""Table-level feature operators, reshaping helpers and the paged data source."""

import json
import os
from tidewater.operators import relational as rel
from tidewater.sources.paged_api import ingest_paged_api


def test_unpivot_keeps_nulls_and_types(spark):
    df = spark.createDataFrame([(1, True, None), (2, False, "b"), (3, None, "c")], "id int, flag boolean, seg string")
    out = rel.unpivot(df, ["id"])
    assert out.count() == 6
    assert dict(out.dtypes)["value"] == "string"
    assert sorted((r["id"], r["field_name"], r["value"]) for r in out.collect() if r["id"] == 1) == \
        [(1, "flag", "true"), (1, "seg", None)]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("", " ", None)], "a string, b string, c string")
    assert tuple(rel.blank_to_null(df).first()) == (None, " ", None)


def test_paged_source_reads_until_empty_page(spark, scratch):
    # made-up feed for the test: two dates, pages of two records, then an empty page
    def fetch(day, page):
        if page > 2:
            return []
        return [{"client": f"{day}-{page}-{i}", "price": i} for i in range(2)]

    rows = ingest_paged_api(spark, ["2022-08-09", "2022-08-10"], fetch, os.path.join(scratch, "raw"))
    got = rows.collect()
    assert len(got) == 8
    assert {r["sale_date"] for r in got} == {"2022-08-09", "2022-08-10"}
    assert json.loads(got[0]["record"])["price"] in (0, 1)
    stored = spark.read.text(os.path.join(scratch, "raw"))
    assert stored.count() == 8
