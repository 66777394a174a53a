"""Document numbering across many sites equals a plain sort of the same rows."""

from crawlmap import jobs
from crawlmap.plans.render import ordered_entries


def test_seq_matches_sorted_rows(spark, sf001):
    internal = jobs.build(spark, sf001).internal_entries()
    rows = internal.select("site_id", "section", "loc", "_rank", "_a1", "_a2", "_s", "_b1", "page_no").toPandas()
    rows = rows.sort_values(["site_id", "_rank", "_a1", "_a2", "_s", "_b1", "page_no"], na_position="first",
                            kind="stable")
    rows["seq"] = rows.groupby("site_id").cumcount() + 1
    expected = sorted(zip(rows["site_id"], rows["seq"], rows["section"], rows["loc"]))
    got = sorted((r["site_id"], r["seq"], r["section"], r["loc"])
                 for r in ordered_entries(internal).select("site_id", "seq", "section", "loc").collect())
    assert got == expected
