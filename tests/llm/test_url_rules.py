import os

import duckdb

from tripcast.llm.url_rules import PAGE_RULES_SQL, judge_urls, page_verdicts


def verdicts(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table).collect()}


def test_rules(spark):
    got = verdicts(spark, [
        (1, "https://A.Example.NET/en/x?y#z", ""), (2, "http://example.net/EN/", None), (3, "net", None), (4, None, None),
        (5, "http://x.example.com/de/1", ""), (6, "http://myexample.com/de/1", ""), (7, "http://net", ""), (8, "x://a.org?/fr/", ""),
        (9, "http://a.org/fr/://", ""), (10, "://", "")])
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/EN/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("x.example.com", "/de/1", "example.com/de/", "block"),
        6: ("myexample.com", "/de/1", None, "allow"), 7: ("net", "", None, "allow"), 8: ("a.org", "", None, "allow"),
        9: ("a.org", "/fr/://", "org/fr/", "allow"), 10: ("", "", None, "allow")}


def test_aliases_take_over_decisions(spark):
    canonical = '<head><link href="{}" rel="canonical"></head>'.format
    redirect = "<META http-equiv=refresh content='0; url={}'>".format
    got = verdicts(spark, [
        (1, "http://a.com/1", canonical("https://b.com/2#top")), (2, "http://b.com/2", redirect("http://bad.net/3")),
        (3, "http://c.com/1", redirect("//d.com/4")), (4, "http://d.com/4", canonical("http://e.net/5")),
        (5, "https://d.com/4#x", canonical("http://f.org/fr/6")), (6, "http://g.com/7", canonical("/8")), (7, "http://g.com/8", "canonical"),
        (8, "http://bad.net/3", canonical("http://f.org/fr/9"))])
    assert [got[i][3] for i in range(1, 9)] == ["allow", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    blocked = verdicts(spark, [(1, "http://a.com/1", canonical("https://b.com/2")), (2, "http://b.com/2", redirect("http://bad.net/3"))])
    assert [blocked[i][3] for i in (1, 2)] == ["block", "block"]


def test_relative_targets_and_empty_paths_lead_to_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    blocked = canonical("http://bad.net/")
    got = verdicts(spark, [
        (1, "http://a.com/x/1", canonical("index.html")), (2, "http://a.com/x/index.html", blocked),
        (3, "http://b.com/x/y/1?q#z", canonical("../fr/./2")), (4, "http://b.com/x/fr/2", blocked),
        (5, "http://c.com/x", canonical("?id=3&u=http://f.com/")), (6, "http://c.com/x?id=3&u=http://f.com/", blocked),
        (7, "http://d.com", ""), (8, "http://d.com/", blocked), (9, "http://e.com", canonical("sub/..")), (10, "http://e.com/", blocked),
        (11, "http://g.com/1", canonical("#top")), (12, "http://g.com/2", canonical("mailto:x")), (13, "http://g.com/", blocked)])
    assert [got[i][3] for i in range(1, 14)] == ["block"] * 10 + ["allow"] * 2 + ["block"]


def test_table_equals_sql_and_empty_table_is_empty(spark, tables_mid):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(tables_mid, 'pages.parquet')}')")
    got = sorted(map(tuple, page_verdicts(spark, tables_mid).collect()))
    assert got == sorted(con.execute(PAGE_RULES_SQL).fetchall())
    assert verdicts(spark, []) == {}
