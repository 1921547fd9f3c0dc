"""Test URL verdicts against brute-force rule matching. All URLs are synthetic."""

import random
import re
import runpy

import duckdb
import pyarrow.parquet as pq

from tastelab.frames import create_local_dataframe
from tastelab.llm import queries, urls
from tastelab.llm.queries_sql import URL_VERDICTS_SQL
from tastelab.llm.urls import apply_url_rules
from tests.comparing import assert_rows_equal
from tests.llm.made_up import CONFLICTING_COLUMNS, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string")
    )


def judge(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def assert_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect().register(
        "pages", pq.read_table(f"{data_dir}/pages.parquet")
    )
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir),
        connection.execute(URL_VERDICTS_SQL).fetchall(),
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_reference_sql(spark, small_dir)


def test_query_runs_from_command_line(spark, tiny_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "verdicts")
    monkeypatch.setattr(
        "sys.argv", ["", "url_verdicts", "--data-dir", tiny_dir, "--save", output_path]
    )
    runpy.run_module("tastelab.llm", run_name="__main__")
    assert_rows_equal(
        spark.read.parquet(output_path), queries.url_verdicts(spark, tiny_dir).collect()
    )


def test_example_urls_get_expected_verdicts(spark, folder_with):
    long_host = "a." * 20_000 + "com"
    cases = [
        (
            "https://M.Example.ORG/es/1?q#f",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("x://com/de/?u=http://a.org/", "com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (f"http://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    data_dir = folder_with(
        pages=pages(spark, [(n, case[0]) for n, case in cases_with_ids])
    )
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir),
        [(n, *case[1:]) for n, case in cases_with_ids],
    )
    assert_matches_reference_sql(spark, data_dir)


def test_handles_prefix_collisions_tied_rules_and_host_skew(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(urls, "PREFIX_BYTES", 1)
    rng = random.Random(8)

    def make_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "cde"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(2 * max_labels)))

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    rows = [
        (n, "http://" + ("".join(make_host_and_path(4)) if n % 3 else "a.b/x"))
        for n in range(900)
    ]
    verdicts_df = apply_url_rules(
        pages(spark, rows), create_local_dataframe(spark, rules, RULES_SCHEMA)
    )
    assert_rows_equal(
        verdicts_df,
        [(n, url, *CONFLICTING_COLUMNS, *judge(url, rules)) for n, url in rows],
    )


def test_handles_edge_case_rules_and_empty_inputs(spark):
    pages_df = pages(spark, [(1, "http://a.net")])
    edge_case_rules = [("NET", None, "allow"), (None, "", "block"), ("a.net", "", None)]
    rules_df = create_local_dataframe(spark, edge_case_rules, RULES_SCHEMA)
    verdicts_df = apply_url_rules(pages_df, rules_df, "block")
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [("net", "allow")])
    reapplied_df = apply_url_rules(verdicts_df, rules_df.limit(0), "block")
    assert reapplied_df.columns == verdicts_df.columns
    assert_rows_equal(reapplied_df.select("rule", "verdict"), [(None, "block")])
    assert apply_url_rules(pages(spark, []), rules_df).isEmpty()
