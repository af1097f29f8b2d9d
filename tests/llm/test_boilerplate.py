from pyspark.sql.functions import lit, try_parse_url

from claimtrail.llm import queries, sql
from claimtrail.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    run_sql,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "doc_id long, source string, text string")
    )


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "a", "menu\none\n\nmenu\nhalf"),
        (2, "a", "menu\ntwo\n\nhalf"),
        (3, "a", "menu"),
        (4, "a", "Menu\nown\nown\nown\n\n"),
        (5, "b", "menu\nfive"),
        (6, None, "footer\nsix"),
        (None, None, "seven\nfooter"),
        (None, None, "footer\neight"),
    ]
    result = remove_boilerplate(
        create_pages_df(spark, rows), max_ratio=0.5, min_pages=2
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert sorted((row.text, row.n_lines, row.n_dropped) for row in result) == [
        ("", 1, 1),
        ("Menu\nown\nown\nown\n\n", 6, 0),
        ("eight", 2, 1),
        ("menu\nfive", 2, 0),
        ("one\n\nhalf", 5, 2),
        ("seven", 2, 1),
        ("six", 2, 1),
        ("two\n\nhalf", 4, 1),
    ]


def test_accepts_host_parsed_from_url_and_counts_duplicate_rows_as_pages(spark):
    rows = [(1, "http://a.example/1", "menu\nx")] * 2 + [
        (2, "https://a.example/2", "menu\ny"),
        (3, "no url", "menu"),
    ]
    result_df = remove_boilerplate(
        create_pages_df(spark, rows), host=try_parse_url("source", lit("HOST"))
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (3, "menu"),
    ]


def test_preserves_edge_case_texts_and_handles_long_pages_in_linear_time(spark):
    long_page = "\n".join(f"line {number}" for number in range(60_000))
    edge_case_rows = [
        (doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_rows = [
        (doc_id, "long", f"{long_page}\nend {doc_id}") for doc_id in (100, 101, 102)
    ]
    result = dict(
        collect_sorted_rows(
            remove_boilerplate(create_pages_df(spark, edge_case_rows + long_rows)),
            "doc_id",
            "text",
        )
    )
    assert result == {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        100: "end 100",
        101: "end 101",
        102: "end 102",
    }


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark):
    result_df = remove_boilerplate(create_pages_df(spark, []))
    assert result_df.isEmpty()
    single_page_df = create_pages_df(spark, [(1, "a", "b")])
    plans = get_executed_plan(
        find_boilerplate_lines(single_page_df)
    ) + get_executed_plan(remove_boilerplate(single_page_df))
    assert "Python" not in plans and "InArrow" not in plans


def test_line_dedup_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.LINE_DEDUP_SQL)
    assert_same_rows(
        collect_sorted_rows(queries.line_dedup(spark, sample_dir)), expected
    )
    assert any(row[3] for row in expected)
