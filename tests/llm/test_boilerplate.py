"""Test that boilerplate removal drops only lines that are frequent within their own site."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.boilerplate import drop_boilerplate, extract_host
from tests.llm.support import assert_native_plan
from tests.support import frame, collect_sorted_rows

PAGE_SCHEMA = "doc_id bigint, site string, text string"


@pytest.mark.parametrize("paths", ["broadcast", "no_broadcasts"])
def test_line_frequency_is_computed_per_site(spark, request, paths):
    if paths == "no_broadcasts":
        request.getfixturevalue(paths)
    cases = [
        ("a", "menu\none\n\nhalf\nmenu", "one\n\nhalf", 2),
        ("a", " menu\r\ntwo\n\nhalf", "two\n\nhalf", 1),
        ("a", "half\n\nmenu\n", "half\n\n", 1),
        ("a", "menu", "", 1),
        ("a", "Menu\necho\necho\necho\necho\n", "Menu\necho\necho\necho\necho\n", 0),
        ("a", None, None, 0),
        ("tiny", "menu\nsame", "menu\nsame", 0),
        ("tiny", "menu\nsame", "menu\nsame", 0),
        (None, "footer\nmenu", "menu", 1),
        (None, "three\nfooter", "three", 1),
        (None, "footer", "", 1),
        (None, "", "", 0),
    ]
    pages_df = frame(
        spark, PAGE_SCHEMA, [(id_, *case[:2]) for id_, case in enumerate(cases)]
    )
    cleaned_df = drop_boilerplate(pages_df, "site", max_ratio=0.5)
    assert collect_sorted_rows(cleaned_df) == [
        (id_, case[0], *case[2:]) for id_, case in enumerate(cases)
    ]
    assert_native_plan(cleaned_df)


def test_preserves_duplicate_rows_and_extra_columns(spark, no_broadcasts):
    rows = [(1, "a", "menu\none")] * 2 + [
        (1, "a", "one\nmenu"),
        (None, "a", "menu\ntwo"),
    ]
    extra_cols = {
        name: F.lit(7) for name in ("line", "salt", "boilerplate_site", "dropped_lines")
    }
    pages_df = frame(spark, PAGE_SCHEMA, rows).withColumns(extra_cols)
    cleaned_df = drop_boilerplate(pages_df, "site")
    assert cleaned_df.columns == pages_df.columns
    assert (
        collect_sorted_rows(cleaned_df)
        == [(None, "a", "two", 7, 7, 7, 1)] + [(1, "a", "one", 7, 7, 7, 1)] * 3
    )


def test_drops_only_lines_above_default_frequency_threshold(spark):
    prefixes = ["advert\n"] * 5 + ["proverb\n"] * 4 + [""] * 391
    rows = [(id_, "a", f"{line}own {id_}") for id_, line in enumerate(prefixes)]
    cleaned_rows = collect_sorted_rows(
        drop_boilerplate(frame(spark, PAGE_SCHEMA, rows), "site"), "doc_id", "text"
    )
    assert dict(cleaned_rows) == {
        id_: text.removeprefix("advert\n") for id_, _, text in rows
    }


def test_identical_texts_count_as_one_page(spark):
    texts = ["one", "two"] + ["story\nits end"] * 400
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(id_, "a", f"menu\n{text}") for id_, text in enumerate(texts)],
    )
    cleaned_rows = collect_sorted_rows(
        drop_boilerplate(pages_df, "site"), "doc_id", "text", "dropped_lines"
    )
    assert sorted(cleaned_rows) == [(id_, text, 1) for id_, text in enumerate(texts)]


def test_very_long_pages_are_fully_cleaned(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(30_000))
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [(id_, "a", f"{boilerplate}\nown {id_}") for id_ in range(3)],
    )
    cleaned_rows = collect_sorted_rows(
        drop_boilerplate(pages_df, "site"), "text", "dropped_lines"
    )
    assert cleaned_rows == [(f"own {id_}", 30_000) for id_ in range(3)]


def test_extracts_host_from_url(spark):
    hosts_by_url = {
        "https://WWW.Shop.example/a?b=//c": "shop.example",
        "http://name@shop.example:8080#top": "shop.example",
        "//shop.example": "shop.example",
        "http://[::1]:80/": "[::1]",
        "no url": None,
        None: None,
    }
    pages_df = frame(
        spark, PAGE_SCHEMA, [(1, url, f"menu\n{url}") for url in hosts_by_url]
    )
    assert (
        dict(pages_df.select("site", extract_host(F.col("site"))).collect())
        == hosts_by_url
    )
    assert (
        drop_boilerplate(pages_df, extract_host(F.col("site")))
        .filter("text = site")
        .count()
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(frame(spark, PAGE_SCHEMA, []), "site").collect() == []
