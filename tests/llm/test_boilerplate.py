"""Tests for boilerplate removal by per-site line frequency, checked against a pure Python reference."""

import random
from collections import Counter

import pytest

from boltgrid.llm.boilerplate import drop_site_boilerplate, visible_lines
from boltgrid.llm.queries import CORPUS_SCHEMAS, pages_without_boilerplate
from tests.llm.corpus import preserves_input_columns, is_jvm_only, table

PAGE_SCHEMA = "host string, text string"


def reference_remove_boilerplate(pages, max_ratio, min_pages):
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(str.strip, (text or "").split("\n"))) - {""}
    )

    def should_keep(host, line):
        count = line_counts[host, line.strip()]
        return not host or count < min_pages or count / page_counts[host] <= max_ratio

    return [
        text and "\n".join(line for line in text.split("\n") if should_keep(host, line))
        for host, text in pages
    ]


@pytest.mark.parametrize(("size", "options"), [(10, {"max_ratio": 0.3}), (300, {})])
def test_drops_only_lines_above_per_site_ratio(spark, size, options):
    big_site_pages = [
        ("big", f"own {n}" + "\n menu " * (n < 4) * 2 + "\nrare" * (n < 3))
        for n in range(size)
    ]
    pages = [
        *big_site_pages,
        *[("small", "menu")] * 2,
        *[(None, "menu"), ("", "menu")] * 3,
    ]
    result = drop_site_boilerplate(table(spark, pages, PAGE_SCHEMA), **options)
    rows = result.collect()
    assert Counter((row.clean_text, row.n_lines, row.n_dropped) for row in rows) == {
        **{(f"own {n}\nrare", 4, 2): 1 for n in range(3)},
        ("own 3", 3, 2): 1,
        **{(f"own {n}", 1, 0): 1 for n in range(4, size)},
        ("menu", 1, 0): 8,
    }
    assert preserves_input_columns(rows) and is_jvm_only(result)


def test_removes_rotating_boilerplate_and_keeps_articles_on_hot_host(spark, tmp_path):
    # Synthetic pages: each menu appears on 2.5% of them, each ad on 1.25% and each footer on 12.5%.
    def make_page(n, article):
        header = f'<nav><ul><li><a href="/">Menu {n % 40}</a></li></ul></nav><div class="ad">Offer {n % 80}</div>'
        return (
            n,
            f"https://hot.test/{n}",
            f"{header}<article>{article}</article><footer>Imprint {n % 8}</footer>",
        )

    articles = [
        *(f"Heading {n}\nStory {n}" for n in range(397)),
        *["A story printed three times"] * 3,
    ]
    pages = table(
        spark,
        [make_page(n, article) for n, article in enumerate(articles)],
        CORPUS_SCHEMAS["pages"],
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = pages_without_boilerplate(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(row.clean_text, row.n_dropped) for row in rows] == [
        (article, 3) for article in articles
    ]


def test_edge_case_pages_match_reference_when_hot_host_is_salted(without_broadcasts):
    rng = random.Random(1)
    lines = [*(f"line {n}" for n in range(40)), "", "  ", "line 1\r", "Line 1", "é"]
    pages = [
        (rng.choice("aaaabbcd"), "\n".join(rng.choices(lines, k=rng.randrange(30))))
        for _ in range(150)
    ]
    long_text = "\n".join(f"long {n}" for n in range(30_000))
    pages += [
        ("a", None),
        ("b", ""),
        *(("long", f"{long_text}\nlast {n}") for n in range(3)),
        pages[0],
    ]
    rows = drop_site_boilerplate(
        table(without_broadcasts, pages, PAGE_SCHEMA), 0.27, 2
    ).collect()
    assert Counter(((row.host, row.text), row.clean_text) for row in rows) == Counter(
        zip(pages, reference_remove_boilerplate(pages, 0.27, 2))
    )
    assert [(row.n_lines, row.n_dropped) for row in rows if row.text is None] == [
        (0, 0)
    ]


def test_supports_selecting_only_clean_text_from_very_long_pages(spark):
    menu = "\n".join(f"entry {n}" for n in range(100_000))
    cleaned = drop_site_boilerplate(
        table(spark, [("site", f"{menu}\nown {n}") for n in range(3)], PAGE_SCHEMA)
    )
    assert sorted(cleaned.select("clean_text").collect()) == [
        ("own 0",),
        ("own 1",),
        ("own 2",),
    ]


def test_visible_lines_strips_scripts_styles_and_markup(spark):
    html = '<!DOCTYPE html><SCRIPT>t="</p>"</script><ul><li><a href="/">Home</a></ul><!-- <p>x -->'
    html += "<p>1 < <b>2</b> &amp;lt;"
    pages = spark.createDataFrame(
        [(html,), ("<p>cut<style>p{",), ("",), (None,)], "html string"
    )
    assert [row[0] for row in pages.select(visible_lines("html")).collect()] == [
        "Home\n1 < 2 &lt;",
        "cut",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_site_boilerplate(table(spark, [], PAGE_SCHEMA)).collect() == []
