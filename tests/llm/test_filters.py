"""Tests for URL reputation, quality filtering and boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderlens.llm import priors, queries, urls
from orderlens.llm.host_quality import drop_low_quality, evaluate_quality
from orderlens.llm.site_lines import drop_site_boilerplate, extract_visible_text
from orderlens.llm.url_reputation import evaluate_urls, label_page_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    pages,
    generate_text,
    load_sample_texts,
    read_table_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
OUTCOMES_SCHEMA = "page_id long, bad boolean"


@pytest.mark.parametrize("strength", [5, 30])
def test_estimate_recovers_prior_strength(spark, strength):
    rng = np.random.default_rng(1)
    trials = rng.integers(1, 200, 3_000)
    failures = rng.binomial(
        trials, rng.beta(0.2 * strength, 0.8 * strength, len(trials))
    )
    groups_df = spark.createDataFrame(
        zip(trials.tolist(), failures.tolist()), "trials long, failures long"
    )
    assert priors.estimate_prior_strength(groups_df) == pytest.approx(
        strength, rel=0.15
    )


def test_posterior_lower_bound_approximates_beta_quantile(spark):
    for alpha, beta in [(5, 15), (40, 10), (300, 300)]:
        bound = priors.posterior_lower_bound(
            lit(alpha / (alpha + beta)), lit(alpha + beta), 0.95
        )
        quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05
        )
        assert spark.range(1).select(bound).first()[0] == pytest.approx(
            quantile, abs=0.02
        )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.org": ("example.org", "org"),
        "user@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hosts_df = spark.createDataFrame([(host,) for host in expected], "host string")
    actual = hosts_df.select(
        "host",
        urls.extract_registered_domain(col("host")),
        urls.extract_public_suffix(col("host")),
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_domain_extraction_uses_public_suffix_list(spark, tmp_path):
    path = tmp_path / "suffixes.dat"
    path.write_text(
        "// a.example\n\nuk\ngov.uk x\nma.us\nk12.ma.us\n*.kobe.jp\n!city.kobe.jp\n公司.cn\n",
        "utf-8",
    )
    expected = {
        "www.a.gov.uk:80": ("a.gov.uk", "gov.uk"),
        "www.notgov.uk": ("notgov.uk", "uk"),
        "www.a.k12.ma.us": ("a.k12.ma.us", "k12.ma.us"),
        "www.a.b.kobe.jp": ("a.b.kobe.jp", "b.kobe.jp"),
        "www.city.kobe.jp": ("city.kobe.jp", "kobe.jp"),
        "kobe.jp": ("kobe.jp", "jp"),
        "www.a.公司.cn": ("a.公司.cn", "公司.cn"),
        "www.a.xn--55qx5d.cn": ("a.xn--55qx5d.cn", "xn--55qx5d.cn"),
        "www.a.example": ("a.example", "example"),
    }
    host_col = col("host")
    rules = urls.read_suffix_list(spark, str(path))
    hosts_df = spark.createDataFrame([(name,) for name in expected], "host string")
    actual = hosts_df.select(
        host_col,
        urls.extract_registered_domain(host_col, rules),
        urls.extract_public_suffix(host_col, rules),
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_unseen_host_inherits_domain_reputation_under_listed_suffix(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: twelve sites under one suffix. The first is spam and has a host whose only page is good.
    sites = [(site, host) for site in range(12) for host in range(4) for _ in range(15)]
    rows = [
        (
            i,
            f"http://h{host}.site{site}.com.mx/",
            "buy it now " * 30 if (i % 15 > 0) == (site == 0) else generate_text(i, 40),
        )
        for i, (site, host) in enumerate(sites)
    ]
    pages_df = pages(
        spark, [*rows, (-1, "http://new.site0.com.mx/", generate_text(0, 40))]
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "suffixes.dat").write_text("mx\ncom.mx\n")
    monkeypatch.setenv("PUBLIC_SUFFIX_LIST", str(tmp_path / "suffixes.dat"))
    blocked = (
        queries.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()
    )
    assert {row.page_id for row in blocked} == {-1, *range(60)}


def test_url_rules_handle_edge_cases(spark):
    expected = {
        None: ("", "", None, "allow"),
        "no scheme/de/": ("", "", None, "allow"),
        "HTTP://Blog.EXAMPLE.org/es/1?x#y": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\n://x#/": ("É.com", "/de/\n://x", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com/DE/"
        + "x" * 100_000: ("a.com", "/DE/" + "x" * 100_000, None, "allow"),
    }
    rows = [*enumerate(expected), (0, None), (None, None)]
    outcomes_df = spark.createDataFrame(
        [(0, None), (None, True), (99, True)], OUTCOMES_SCHEMA
    )
    actual = evaluate_urls(pages(spark, rows), outcomes_df, queries.URL_RULES).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )
    assert evaluate_urls(pages(spark, []), outcomes_df).collect() == []


def test_hosts_inherit_domain_reputation(spark):
    rng = random.Random(0)
    failure_rates = {
        f"h{host}.site{site}.example": 0.95 if site < 3 else 0.1
        for site in range(20)
        for host in range(5)
    }
    labelled = [
        (host, rng.random() < rate)
        for host, rate in failure_rates.items()
        for _ in range(20)
    ]
    labelled += [("unlucky.site9.example", True)] * 2 + [
        ("new.site0.example", None),
        ("new.site9.example", None),
    ]
    pages_df = pages(
        spark,
        [(page_id, f"http://{host}/") for page_id, (host, _) in enumerate(labelled)],
    )
    outcomes_df = spark.createDataFrame(
        [(page_id, is_bad) for page_id, (_, is_bad) in enumerate(labelled)],
        OUTCOMES_SCHEMA,
    )
    blocked = {
        row.host
        for row in evaluate_urls(pages_df, outcomes_df)
        .where("verdict = 'block'")
        .collect()
    }
    assert blocked == {host for host, rate in failure_rates.items() if rate > 0.5} | {
        "new.site0.example"
    }


def test_page_quality_labels_handle_edge_cases(spark):
    headline = generate_text(0, 12)
    good_html = f"<title>{headline}</title><script>{'#' * 500}</script><h1>{headline}</h1><p>{generate_text(1, 60)}</p>"
    expected = [
        (1, None, True),
        (2, "", True),
        (3, good_html, False),
        (3, good_html, False),
        (None, good_html, False),
    ]
    expected += [
        (4, f"<p>{generate_text(2, 60_000)}</p>", False),
        (5, "<p>buy it now</p>" * 40, True),
    ]
    actual = label_page_quality(
        pages(spark, [(page_id, None, html) for page_id, html, _ in expected])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, is_bad) for page_id, _, is_bad in expected
    )
    assert label_page_quality(pages(spark, [])).collect() == []


def test_blocks_spam_domain_without_external_labels(spark, tmp_path):
    sites = [
        (site, host, page_number)
        for site in range(12)
        for host in range(4)
        for page_number in range(15)
    ]
    is_spam = lambda site, page_number: (page_number > 0) == (site == 0)
    rows = [
        (
            i,
            f"http://h{host}.site{site}.example/",
            "buy it now " * 30 if is_spam(site, page_number) else generate_text(i, 40),
        )
        for i, (site, host, page_number) in enumerate(sites)
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    blocked = (
        queries.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()
    )
    assert {row.page_id for row in blocked} == {
        i for i, (site, _, _) in enumerate(sites) if site == 0
    }


def test_url_verdicts_match_reference_on_sample(spark, sample_dir):
    actual = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_dir).collect()
    }
    for page in read_table_rows(sample_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert actual.pop(page["page_id"])[1:5] == (
            host,
            path,
            *((rule.name, rule.verdict) if rule else (None, "allow")),
        )
    assert not actual


def expected_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_verdicts_match_reference_on_sample(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {i: row[1:7] for i, row in actual.items()} == {
        i: expected_quality_metrics(text)
        for i, text in load_sample_texts(sample_dir).items()
    }
    assert not any(row.base_failed and row.kept for row in actual.values())
    labelled = [
        (label["quality"], actual[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    assert all(row.kept or row.base_failed for quality, row in labelled if quality)
    assert np.mean([row.kept for quality, row in labelled if not quality]) < 0.1


def test_evaluate_quality_handles_edge_cases_without_python_udfs(
    odd_documents, no_documents
):
    quality_df = evaluate_quality(odd_documents)
    assert Counter(row[:7] for row in quality_df.collect()) == Counter(
        (i, *expected_quality_metrics(text or "")) for i, text, _ in EDGE_CASE_ROWS
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert evaluate_quality(no_documents).collect() == []


def test_symbol_filter_rejects_link_lists_and_keeps_prose(spark):
    # Synthetic data: link lists with a pipe every three or eight words, and prose with one symbol per ten words.
    link_lists = [
        " | ".join(generate_text(link, n_words) for link in range(12))
        for n_words in (3, 8)
    ]
    texts = [*link_lists, f"{generate_text(20, 18)} 5% R&D", generate_text(21, 40)]
    actual = evaluate_quality(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.reason for row in actual} == {
        0: "symbols",
        1: "symbols",
        2: None,
        3: None,
    }


def test_drops_good_documents_from_bad_hosts_but_not_from_small_sample_hosts(spark):
    hosts = {f"good{i}": (40, 3) for i in range(8)} | {
        "bad": (4, 60),
        None: (3, 60),
        "unlucky": (1, 2),
    }
    labelled = [
        (host, is_good)
        for host, (n_good, n_bad) in hosts.items()
        for is_good in [True] * n_good + [False] * n_bad
    ]
    rows = [
        (i, generate_text(i, 30) if is_good else "buy ### now ### " * 3, host)
        for i, (host, is_good) in enumerate(labelled)
    ]
    kept_counts = Counter(
        row.source for row in drop_low_quality(documents(spark, rows)).collect()
    )
    assert kept_counts == {
        host: n_good for host, (n_good, _) in hosts.items() if host not in ("bad", None)
    }


def expected_without_boilerplate(
    rows: list[tuple], max_share: float, min_pages: int
) -> Counter:
    pages_per_site = Counter(site for _, _, site in rows)
    get_line_keys = lambda text: [
        line.strip(" \t\v\f\r") for line in (text or "").split("\n")
    ]
    pages_per_line = Counter(
        (site, key) for _, text, site in rows for key in set(get_line_keys(text)) if key
    )
    boilerplate = {
        key
        for key, n_pages in pages_per_line.items()
        if n_pages >= min_pages and n_pages / pages_per_site[key[0]] > max_share
    }
    cleaned = Counter()
    for page_id, text, site in rows:
        lines = text.split("\n") if text else []
        kept_lines = [
            line
            for line, key in zip(lines, get_line_keys(text))
            if (site, key) not in boilerplate
        ]
        cleaned[
            page_id,
            site,
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return cleaned


def test_drops_lines_only_on_sites_where_they_are_frequent(spark, no_documents):
    rows = [
        (
            100 + i,
            f"menu \n\n{generate_text(i, 5)}\n menu\nfooter {i % 4}",
            "big" if i % 5 else None,
        )
        for i in range(40)
    ]
    rows += [
        (200 + i, "menu\nfooter 1" if i < 3 else generate_text(i, 5), "quoting")
        for i in range(30)
    ] + EDGE_CASE_ROWS
    actual = drop_site_boilerplate(
        documents(spark, rows), "doc_id", "source", max_share=0.1
    ).collect()
    assert Counter(map(tuple, actual)) == expected_without_boilerplate(rows, 0.1, 3)
    assert {row.source for row in actual if row.n_dropped} == {"big", None}
    assert drop_site_boilerplate(no_documents, "doc_id", "source").collect() == []


def test_drops_rotating_menus_and_footers_and_keeps_articles(spark, tmp_path):
    # Synthetic data: a large site where each menu and footer appears on 2 to 3% of pages, and a two-page site.
    articles = [
        generate_text(i, 12) + "\na rare quotation" * (i < 3) for i in range(400)
    ]
    rows = [
        (i, f"menu {i % 40}\n{text}\nfooter {i % 50}", "large.example")
        for i, text in enumerate(articles)
    ]
    rows += [(i, "menu 0\nour story", "small.example") for i in (400, 401)]
    expected = dict(enumerate([*articles, "menu 0\nour story", "menu 0\nour story"]))
    pages_df = pages(
        spark,
        [
            (i, f"http://{host}/{i}", text.replace("\n", "<br>"))
            for i, text, host in rows
        ],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.pages_without_boilerplate(spark, str(tmp_path)).collect()
    assert {row.page_id: row.text for row in actual} == expected
    actual_with_defaults = drop_site_boilerplate(
        documents(spark, rows), "doc_id", "source"
    ).collect()
    assert {row.doc_id: row.text for row in actual_with_defaults} == expected


def test_drops_all_boilerplate_lines_regardless_of_list_length(spark):
    lengths = [*range(1, 18), 63, 64, 65, 150_000]
    boilerplate = {
        length: "\n".join(f"line {i}" for i in range(length)) for length in lengths
    }
    rows = [
        (i, f"own {i}\n{text}\n\nend {i}", f"site{length}")
        for length, text in boilerplate.items()
        for i in range(3)
    ]
    actual = drop_site_boilerplate(documents(spark, rows), "doc_id", "source").collect()
    assert Counter((row.text, row.n_dropped) for row in actual) == Counter(
        (f"own {i}\n\nend {i}", length) for length in lengths for i in range(3)
    )


def test_extracts_visible_text(spark):
    html = '<!DOCTYPE html><style>p{}</style><SCRIPT>t="</p>"</script><ul><li><a href="/">Home</a></li></ul>'
    html += "<!-- <p> --><p>1 < 2 &amp;lt; <b>3</b><br>next</p><script>never closed"
    texts_df = pages(
        spark, [(1, None, html), (2, None, None), (3, None, "<p>" * 50_000)]
    ).select(extract_visible_text("html"))
    assert [re.sub("\n+", "\n", row[0]) for row in texts_df.collect()] == [
        "Home\n1 < 2 &lt; 3\nnext",
        "",
        "",
    ]


def test_html_entities_are_decoded_once(spark):
    html = "&copy; a &middot;&nbsp;&#233;&#x1F600; &amp;copy; AT&T &unknown; &#0; &#xD800; &#9999999999; &&lt"
    expected = "© a · é😀 &copy; AT&T &unknown; &#0; &#xD800; &#9999999999; &&lt"
    assert (
        pages(spark, [(1, None, html)]).select(extract_visible_text("html")).first()[0]
        == expected
    )


def test_boilerplate_removal_matches_reference_on_sample(spark, sample_dir):
    texts_df = spark.read.parquet(f"{sample_dir}/pages.parquet").select(
        "page_id", extract_visible_text("html"), urls.extract_host("url")
    )
    actual = queries.pages_without_boilerplate(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == expected_without_boilerplate(
        texts_df.collect(), 0.01, 3
    )
    assert (
        0
        < sum(row.n_dropped for row in actual)
        < sum(row.n_lines for row in actual) / 2
    )
