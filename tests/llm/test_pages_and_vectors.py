"""Page text and vector search on small inputs made up for the tests."""
import numpy as np
import pytest

from fleetlog.llm import pages, vectors


def test_article_without_furniture():
    html = """<!DOCTYPE html><head><title>no</title><script>var t="</p>";</script></head><body><nav><a href="/">Menu</a></nav>
    <div class="ad">Buy</div><article><h1>Big &amp; small</h1><p>One <b>bo</b>ld\n line<br>next<p>two<!-- x --><div class="comments">me!</div>
    <form>send</form></article><footer>&copy; us</footer>"""
    assert pages.read_lines(html) == (["Big & small", "One bold line", "next", "two"], [])


def test_template_lines_go_where_no_article_is_marked(spark):
    page = "<div>Site name</div><p>{}</p><p>All rights reserved</p>"
    rows = [(k, f"http://h.example/a/{k}", page.format(f"story {k}"), "x") for k in range(4)]
    rows += [(9, None, None, "x"), (10, "http://h.example/b", "<main>main text</main>", "x"), (11, "http://i.example/", "alone", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    got = {r.page_id: r.text for r in pages.extract_text(df).collect()}
    assert {got[k] for k in range(4)} <= {x for k in range(4) for x in (f"story {k}", f"Site name story {k} All rights reserved")}
    assert (got[9], got[10], got[11]) == ("", "main text", "alone")


def test_copies_of_a_page_are_not_its_template(spark):
    page = "<div>Site name</div><p>{}</p><p>All rights reserved</p>"
    urls = ["a?x=1", "a?x=2", "a?x=2", "b", "c", "c/mirror"]
    rows = [(k, f"http://h.example/{url}", page.format(f"story {url[0]}")) for k, url in enumerate(urls)]
    rows += [(k, "http://i.example/only", page.format("alone")) for k in (10, 11)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    outlines = spark.createDataFrame([(k, "h", url.split("?")[0], [1, ord(url[0]), 2]) for k, url in enumerate(urls)],
                                     "page long, host string, path string, lines array<long>")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert {r.page: r.shared for r in pages.template_lines(outlines).collect()} == {k: [0, 2] for k in range(6)}
        got = {r.page_id: r.text for r in pages.extract_text(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {**{k: f"story {url[0]}" for k, url in enumerate(urls)},
                   **dict.fromkeys((10, 11), "Site name alone All rights reserved")}


def test_every_page_is_compared_with_its_nearest_url(spark):
    teaser = "<article>Subscribe now</article>"
    page = "<nav>Menu</nav>{}<article><h1>Quoted title</h1><p>{}</p></article><footer>us</footer>"
    rows = [(1, f"http://h.example/a/{k:02}", page.format(teaser, f"story {k}")) for k in range(20)]  # one id for all
    rows += [(2, f"http://i.example/{k:02}", f"<div>Site name</div><p>text {k}</p>") for k in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.url: r.text for r in pages.extract_text(df).collect()}
    assert got == {**{url: f"Quoted title story {k}" for k, (_, url, _) in enumerate(rows[:20])},
                   **{url: f"text {k}" for k, (_, url, _) in enumerate(rows[20:])}}


def test_nearest_page_may_be_in_another_partition(spark):
    outlines = spark.createDataFrame([(k, "h", f"p/{k:02}", [1, 100 + k, 2]) for k in range(40)],
                                     "page long, host string, path string, lines array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {r.page: r.shared for r in pages.template_lines(outlines).collect()} == {k: [0, 2] for k in range(40)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_longest_common_subsequence():
    assert pages.shared_lines([1, 2, 3, 2, 5], [2, 3, 5, 1]) == [1, 2, 4]
    assert pages.shared_lines([], [1]) == []


@pytest.mark.parametrize(("groups", "size", "noise"), [(10, 60, 0.03), (5, 300, 0.03), (5, 300, 0.0)])
def test_large_groups_of_near_copies_are_found_whole(groups, size, noise):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(groups, 64)), size, axis=0) + rng.normal(size=(groups * size, 64)) * noise
    x = x[rng.permutation(len(x))]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, _ = vectors.range_search(x, vectors.pruned_neighbours(x), 0.98)
    assert len(a) == (x @ x.T >= 0.98).sum() - len(x) == groups * size * (size - 1)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    x = np.repeat(centres, 10, axis=0) + rng.normal(size=(600, 16)) * 0.05
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 1), (603, x[0].tolist(), None), (604, [], 1), (605, [1.0, None], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = vectors.near_vectors(df)
    got = {r.vec_id: r for r in links.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(600) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    found = sum(got[k].n_links for k in range(600))
    assert all(got[k].n_links <= near[k].sum() for k in range(600)) and found >= 0.9 * near.sum()
    assert all(got[k].n_links == 0 and got[k].component_id == k for k in range(600, 606))
    assert vectors.audit_recall(df, links, every=7) >= 0.9
    assert vectors.near_vectors(df.limit(0)).count() == 0
