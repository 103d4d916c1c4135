"""Page text, web archives and mixing on small made-up tables."""

import hashlib

from pyspark.sql import functions as F

from tabforge.llm import warc
from tabforge.llm.mixing import mix
from tabforge.llm.wrappers import extract_text
from tests.llm.samples import documents, made_up_text


def _page(i):
    body = "".join(f"<p>{made_up_text(10 * i + k, 20)} &amp; more</p>" for k in range(i % 4 + 1))
    return (f"<html><head><title>t</title></head><body><div class='menu'>Home {i}</div><div id=main><h1>Title {i}</h1>{body}</div>"
            f"<div class='comments'><p>reader {i} {made_up_text(i, 90)}</p></div><footer>about {i}</footer></body></html>")


def test_main_text_without_side_elements(spark):
    rows = [(i, f"http://host{i % 2}.org/{i}", _page(i)) for i in range(20)]
    rows += [(20, None, None), (21, "http://host0.org/", ""), (22, "http://alone.org/", "no markup &lt;here&gt;\n at  all"),
             (23, "http://host1.org/odd", "<div>" * 5000 + "deep" + "<p>open <b>end"), (24, "http://host1.org/odd", "a < b <!-- never closed")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert got[i].split("\n") == [f"Title {i}", *[f"{made_up_text(10 * i + k, 20)} & more" for k in range(i % 4 + 1)]]
    assert [got[i] for i in range(20, 25)] == ["", "", "no markup <here> at all", "deep\nopen end", "a < b"]


def test_parts_beside_the_longest_block_stay(spark):
    def page(i):
        lead = f"<section><p>Lead {i}</p></section>" if i % 3 == 0 else ""
        return (f"<html><body><nav>Home {i}</nav><article><h1>Title {i}</h1>{lead}<div class='body'><p>{made_up_text(i, 200)}</p></div>"
                f"<p>End {i}</p></article></body></html>")

    rows = [(i, f"http://nested.org/{i}", page(i)) for i in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert got[i].split("\n") == [f"Title {i}", *[f"Lead {i}"] * (i % 3 == 0), made_up_text(i, 200), f"End {i}"]


def test_repeated_notices_go_and_named_layouts_stay(spark):
    def page(i, layout):
        return (f"<html><body class='has-sidebar {'odd' if i % 2 else 'even'}'><div class='{layout}'><h1>Title {i}</h1><p>All rights reserved.</p>"
                f"<p>{made_up_text(i, 60)}</p>Share this page<p>Written by <b>Author {i}</b></p></div><div class='sidebar'>Latest {i}</div></body></html>")

    rows = [(i, f"http://plain.org/{i}", page(i, "text")) for i in range(10)]
    rows += [(i, f"http://layout.org/{i}", page(i, "with-sidebar")) for i in range(10, 20)]
    rows += [(20, "http://single.org/", page(20, "with-sidebar"))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert got[i].split("\n") == [f"Title {i}", made_up_text(i, 60), f"Written by Author {i}"]
    assert got[20].split("\n") == ["Title 20", "All rights reserved.", made_up_text(20, 60), "Share this page", "Written by Author 20"]


def test_forms_headings_and_deep_menus(spark):
    def in_form(i):
        return (f"<body><form id='aspnetForm'><div class='menu'>Home {i}</div><div><h1>Title {i}</h1><p>{made_up_text(i, 60)}</p></div></form>"
                f"<form class='find'>Find {i}</form></body>")

    def with_headings(i):
        return (f"<body><article><h1>Title {i}</h1><h2 id='related-work'>Related work {i}</h2><p>{made_up_text(i, 60)}</p>"
                f"<h2>Summary</h2><p>End {i}</p></article></body>")

    def deep(i):
        return f"<body>{'<div>' * 90}<nav>Home {i}</nav><p>{made_up_text(i, 60)}</p>{'</div>' * 90}</body>"

    kinds = [(in_form, lambda i: [f"Title {i}", made_up_text(i, 60)]), (deep, lambda i: [made_up_text(i, 60)]),
             (with_headings, lambda i: [f"Title {i}", f"Related work {i}", made_up_text(i, 60), "Summary", f"End {i}"])]
    rows = [(10 * k + i, f"http://host{k}.org/{i}", page(i)) for k, (page, _) in enumerate(kinds) for i in range(10)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, (_, want) in enumerate(kinds):
        assert [got[10 * k + i].split("\n") for i in range(10)] == [want(i) for i in range(10)]


def test_every_archive_has_its_own_task(spark):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(id, 50) AS html").repartition(12)
    archives = warc.write_archives(pages)
    index = warc.normalise_archives(spark, archives)
    n = index.select("archive").distinct().count()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    assert n == files.count() > 1 and index.count() == 400
    assert files.repartition(n, "path").rdd.getNumPartitions() == n


def test_archives_come_back_whole(spark):
    big = "é\r\n\r\nWARC/1.1 " * 100
    rows = [(3, "http://a/ b\r\nX: y", big), (1, None, big), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (1, None, big),
            (6, "u", "x" * 3_000_000)]
    folder = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = warc.read_records(warc.normalise_archives(spark, folder)).collect()
    assert len(got) == len(rows)
    found = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    size = len(big.encode())
    assert found == sorted([("3", "revisit", "1", size), ("1", "response", None, size), ("1", "response", None, size), ("", "revisit", "1", size),
                            ("2", "response", None, 5), ("4", "response", None, 5), ("5", "response", None, 0), ("6", "response", None, 3_000_000)])
    texts = {r.record_id: r.payload for r in got if r.payload is not None}
    assert texts["1"] == big.encode() and texts["2"] == b"small"
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() for r in got if r.payload is not None)


def test_rates_reach_the_targets(spark):
    texts = [made_up_text(i, 50, "ka lo mi" if i % 5 else "zu sch ung") for i in range(200)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, "left" if i % 5 else "right") for i in range(0, 200, 2)] + [(None, "left")], "doc_id long, domain string")
    mixed = mix(docs, labels, {"left": 0.5, "right": 0.5})
    assert mixed.count() == 202 and mixed.where("rate < 0").count() == 0 and set(docs.columns) < set(mixed.columns)
    sums = mixed.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in (0, 1)), F.sum("tokens")).first()
    assert abs(sums[0] / sums[2] - 0.5) < 1e-3 and abs(sums[1] / sums[2] - 0.5) < 1e-3
    assert {r.rate for r in mix(docs, labels.limit(0), {"left": 1.0}).collect()} == {1.0}
    assert mix(docs.limit(0), labels, {"left": 1.0, "right": 1.0}).count() == 0
