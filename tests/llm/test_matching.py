"""Decontamination, licences and URL rules against plain loops."""

from tabforge.llm.decontamination import contamination
from tabforge.llm.licenses import evaluate, license_scan
from tabforge.llm.url_filter import Rule, judge_urls
from tests.llm.samples import ODD_TEXTS, documents, letter_words, made_up_text


def test_contamination_matches_every_window(spark):
    items = [made_up_text(500, 40), made_up_text(501, 13), "Short item here", "one", None, "...", made_up_text(500, 40)]
    passage = items[0].split()
    texts = [*ODD_TEXTS, f"{made_up_text(1)} {' '.join(passage[5:25]).upper()}, {made_up_text(2)}", " ".join(passage[:12]),
             made_up_text(501, 13), f"a short ITEM here {made_up_text(3, 200)}", items[0] + " " + items[0]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in contamination(documents(spark, texts), bench).collect()}
    windows = {}
    for item, text in enumerate(items):
        words = letter_words(text)
        size = min(13, len(words))
        for at in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item))
    for i, text in enumerate(texts):
        words, hit, found = letter_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found))
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert contamination(documents(spark, texts), bench.limit(0)).where("n_hit > 0").count() == 0


def test_licence_expressions():
    both = evaluate("(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND MPL-2.0 -->")
    assert both.labels == {"mit", "gpl", "mpl"} and both.freedom == 0.7
    assert evaluate("GPL-3.0-only OR MIT AND CC-BY-NC-4.0").freedom == 0.4
    assert [evaluate(x) for x in ("", "MIT OR", "(MIT", "AND MIT")] == [None] * 4


def test_licence_notices_and_tags(spark):
    texts = [*ODD_TEXTS, "Released under the MIT License. Again: UNDER-THE MIT license!", "undermine under the mitt license",
             "# SPDX-License-Identifier: Apache-2.0 OR GPL-3.0-only\ncode", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r for r in license_scan(documents(spark, texts)).collect()}
    first = got[10]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (2, 1, 6, "mit")
    assert (got[11].n_base, got[11].first_word, got[11].labels) == (0, None, "")
    assert got[12].labels == "apache-2,gpl" and got[12].base_labels == "" and got[12].score == 1.0
    assert got[13].labels == "cc-by-nc" and all(got[i].n_words == len(letter_words(t)) for i, t in enumerate(texts))


def test_longest_rule_wins(spark):
    rules = [Rule("com", "/", False), Rule("bad.com", "/x/", True), Rule("www.bad.com", "/x/", False), Rule("org", "/no", True)]
    wanted = {None: ("", "", None, "allow"), "bad.com/x/": ("", "", None, "allow"), "http://BAD.com/x/1?q#f": ("bad.com", "/x/1", "bad.com/x/", "block"),
              "http://www.bad.com/x/": ("www.bad.com", "/x/", "www.bad.com/x/", "allow"), "http://notbad.com/x/": ("notbad.com", "/x/", "com/", "allow"),
              "https://a.org?no": ("a.org", "", None, "allow"), "https://a.b.org/nothing": ("a.b.org", "/nothing", "org/no", "block"), "http://": ("", "", None, "allow")}
    wanted |= {f"http://host{i}.net/{i}": (f"host{i}.net", f"/{i}", None, "allow") for i in range(300)}
    df = spark.createDataFrame([(i, url) for i, url in enumerate(wanted)] * 2, "page_id long, url string")
    got = judge_urls(df, rules).collect()
    assert len(got) == 2 * len(wanted)
    assert all(tuple(r)[1:] == list(wanted.values())[r.page_id] for r in got)
    assert judge_urls(df.limit(0), rules).count() == 0 and judge_urls(df, []).where("verdict = 'block'").count() == 0
