"""Mixing to target weights and the URL filter."""

import random
import re

import pytest
from pyspark.sql import functions as F

from streamlens.llm import mixing, queries, url_filter


def test_raking_meets_all_targets(spark, documents):
    docs = documents.select("doc_id", "text", "source", "lang")
    shares = spark.createDataFrame([("en", 0.4), ("fr", 0.3), ("de", 0.2), ("es", 0.1)], "value string, share double")
    cells = docs.select(*mixing._cell_columns(docs, None)).groupBy(*mixing.DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    targets = {"source": mixing.tempered_targets(cells, 0.5)["source"], "language": shares,
               "topic": mixing.tempered_targets(cells, 1.0)["topic"]}
    found = mixing.rake(cells, targets).cache()
    for name, target in targets.items():
        for value, share, weight in target.join(found.groupBy(F.col(name).alias("value")).agg(F.sum("weight")), "value").collect():
            assert weight == pytest.approx(share, rel=1e-3), (name, value)


def test_default_rates_equal_a_fit_by_hand(documents):
    rows = documents.select(*mixing._cell_columns(documents, None)).groupBy(*mixing.DIMENSIONS).agg(F.sum("tokens")).collect()
    weight = {tuple(r[:3]): float(r[3]) for r in rows if r[3]}
    total, want = sum(weight.values()), {}
    for cell, tokens in weight.items():
        for part in enumerate(cell):
            want[part] = want.get(part, 0) + tokens ** 0.9
    scale = total / sum(w ** 0.9 for w in weight.values())
    tokens = dict(weight)
    for _ in range(300):
        for d in range(3):
            now = {}
            for cell, w in weight.items():
                now[cell[d]] = now.get(cell[d], 0) + w
            weight = {cell: w * want[d, cell[d]] * scale / now[cell[d]] for cell, w in weight.items()}
    rates = {tuple(r[:3]): r.rate for r in mixing.cell_rates(documents).collect()}
    assert len({round(r / tokens[c] ** -0.1, 6) for c, r in rates.items() if c in tokens}) > 1  # tempering alone differs
    for cell, w in weight.items():
        assert rates[cell] == pytest.approx(w / tokens[cell], rel=5e-3), cell


def test_contradicting_targets_are_refused(spark):
    cells = spark.createDataFrame([("a", "x", 5), ("b", "y", 5)], "source string, language string, tokens long")
    target = lambda a, b, share: spark.createDataFrame([(a, share), (b, 1 - share)], "value string, share double")
    with pytest.raises(ValueError):
        mixing.rake(cells, {"source": target("a", "b", 0.9), "language": target("x", "y", 0.5)})


def test_a_source_that_alone_holds_its_language(documents):
    """One document made up for the test; the only one of its source and language."""
    row = documents.limit(1).withColumns({"doc_id": F.lit(10**9).cast("long"), "text": F.lit("one two three four five"),
                                          "source": F.lit("alone"), "lang": F.lit("xx")})
    found = mixing.mix(documents.unionByName(row)).where("source = 'alone'").collect()
    assert [r.language for r in found] == ["xx"] and found[0].probability > 0


def test_a_rare_cell_takes_nothing_from_the_others(documents):
    """The sample has the stated size, however small the rarest cell, here one
    document made up for the test."""
    row = documents.limit(1).withColumns({"doc_id": F.lit(10**9).cast("long"), "text": F.lit("one two three four five"),
                                          "source": F.lit("alone")})
    docs = documents.unionByName(row)
    found = mixing.mix(docs).collect()
    total = sum(r.tokens for r in found)
    assert sum(r.tokens * r.copies for r in found) == pytest.approx(total, rel=0.05)
    assert sum(r.drawn for r in found) > 0.9 * len(found)
    assert max(r.copies for r in found) > 1
    assert mixing.drawn_documents(docs).count() == sum(r.copies for r in found)


def test_draws_follow_probabilities(documents, odd_docs, no_docs):
    found = mixing.mix(documents).collect()
    assert len(found) == documents.count() and max(r.probability for r in found) == 1.0
    expected, drawn = sum(r.probability for r in found), sum(r.drawn for r in found)
    assert abs(expected - drawn) < 4 * sum(r.probability * (1 - r.probability) for r in found) ** 0.5 + 1
    kept = mixing.drawn_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.drawn}
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0


def test_main_paths_run_no_python(spark, documents, sf):
    for df in (mixing.mix(documents), queries.judged_urls(spark, sf)):
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString())


def plain_rule(host, path, rules):
    fits = [r for r in rules if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0]))
            and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def test_rules(spark, sf):
    urls = [r.url for r in spark.read.parquet(f"{sf}/pages.parquet").collect()]
    urls += [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?q=http://b.org/fr/", "http://net/", "http://a.net",
             "http://xnet/", "http://example.net/en", "http://q.org/fr/1#a", "x://É.org/fr/\n/2", "http://a.org?x/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "url string, good boolean")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, labels, queries.URL_RULES).collect()}
    for k, url in enumerate(urls):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        rule = plain_rule(host, path, queries.URL_RULES)
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == queries.URL_RULES.get(rule, "allow")


def plain_templates(paths, level=0, g=()):
    """Template of every path below a node of the tree; ``paths`` maps segments to (labels, good)."""
    if len(paths) == 1 or max(map(len, paths)) <= level:
        return {p: g + p[level:] for p in paths}
    branches = {}
    for p, n in paths.items():
        branches.setdefault(p[level] if level < len(p) else "", {})[p] = n
    labels, good = (sum(n[i] for n in paths.values()) for i in (0, 1))
    merged = {}
    for name, below in branches.items():
        l, k = (sum(n[i] for n in below.values()) for i in (0, 1))
        own, rest, both = (k + 1) / (l + 2), (good - k + 1) / (labels - l + 2), (good + 1) / (labels + 2)
        error = (both * (1 - both) * (1 / (l + 1) + 1 / (labels - l + 1))) ** 0.5
        keep = len(branches) == 1 or name == "" or (l >= 20 and abs(own - rest) > 3 * error)
        merged.setdefault(name if keep else "*", {}).update(below)
    return {p: t for to, below in merged.items() for p, t in plain_templates(below, level + 1, (*g, to)).items()}


def test_templates_of_paths_of_any_depth(spark):
    """Sites made up by the test, with paths of up to nine segments; bad pages
    lie below the segment 'bad' in the eighth."""
    rng = random.Random(5)
    urls = []
    for n in range(3000):
        path = [rng.choice(["a", "b", "7"]), "x", *(rng.choice("cd") for _ in range(rng.randrange(3))), "y", "y", "z"][:rng.randrange(9)]
        if n % 3 == 0:
            path = ["a", "b", "c", "d", "e", "f", "g", rng.choice(["bad", "fine", "good"]), str(n)]
        urls.append(f"http://{rng.choice(['one', 'two'])}.test/{'/'.join(path)}")
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls + urls[:5])], "page_id long, url string, host int")
    labels = pages.where("page_id % 2 = 0").select("url", (~F.contains("url", F.lit("/bad/"))).alias("good"))
    found = url_filter.judge_urls(pages, labels, {}).collect()
    assert len(found) == len(urls) + 5
    sites = {}
    split = lambda path: tuple(s for s in re.sub("[0-9]+", "#", path).split("/") if s)
    for r in found:
        counts = sites.setdefault(r.host, {}).setdefault(split(r.path), [0, 0])
        if r.page_id % 2 == 0:
            counts[0] += 1
            counts[1] += "/bad/" not in r.path
    expected = {host: plain_templates(paths) for host, paths in sites.items()}
    for r in found:
        assert r.template == "/".join([r.host, *(s for s in expected[r.host][split(r.path)] if s)])
    assert {r.verdict for r in found if "/bad/" in r.path} == {"block"}
    assert {r.verdict for r in found if "/bad/" not in r.path} == {"allow"}
    assert url_filter.judge_urls(pages.where("false"), labels, {}).count() == 0


def test_bad_branches_are_rejected(spark):
    """A site made up by the test: one of its sections holds bad pages only."""
    rows = [(i, f"http://site.test/{('news', 'blog', 'spam')[i % 3]}/{i}") for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = pages.where("page_id % 2 = 0").select("url", (~F.contains("url", F.lit("spam"))).alias("good"))
    found = url_filter.judge_urls(pages, labels, {}).collect()
    assert len(found) == 600
    assert all(r.verdict == ("block" if "spam" in r.path else "allow") for r in found)
