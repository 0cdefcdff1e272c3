"""Text models on held-out rows, and URL verdicts against a plain search of the rules."""

import random
from urllib.parse import urlsplit

import numpy as np

from emporium.llm.quality import TERMS, QualityModel, train_quality
from emporium.llm.scoring import keep_documents, score_documents
from emporium.llm.toxicity import train_toxicity
from emporium.llm.url_filter import judge_urls


def made_up_texts(seed=1, count=240):
    """Invented texts: every third has an insult made up for the test, every fourth is shouted."""
    draw = random.Random(seed)
    words = [draw.choice("bcdfg") + draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(150)]
    rows = []
    for k in range(count):
        text = draw.choices([*words, "women", "men"], k=draw.randint(8, 60))
        if k % 3 == 0:
            text[draw.randrange(len(text))] = draw.choice(["zzgrobian", "zzlump"])
        rows.append((k, " ".join(text) if k % 4 else " ".join(w.upper() + "!!" for w in text), int(k % 3 == 0), int(k % 4 != 0), "s"))
    return rows


def test_models_on_held_out_rows(spark):
    data = spark.createDataFrame(made_up_texts(), "doc_id long, text string, toxic int, quality int, score string")
    docs, labels = data.select("doc_id", "text", "score"), data.where("doc_id % 5 != 0").select("doc_id", "toxic", "quality")
    for name, model in (("toxic", train_toxicity(docs, labels)), ("quality", train_quality(docs, labels))):
        scored = score_documents(docs, model).join(data.select("doc_id", name), "doc_id").where("doc_id % 5 = 0").collect()
        assert sum((r.score >= 0.5) == r[name] for r in scored) >= 0.95 * len(scored)
        assert keep_documents(docs, model, low=0.5).columns == docs.columns
        odd = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
        assert all(0 <= r.score <= 1 for r in score_documents(odd, model).collect())
        assert score_documents(odd.limit(0), model).count() == 0


def test_vote_equals_a_plain_search():
    draw = np.random.default_rng(5)
    voters, counts = draw.poisson(0.3, (60, TERMS)), draw.poisson(0.3, (25, TERMS))
    empty = QualityModel(draw.random(TERMS), draw.standard_normal((TERMS, 6)), np.zeros((0, 6)), np.zeros(0), 7)
    model = QualityModel(empty.rarity, empty.projection, empty.project(voters), draw.integers(0, 2, 60).astype(float), 7)
    for got, one in zip(model.vote(counts), counts):
        vector = (np.log1p(one) * model.rarity) @ model.projection
        cosines = [float(vector @ other / np.sqrt(vector @ vector) / np.sqrt(other @ other)) for other in model.vectors]
        near = sorted(range(60), key=lambda k: -cosines[k])[:7]
        weights = [max(cosines[k], 1e-6) ** 8 for k in near]
        assert abs(got - sum(w * model.labels[k] for w, k in zip(weights, near)) / sum(weights)) < 1e-9


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, 7)], "doc_id long, toxic int, quality int")
    assert [score_documents(docs, m).first().score for m in (train_toxicity(docs, labels), train_quality(docs, labels))] == [0.5, 0.5]


def test_longest_rule_wins(spark):
    rules = [("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x"), ("allow", "org/fr/")]
    urls = ["http://A.net/en/1", "https://b.a.net/en/xy?q#f", "http://xa.net/en/", "http://net", "http://net/", "ftp://c.org/fr/?a", "c.org/fr/",
            "http://c.org/FR/", None, "http://a.net?/en/", "http://É.Org/fr/z", "http://a.com/http://b.net/"]
    html = '<a href="http://bad.net/x">made up for the test</a>'
    pages = spark.createDataFrame([(k, u, html, "v") for k, u in enumerate(urls * 2)], "page_id long, url string, html string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for row in found:
        url = urls[row.page_id % len(urls)] or ""
        parts = urlsplit(url) if "://" in url else urlsplit("")
        host, path = parts.netloc.translate(lower), parts.path
        fits = [(len(r), r, v) for v, r in rules
                if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_trust_and_distrust_settle(spark):
    """In a ring of hosts both fall by the damping with each link and come round again."""
    size, blocked = 12, 7
    pages = spark.createDataFrame([(k, f"http://h{k}.com/", f'<a href="http://h{(k + 1) % size}.com/">made up for the test</a>')
                                   for k in range(size)], "page_id long, url string, html string")
    found = judge_urls(pages, [("allow", "h0.com/"), ("block", f"h{blocked}.com/")]).collect()
    assert len(found) == size
    for row in found:
        trust, distrust = (0.15 * 0.85 ** links / (1 - 0.85 ** size) for links in (row.page_id, (blocked - row.page_id) % size))
        assert abs(row.trust - trust) < 0.01 / size and abs(row.distrust - distrust) < 0.01 / size
        suspect = distrust > 1 / size and distrust > trust
        assert row.verdict == ("block" if suspect or row.page_id == blocked else "allow")
