"""Ranked search, main text and manifest against brute-force versions, on small rows made up for the tests."""

import hashlib
import html
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prospectlens.llm import lexical_search, main_text, merkle_manifest
from prospectlens.llm.labelled_pages import labelled_pages
from prospectlens.llm.page_tree import PageTree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "the The of and river stone cloud seven green walk été ÉTÉ x1 12".split()


def lower_ascii(text):
    return "".join(x.lower() if "A" <= x <= "Z" else x for x in text)


def ranked(docs, items, top):
    """Every document scored for every item."""
    docs = [(i, Counter(x), len(x)) for i, x in ((i, TERM.findall(lower_ascii(text or ""))) for i, text in docs) if x]
    count, length = len(docs), sum(n for _, _, n in docs)
    having = Counter(term for _, terms, _ in docs for term in terms)
    rows = []
    for item, text in items:
        found = []
        for doc, terms, n in docs:
            m = 75 + 25 * n * count // length
            score = sum(repeats * math.floor(1000 * math.log((2 * count + 2) / (2 * having[x] + 1))) * (10**9 * terms[x] // (1000 * terms[x] + 12 * m))
                        for x, repeats in Counter(TERM.findall(lower_ascii(text))).items() if x in terms)
            if score > 0:
                found.append((-score, doc is not None, doc, score))
        rows += [(item, rank, doc, score) for rank, (_, _, doc, score) in enumerate(sorted(found, key=lambda x: x[:2] + (x[2] or 0,))[:top], 1)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_search_finds_what_scoring_all_documents_finds(spark, seed):
    made = random.Random(seed)
    docs = [(i, "-".join(made.choices(WORDS, weights=range(1, len(WORDS) + 1), k=made.randint(0, 40)))) for i in range(700)]
    docs += [(3, docs[5][1]), (5, docs[5][1]), (None, "river river"), (701, None), (702, ""), (703, "stone " * 30_000), (704, "\n;")]
    items = [(1, "The river, the stone"), (2, "cloud"), (3, ""), (5, "unseen words"), (6, " ".join(WORDS * 3)), (7, "été ÉTÉ")]
    rows = spark.createDataFrame([(*x, 0, "clash") for x in docs], "doc_id long, text string, score long, terms string").repartition(3)
    asked = spark.createDataFrame([*items, (2, "cloud"), (4, None)], "item_id long, text string")
    found = lexical_search.best_documents(rows, asked, top=7).collect()
    assert sorted(tuple(x)[:2] + (x["score"],) for x in found) == sorted((i, rank, score) for i, rank, _, score in ranked(docs, items, 7))
    assert Counter((x["item_id"], x["doc_id"]) for x in found) == Counter((i, doc) for i, _, doc, _ in ranked(docs, items, 7))


def test_range_maxima_bound_and_split_small_shards():
    """The search through intervals of one document each equals sorting all scores."""
    import numpy as np

    made = np.random.default_rng(1)
    terms = [np.sort(made.choice(30, made.integers(0, 12), replace=False)) for _ in range(300)]
    starts = np.concatenate(([0], np.cumsum([len(x) for x in terms])))
    impacts = made.integers(1, 50, starts[-1])
    shard = lexical_search.Shard(starts, np.concatenate(terms), impacts, 30)
    kept, lexical_search.SCORED_WHOLE = lexical_search.SCORED_WHOLE, 1
    try:
        for _ in range(50):
            wanted = made.choice(30, made.integers(1, 10), replace=False)
            weights = made.integers(0, 9, len(wanted))
            worth = dict(zip(wanted.tolist(), weights.tolist()))
            scores = [sum(worth.get(int(t), 0) * int(v) for t, v in zip(terms[i], impacts[starts[i]:])) for i in range(300)]
            assert shard.search(wanted, weights, 5, 1) == [(s, i) for s, i in sorted(((s, i) for i, s in enumerate(scores) if s > 0), key=lambda x: (-x[0], x[1]))[:5]]
    finally:
        lexical_search.SCORED_WHOLE = kept


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_labels_of_unseen_pages_are_found():
    model, pages = main_text.standard_model(), [PageTree(x) for x in labelled_pages(240, seed=99)]
    right = total = 0
    chances = iter(model.chances(pages))
    for page in pages:
        for label, tag in zip(main_text.labels_of(page), page.tag):
            chance = next(chances)
            if not tag:
                right, total = right + ((chance >= 0.5) == label), total + 1
    assert right / total > 0.94


def test_messages_give_exact_marginals():
    """Marginals of a small tree equal sums over all labellings."""
    import itertools

    import numpy as np

    page = PageTree("<div>a<p>b</p></div><p>c")
    forest, made = main_text.Forest([page]), np.random.default_rng(3)
    evidence, potentials = made.normal(size=len(page.parent)), made.normal(size=(3, 2, 2))
    weight = {}
    for labels in itertools.product((0, 1), repeat=len(page.parent)):
        weight[labels] = math.exp(sum(x * y for x, y in zip(evidence, labels)) + sum(potentials[forest.kind[i], labels[page.parent[i]], labels[i]] for i in range(1, len(labels))))
    expected = [sum(w for labels, w in weight.items() if labels[i]) / sum(weight.values()) for i in range(len(page.parent))]
    assert np.allclose(forest.marginals(evidence, potentials)[0], expected)


def test_main_text_of_odd_pages(spark):
    long = "Many words follow here, all of them made up. " * 3000
    pages = {None: "", "": "", "<": "", "<p>": "",
             f'<nav><a href="/">Menu</a></nav><article><h1>Tea &amp; &lt;b&gt;</h1><p>One\n two&nbsp;<b>th</b>ree.<br>Four.<p>{long}</p><script>"</p>"</script></article><footer>&copy; x': f"Tea & <b>\nOne two three. Four.\n{long.strip()}",
             "<article><h1>Er</h1><p>A sentence stays here.</p><!-- <p>gone</p> --><form><p>Give your address.</p></form>"
             '<div class="comments"><p>I like this very much.</p></div></article>': "Er\nA sentence stays here.",
             "<div>" * 2000 + "<p>Deep down there is a sentence." + "</div>" * 1000: None, '<a "' * 20_000: None, "<!--" * 20_000: "", "<p>&#0;&bad;</p><script>" * 9: None}
    rows = spark.createDataFrame([(i, page, "clash") for i, page in enumerate(pages)] * 2, "page_id long, html string, text string")
    found = main_text.extract_main_text(rows).collect()
    assert len(found) == 2 * len(pages)
    for row in found:
        wanted = [*pages.values()][row["page_id"]]
        assert row["n_chars"] == len(row["text"]) and (wanted is None or row["text"] == wanted)
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_articles_of_the_pages_table(spark, sf_small):
    """These pages mark their article, so its text can be cut out directly."""
    def article(page):
        inside = re.search(r"<article>(.*?)</article>", page, re.S)[1]
        return "\n".join(x for x in (" ".join(html.unescape(re.sub("</?b>", "", x)).split()) for x in re.split(r"</?(?:p|h1|br)>", inside)) if x)

    pages = {x["page_id"]: x["html"] for x in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    assert {x["page_id"]: x["text"] for x in main_text.page_main_texts(spark, sf_small).collect()} == {i: article(x) for i, x in pages.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(rows, change):
    """Digest, subroot, root, proof and folded root of each row, from whole trees."""
    def leaf(row):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
        return levels

    sources = sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {source: sorted((x for x in rows if x[1] == source), key=lambda x: (x[0] is not None, x[0] or 0, leaf(x))) for source in sources}
    trees = {source: tree([leaf(x) for x in members[source]]) for source in sources}
    top = tree([trees[x][-1][0] for x in sources]) if rows else []
    for k, source in enumerate(sources):
        for i, row in enumerate(members[source]):
            node, siblings = leaf(change(row)), ""
            for levels, at in ((trees[source], i), (top, k)):
                for level in levels[:-1]:
                    first = at - at % 16
                    left, right = "".join(level[first:at]), "".join(level[at + 1:first + 16])
                    node, siblings, at = sha(left + node + right), siblings + left + right, at // 16
            yield row[0], trees[source][0][i], trees[source][-1][0], top[-1][0], sha(siblings), node, node == top[-1][0]


@pytest.mark.parametrize("sizes", [[], [1], [2, 1], [17, 256, 257, 1], [5000, 3], [1] * 40])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(n, f"s{source}é" if source else None, None if n % 7 == 0 else "en", n, None if n % 11 == 0 else f"Text {n % 50}") for source, size in enumerate(sizes) for n in range(size)]
    rows += [(None, "s0é", None, None, "")] * 2 + [(0, None, "en", 1, "x")] * 2 if len(sizes) > 1 else []
    table = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    changed = F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle_manifest.check_rows(table, {"text": changed}).collect()
    change = lambda x: (*x[:4], x[4].lower() if x[4] and x[3] is not None and x[3] % 3 == 0 else x[4])
    assert Counter(map(tuple, found)) == Counter(proofs(rows, change))
