"""The main text of web pages, told from menus, adverts and the like by a model over the page's tree.

Each block element and each run of text is a variable: main text or not.  Its tag, class names, length and links speak
for or against it, and potentials between parent and child carry that along the tree.  Messages
passed up from the leaves and down from the page give exact marginals.  The weights are those that make the
labels of labelled pages likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.llm.labelled_pages import labelled_pages
from prospectlens.llm.page_tree import PageTree

_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LABEL = re.compile(r"\s(main|other)\b")
#: Elements that may begin another part of the page; so may any with a name.  All others mostly follow their parent.
SECTIONS = frozenset("page html body main article section div aside nav header footer form fieldset dialog menu search td details".split())
#: Pages are worked on together in groups of about so many nodes.
GROUP_NODES = 50_000


@lru_cache(maxsize=20_000)
def element_cues(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element's tag and names say about it."""
    words = {word.lower().removesuffix("s") for names in _NAMED.findall(attributes) for word in _NAME_WORDS.findall(names)} if "=" in attributes else ()
    return f"<{tag}>", *(f"name {word}" for word in sorted(words))


def cues(tree: PageTree) -> Iterator[tuple[str, ...]]:
    """The cues of each node."""
    size, linked = [len(x) for x in tree.text], list(tree.linked)
    for i in range(len(size) - 1, 0, -1):
        size[tree.parent[i]] += size[i]
        linked[tree.parent[i]] += linked[i]
    for tag, attributes, text, length, links in zip(tree.tag, tree.attributes, tree.text, size, linked):
        kind = "block" if tag else "text"
        amount = f"{kind} of size {min(length.bit_length(), 9)}", f"{kind} linked {4 * links // max(length, 1)}"
        if tag:
            yield *amount, *element_cues(tag, attributes)
        else:
            yield *amount, "text ends a sentence" if text[-1] in ".!?…" else "text ends openly", "text has ©" if "©" in text else "text"


def kind_of(tag: str, attributes: str) -> int:
    """Which potentials tie a node to its parent: those of sections (0), of plain blocks (1) or of runs of text (2)."""
    if not tag:
        return 2
    return int(tag not in SECTIONS and len(element_cues(tag, attributes)) == 1)


class Forest:
    """The nodes of several trees by depth, for passing messages through all of them at once."""

    def __init__(self, trees: Sequence[PageTree]):
        starts = np.cumsum([0, *(len(x.parent) for x in trees)])
        self.parent = np.concatenate([np.array(x.parent) + start for x, start in zip(trees, starts)])
        self.kind = np.array([kind_of(*node) for x in trees for node in zip(x.tag, x.attributes)])
        depth = np.concatenate([x.depth for x in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:]

    def marginals(self, evidence: np.ndarray, potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's chance to be main text, and that of each pair of labels of its parent (rows) and itself.

        ``evidence`` is each node's log-odds; ``potentials`` has a table for each kind of node.
        """
        below = np.stack((np.zeros(len(evidence)), evidence), 1)
        upward = np.zeros_like(below)
        between = potentials[self.kind]
        for level in reversed(self.levels):
            joint = between[level] + below[level][:, None, :]
            upward[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(below, self.parent[level], upward[level])
        belief, pairs = below.copy(), np.zeros((len(evidence), 2, 2))
        for level in self.levels:
            joint = (belief[self.parent[level]] - upward[level])[:, :, None] + between[level]
            belief[level] += np.logaddexp(joint[:, 0], joint[:, 1])
            pairs[level] = joint + below[level][:, None, :]
        pairs = np.exp(pairs - pairs.max((1, 2), keepdims=True))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs / pairs.sum((1, 2), keepdims=True)


def labels_of(tree: PageTree) -> np.ndarray:
    """1 for the nodes marked as main text or inside one so marked, 0 for the others."""
    labels = np.zeros(len(tree.parent), int)
    for i in range(1, len(labels)):
        mark = _LABEL.search(tree.attributes[i])
        labels[i] = mark[1] == "main" if mark else labels[tree.parent[i]]
    return labels


class MainTextModel:
    """Weights of the cues and potentials between parent and child, fitted to labelled pages."""

    def __init__(self, pages: Sequence[str], steps: int = 200, penalty: float = 0.5):
        trees = [PageTree(x) for x in pages]
        self.number: dict[str, int] = {}
        found = [[self.number.setdefault(cue, len(self.number)) for cue in node] for tree in trees for node in cues(tree)]
        self.weights, self.potentials = np.zeros(len(self.number)), np.zeros((3, 2, 2))
        nodes, used = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
        forest, labels = Forest(trees), np.concatenate([labels_of(x) for x in trees])
        child = np.concatenate(forest.levels)
        wanted = np.zeros_like(self.potentials)
        np.add.at(wanted, (forest.kind[child], labels[forest.parent[child]], labels[child]), 1)
        moments = np.zeros((2, len(self.weights) + self.potentials.size))
        for step in range(1, steps + 1):
            chance, pairs = forest.marginals(np.bincount(nodes, self.weights[used], len(found)), self.potentials)
            expected = np.stack([pairs[child][forest.kind[child] == kind].sum(0) for kind in range(3)])
            slope = np.concatenate((np.bincount(used, (labels - chance)[nodes], len(self.weights)) - penalty * self.weights,
                                    (wanted - expected - penalty * self.potentials).ravel()))
            # Adam's steps: each weight moves by its own scale.
            moments[0] += 0.1 * (slope - moments[0])
            moments[1] += 0.01 * (slope ** 2 - moments[1])
            move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
            self.weights += move[:len(self.weights)]
            self.potentials += move[len(self.weights):].reshape(3, 2, 2)

    def chances(self, trees: Sequence[PageTree]) -> np.ndarray:
        """Each node's chance to be main text, for the nodes of all trees in turn."""
        weights, number = self.weights.tolist(), self.number
        evidence = [sum(weights[number[cue]] for cue in node if cue in number) for tree in trees for node in cues(tree)]
        return Forest(trees).marginals(np.array(evidence, float), self.potentials)[0]

    def main_texts(self, pages: Iterable[str]) -> Iterator[str]:
        """The main text of each page, its blocks one to a line."""
        group, size = [], 0
        for page in pages:
            group.append(PageTree(page))
            size += len(group[-1].parent)
            if size >= GROUP_NODES:
                yield from self._chosen(group)
                group, size = [], 0
        if group:
            yield from self._chosen(group)

    def _chosen(self, trees: list[PageTree]) -> Iterator[str]:
        chosen = iter((self.chances(trees) >= 0.5).tolist())
        for tree in trees:
            yield "\n".join([text for text, main in zip(tree.text, chosen) if main and text])


@lru_cache(maxsize=1)
def standard_model() -> MainTextModel:
    return MainTextModel(labelled_pages())


def extract_main_text(pages: DataFrame, html_col: str = "html", model: MainTextModel | None = None) -> DataFrame:
    """The columns of ``pages`` other than the markup, and text and n_chars: the page's main text and its length.

    Character references are decoded, white space within a block becomes one space, and blocks follow each other in
    page order, one to a line.  Null, empty and textless pages have an empty text; repeated rows stay repeated.
    Columns named text and n_chars are replaced.  An empty table gives no rows.
    """
    model = model or standard_model()

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(model.main_texts(x or "" for x in batch.column(html_place).to_pylist()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=names)

    kept = [x for x in pages.columns if x not in (html_col, "text", "n_chars")]
    rows = pages.select(*kept, html_col)
    html_place, places, names = len(kept), range(len(kept)), [*kept, "text", "n_chars"]
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(extract, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, as raw material for a text corpus."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
