"""Main text of web pages from a tree-structured graphical model.

Each block element of a page is a node that is either article or not.  A
node's own evidence comes from its tag, its class and id words, its length and
its share of link text; potentials between parent and child say how the two
go together.  Sum-product messages up and down the tree give every node's
marginal, and the text of nodes that are more likely article than not is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.page_samples import labelled_page
from ridgeline.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|button|textarea)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|</?[a-zA-Z][^>]*\Z", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre "
                           "section table ul".split())


class Page:
    """Block elements in page order, each with its parent, and the runs of text between block tags."""

    def __init__(self, source: str):
        self.tags, self.attributes, self.parents = ["page"], [""], [0]
        self.letters, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self._open, self._run, self._links = [0], [], 0
        at = 0
        for token in _TOKEN.finditer(source):
            self._add(source[at:token.start()])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4])
        self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if text:
            self._run.append(text)
            self.letters[self._open[-1]] += len(text)
            if self._links:
                self.linked[self._open[-1]] += len(text)

    def _flush(self) -> None:
        if self._run:
            text = _SPACE.sub(" ", html.unescape("".join(self._run))).strip()
            if text:
                self.texts.append((self._open[-1], text))
            self._run = []

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._links = 0 if closing else 1
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        self._flush()
        if closing:
            for i in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[i]] == tag:
                    del self._open[i:]
                    break
            return
        closes = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        while self.tags[self._open[-1]] in closes:
            self._open.pop()
        self.parents.append(self._open[-1])
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.letters.append(0)
        self.linked.append(0)

    def evidence(self) -> list[list[str]]:
        """Names of the observations at each node."""
        letters, linked = self.letters[:], self.linked[:]
        for i in range(len(self.tags) - 1, 0, -1):
            letters[self.parents[i]] += letters[i]
            linked[self.parents[i]] += linked[i]
        out = []
        for i, tag in enumerate(self.tags):
            seen = [f"tag {tag}", f"length {int(log1p(letters[i]) / 1.5)}", f"links {4 * linked[i] // max(letters[i], 1)}"]
            for found in _NAMES.findall(self.attributes[i]) if self.attributes[i] else ():
                words = re.split(r"[^a-z]+", "".join(found).lower())
                seen += [f"name {w}" for w in words if w]
            out.append(seen)
        return out


class ContentModel:
    """Weights of observations and parent-child potentials, learned from labelled pages."""

    def __init__(self, pages: list[str], rounds: int = 12):
        """Maximum likelihood: observed labels and label pairs against their marginals."""
        self.weights: dict[str, float] = {}
        self.edges = [[1.0, 1.0], [1.0, 1.0]]
        potentials = [[0.0, 0.0], [0.0, 0.0]]
        rows = []
        for source in pages:
            page = Page(source)
            rows.append((page.evidence(), page.parents, [int(i == 0 or "data-content" in a) for i, a in enumerate(page.attributes)]))
        for turn in range(rounds):
            rate = 0.2 / (1 + 0.5 * turn)
            for seen, parents, labels in rows:
                chances, pairs = self._pass_messages(seen, parents)
                slopes = [[0.0, 0.0], [0.0, 0.0]]
                for i, names in enumerate(seen):
                    step = rate * (labels[i] - chances[i])
                    for name in names:
                        self.weights[name] = self.weights.get(name, 0.0) * (1 - 1e-3 * rate) + step
                    if i:
                        slopes[labels[parents[i]]][labels[i]] += 1
                        for p in (0, 1):
                            for k in (0, 1):
                                slopes[p][k] -= pairs[i][p][k]
                for p in (0, 1):
                    for k in (0, 1):
                        potentials[p][k] = max(-5.0, min(5.0, potentials[p][k] + 0.2 * rate * slopes[p][k]))
                        self.edges[p][k] = exp(potentials[p][k])

    def _pass_messages(self, seen: list[list[str]], parents: list[int]) -> tuple[list[float], list]:
        """Each node's chance to be article and its joint chances with its parent.

        Messages go from the leaves to the root and back.
        """
        (e00, e01), (e10, e11) = self.edges
        below = []
        for names in seen:
            chance = 1 / (1 + exp(-max(-12.0, min(12.0, sum(self.weights.get(s, 0.0) for s in names)))))
            below.append([1 - chance, chance])
        n = len(below)
        up = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            no, yes = below[i]
            to_no, to_yes = e00 * no + e01 * yes, e10 * no + e11 * yes
            total = to_no + to_yes
            up[i] = to_no / total, to_yes / total
            parent = below[parents[i]]
            no, yes = parent[0] * up[i][0], parent[1] * up[i][1]
            parent[0], parent[1] = no / (no + yes), yes / (no + yes)
        chances = [below[0][1]] * n
        pairs: list = [None] * n
        for i in range(1, n):
            parent = chances[parents[i]]
            no, yes = (1 - parent) / up[i][0], parent / up[i][1]
            joint = ((no * e00 * below[i][0], no * e01 * below[i][1]), (yes * e10 * below[i][0], yes * e11 * below[i][1]))
            total = sum(map(sum, joint))
            pairs[i] = [[x / total for x in row] for row in joint]
            chances[i] = pairs[i][0][1] + pairs[i][1][1]
        return chances, pairs

    def marginals(self, page: Page) -> list[float]:
        return self._pass_messages(page.evidence(), page.parents)[0]

    def main_text(self, source: str | None) -> str:
        if not source:
            return ""
        page = Page(source)
        chances = self.marginals(page)
        return " ".join(text for node, text in page.texts if chances[node] >= 0.5)


@cache
def content_model(pages: int = 600) -> ContentModel:
    return ContentModel([labelled_page(seed) for seed in range(pages)])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space, and blocks are joined in page
    order by one space.  NULL and empty pages give an empty text; cut-off tags
    are dropped, and repeated rows are all returned.
    """
    shared = pages.sparkSession.sparkContext.broadcast(content_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [shared.value.main_text(h.as_py()) for h in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def run_main_text(spark: SparkSession, base: str) -> DataFrame:
    return extract_main_text(read_table(spark, base, "pages"))
