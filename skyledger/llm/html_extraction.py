"""Main text of web pages by boosted trees over page elements.

A page is read into its block elements. Every element gets features of its own (tag, words of its
class, id and role), of its place (depth, siblings, ancestors) and of its subtree (text, link and
punctuation density). Boosted trees give the chance that an element holds main text. One pass
over the element tree then picks the most likely set in which no dropped element has a kept
descendant, so an article inside a rejected sidebar, or the reverse, cannot come out.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .boosted_trees import BoostedTrees
from .page_layouts import training_pages, without_names
from .text import add_columns

TRAINING_PAGES = 800
TRAINING_SEED = 11

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|[^<]++|<""", re.S)
# A tag whose quotes do not close, up to the next bracket.
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL = re.compile(r'data-main="([01])"')
SILENT = ("script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "select")
CLOSES = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in SILENT}
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
EMPTY = frozenset(("hr",))
# An opening tag ends an open element of these names, unless one of the second names lies between.
LISTS, TABLE = ("ul", "ol", "menu", "dir"), ("table",)
ENDS = {
    "li": (("li",), LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), TABLE), "th": (("td", "th"), TABLE), "tr": (("tr",), TABLE),
}
ENDS_NOT_P = frozenset(("button", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "html", "head", "body"))

# Groups of words in class, id and role that tell parts of a page, by how the word starts.
PART_WORDS = (
    ("nav", "menu", "breadcrumb", "pagin", "toc"), ("header", "masthead", "top", "brand", "logo"), ("footer", "copyright", "legal", "bottom"),
    ("side", "widget", "aside", "complementary", "tags", "tagcloud"), ("related", "recommend", "more", "popular", "latest", "trending"),
    ("advert", "ads", "sponsor", "promo", "banner", "commercial"), ("cookie", "consent", "notice", "alert", "popup", "modal", "overlay", "gdpr", "message", "warning"),
    ("comment", "discuss", "repl", "disqus", "respond", "reader"), ("form", "search", "login", "signup", "subscri", "newsletter", "contact", "register"),
    ("share", "social", "toolbar", "follow"), ("article", "post", "entry", "story", "content", "main", "text", "body", "page"),
)
TAG_GROUPS = (
    ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset", "button", "legend"), ("article",), ("main",), ("section",), ("div",), ("p", "pre", "blockquote"),
    ("h1",), ("h2", "h3", "h4", "h5", "h6"), ("li", "ul", "ol", "menu", "dl", "dt", "dd"), ("table", "tr", "td", "th", "tbody", "thead"), ("html", "body"), ("head",),
)
TAG_GROUP = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags}
FLAGS = len(PART_WORDS) + len(TAG_GROUPS)


@lru_cache(maxsize=1 << 16)
def _flags(tag: str, names: str) -> int:
    """Bits of the tag's group and of the page parts that ``names`` mention."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    bits = 1 << TAG_GROUP[tag] if tag in TAG_GROUP else 0
    for k, starts in enumerate(PART_WORDS):
        if any(w.startswith(starts) or w == "ad" and "ads" in starts for w in words):
            bits |= 1 << len(TAG_GROUPS) + k
    return bits


class Page:
    """The block elements of a page in order of their start, and its runs of text.

    ``parent`` and ``flags`` have an entry per element, ``runs`` has (element, text, characters in
    links) for every stretch of text that no block boundary interrupts. Broken markup costs no more
    time than sound markup of its length: a quote or element that never closes is looked for once.
    """

    def __init__(self, source: str):
        self.parent, self.flags, self.tags, self.labels, self.runs = [-1], [0], ["#page"], [None], []
        open_, buffer, linked, in_link, at = [0], [], 0, False, 0
        depths: dict[str, list[int]] = {}
        last_bracket, quotes_close, never_closed = source.rfind(">"), True, set()

        def flush():
            nonlocal buffer, linked
            if buffer:
                text = " ".join(html.unescape("".join(buffer)).split())
                if text:
                    self.runs.append((open_[-1], text, linked))
                buffer, linked = [], 0

        def close(names, limits=()):
            innermost = lambda tags: max((depths[t][-1] for t in tags if depths.get(t)), default=0)
            if (depth := innermost(names)) > innermost(limits):
                for element in open_[depth:]:
                    depths[self.tags[element]].pop()
                del open_[depth:]

        def read(at):
            """The next token, its parts if it is a tag, and whether it is text; where no tag can follow, text goes on to the end."""
            nonlocal quotes_close
            if at > last_bracket and not source.startswith("<!--", at):
                comment = source.find("<!--", at)
                return source[at : comment if comment >= 0 else len(source)], (None, None, None), True
            token = TOKEN.match(source, at) if quotes_close or source.startswith("<!", at) else BROKEN_TAG.match(source, at) or TOKEN.match(source, at)
            if token[0] == "<" and quotes_close and source[at + 1 : at + 3].lstrip("/")[:1].isalpha():
                quotes_close, token = False, BROKEN_TAG.match(source, at) or token
            return token[0], token.groups(), token[0][0] != "<" or token[0] == "<"

        while at < len(source):
            token, (ending, name, attributes), is_text = read(at)
            at += len(token)
            if name is None:
                if is_text:
                    buffer.append(token)
                    linked += len(token) * in_link
                continue
            name = name.lower()
            if name in CLOSES and not ending:
                empty = attributes.endswith("/")
                end = None if empty and (name == "svg" or name in never_closed) else CLOSES[name].search(source, at)
                if end is None:
                    never_closed.add(name)
                at = end.end() if end else at if empty else len(source)
            elif name == "a":
                in_link = not ending
            elif name == "br":
                buffer.append(" ")
            elif name in BLOCKS:
                flush()
                if ending:
                    close((name,))
                    continue
                if name in ENDS:
                    close(*ENDS[name])
                elif name not in ENDS_NOT_P:
                    close(("p",), ("table", "button"))
                names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))) if attributes else ""
                label = LABEL.search(attributes) if attributes else None
                self.parent.append(open_[-1])
                self.flags.append(_flags(name, names))
                self.tags.append(name)
                self.labels.append(label and label[1] == "1")
                if name not in EMPTY:
                    depths.setdefault(name, []).append(len(open_))
                    open_.append(len(self.parent) - 1)
        flush()

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.parent)
        own = np.zeros((n, 5))  # characters, characters in links, words, sentence marks, runs
        for element, text, linked in self.runs:
            own[element] += (len(text), min(linked, len(text)), text.count(" ") + 1, sum(map(text.count, ".,;!?")), 1)
        total, elements, children, depth, place = own.copy(), np.ones(n), np.zeros(n), np.zeros(n), np.zeros(n)
        above = list(self.flags)
        for k in range(1, n):
            parent = self.parent[k]
            above[k] |= above[parent]
            depth[k], place[k] = depth[parent] + 1, children[parent]
            children[parent] += 1
        for k in range(n - 1, 0, -1):
            total[self.parent[k]] += total[k]
            elements[self.parent[k]] += elements[k]
        up = np.array(self.parent).clip(0)
        chars, links, words, marks, runs = total.T
        bits = np.arange(FLAGS)
        return np.column_stack((
            np.array(self.flags)[:, None] >> bits & 1, np.array(above)[:, None] >> bits & 1,
            np.log1p(chars), links / np.maximum(chars, 1), marks / np.maximum(words, 1), chars / np.maximum(runs, 1), chars / np.maximum(elements, 1),
            own[:, 0] / np.maximum(chars, 1), chars / np.maximum(chars[up], 1), chars / max(chars[0], 1), depth, place, children[up], elements,
        ))

    def main_text(self, chance: np.ndarray) -> str:
        """Text of the most likely set of elements in which every kept element has a kept parent."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        no, yes = np.log(1 - chance), np.log(chance)
        for k in range(len(chance) - 1, 0, -1):
            no[self.parent[k]] += no[k]
            yes[self.parent[k]] += max(no[k], yes[k])
        keep = [True]
        for k in range(1, len(chance)):
            keep.append(keep[self.parent[k]] and bool(yes[k] > no[k]))
        return "\n".join(text for element, text, _ in self.runs if keep[element])


def labelled_elements(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all elements of labelled pages, and whether each has main text in its subtree."""
    rows, labels = [], []
    for page in map(Page, pages):
        main = np.zeros(len(page.parent), bool)
        inside = [False]
        for k in range(1, len(main)):
            inside.append(inside[page.parent[k]] if page.labels[k] is None else page.labels[k])
        for element, _, _ in page.runs:
            main[element] |= inside[element]
        for k in range(len(main) - 1, 0, -1):
            main[page.parent[k]] |= main[k]
        rows.append(page.features())
        labels.append(main)
    return np.concatenate(rows), np.concatenate(labels)


def train_extractor(pages: int = TRAINING_PAGES, seed: int = TRAINING_SEED) -> BoostedTrees:
    """The element classifier, fitted on ``pages`` invented pages (a bound of the training set) and a part of them without names."""
    named = training_pages(pages, seed)
    rows, labels = labelled_elements(named + [without_names(page) for page in named[::4]])
    return BoostedTrees().fit(rows, labels.astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``.

    Blocks are joined by line breaks; inside a block white space is one space and character
    references are decoded. Null, empty and text-free pages have an empty text. Input columns
    named ``text`` are replaced, other columns stay.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or train_extractor())

    def make():
        trees = sent.value

        def texts(batch: pa.RecordBatch) -> list[pa.Array]:
            found: list[str] = []
            column = batch.column("html")
            for start in range(0, len(column), 64):
                read = [Page(x.as_py() or "") for x in column[start : start + 64]]
                rows = [page.features() for page in read]
                chances = np.split(trees.predict(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                found += [page.main_text(chance) for page, chance in zip(read, chances)]
            return [pa.array(found, pa.string())]

        return texts

    return add_columns(pages, make, "text string", drop=("html",))
