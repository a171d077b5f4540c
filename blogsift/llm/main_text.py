"""Main text of web pages by a conditional random field over text blocks.

A page is cut into leaf blocks, the runs of text between block-level tags. A
linear-chain conditional random field decides which of them are the article:
it weighs the tags, classes and ids of each block's ancestors, a few properties
of its text, and whether the block before was article text. It is trained on
labelled example pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blogsift.workspace import load_table, ship_package

#: Elements that end a block of text; all others, unknown ones too, stand inside a line.
BLOCK = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold no other element, or that the next one of their kind closes.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Elements that say nothing about their text unless they have a class or id.
_PLAIN = frozenset("p div li ul ol dl dt dd h1 h2 h3 h4 h5 h6 blockquote pre table tbody tr td th figure label button".split())

# Quotes count after "=" only; what is left open runs to the end of the page, as in browsers.
_ATTRIBUTES = r"""[^>=]*+(?:=(?:\s*"[^"]*(?:"|\Z)|\s*'[^']*(?:'|\Z)|)[^>=]*+)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Of the elements whose content is left out, only svg can close itself.
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """Text of a leaf block, its ancestors' features, and the characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def _features_of_tag(name: str, attributes: str) -> str:
    """The tag and the stems of its class, id and role words, as one string."""
    found = [name]
    if "=" in attributes:
        for values in _NAMES.findall(attributes):
            found += ["." + w.rstrip("s")[:6] for w in re.findall(r"[a-z]+", "".join(values).lower())]
    return " ".join(found)


def blocks_of(page: str | None) -> list[Block]:
    """Leaf blocks with text, in page order; character references are decoded, white space is one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    path: tuple[str, ...] | None = None
    parts: list[str] = []
    linked = links = end = 0
    page = page or ""

    def close() -> None:
        nonlocal linked, path
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, path or (), linked))
        parts.clear()
        linked, path = 0, None

    def add(run: str) -> None:
        """A reference ends with its run of text, so each run is decoded on its own."""
        nonlocal path
        parts.append(html.unescape(run))
        if path is None and not run.isspace():
            path = tuple(f for _, f in stack)

    for token in _TOKEN.finditer(page):
        if token.start() > end:
            add(page[end : token.start()])
            linked += (token.start() - end) * (links > 0)
        end = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            close()
            links = 0
        elif name == "a":
            links = 0 if token[2] else 1
        elif name == "br":
            parts.append(" ")
        if name not in BLOCK and "-" not in name:
            continue  # custom elements may hold whole blocks, so they count as ancestors
        if token[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in _VOID:
            if name in _SELF_CLOSING and stack and stack[-1][0] == name:
                stack.pop()
            elif name in BLOCK and stack and stack[-1][0] == "p":
                stack.pop()
            if not token[4].endswith("/"):
                stack.append((name, _features_of_tag(name, token[4])))
    if end < len(page):
        add(page[end:])
    close()
    return blocks


def _text_features(block: Block) -> tuple[str, ...]:
    size = len(block.text)
    return (
        f"size:{min(size.bit_length(), 9)}",
        f"linked:{min(4 * block.linked // size, 4)}",
        "stop" if block.text[-1] in ".!?…»”\"'" else "no stop",
        "copyright" if "©" in block.text else "plain",
    )


@dataclass
class ChainModel:
    """Weights of a two-state chain: a feature's pull towards article text, and of staying in a state."""

    weights: dict[str, float] = field(default_factory=dict)
    stay: tuple[float, float] = (0.0, 0.0)
    _paths: dict[tuple[str, ...], float] = field(default_factory=dict, repr=False)

    def pull(self, block: Block) -> float:
        """Score of a block as article text against none."""
        if (known := self._paths.get(block.path)) is None:
            known = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
            if len(self._paths) < 10_000:
                self._paths[block.path] = known
        return known + sum(self.weights.get(f, 0.0) for f in _text_features(block))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            from_other = (other + self.stay[0] * (i > 0) >= main, main + self.stay[1] * (i > 0) < other)
            back.append(from_other)
            other, main = (
                other + self.stay[0] * (i > 0) if from_other[0] else main,
                (other if from_other[1] else main + self.stay[1] * (i > 0)) + self.pull(block),
            )
        labels, state = [], main > other
        for from_other in reversed(back):
            labels.append(state)
            state = not from_other[state]
        return labels[::-1]


def path_features(path: tuple[str, ...]) -> set[str]:
    """Tags and class stems among the ancestors; the innermost tag; what the nearest telling ancestor is."""
    found = {f for element in path for f in element.split()}
    if path:
        found.add("in:" + path[-1].split()[0])
    for element in reversed(path):
        names = element.split()
        if len(names) > 1 or names[0] not in _PLAIN:
            return found | {"near:" + n for n in names}
    return found


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 100, penalty: float = 0.004) -> ChainModel:
    """Fit the chain by gradient ascent on the likelihood of the pages' labels."""
    names: dict[str, int] = {"always": 0}
    rows, owner, first = [], [], [0]
    for blocks, _ in pages:
        for block in blocks:
            for feature in ("always", *path_features(block.path), *_text_features(block)):
                rows.append(names.setdefault(feature, len(names)))
                owner.append(first[-1])
            first[-1] += 1
        first.append(first[-1])
    rows, owner = np.array(rows), np.array(owner)
    truth = np.array([x for _, labels in pages for x in labels], float)
    weights, stay = np.zeros(len(names)), np.zeros(2)
    sums, stay_sums = np.full(len(names), 1e-6), np.full(2, 1e-6)
    for _ in range(steps):
        pull = np.bincount(owner, weights[rows], len(truth))
        likely, pairs, seen = np.zeros(len(truth)), np.zeros(2), np.zeros(2)
        move = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
        for begin, end in zip([0, *first], first):
            if end <= begin:
                continue
            emit = np.exp(np.stack([np.zeros(end - begin), np.clip(pull[begin:end], -30, 30)], 1))
            ahead, behind = np.empty_like(emit), np.ones_like(emit)
            ahead[0] = emit[0] / emit[0].sum()
            for i in range(1, end - begin):
                ahead[i] = (ahead[i - 1] @ move) * emit[i]
                ahead[i] /= ahead[i].sum()
            for i in range(end - begin - 2, -1, -1):
                behind[i] = move @ (emit[i + 1] * behind[i + 1])
                behind[i] /= behind[i].sum()
            both = ahead * behind
            likely[begin:end] = both[:, 1] / both.sum(1)
            joint = ahead[:-1, :, None] * move * (emit[1:] * behind[1:])[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            pairs += joint[:, [0, 1], [0, 1]].sum(0)
            t = truth[begin:end]
            seen += [((1 - t[1:]) * (1 - t[:-1])).sum(), (t[1:] * t[:-1]).sum()]
        slope = np.bincount(rows, (truth - likely)[owner], len(names)) - penalty * len(pages) * weights / 10
        sums += slope**2
        weights += 0.5 * slope / np.sqrt(sums)
        slope = seen - pairs - penalty * stay
        stay_sums += slope**2
        stay += 0.3 * slope / np.sqrt(stay_sums)
    found = {name: float(weights[i]) for name, i in names.items()}
    bias = found.pop("always")
    # Every block has exactly one of these two features, which can carry the constant.
    for name in ("stop", "no stop"):
        found[name] = found.get(name, 0.0) + bias
    return ChainModel(found, (float(stay[0]), float(stay[1])))


#: Tag and class of elements that hold an article on the example pages, and of those that do not.
ARTICLE_PARTS = """article | main | div content | div post-body | div entry-content | section article-text | div story
article post | div main-text | div article | main content""".replace("\n", " | ").split(" | ")
OTHER_PARTS = """nav | header | footer | aside | div sidebar | div menu | ul navigation | div navbar | div ad | div ads
div advert | div advertisement | div banner | div promo | div sponsored | div cookie-notice | div notice | div alert
div consent | form | form newsletter | div subscribe | div signup | div search | div comments | section comments
div comment-list | ol comments | div reply | div respond | div related | div recommended | div share | div social
div breadcrumbs | div pagination | div login | div footer | div header | div copyright | div popup | div widget
header site-header | footer site-footer | div disclaimer | div toolbar | section ads | div disqus""".replace("\n", " | ").split(" | ")


def example_pages(count: int = 360, seed: int = 5) -> list[tuple[list[Block], list[bool]]]:
    """Labelled pages with invented text: articles among menus, notices, adverts, forms and comments.

    Many articles stand in elements without a name, or with one that says
    nothing, or right in the body. Some menus and small print do too.
    """
    draw = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(draw.choices("aeionrstlcd", k=draw.randint(2, 8))) for _ in range(draw.randint(low, high))]
        return " ".join(words).capitalize() + draw.choice([".", ".", ".", "", "!"])

    def element(part: str, inside: str) -> str:
        tag, *names = part.split(" ", 1)
        named = f' {draw.choice(["class", "class", "id"])}="{names[0]}"' if names else ""
        return f"<{tag}{named}>{inside}</{tag}>"

    def unnamed() -> str:
        """An element whose name was made up, or that has none."""
        return "div" + draw.choice(["", " " + "".join(draw.choices("bcdfghjklmnpqrstvwxz", k=draw.randint(1, 5))) + "1"])

    def other() -> str:
        if draw.random() < 0.2:
            return element(unnamed(), draw.choice([
                lambda: "<ul>" + "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(draw.randint(2, 6))) + "</ul>",
                lambda: " ".join(f'<a href="#">{text(1, 2)}</a>' for _ in range(draw.randint(2, 6))),
                lambda: f"<p>© {text(2, 8)}</p>",
            ])())
        inside = draw.choice([
            lambda: "<ul>" + "".join(f'<li><a href="#">{text(1, 2)}</a></li>' for _ in range(draw.randint(2, 5))) + "</ul>",
            lambda: text(1, 25),
            lambda: "".join(f"<p>{text(2, 40)}</p>" for _ in range(draw.randint(1, 3))),
            lambda: f"<h3>{text(1, 3)}</h3><p>{text(3, 30)}</p>",
            lambda: f"<div>{text(1, 12)}</div><label>{text(1, 2)}</label><button>{text(1, 1)}</button>",
        ])()
        return element(draw.choice(OTHER_PARTS), inside)

    pages = []
    for _ in range(count):
        title = f"<h1>~{text(2, 10)}</h1>"
        if draw.random() < 0.15:
            title = f"<header>{title}</header>"
        body = [
            draw.choice(["<p>~{}</p>"] * 6 + ["<h2>~{}</h2>", "<ul><li>~{}</li></ul>", "<blockquote>~{}</blockquote>", "<div>~{}</div>"])
            .format(text(1, 3) if draw.random() < 0.15 else text(5, 70))
            for _ in range(draw.randint(1, 7))
        ]
        if draw.random() < 0.6:
            body.insert(draw.randint(0, len(body)), other())
        article = title + "".join(body)
        if draw.random() < 0.55:
            article = element(draw.choice(ARTICLE_PARTS), article)
        elif draw.random() < 0.7:
            article = element(unnamed(), article)
        if draw.random() < 0.3:
            article = element(draw.choice(["div wrapper", "div page", "div container", "section", "div row"]), other() + article + other())
        around = [other() for _ in range(draw.randint(1, 5))]
        at = draw.randint(0, len(around))
        blocks = blocks_of("<html><body>" + "".join([*around[:at], article, *around[at:]]) + "</body></html>")
        labels = [b.text.startswith("~") for b in blocks]
        for block in blocks:
            block.text = block.text.removeprefix("~")
        pages.append((blocks, labels))
    return pages


def extract(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Per row of ``pages``: page_id, url, text and n_chars.

    ``text`` has the article's blocks, joined by an empty line; it is empty
    where the page is null or has none. Repeated rows stay. Other columns are
    ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch["html"].to_pylist():
                blocks = blocks_of(page)
                texts.append("\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract(load_table(spark, data_dir, "pages"), train(example_pages()))
