"""The main text of web pages, block by block.

A page is read as a sequence of text blocks, each with the elements around it.
A bidirectional LSTM reads hashed features of the whole sequence (element names
and classes on the way to the block, its words, links and length) and labels
each block as main text or not. It is trained on pages that this module
invents from a grammar of common layouts, where the labels are known.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import scan, text_slices

# Elements whose content is no text of the page, and those of them that may close themselves.
UNSEEN = "script style noscript template svg annotation annotation-xml iframe title textarea".split()
DRAWN = ("svg", "annotation", "annotation-xml")
UNSEEN_START = re.compile(rf"({'|'.join(UNSEEN)})(?=[\s/>])", re.IGNORECASE)
UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in UNSEEN}
TAG_NAME = re.compile(r"(/?)([a-z][^\s/>]*)", re.IGNORECASE)
TAG_START = re.compile(r"/?[a-z]", re.IGNORECASE)
TAG_STOP = re.compile("""[>"']""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements of formulas, all that don't interrupt a line of text, and those without an end tag.
FORMULA = (
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics"
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(FORMULA.split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

class TagEnds:
    """Finds where tags end: at the first closing bracket outside quotes.

    Broken markup may open any number of tags that never end. What the search for
    one of them found is remembered, so that the next ones need not search again.
    """

    def __init__(self, page: str):
        self._page = page
        self._first, self._first_for = -1, 0  # the next stop, for starts from here up to it
        self._endless: set[int] = set()  # quotes after which no tag ends

    def after(self, at: int) -> int:
        """The place behind the tag that is open at ``at``, or -1."""
        page = self._page
        if not self._first_for <= at <= self._first:
            self._first_for, self._first = at, self._stop(at)
        stop, passed = self._first, []
        while stop < len(page) and page[stop] != ">":
            passed.append(stop)
            close = -1 if stop in self._endless else page.find(page[stop], stop + 1)
            if close < 0:
                stop = len(page)
                break
            stop = self._stop(close + 1)
        if stop == len(page):
            self._endless.update(passed)
            return -1
        return stop + 1

    def _stop(self, at: int) -> int:
        found = TAG_STOP.search(self._page, at)
        return found.start() if found else len(self._page)


def markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of each piece of markup; a tag also has whether it closes, its name and its attributes.

    Comments and unseen elements are one piece each. A bracket that opens no
    tag is text.
    """
    ends, at, last = TagEnds(page), 0, page.rfind(">")
    while (start := page.find("<", at)) >= 0:
        at = start + 1
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, False, "", ""
        elif start > last:
            continue
        elif page[at : at + 1] in ("!", "?"):
            at = page.find(">", at) + 1
            yield start, at, False, "", ""
        elif unseen := UNSEEN_START.match(page, at):
            name, end = unseen[1].lower(), ends.after(at) if unseen[1].lower() in DRAWN else -1
            if end < 0 or page[end - 2] != "/":
                closing = UNSEEN_END[name].search(page, page.find(">", at))
                end = closing.end() if closing else len(page)
            at = end
            yield start, at, False, "", ""
        elif TAG_START.match(page, at) and (end := ends.after(at)) > 0:
            tag = TAG_NAME.match(page, at, end - 1)
            at = end
            yield start, end, bool(tag[1]), tag[2].lower(), page[tag.end() : end - 1]


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Names around each text block, its text and how many of its characters are links.

    Character references are decoded and white space becomes one space.
    Unclosed elements end where an element around them does, and a paragraph
    ends where the next begins.
    """
    blocks, text, linked = [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = []

    def flush() -> None:
        nonlocal linked
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                blocks.append((tuple(n for _, names in stack for n in names), words, linked))
            text.clear()
        linked = 0

    at, in_link = 0, False
    for start, end, closes, tag, attributes in markup(page):
        if start > at:
            text.append(page[at:start])
            linked += (start - at) * in_link
        at = end
        if not tag:
            continue
        if tag in ("br", "mtd"):
            text.append(" ")
        if tag in INLINE:
            in_link = not closes if tag == "a" else in_link
            continue
        flush()
        if closes:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in EMPTY:
            if tag in ("p", "li") and stack and stack[-1][0] == tag:
                stack.pop()
            named = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)) if attributes else ""
            stack.append((tag, (f"<{tag}>", *(w for w in re.split(r"[^a-z]+", named.lower()) if w))))
    text.append(page[at:])
    flush()
    return blocks


# Layouts of the training pages: named containers of main text, and those of everything else with words found there.
MAIN = ["article", "main", "article class=post", "div class=content", "div id=main-content", "div class=article-body", "div class=entry-content", "section class=story", "div class=post-body", "article class=entry"]
OTHER = {
    "nav": "home news sport about contact menu", "ul class=menu": "home products blog help", "header": "welcome search login site", "div class=header": "today edition login",
    "footer": "copyright rights reserved © imprint privacy", "div class=footer": "© terms privacy contact", "aside": "related popular latest", "div class=sidebar": "archive tags popular",
    "div class=ad": "buy now offer", "div class=advert": "sponsored sale", "div class=banner": "sale discount", "div class=promo": "offer today", "div class=sponsored": "sponsored by",
    "div class=cookie-notice": "cookies accept we use", "div class=notice": "notice update browser", "div class=consent": "consent privacy accept", "div role=alert": "warning notice",
    "form": "name email submit search", "div class=newsletter": "subscribe email newsletter", "div class=comments": "reply said comment posted", "section id=comments": "reply comment likes",
    "ol class=comment-list": "reply says ago", "div class=related": "read also more", "div class=share": "share tweet print", "div class=breadcrumb": "home category", "div class=social": "follow like",
}
TAGS = "p li ul ol div section td tr table tbody dl dt dd h1 h2 h3 h4 h5 h6 pre blockquote figure figcaption html body header nav footer aside form article main".split()
# Names on the way to a block that tell what it is: those of the layouts above.
KNOWN_NAMES = {name: k for k, name in enumerate(dict.fromkeys([*(f"<{t}>" for t in TAGS), *(w for spec in [*MAIN, *OTHER] for w in re.split(r"[^a-z]+", spec.partition("=")[2]) if w)]))}
WORD_BUCKETS, PLAIN = 32, 4
WIDTH = len(KNOWN_NAMES) + WORD_BUCKETS + PLAIN


def block_features(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A row of path names, hashed words and plain measures per block. Unknown names leave no trace."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, (names, text, linked) in zip(out, blocks, strict=True):
        if names not in paths:
            paths[names] = [KNOWN_NAMES[n] for n in names if n in KNOWN_NAMES]
        row[paths[names]] = 1
        words = text.encode().lower().split()
        counts = np.bincount([zlib.crc32(w) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        row[len(KNOWN_NAMES) : -PLAIN] = np.sqrt(counts / len(words)) / 2
        row[-PLAIN:] = np.log1p(len(words)) / 4, min(1, linked / len(text)), text[-1] in ".!?", 1
    return out


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page, in numpy."""

    def __init__(self, hidden: int = 12, seed: int = 0):
        rng, self.hidden = np.random.default_rng(seed), hidden
        draw = lambda rows, columns: (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)
        self.weights = [draw(WIDTH, 4 * hidden), draw(hidden, 4 * hidden), draw(WIDTH, 4 * hidden), draw(hidden, 4 * hidden), draw(2 * hidden, 1)]

    def _run(self, inputs: np.ndarray, enter: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block of (pages, blocks, features), and what training needs."""
        n, length, h = len(inputs), inputs.shape[1], self.hidden
        driven, state, cell = inputs @ enter, np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        states, kept = np.zeros((n, length, h), np.float32), []
        for t in range(length):
            z = driven[:, t] + state @ again
            gates, new = 1 / (1 + np.exp(-np.clip(z[:, : 3 * h], -30, 30))), np.tanh(z[:, 3 * h :])
            before, cell = cell, gates[:, h : 2 * h] * cell + gates[:, :h] * new
            last, state = state, gates[:, 2 * h :] * np.tanh(cell)
            states[:, t] = state
            kept.append((gates, new, before, cell, last))
        return states, kept

    def _back(self, inputs: np.ndarray, again: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight matrices, given those of the states."""
        n, length, h = slope.shape
        turned, of_again = np.zeros((n, length, 4 * h), np.float32), np.zeros_like(again)
        to_state, to_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        for t in reversed(range(length)):
            gates, new, before, cell, last = kept[t]
            enter, keep, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            to_state = to_state + slope[:, t]
            bent = np.tanh(cell)
            to_cell = to_cell + to_state * leave * (1 - bent**2)
            by_gate = np.concatenate([to_cell * new, to_cell * before, to_state * bent], 1) * gates * (1 - gates)
            turned[:, t] = np.concatenate([by_gate, to_cell * enter * (1 - new**2)], 1)
            of_again += last.T @ turned[:, t]
            to_state, to_cell = turned[:, t] @ again.T, to_cell * keep
        return np.tensordot(inputs, turned, ((0, 1), (0, 1))), of_again

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages in one array, the order that reverses each, and which cells hold blocks."""
        sizes = np.array([len(p) for p in pages])
        steps = np.arange(max(1, sizes.max()))
        inputs = np.zeros((len(pages), len(steps), WIDTH), np.float32)
        real = steps < sizes[:, None]
        inputs[real] = np.concatenate(pages)
        return inputs, np.where(real, sizes[:, None] - 1 - steps, steps)[..., None], real

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, a number per block: over 0 means main text."""
        inputs, back, real = self._padded(pages)
        ahead, _ = self._run(inputs, *self.weights[:2])
        behind, _ = self._run(np.take_along_axis(inputs, back, 1), *self.weights[2:4])
        both = np.concatenate([ahead, np.take_along_axis(behind, back, 1)], 2) @ self.weights[4]
        return np.split(both[real][:, 0], np.cumsum(real.sum(1))[:-1])

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.01) -> None:
        """Adam steps on the logistic loss of all blocks."""
        moments, step, rng = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights], 0, np.random.default_rng(1)
        for _ in range(epochs):
            order = np.argsort([len(p) + 4 * rng.random() for p in pages])  # similar lengths together
            runs = [order[i : i + batch] for i in range(0, len(order), batch)]
            for run in (runs[i] for i in rng.permutation(len(runs))):
                inputs, back, real = self._padded([pages[i] for i in run])
                turned = np.take_along_axis(inputs, back, 1)
                (ahead, kept_a), (behind, kept_b) = self._run(inputs, *self.weights[:2]), self._run(turned, *self.weights[2:4])
                both = np.concatenate([ahead, np.take_along_axis(behind, back, 1)], 2)
                slope = np.zeros((*real.shape, 1), np.float32)
                slope[real, 0] = (1 / (1 + np.exp(-(both @ self.weights[4])[real, 0])) - np.concatenate([labels[i] for i in run])) / real.sum()
                to_both, h = slope @ self.weights[4].T, self.hidden
                grads = [
                    *self._back(inputs, self.weights[1], kept_a, to_both[..., :h]),
                    *self._back(turned, self.weights[3], kept_b, np.take_along_axis(to_both[..., h:], back, 1)),
                    np.tensordot(both, slope, ((0, 1), (0, 1))),
                ]
                step += 1
                for k, grad in enumerate(grads):
                    mean, square = moments[k]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    self.weights[k] = self.weights[k] - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)


def invent_page(rng: random.Random) -> tuple[str, list[str]]:
    """A made-up page and the blocks of its main text."""
    letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäéßñ", k=3)) for _ in range(40)]
    words = lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))
    kept: list[str] = []

    def element(spec: str, inner: str) -> str:
        tag, _, named = spec.partition(" ")
        return f"<{tag}{' ' + named if named else ''}>{inner}</{tag}>" if tag else inner

    def menu() -> str:
        """Links in a container that no name tells apart."""
        links = [f"<a href=x>{words(rng.choice([1, 1, 2, 4]))}</a>" for _ in range(rng.randint(2, 9))]
        wrap, between = rng.choice([("<ul>{}</ul>", "<li>"), ("<div>{}</div>", " | "), ("<p>{}</p>", " "), ("<table><tr><td>{}</table>", "<td>")])
        return element(rng.choice(["div", "div class=x", ""]), wrap.format((between if between[0] == "<" else "") + between.join(links)))

    def other() -> str:
        if rng.random() < 0.15:
            return menu()
        spec = rng.choice(list(OTHER))
        lines = [" ".join([*rng.sample(OTHER[spec].split(), rng.randint(0, 2)), words(rng.choice([1, 2, 5, 12, 40]))]) for _ in range(rng.choice([1, 1, 2, 6]))]
        wrap = rng.choice(["<p>{}</p>", "<li><a href=x>{}</a></li>", "<div>{}</div>", "{}<hr>"])
        return element(spec, "".join(wrap.format(line + rng.choice(["", "."])) for line in lines))

    def paragraph() -> str:
        kept.append(f"{words(rng.choice([1, 2, 4, 8, 15, 40, 80]))}{rng.choice(['.', '.', '.', '', '!', ' |'])}")
        if rng.random() < 0.3:  # a link inside the text
            first, _, rest = kept[-1].partition(" ")
            return f"<p><a href=x>{first}</a> {rest}</p>" if rest else f"<p>{first}</p>"
        return rng.choice(["<p>{}</p>", "<p>{}", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>", "<div>{}</div>", "<blockquote>{}</blockquote>", "<pre>{}</pre>"]).format(kept[-1])

    before = "".join(other() for _ in range(rng.randint(0, 4)))
    kept.append(words(rng.randint(1, 9)))
    inner = [rng.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h1 class=title>{}</h1>"]).format(kept[-1])]
    for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 14, 30])):
        inner.append(paragraph())
        inner += [other()] if rng.random() < 0.06 else []
    # Half the pages hold their main text in a container whose name tells nothing, or in none.
    main = element(rng.choice(MAIN) if rng.random() < 0.5 else rng.choice(["", "", "div", "div id=x", "section", "div class=y"]), "".join(inner))
    page = before + main + "".join(other() for _ in range(rng.randint(0, 4)))
    return f"<html><head><title>{words(5)}</title></head><body>{rng.choice(['{}', '<div class=page>{}</div>', '<div id=wrapper>{}</div>']).format(page)}</body></html>", kept


def labelled_pages(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and labels of the blocks of ``count`` invented pages."""
    rng, features, labels = random.Random(seed), [], []
    for _ in range(count):
        page, kept = invent_page(rng)
        blocks, left = read_blocks(page), iter([*kept, None])
        wanted, marks = next(left), []
        for _, text, _ in blocks:
            marks.append(text == wanted)
            wanted = next(left) if marks[-1] else wanted
        features.append(block_features(blocks))
        labels.append(np.array(marks, np.float32))
    return features, labels


def trained_labeller(pages: int = 700, epochs: int = 10, seed: int = 0) -> BlockLabeller:
    """A labeller fitted to ``pages`` invented pages; the same arguments give the same weights."""
    labeller = BlockLabeller(seed=seed)
    labeller.fit(*labelled_pages(pages, seed), epochs)
    return labeller


def label_pages(pages: list[list], labeller: BlockLabeller, most_cells: int = 1 << 15) -> list[str]:
    """The main text of each page of blocks; pages of similar length run together."""
    out = [""] * len(pages)
    order, first = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i])), 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last + 1 - first) * len(pages[order[last]]) <= most_cells:
            last += 1
        run = order[first:last]
        for i, scores in zip(run, labeller.scores([block_features(pages[i]) for i in run]), strict=True):
            out[i] = "\n\n".join(text for (_, text, _), score in zip(pages[i], scores, strict=True) if score > 0)
        first = last
    return out


def main_texts(pages: DataFrame, html_col: str = "html", labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``html_col``.

    Blocks follow page order, divided by blank lines. Null and empty pages, and
    pages without main text, give an empty text. Other columns pass through;
    one called ``text`` is replaced.
    """
    model = labeller or trained_labeller()
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*others, F.col(html_col).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 23):
            texts = label_pages([read_blocks(h or "") for h in batch.column(len(others)).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = scan(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
