"""Main text of web pages by a recurrent network over the page's blocks.

A bidirectional LSTM reads a page as a sequence of blocks. Each block is a vector of
its hashed tag path, its hashed words, its length and its share of links, and is
labelled with everything before and after it in view.

No labelled pages are needed. In the pages that mark their article, the markup gives
the labels. Their texts are also laid out anew under element and class names that
other sites use, so that the network learns those too.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.html_blocks import Block, page_blocks

PATHS, WORDS, HIDDEN = 512, 32, 24
SIZE = PATHS + WORDS + 2
#: Blocks in one training sequence; longer pages are cut into several.
SPAN = 48

#: Names of elements and classes that hold main text on common sites.
CONTENT = ("article", "main", ".content", ".post", ".entry", ".story", ".article", ".text", ".body", ".main")
#: The same for each kind of other text.
OTHER = {
    "menu": ("nav", "menu", ".nav", ".menu", ".navbar", ".navigation", ".breadcrumb", ".toolbar", ".pagination"),
    "header": ("header", ".header", ".masthead", ".topbar", ".branding"),
    "footer": ("footer", ".footer", ".copyright", ".colophon", ".legal"),
    "sidebar": ("aside", ".sidebar", ".aside", ".related", ".widget", ".trending", ".recommended", ".tags", ".share", ".social"),
    "notice": (".notice", ".cookie", ".consent", ".alert", ".popup", ".modal", ".newsletter", ".subscribe", ".gdpr", "dialog"),
    "advert": (".ad", ".ads", ".advert", ".advertisement", ".sponsor", ".sponsored", ".promo", ".banner"),
    "form": ("form", ".form", ".search", ".login", ".signup", "fieldset"),
    "comments": (".comments", ".comment", ".reply", ".respond", ".disqus", ".discussion"),
}
NOT_MAIN = frozenset(name for names in OTHER.values() for name in names) | {"head"}


@functools.lru_cache(maxsize=100_000)
def _slot(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words, length and links."""
    out = np.zeros((len(blocks), SIZE), dtype=np.float32)
    for k, (path, text, linked) in enumerate(blocks):
        out[k, [_slot(name, PATHS) for name in path]] = 1
        words = text.split()
        slots = np.bincount([_slot(w, WORDS) for w in words], minlength=WORDS)
        out[k, PATHS : PATHS + WORDS] = slots / len(words)
        out[k, -2:] = np.log1p(len(words)) / 5, linked
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """The network's weights: for each direction inputs, state and bias, then the output layer."""

    def __init__(self, seed: int = 2):
        random = np.random.default_rng(seed)
        near = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = [w for _ in range(2) for w in (near(SIZE, 4 * HIDDEN), near(HIDDEN, 4 * HIDDEN), near(4 * HIDDEN))]
        self.weights += [near(2 * HIDDEN), near(1)]

    def _run(self, x: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """States of one direction, for (pages, blocks, inputs); ``keep`` collects what the gradient needs."""
        inputs, state, bias = self.weights[3 * side : 3 * side + 3]
        from_input = x @ inputs + bias
        h = c = np.zeros((len(x), HIDDEN), dtype=np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32)
        for t in range(x.shape[1]):
            gates = from_input[:, t] + h @ state
            i, f, o = (_sigmoid(g) for g in (gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN] + 1, gates[:, 2 * HIDDEN : 3 * HIDDEN]))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            if keep is not None:
                keep.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[:, t] = h
        return out

    @staticmethod
    def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse, its padding still at the end."""
        at = np.arange(x.shape[1])
        back = np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)
        return np.take_along_axis(x, back[:, :, None], 1)

    def chances(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """P(main text) of every block of padded pages."""
        both = np.concatenate([self._run(x, 0), self._turned(self._run(self._turned(x, lengths), 1), lengths)], axis=2)
        return _sigmoid(both @ self.weights[-2] + self.weights[-1])

    def slopes(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss, by going back through the blocks."""
        kept: list[list] = [[], []]
        back = self._turned(x, lengths)
        both = np.concatenate([self._run(x, 0, kept[0]), self._turned(self._run(back, 1, kept[1]), lengths)], axis=2)
        real = np.arange(x.shape[1]) < lengths[:, None]
        error = (_sigmoid(both @ self.weights[-2] + self.weights[-1]) - labels) * real / real.sum()
        out: list[np.ndarray] = []
        for side, source in enumerate((x, back)):
            by_state = error[:, :, None] * self.weights[-2][side * HIDDEN : (side + 1) * HIDDEN]
            by_state = self._turned(by_state, lengths) if side else by_state
            state, total = self.weights[3 * side + 1], np.zeros_like(self.weights[3 * side + 1])
            by_gate = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), dtype=np.float32)
            for t in range(x.shape[1] - 1, -1, -1):
                h, c, i, f, o, g = kept[side][t]
                now = np.tanh(f * c + i * g)
                dh = dh + by_state[:, t]
                dc = dc + dh * o * (1 - now**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                by_gate[:, t], total, dh, dc = gates, total + h.T @ gates, gates @ state.T, dc * f
            flat = by_gate.reshape(-1, 4 * HIDDEN)
            out += [source.reshape(-1, SIZE).T @ flat, total, flat.sum(axis=0)]
        return [*out, np.einsum("pt,pth->h", error, both), error.sum(keepdims=True).reshape(1)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Which blocks of every page are main text. Pages of like length are read together."""
        out: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        while order:
            group = [order.pop(0)]
            while order and len(group) < 256 and (len(group) + 1) * len(pages[order[0]]) <= 8_192:
                group.append(order.pop(0))
            x, lengths = padded([block_vectors(pages[k]) for k in group])
            for k, row, n in zip(group, self.chances(x, lengths) >= 0.5, lengths):
                out[k] = row[:n]
        return out


def padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) for v in vectors])
    x = np.zeros((len(vectors), lengths.max(), *vectors[0].shape[1:]), dtype=np.float32)
    for k, v in enumerate(vectors):
        x[k, : len(v)] = v
    return x, lengths


def marked_labels(blocks: list[Block]) -> np.ndarray | None:
    """Labels from the markup of a page that marks its article; null where it doesn't."""
    inside = [next((k for k, name in enumerate(b.path) if name in ("article", "main")), None) for b in blocks]
    if all(k is None for k in inside):
        return None
    return np.array([k is not None and not NOT_MAIN & {*b.path} for k, b in zip(inside, blocks)], dtype=np.float32)


def laid_out(main: list[str], other: list[str], random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The main texts under content names, among other texts under names of other kinds."""
    pick = lambda names: names[random.integers(len(names))]
    shell = ("html", "body", *(("div",) * int(random.integers(3))))
    blocks: list[tuple[Block, int]] = []

    def add_others(kinds: list[str], inside: tuple[str, ...] = ()) -> None:
        for kind in kinds:
            name = pick(OTHER[kind])
            path = (*shell, *inside, *((name,) if name[0] != "." else (pick(("div", "section", "p", "ul")), name)))
            for _ in range(int(random.integers(1, 7))):
                words = pick(other).split()
                text = " ".join(words[: int(random.integers(1, 40 if kind != "menu" else 4))])
                blocks.append((Block((*path, *pick(((), ("li",), ("p",), ("div",), ("h3",)))), text, float(random.random() < 0.5)), 0))

    kinds = list(random.permutation(list(OTHER)))
    add_others(kinds[:3])
    name = pick(CONTENT)
    place = (name,) if name[0] != "." else (pick(("div", "section")), name)
    for k, text in enumerate(main):
        inner = ("h1",) if not k else pick((("p",),) * 8 + (("h2",), ("ul", "li"), ("blockquote", "p"), ("pre",), ("div",), ("figure", "figcaption"), ("table", "tr", "td")))
        blocks.append((Block((*shell, *place, *inner), text, 0.0), 1))
        if random.random() < 0.05:
            add_others([pick(kinds)], place)
    add_others(kinds[3 : int(random.integers(3, len(kinds) + 1))])
    return [b for b, _ in blocks], np.array([label for _, label in blocks], dtype=np.float32)


def fit_labeller(pages: list[str], steps: int = 300, batch: int = 24, seed: int = 2) -> BlockLabeller:
    """Train on pages as they are, where their markup tells, and on new layouts of their texts."""
    random, model = np.random.default_rng(seed), BlockLabeller(seed)
    known = [(b, marked_labels(b)) for b in map(page_blocks, pages) if b]
    known = [(b, labels) for b, labels in known if labels is not None and labels.any()]
    texts = [b.text for blocks, _ in known for b in blocks] or ["Made up text."]
    speed, squares = [np.zeros_like(w) for w in model.weights], [np.full_like(w, 1e-8) for w in model.weights]
    for step in range(steps):
        chosen = []
        for k in range(batch):
            blocks, labels = known[random.integers(len(known))] if known else ([Block((), texts[0], 0.0)], np.ones(1, dtype=np.float32))
            if k % 2:
                blocks, labels = laid_out([b.text for b, main in zip(blocks, labels) if main][:SPAN], texts, random)
            start = int(random.integers(max(1, len(blocks) - SPAN + 1)))
            chosen.append((block_vectors(blocks[start : start + SPAN]), labels[start : start + SPAN]))
        x, lengths = padded([v for v, _ in chosen])
        rate = 0.02 * (1 - step / steps) + 1e-4
        for w, s, v, q in zip(model.weights, model.slopes(x, lengths, padded([y for _, y in chosen])[0]), speed, squares):
            v += 0.1 * (s - v)
            q += 0.02 * (s**2 - q)
            w -= rate * v / np.sqrt(q)
    return model


@functools.lru_cache(maxsize=2)
def _loaded(data: bytes) -> BlockLabeller:
    return pickle.loads(data)


def train_labeller(pages: DataFrame, rows: int = 300, chars: int = 40_000) -> BlockLabeller:
    """Fit on up to ``rows`` pages, chosen by a hash of page_id, of at most ``chars`` characters each."""
    fitting = pages.filter(F.length("html").between(1, chars))
    marked = fitting.select(F.struct(F.xxhash64("page_id"), "page_id", F.xxhash64("html")).alias("mark"), "html")
    chosen = marked.select("mark").orderBy("mark").limit(rows)  # only marks are sorted and sent, not pages
    sample = marked.join(F.broadcast(chosen), "mark", "left_semi").dropDuplicates(["mark"]).collect()
    return fit_labeller([r["html"] for r in sorted(sample, key=lambda r: (r["mark"][0], r["mark"][2]))])


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The rows and columns of ``pages`` without html, plus ``text``: main blocks joined by line breaks.

    The whole page is read. White space within a block is one space. A null or empty
    page, and one without main text, has an empty text. A column that is already
    called text is replaced.
    """
    rows, data = pages.drop("text"), pickle.dumps(model)
    others = [c for c in rows.columns if c != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [page_blocks(h) for h in batch.column("html").to_pylist()]
            texts = ["\n".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, _loaded(data).label(blocks))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "text"])

    return rows.mapInArrow(extract, rows.select(*others, F.lit("").alias("text")).schema)
