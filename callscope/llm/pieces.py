"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merging keeps an agenda of neighbouring symbols that join to a known piece
and takes the best piece first, the leftmost among equals. With dropout, each merge
that comes up for the agenda is skipped with a given probability, decided by a hash of the
seed, the document, the word's position and the skips before it. Each occurrence of a word
is thus cut on its own, all segmentations decode to the text exactly, and a rerun gives the same ones.

No piece of such a model holds letters and other characters, or goes on past a space, so runs
of either are segmented on their own. A hash says how many merges an occurrence takes on before it skips one, so
most need a single draw. What it skips leads it down a tree that a worker keeps for each
word: every node is one way to cut the word, and is worked out when the first occurrence gets there,
for thousands of words at a time.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.batches import slices, unused_name

SPACE = "▁"
#: Longer words are cut for each occurrence anew, since hardly two of them skip the same merges.
SHORT = 48
#: Ways to cut words, and ids in them, that a worker keeps; it starts afresh beyond that.
KEPT, KEPT_IDS = 600_000, 6_000_000
#: Characters of text that a worker encodes at a time, and ids that it decodes at a time.
RUN, DECODED = 1 << 20, 1 << 18
#: Rank of two pieces that don't join; above all others.
NOTHING = 1 << 24
#: Instead of the way to cut a word: it was not seen yet, only once so far, or is cut anew each time.
UNSEEN, ONCE, LONG = -3, -2, -1
#: Words that are merged side by side.
SIDE_BY_SIDE = 1 << 13
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words: letters or other characters in a row with the spaces before them. Line breaks stand alone.
WORD = re.compile(r" *[^\W\d_²³¹¼-¾]+| *(?:[^\w \n]|[\d_²³¹¼-¾])+|\n| +")


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceEncoder:
    """Segments words by the pieces and scores of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str, dropout: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {pieces[i]: i for i in plain}
        if any(len(WORD.findall(p.replace(SPACE, " "))) != 1 for p in ids):
            raise ValueError("the model has pieces that cross the bounds of words")
        # A space mark that stands in the text itself is spelled in bytes, so that it is not read as a space.
        self.letters = {p.replace(SPACE, " "): i for p, i in ids.items() if len(p) == 1}
        # What two pieces join to, with the best score first in an agenda.
        self.pairs = {(ids[p[:k]], ids[p[k:]]): (-model.get_score(i), i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        rank = {score: k for k, score in enumerate(sorted({score for score, _ in self.pairs.values()}))}
        self.ranks = {pair: rank[score] for pair, (score, _) in self.pairs.items()}
        self._index_pairs(len(pieces))
        self.rate = math.log1p(-dropout) if dropout < 1 else -math.inf
        self._forget()

    def _index_pairs(self, unknown: int) -> None:
        """Letters and pairs as arrays; ``unknown`` is the id of anything that joins with nothing."""
        self.unknown, self.letter = unknown, np.full(0x110000, unknown, dtype=np.int32)
        self.letter[[ord(c) for c in self.letters]] = list(self.letters.values())
        self.rank_of = np.full(unknown + 1, NOTHING, dtype=np.int32)
        self.slot_bits = 64 - max(10, (8 * len(self.pairs)).bit_length())
        self.slot_pair = np.full(1 << 64 - self.slot_bits, -1, dtype=np.int64)
        self.slot_joined = np.full(len(self.slot_pair), unknown, dtype=np.int32)
        for (a, b), (_, joined) in self.pairs.items():
            self.rank_of[joined] = self.ranks[a, b]
        left = np.array([(a * (unknown + 1) + b, joined) for (a, b), (_, joined) in self.pairs.items()], dtype=np.int64).reshape(-1, 2)
        slot = self._slots(left[:, 0])
        while len(left):  # a pair whose slot is taken goes to the next one
            free = self.slot_pair[slot] < 0
            self.slot_pair[slot[free]], self.slot_joined[slot[free]] = left[free].T
            more = self.slot_pair[slot] != left[:, 0]
            # Of two pairs that took one slot at once, the last one's values stand in both arrays.
            left, slot = left[more], (slot[more] + 1) % len(self.slot_pair)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (pairs.astype(np.uint64) * MIX >> np.uint64(self.slot_bits)).astype(np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pieces join to, the unknown id where they don't."""
        pair = left * np.int64(self.unknown + 1) + right
        slot = self._slots(pair)
        there = self.slot_pair[slot]
        found = np.where(there == pair, self.slot_joined[slot], np.int32(self.unknown))
        open_ = np.flatnonzero((there != pair) & (there >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slot_pair)
            there = self.slot_pair[slot[open_]]
            hit = open_[there == pair[open_]]
            found[hit] = self.slot_joined[slot[hit]]
            open_ = open_[(there != pair[open_]) & (there >= 0)]
        return found

    def _forget(self) -> None:
        """Start with no known ways to cut words."""
        self.roots: dict[str, int] = {}
        self.words: list[str] = []
        # Of each way to cut a word: the word's number, and the way it skips one more merge than, with that merge.
        self.word, self.origin = array("i"), array("q")
        # These origins in ascending order, and the ways they lead to.
        self.branches, self.leads = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self.offered, self.ends, self.ids = array("q"), array("q", [0]), array("i")

    def _kept_before_skip(self, draws: np.ndarray, turn: int) -> np.ndarray:
        """How many merges each occurrence takes on after its last skip, ``turn`` in number, before it skips one."""
        if not self.rate:
            return np.full(len(draws), 2**31)
        with np.errstate(over="ignore"):
            hashed = scramble(draws + np.uint64(turn + 1) * MIX)
        share = ((hashed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        return np.minimum(np.log(share) / self.rate, 2.0**31).astype(np.int64)

    def skips(self, draw: int) -> Iterator[int]:
        """Numbers of the merges that one occurrence skips, ascending, without end."""
        at, draws = -1, np.array([draw], dtype=np.uint64)
        for turn in itertools.count():
            at += 1 + int(self._kept_before_skip(draws, turn)[0])
            yield at

    def _first_skips(self, words: list[str], draws: np.ndarray) -> np.ndarray:
        """The skips of each occurrence that can matter to its word, a column for each, filled up with -1."""
        merges = 3 * np.fromiter(map(len, words), np.int64, len(words))  # a merge brings up two others at most
        last, found = np.full(len(draws), -1), []
        for turn in itertools.count():
            last = last + 1 + self._kept_before_skip(draws, turn)
            matters = last < merges
            found.append(np.where(matters, last, -1))
            if not matters.any():
                return np.array(found)

    def segment(self, word: str, skips: Iterable[int]) -> tuple[list[int], int]:
        """Ids of a word and how many merges came up; ``skips`` numbers those to leave out, ascending."""
        n, pairs, letters = len(word), self.pairs, self.letters
        symbol = [letters.get(c, -k - 1) for k, c in enumerate(word)]  # below 0: an unknown character's place
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, int, int, int]] = []
        skips, offered = iter(skips), 0
        skip = next(skips, -1)
        offers = list(range(n - 1))
        while True:
            for left in offers:
                right = after[left]
                if left >= 0 and right < n and (found := pairs.get((symbol[left], symbol[right]))) is not None:
                    if offered == skip:
                        skip = next(skips, -1)
                    else:
                        heapq.heappush(agenda, (found[0], left, symbol[left], symbol[right], found[1]))
                    offered += 1
            offers = ()
            if not agenda:
                break
            _, left, a, b, merged = heapq.heappop(agenda)
            right = after[left]
            if right < n and symbol[left] == a and symbol[right] == b:
                symbol[left], symbol[right], after[left] = merged, None, after[right]
                if after[left] < n:
                    before[after[left]] = left
                offers = (before[left], left)
        out: list[int] = []
        for s in symbol:
            if s is not None:
                out += [s] if s >= 0 else [self.byte[b] for b in word[-s - 1].encode()]
        return out, offered

    def segment_short(self, word: str, skips: tuple[int, ...]) -> tuple[list[int], int]:
        """The same for a short word, whose agenda is a plain list of the ranks at which neighbours join."""
        find, pairs = self.ranks.get, self.pairs
        symbol = list(map(self.letters.get, word, range(-1, -len(word) - 1, -1)))
        agenda = list(map(find, zip(symbol, symbol[1:]), itertools.repeat(NOTHING)))
        offered = len(agenda) - agenda.count(NOTHING)
        left_out = set(skips)
        if skips and skips[0] < offered:
            places = [k for k, rank in enumerate(agenda) if rank != NOTHING]
            for skip in skips:
                if skip < offered:
                    agenda[places[skip]] = NOTHING
        while agenda and (best := min(agenda)) != NOTHING:
            k = agenda.index(best)
            symbol[k] = merged = pairs[symbol[k], symbol[k + 1]][1]
            del symbol[k + 1], agenda[k]
            if k:
                if (rank := find((symbol[k - 1], merged), NOTHING)) != NOTHING:
                    if offered in left_out:
                        rank = NOTHING
                    offered += 1
                agenda[k - 1] = rank
            if k < len(agenda):
                if (rank := find((merged, symbol[k + 1]), NOTHING)) != NOTHING:
                    if offered in left_out:
                        rank = NOTHING
                    offered += 1
                agenda[k] = rank
        if min(symbol) < 0:
            symbol = [i for s in symbol for i in ([s] if s >= 0 else [self.byte[b] for b in word[-s - 1].encode()])]
        return symbol, offered

    def segment_many(self, words: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for many short words: all ids in a row, each word's number of ids and of merges that came up.

        Words stand side by side as columns, above each other the merges that they skip, where -1 is none.
        Every step does the next merge of each word.
        """
        n, columns = np.fromiter(map(len, words), np.int64, len(words)), np.arange(len(words))
        place = np.arange(n.max())[:, None]
        symbol = np.full((len(place) + 1, len(words)), self.unknown, dtype=np.int32)  # the last row ends all words
        symbol[:-1].T[(place < n).T] = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        joins = np.full(symbol.shape, self.unknown, dtype=np.int32)
        joins[:-1] = self.joined(symbol[:-1].ravel(), symbol[1:].ravel()).reshape(len(place), -1)
        after, before = np.repeat(place + 1, len(words), 1), np.repeat(np.arange(-1, len(place))[:, None], len(words), 1)

        listed = np.vstack([skips, np.full(len(words), NOTHING)]).T
        left_out, sizes = listed[listed >= 0], (listed >= 0).sum(axis=1)
        skip = np.cumsum(sizes) - sizes
        offers = joins != self.unknown
        count, offered = np.cumsum(offers, axis=0), offers.sum(axis=0)
        while len(some := np.flatnonzero(left_out[skip] < offered)):
            at = (count[:, some] > left_out[skip[some]]).argmax(axis=0)
            joins[at, some] = self.unknown
            skip[some] += 1
        # The best merge has the least rank, then the least place.
        agenda = self.rank_of[joins] << 6 | np.arange(len(joins), dtype=np.int32)[:, None]

        def offer(at: np.ndarray, column: np.ndarray, found: np.ndarray) -> None:
            up = found != self.unknown
            skipped = up & (offered[column] == left_out[skip[column]])
            offered[column] += up
            skip[column] += skipped
            found = np.where(skipped, np.int32(self.unknown), found)
            joins[at, column], agenda[at, column] = found, self.rank_of[found] << 6 | at

        gone = np.zeros(symbol.shape, dtype=bool)
        while len(columns):
            best = agenda[:, columns].min(axis=0) if len(columns) < len(words) else agenda.min(axis=0)
            more = best < NOTHING << 6
            columns, at = columns[more], best[more] & 63
            right = after[at, columns]
            symbol[at, columns] = merged = joins[at, columns]
            gone[right, columns], agenda[right, columns] = True, NOTHING << 6
            after[at, columns] = end = after[right, columns]
            before[end, columns] = at
            first = before[at, columns]
            some = first >= 0
            offer(first[some], columns[some], self.joined(symbol[first[some], columns[some]], merged[some]))
            offer(at, columns, self.joined(merged, symbol[end, columns]))
        kept = (place < n) & ~gone[:-1]
        return symbol[:-1].T[kept.T], kept.sum(axis=0), offered

    def _skips_of(self, origins: np.ndarray) -> np.ndarray:
        """Numbers of the merges that ways to cut words leave out: a column for each, filled up with -1 from above."""
        found = []
        while (deeper := origins >= 0).any():
            found.append(np.where(deeper, origins & 0xFFFFFFFF, -1))
            origins = np.where(deeper, np.frombuffer(self.origin, dtype=np.int64)[origins >> 32], -1)
        return np.array(found[::-1], dtype=np.int64).reshape(len(found), len(origins))

    def _learn(self, number: int, origin: int, ids: list[int], offered: int) -> int:
        """Keep one way to cut a word and return its number."""
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self.offered.append(offered)
        self.word.append(number)
        self.origin.append(origin)
        return len(self.word) - 1

    def _learn_short(self, words: list[str], skips: np.ndarray, numbers: np.ndarray, origins: np.ndarray) -> np.ndarray:
        """Cut short words in new ways and return the ways' numbers; ways of words without a number lead no further."""
        learnt = np.empty(len(words), dtype=np.int64)
        if not words:
            return learnt
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        strange = np.add.reduceat(letters == self.unknown, np.cumsum(sizes) - sizes, dtype=np.int64) > 0
        for k in np.flatnonzero(strange).tolist():
            ids, offered = self.segment_short(words[k], tuple(skips[skips[:, k] >= 0, k].tolist()))
            learnt[k] = self._learn(int(numbers[k]), int(origins[k]), ids, offered if numbers[k] >= 0 else 0)
        order = np.flatnonzero(~strange)
        order = order[np.argsort(sizes[order], kind="stable")]
        for part in (order[k : k + SIDE_BY_SIDE] for k in range(0, len(order), SIDE_BY_SIDE)):
            ids, counts, offered = self.segment_many([words[k] for k in part.tolist()], skips[:, part])
            learnt[part] = len(self.word) + np.arange(len(part))
            self.ends.frombytes((len(self.ids) + np.cumsum(counts)).tobytes())
            self.ids.frombytes(ids.astype(np.int32).tobytes())
            self.offered.frombytes(np.where(numbers[part] >= 0, offered, 0).tobytes())
            self.word.frombytes(numbers[part].astype(np.int32).tobytes())
            self.origin.frombytes(origins[part].tobytes())
        return learnt

    def _branch(self, origins: np.ndarray) -> np.ndarray:
        """The ways to cut words that skip one more merge than other ways; ``origins`` ascend."""
        at = np.searchsorted(self.branches, origins)
        new = np.r_[self.branches, -1][at] != origins
        if new.any():
            numbers = np.frombuffer(self.word, dtype=np.int32)[origins[new] >> 32].astype(np.int64)
            self.leads = np.insert(self.leads, at[new], self._learn_short([self.words[k] for k in numbers.tolist()], self._skips_of(origins[new]), numbers, origins[new]))
            self.branches = np.insert(self.branches, at[new], origins[new])
            at = np.searchsorted(self.branches, origins)
        return self.leads[at]

    def cuts(self, words: list[str], draws: np.ndarray) -> np.ndarray:
        """The way in which each occurrence of a word is cut, by its draw."""
        counts = Counter(words)
        ways = list(map(self.roots.get, counts, itertools.repeat(UNSEEN)))
        new = [w for (w, n), way in zip(counts.items(), ways) if way == ONCE or way == UNSEEN and n > 1 and len(w) <= SHORT]
        self.roots.update((w, LONG if len(w) > SHORT else ONCE) for w, way in zip(counts, ways) if way == UNSEEN)
        numbers, none = len(self.words) + np.arange(len(new)), np.full(len(new), -1)
        self.words += new
        self.roots.update(zip(new, self._learn_short(new, none[None], numbers, none).tolist()))
        cut = np.fromiter(map(self.roots.__getitem__, words), np.int64, len(words))
        once = np.flatnonzero(cut == ONCE)
        rare, none = [words[k] for k in once.tolist()], np.full(len(once), -1)
        cut[once] = self._learn_short(rare, self._first_skips(rare, draws[once]), none, none)
        for k in np.flatnonzero(cut < 0).tolist():
            cut[k] = self._learn(-1, -1, self.segment(words[k], self.skips(int(draws[k])) if self.rate else ())[0], 0)
        open_, last = np.arange(len(words)), np.full(len(words), -1)
        for turn in itertools.count():
            last = last + 1 + self._kept_before_skip(draws[open_], turn)
            more = last < np.frombuffer(self.offered, dtype=np.int64)[cut[open_]]
            open_, last = open_[more], last[more]
            if not len(open_):
                return cut
            keys, at = np.unique(cut[open_] << 32 | last, return_inverse=True)
            cut[open_] = self._branch(keys)[at]

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and each text's number of ids; keys set the draws of each text."""
        if len(self.word) > KEPT or len(self.ids) > KEPT_IDS:
            self._forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        if not counts.sum():
            return np.empty(0, dtype=np.int32), counts
        with np.errstate(over="ignore"):
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            draws = scramble(np.repeat(keys, counts) + place.astype(np.uint64) * MIX)
        cut = self.cuts(list(itertools.chain.from_iterable(split)), draws)
        ends = np.frombuffer(self.ends, dtype=np.int64)
        sizes = ends[cut + 1] - ends[cut]
        totals = np.r_[0, np.cumsum(sizes)]
        ids = np.frombuffer(self.ids, dtype=np.int32)[spans(ends[cut], sizes)]
        return ids, np.diff(totals[np.r_[0, np.cumsum(counts)]])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs that start at ``starts``, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@functools.lru_cache(maxsize=2)
def piece_texts(path: str) -> list[bytes]:
    """What every id of a model stands for, in bytes; nothing for control pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    byte = {model.piece_to_id(f"<0x{b:02X}>"): bytes([b]) for b in range(256)}

    def text(i: int) -> bytes:
        silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        return byte.get(i, b"" if silent else model.id_to_piece(i).replace(SPACE, " ").encode())

    return [text(i) for i in range(model.get_piece_size())]


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str, dropout: float) -> PieceEncoder:
    """The encoder that this worker process keeps for a model and dropout."""
    return PieceEncoder(path, dropout)


def encode_pieces(documents: DataFrame, model: str, dropout: float = 0.1, seed: int = 7, copy: str | None = None) -> DataFrame:
    """Encode every whole text: the rows and columns of ``documents`` plus token_ids (array<int>).

    Every occurrence of a word has a draw of its own, which depends on ``seed``, the document and
    the word's position, so reruns agree and another seed gives other segmentations. Rows that
    repeat a document get the same ids, unless the column ``copy`` numbers them. With ``dropout=0``
    the ids are those of SentencePiece itself. Null and empty texts have no ids. A
    column that is already called token_ids is replaced.
    """
    key = unused_name(documents, "key")
    rows = documents.drop("token_ids").withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text", *([copy] if copy else [])))
    schema = documents.drop("token_ids").withColumn("token_ids", F.array(F.lit(0))).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, dropout)
        for batch in batches:
            texts, keys = [t or "" for t in batch.column("text").to_pylist()], batch.column(key).to_numpy().view(np.uint64)
            for part in slices(texts, RUN):  # each goes on at once, so that neither side holds many ids
                found, sizes = encoder.encode(texts[part], keys[part])
                ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(found))
                rest = batch.slice(part.start, len(sizes)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rest, ids], [*batch.schema.names[:-1], "token_ids"])

    return rows.mapInArrow(encode, schema)


def runs_of_ids(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch after about every ``DECODED`` ids; a document with more is not cut."""
    upto = np.cumsum(pc.list_value_length(batch.column("token_ids")).fill_null(0).to_numpy())
    run = upto // DECODED
    bounds = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(run)]
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        yield batch.slice(start, end - start)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that token_ids stands for; null where token_ids is null."""
    schema = encoded.drop("decoded").withColumn("decoded", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = piece_texts(model)
        table, sizes = np.frombuffer(b"".join(text_of), dtype=np.uint8), np.fromiter(map(len, text_of), np.int64, len(text_of))
        starts = np.cumsum(sizes) - sizes
        for batch in itertools.chain.from_iterable(map(runs_of_ids, batches)):
            column = batch.column("token_ids")
            ids = column.flatten().to_numpy()
            data = b"".join(table[spans(starts[part], sizes[part])].tobytes() for part in (ids[k : k + DECODED] for k in range(0, len(ids), DECODED)))
            upto = np.r_[0, np.cumsum(sizes[ids])][np.r_[0, np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy())]]
            texts = pa.StringArray.from_buffers(len(column), pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(data))
            texts.validate(full=True)
            # The first piece begins with the space that stands before every text.
            texts = pc.if_else(column.is_null(), None, pc.utf8_slice_codeunits(texts, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decode, schema)
