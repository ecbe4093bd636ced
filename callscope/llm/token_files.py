"""Token ids in seekable compressed files.

A file is a row of independent zstandard frames, each with some whole documents,
then two skippable frames that plain zstandard readers pass over: a document index
(ids before every frame, its rows, its first and last document) and the public seek table format (compressed
size, plain size and checksum of every frame, the low 32 bits of its XXH64). A
reader finds a document's frame from the tables at the end and decompresses only that.

A frame holds ``count``, then ``count`` document ids, ``count`` id counts, and all
token ids, little-endian: 32, 64, 32 and 32 bits wide. Files are in ascending
document order and so are the documents in a file. A null document id sorts first
and is stored as the smallest 64-bit number.
"""

from __future__ import annotations

import functools
import os
import re
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.batches import slices
from callscope.session import materialize, run_folder

INDEX_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(2**63)
#: Bytes of token ids after which a frame is closed; a longer document has a frame of its own.
FRAME_BYTES = 1 << 18
#: Distinct words after which a worker starts a new table of their ids; it looks into the last one too.
WORDS_KEPT = 400_000


def is_latin(text: str) -> bool:
    """Whether all characters are among the first 256, none of which joins with another."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordIds(dict):
    """Ids by word, found by ``encode`` when a word is first looked up.

    ``before`` holds the words of an earlier table, so that common ones are not encoded again.
    """

    def __init__(self, encode: Callable[[str], bytes], before: dict[str, bytes]):
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        self[word] = found = self.encode(word) if found is None else found
        return found


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins across white space.

    Each distinct word is encoded once and its ids are reused. Where the tokenizer keeps
    letters and punctuation apart, so does this encoder, and words with the same letters
    share their ids. Texts with control characters that Python and the tokenizer's patterns
    split differently are encoded whole.
    """

    ODD_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")
    LAST_LATIN = "\u024f"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.words = self.tokenizer.model, WordIds(self._word, {})
        rule, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = rule is not None and rule.normalize_str("A") == "a"
        self.apart = pieces is not None and all(len(pieces.pre_tokenize_str(f"a{mark}")) == 2 for mark in string.punctuation)
        accented = "".join(map(chr, range(0xC0, 0x100)))
        self.lower_latin = self.lower and rule.normalize_str(accented) == accented.lower()
        self.spelling = self._spelling() if pieces is not None else {}
        self.spelled = re.compile(f"[{''.join(map(chr, self.spelling))}]+" if self.spelling else "(?!)").fullmatch

    def _spelling(self) -> dict[int, str]:
        """How the tokenizer's model sees each Latin letter, if words of letters reach it as one piece."""
        rule, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def seen(text: str) -> list[str]:
            return [piece for piece, _ in pieces.pre_tokenize_str(rule.normalize_str(text) if rule else text)]

        alone = {c: seen(c) for c in map(chr, range(ord(self.LAST_LATIN) + 1)) if c.isalpha()}
        letters = {c: found[0] for c, found in alone.items() if len(found) == 1}
        whole = seen("".join(letters)) == ["".join(letters.values())]
        named = any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        return {ord(c): found for c, found in letters.items()} if whole and not named else {}

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a new word, put together from its letters and the punctuation after them."""
        if self.spelled(word):
            return array("I", [token.id for token in self.model.tokenize(word.translate(self.spelling))]).tobytes()
        core = word.rstrip(string.punctuation) if self.apart else word
        if len(core) < len(word) and core[-1:].isalnum():
            return self.words[core] + self.words[word[len(core) :]]
        return self._encoded(word)

    def _lowered(self, text: str) -> str:
        """The text in lower case where that can't change its ids, so that fewer words differ."""
        known = self.lower and text.isascii() or self.lower_latin and is_latin(text)
        return text.lower() if known and "<|" not in text else text

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers."""
        if len(self.words) > WORDS_KEPT:
            self.words = WordIds(self._word, dict(self.words))
        get = self.words.__getitem__
        return [
            self._encoded(text) if any(c in text for c in self.ODD_SPACES) else b"".join(map(get, text.split()))
            for text in map(self._lowered, texts)
        ]


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that this worker process keeps for a tokenizer file."""
    return WordEncoder(path)


class FrameWriter:
    """Writes documents to an open file, frame by frame, and the tables at the end."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.sink, self.frame_bytes, self.zip = sink, frame_bytes, zstandard.ZstdCompressor(level=level)
        self.ids, self.parts, self.held, self.frames = [], [], 0, []
        self.rows = self.written = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.held and self.held + len(ids) > self.frame_bytes:
            self.flush()
        self.ids.append(doc_id)
        self.parts.append(ids)
        self.held += len(ids)

    def flush(self) -> None:
        if not self.ids:
            return
        counts = np.array([len(x) // 4 for x in self.parts], dtype="<u4")
        plain = b"".join([struct.pack("<I", len(self.ids)), np.array(self.ids, dtype="<i8").tobytes(), counts.tobytes(), *self.parts])
        packed = self.zip.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF, self.written, len(self.ids), self.ids[0], self.ids[-1]))
        self.rows += len(self.ids)
        self.written += self.held // 4
        self.ids, self.parts, self.held = [], [], 0

    def close(self) -> None:
        self.flush()
        index = b"".join(struct.pack("<QIqq", *f[3:]) for f in self.frames)
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index) + 4) + index + struct.pack("<I", len(self.frames)))
        table = b"".join(struct.pack("<III", *f[:3]) for f in self.frames)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0x80, SEEK_END))


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Token ids before the frame, document ids, id counts and token ids of each frame.

    With ``wanted``, frames that can't hold one of these documents are left compressed.

    Raises ``ValueError`` where a frame does not match its checksum or the file has no seek table.
    """
    end = source.size()
    source.seek(end - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_END or flags != 0x80:
        raise ValueError("not a seekable token file")
    tables = end - 9 - 12 * count - 8
    source.seek(tables - 4 - 28 * count)
    index = list(struct.iter_unpack("<QIqq", source.read(28 * count)))
    source.seek(tables + 8)
    sizes = list(struct.iter_unpack("<III", source.read(12 * count)))
    unzip, at = zstandard.ZstdDecompressor(), 0
    order = None if wanted is None else np.array(sorted(wanted), dtype=np.int64)
    for (packed, plain, check), (before, rows, first, last) in zip(sizes, index):
        if order is None or np.searchsorted(order, first) < np.searchsorted(order, last, side="right"):
            source.seek(at)
            data = unzip.decompress(source.read(packed), max_output_size=plain)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
                raise ValueError(f"frame at byte {at} does not match its checksum")
            ids = np.frombuffer(data, dtype="<i8", count=rows, offset=4)
            counts = np.frombuffer(data, dtype="<u4", count=rows, offset=4 + 8 * rows)
            yield before, ids, counts, np.frombuffer(data, dtype="<u4", offset=4 + 12 * rows)
        at += packed


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or a plain path, and the path in it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text and write it to files under ``folder``, in ascending doc_id order.

    A null text counts as empty and keeps only ``end_id``, which ends every document.
    Returns one row per file: its name, range number, rows and ids. Each task writes
    to a name of its own, and only files of tasks that succeeded are returned, so
    that a task that ran twice does no harm. Repeated rows are all written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), struct.pack("<I", end_id)
        store, top = open_store(folder)
        name, writer, sink, ids, order = f"{uuid.uuid4().hex}.tokens.zst", None, None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(top, recursive=True)
                sink = store.open_output_stream(f"{top}/{name}", compression=None)
                writer, order = FrameWriter(sink), batch.column(2)[0].as_py()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            names = batch.column(0).to_pylist()
            for part in slices(texts):
                for doc_id, found in zip(names[part], encoder.encode(texts[part])):
                    writer.add(NO_ID if doc_id is None else doc_id, found + end)
                    ids += len(found) // 4 + 1
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": [order], "rows": [writer.rows], "ids": [ids]}, schema=FILES)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.withColumn("part", F.spark_partition_id()).sortWithinPartitions("doc_id", F.xxhash64("text"))
    files, _ = materialize(ordered.mapInArrow(write, "file string, part int, rows long, ids long"), "token-files")
    return files


FILES = pa.schema([("file", pa.string()), ("part", pa.int32()), ("rows", pa.int64()), ("ids", pa.int64())])


def read_token_files(files: DataFrame, folder: str, doc_ids: list[int] | None = None, keep_ids: bool = True) -> DataFrame:
    """Read documents back: doc_id, start, n_tokens, ids_crc32 and token_ids (32-bit little-endian).

    ``start`` counts the ids of all documents before it, in file order. With
    ``doc_ids``, a short list, only frames whose range can hold one are decompressed.
    ``keep_ids=False`` leaves token_ids out.
    """
    wanted = None if doc_ids is None else {NO_ID if d is None else d for d in doc_ids}
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("token_ids", pa.binary())] * keep_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_store(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{top}/{name}") as source:
                    for before, ids, counts, tokens in read_frames(source, wanted):
                        ends = np.cumsum(counts, dtype=np.int64)
                        parts = [tokens[e - n : e].tobytes() for e, n in zip(ends, counts)]
                        columns = [
                            pa.array(ids, mask=ids == NO_ID), pa.array(start + before + ends - counts), pa.array(counts.astype(np.int64)),
                            pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                        ] + [pa.array(parts, pa.binary())] * keep_ids
                        found = pa.RecordBatch.from_arrays(columns, schema=schema)
                        yield found if wanted is None else found.filter(pa.array([int(i) in wanted for i in ids]))

    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids binary" * keep_ids
    count = files.count()
    # A few files to each task, whatever their list weighs.
    dealt = starts.select("file", "start", F.row_number().over(Window.orderBy("part")).alias("place"))
    return dealt.repartitionById(max(1, count), F.col("place") - 1).mapInArrow(read, kinds)


def new_folder(spark: SparkSession) -> str:
    """A new folder for token files in the folder that all executors share."""
    return run_folder(spark, "tokens")
