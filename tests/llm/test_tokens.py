"""Encoders against their libraries, exact round trips, and histogram answers against plain sums."""

from __future__ import annotations

import io
import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from callscope.llm import lengths, pieces, token_files


def test_pieces_without_dropout_equal_the_library(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in pieces.encode_pieces(documents, path, dropout=0).collect():
        if "▁" not in (row.text or ""):
            assert row.token_ids == model.encode(row.text or "")


def test_dropout_varies_and_decodes_exactly(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    one, two = (pieces.encode_pieces(documents, path, 0.3, seed) for seed in (1, 2))
    decoded = pieces.decode_pieces(one, path).collect()
    assert all(r.decoded == (r.text or "") for r in decoded) and len(decoded) == documents.count()
    ids = lambda df: sorted((r.doc_id or 0, r.token_ids) for r in df.collect())
    assert ids(one) == ids(one) != ids(two)


def test_every_occurrence_is_cut_as_its_own_draws_say(tokenizers_dir):
    encoder = pieces.PieceEncoder(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), 0.4)
    words = [" international", "a", " ", "  spaced", " " * 40, "\n", "ツé😀x", "long" * 40] * 30
    draws = pieces.scramble(np.arange(len(words), dtype=np.uint64))
    for k, cut in enumerate(encoder.cuts(words, draws).tolist()):
        kept = encoder.ids[encoder.ends[cut] : encoder.ends[cut + 1]].tolist()
        assert kept == encoder.segment(words[k], encoder.skips(int(draws[k])))[0]


def test_words_merged_side_by_side_are_cut_as_alone(tokenizers_dir):
    encoder = pieces.PieceEncoder(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), 0.3)
    words = [f" {a}{b}" for a in ("inter", "un", "Über", "x", "") for b in ("national", "believable", "größe", "qzj", "s")]
    skips = [(), (0,), (1, 2), (0, 3, 9)]
    table = np.array([(-1,) * (3 - len(s)) + s for _ in words for s in skips]).T
    ids, sizes, offered = encoder.segment_many([w for w in words for _ in skips], table)
    alone = [encoder.segment(w, s) for w in words for s in skips]
    assert ids.tolist() == [i for found, _ in alone for i in found]
    assert list(zip(sizes.tolist(), offered.tolist())) == [(len(found), n) for found, n in alone]


def test_many_ids_are_decoded_in_runs():
    rows = pa.record_batch({"token_ids": pa.array([[1] * (pieces.DECODED // 2), None, [2] * pieces.DECODED, [], [3] * (2 * pieces.DECODED), [4]])})
    runs = list(pieces.runs_of_ids(rows))
    assert len(runs) == 3 and pa.Table.from_batches(runs).column(0).to_pylist() == rows.column(0).to_pylist()


def test_share_of_skipped_merges_is_the_dropout(tokenizers_dir):
    encoder = pieces.PieceEncoder(os.path.join(tokenizers_dir, "piece_bpe_32k.model"), 0.1)
    merges = 200_000
    skipped = sum(1 for _ in itertools.takewhile(lambda at: at < merges, encoder.skips(5)))
    assert 0.095 < skipped / merges < 0.105


def test_each_occurrence_and_copy_has_its_own_segmentation(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    repeated = spark.createDataFrame([(1, " ".join(["international"] * 500), k) for k in (1, 2)], "doc_id long, text string, copy int")
    one, two = (r.token_ids for r in pieces.encode_pieces(repeated, path, 0.3, copy="copy").orderBy("copy").collect())
    assert one != two
    encoder, first = pieces.PieceEncoder(path, 0.3), SentencePieceProcessor(model_file=path)
    words = "".join(f"|{first.id_to_piece(i)}" for i in one).split("|▁")[1:]
    assert len(words) == 500 and len(set(words)) > 10
    cuts = encoder.cuts([" international"] * 500, pieces.scramble(np.arange(500, dtype=np.uint64)))
    assert len(set(cuts.tolist())) > 10


def test_token_files_round_trip(spark, documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(documents, str(tmp_path), path, 2)
    rows = token_files.read_token_files(files, str(tmp_path)).collect()
    want = sorted((r.doc_id or -1, library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in documents.collect())
    assert sorted((r.doc_id or -1, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows) == want
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    some = token_files.read_token_files(files, str(tmp_path), [5, 10]).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in rows if r.doc_id in (5, 10)}


def test_words_share_the_ids_of_their_letters(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    odd = ["Hello, world!! it's It'S rock'n'roll. a.b, (c) ... x_y_ 12.5% don't' É. e\u0301, İstanbul İ ß» 中文。ok. ǅ 1/2 ½. end=\u0338", "hello hello, HELLO. ,", "' 's 's. re' 're."]
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(odd)] == [library.encode(t, add_special_tokens=False).ids for t in odd]


def test_words_keep_their_ids_when_a_new_table_begins(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_KEPT", 2)
    encoder = token_files.WordEncoder(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    texts = ["one two, thr\u00e9e \u00c9t\u00c9 4th"]
    first = encoder.encode(texts)
    encoder.tokenizer = encoder.model = None  # nothing is encoded again
    assert encoder.encode(texts) == first


def test_words_of_all_latin_letters_equal_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    letters = [c for c in map(chr, range(0x260)) if c.isalpha()]
    words = [f"{a}n{b}" for a, b in zip(letters, letters[7:])] + ["".join(letters)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(words)] == [library.encode(w, add_special_tokens=False).ids for w in words]


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_very_long_runs_of_white_space(tokenizers_dir, blank):
    encoding = lengths._encoding(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    for text in (blank * 120_000, f"a{blank * 120_000}b c{blank * 100_000}", f"{blank * 110_000} \t1"):
        assert lengths.token_count(encoding, text) == len(encoding.encode_ordinary(text))
    assert lengths.token_count(encoding, blank * 1_500_000 + "end") > 1000


def test_damaged_frame_is_noticed():
    sink = io.BytesIO()
    writer = token_files.FrameWriter(sink, frame_bytes=8)
    for k in range(4):
        writer.add(k, np.arange(k + 1, dtype="<u4").tobytes())
    writer.close()

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    frames = list(token_files.read_frames(Source(sink.getvalue())))
    assert [int(i) for _, ids, _, _ in frames for i in ids] == [0, 1, 2, 3]
    assert len(list(token_files.read_frames(Source(sink.getvalue()), {3}))) == 1
    data = bytearray(sink.getvalue())
    data[-10] ^= 1  # a checksum in the seek table
    with pytest.raises(ValueError):
        list(token_files.read_frames(Source(bytes(data))))


def test_histogram_answers_every_limit(spark, documents, tokenizers_dir):
    counted = lengths.encoded_lengths(documents, os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    each = [r.n_tokens for r in counted.collect()]
    histogram = lengths.length_histogram(counted).persist()
    for row in histogram.collect():
        limit = row.context_limit
        assert row.tokens_truncated == sum(min(n, limit) for n in each)
        assert row.documents_within == sum(n <= limit for n in each) and row.longer_tokens == sum(n for n in each if n > limit)
    assert lengths.truncated_total(histogram, 10) == sum(min(n, 10) for n in each)
    assert lengths.length_quantile(histogram, 0.5) == sorted(each)[(len(each) + 1) // 2 - 1]
    assert lengths.length_histogram(counted.limit(0)).count() == 0
