"""Token ids, token shards and packing, against the tokenizer library and plain counting."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtlens.llm import bpe, packing, token_shards
from courtlens.llm.storage import vocabulary_path
from courtlens.llm.tokens import library_words

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = ["", " ", "\n", "  a  b", "a\n\nb \n c\n", "x\x1cy \x1f z", "don't I'LL 12 3<|endoftext|>b", "a\xa0\xa0 b  c", "é É́ ΑΣ ΣΑΣ İx",
       "\t\ta   b", "日本語 テスト。\n\n\n a", "a\r\nb c!! d.", "ªº µ ñandú.", " . , a .", '"x" (y) a..', "word, word. word", "x" * 3000, "ab " * 2000,
       *("".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba"))]  # alike to polynomial hashes
DOCS = "doc_id long, text string, ids string"  # the last column's name clashes on purpose


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return ODD + [r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]


@pytest.mark.parametrize("name,spaced", [(BYTE, True), (WORD, False)])
def test_words_give_the_ids_of_whole_texts(texts, name, spaced):
    tokenizer, words = Tokenizer.from_file(vocabulary_path(name)), library_words(vocabulary_path(name), spaced)
    for _ in range(2):  # new words, then remembered ones
        for text, ids in zip(texts, words.encode(texts), strict=True):
            assert tokenizer.encode(text, add_special_tokens=False).ids == ids.tolist(), text[:80]


def test_forgotten_words_are_encoded_again(texts):
    few, many = library_words(vocabulary_path(BYTE), True), library_words(vocabulary_path(BYTE), True)
    few.kept = 2000
    for text in texts[:60]:
        assert next(few.encode([text])).tolist() == next(many.encode([text])).tolist()


def test_merge_queue_matches_the_library(texts):
    tokenizer, pairs = Tokenizer.from_file(vocabulary_path(BYTE)), bpe.BytePairs(vocabulary_path(BYTE))
    for text in texts:
        ids = pairs.encode_piece(text)
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert pairs.decode(ids) == text == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoded_documents_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, None, None), (0, "", "x")], DOCS)
    rows = bpe.encode_documents(docs, vocabulary_path(BYTE)).collect()
    assert sorted(r["decoded"] for r in rows) == sorted([*ODD, "", ""])
    assert bpe.digest_encodings(docs.limit(0), vocabulary_path(BYTE)).count() == 0


def test_wavelet_matrix_finds_what_the_array_has():
    ids = np.random.default_rng(1).zipf(1.4, 5003) % 900
    ids = ids.astype(np.uint16)
    matrix = token_shards.WaveletMatrix.of(ids)
    assert (matrix.all() == ids).all()
    for place in (0, 7, 8, 511, 512, 4095, 5002):
        assert matrix[place] == ids[place]
    for token in (1, 2, int(ids[77]), 60000):
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert [matrix.count(token, n) for n in (0, 513, 5003)] == [int((ids[:n] == token).sum()) for n in (0, 513, 5003)]


def test_shards_hold_all_ids_in_document_order(spark, scratch):
    docs = spark.createDataFrame([(len(ODD) - i, t, "x") for i, t in enumerate(ODD)] + [(99, None, None), (None, "a b", None)], DOCS)
    shards = token_shards.write_token_shards(docs, vocabulary_path(BYTE), f"file://{scratch}/shards", shard_tokens=500)
    assert shards.count() > 3
    got = sorted(token_shards.read_token_shards(shards).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(vocabulary_path(BYTE)), 0
    expected = [(None, "a b")] + [(i + 1, t) for i, t in enumerate(reversed(ODD))] + [(99, "")]
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_shards.read_token_shards(token_shards.write_token_shards(docs.limit(0), vocabulary_path(BYTE))).count() == 0


def test_shards_hold_ids_of_large_vocabularies(spark, scratch):
    with open(vocabulary_path(BYTE), encoding="utf-8") as file:
        vocabulary = json.load(file)
    vocabulary["model"]["vocab"]["a"] = 70_001
    with open(f"{scratch}/large.json", "w", encoding="utf-8") as file:
        json.dump(vocabulary, file)
    docs = spark.createDataFrame([(1, "a", "x")], DOCS)
    row = token_shards.read_token_shards(token_shards.write_token_shards(docs, f"{scratch}/large.json", f"file://{scratch}/shards")).first()
    assert row["ids_crc32"] == zlib.crc32(np.array([70_001, 0], "<u4").tobytes())


def fills(lengths, sequence):
    total = defaultdict(int)
    for length, one in zip(lengths, sequence):
        total[one] += length
    return total


def test_exchanges_empty_sequences_that_best_fit_leaves():
    # Best fit makes {6,3}, {5,4} ... and strands pieces; all of them fit into full sequences of ten.
    lengths = [6, 5, 5, 4, 4, 3, 3, 4, 6]
    sequence, offset = packing.pack(lengths, 10)
    assert max(fills(lengths, sequence).values()) <= 10 and len(set(sequence)) == 4
    random = np.random.default_rng(5)
    for _ in range(30):
        lengths = random.integers(1, 60, 80).tolist()
        sequence, offset = packing.pack(lengths, 100)
        total = fills(lengths, sequence)
        assert max(total.values()) <= 100 and len(total) <= -(-sum(lengths) // 100) + 1
        for one in total:
            own = sorted((o, n) for o, n, s in zip(offset, lengths, sequence) if s == one)
            assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()


def test_packing_where_best_fit_leaves_many_gaps():
    lengths = [1034, 532, 522, 492, 492] * 400  # best fit needs eleven sequences for every nine
    sequence, offset = packing.pack(lengths, 2048)
    assert max(fills(lengths, sequence).values()) <= 2048 and len(set(sequence)) == sum(lengths) // 2048
    lengths = [1500, 1400] + [1] * 5000 + [700] * 3
    sequence, offset = packing.pack(lengths, 2048)
    assert max(fills(lengths, sequence).values()) <= 2048 and len(set(sequence)) == -(-sum(lengths) // 2048)
    assert [len(own) for own in packing._filled([1] * 5000, 2048).items] == [2048, 2048, 904]


def test_search_empties_several_sequences():
    lengths = [1034, 532, 522, 492, 492] * 80
    packed = packing._Sequences(2048)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        packed.put(item, lengths[item])
    before = len(packed.items)
    packing._empty_sequences(packed, lengths)
    assert sorted(i for own in packed.items for i in own) == list(range(len(lengths)))
    assert sum(map(bool, packed.items)) < before - 1


def test_pieces_cover_documents_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(98, None, None), (99, "word " * 5000, "")], DOCS)
    pieces = packing.token_pieces(docs, vocabulary_path(WORD), capacity=256).cache()
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD))
    texts = {**dict(enumerate(ODD)), 98: "", 99: "word " * 5000}
    for doc_id, text in texts.items():
        own = sorted(pieces.where(f"doc_id = {doc_id}").collect(), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [r["start"] for r in own] == [256 * i for i in range(len(own))]
    packed = packing.pack_pieces(pieces.drop("ids"), capacity=256, group_pieces=7).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack_pieces(pieces.drop("ids").limit(0)).count() == 0


def test_missing_ids_leave_their_neighbours_intact(spark):
    rows = [(None, 0, 5, 1), ((1 << 60) + 1, 0, 6, 2), (None, 0, 7, 3)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, packing_group_0 int")
    packed = packing.pack_pieces(pieces, capacity=10).collect()
    assert sorted((tuple(r)[:4] for r in packed), key=lambda r: r[3]) == rows
