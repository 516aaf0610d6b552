import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rookery.llm.text_buffers import text_blocks
from rookery.llm.token_files import Segment, TextEncoder, encode_levels, read_token_index, tokenized_documents, write_tokens

import pyarrow as pa


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(definition, texts):
    return [e.ids for e in Tokenizer.from_file(definition).encode_batch(texts, add_special_tokens=False)]


def test_random_access_and_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50_257, 5000), rng.integers(0, 256, 700), np.array([2 ** 32 - 1, 0, 256, 65_536]), np.zeros(1)):
        ids = ids.astype(np.uint32)
        segment = Segment(encode_levels(ids))
        assert (segment.all() == ids).all() and len(segment) == len(ids)
        assert [segment[i] for i in range(len(ids))] == ids.tolist()


def test_pieces_give_the_ids_of_whole_texts(definition):
    rng = random.Random(9)
    parts = ["the", " ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "'re", "'", "it", "É", "étude", "×", "÷", "12", "½", "!", "...", "東京", "　", "\xa0",
             "\x85", "\x1c", "\x00", "😀", "é", "ж", "<|endoftext|>", "-", "_", "´", "ª", " ", "​", "ſ", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(4000)]
    encoder = TextEncoder(open(definition, encoding="utf-8").read(), remembered=300)
    found = []
    for _, _, data, offsets in text_blocks(pa.array(texts), 5000):
        ids, bounds = encoder.encode(data, offsets)
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    for text, ids, want in zip(texts, found, plain_ids(definition, texts)):
        assert ids == want, text


def test_files_hold_all_documents_in_order(spark, documents, scratch_path, definition):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["one", "two,", "trois"]) for _ in range(rng.randrange(50)))) for i in rng.sample(range(1000), 300)]
    rows += [(2000, None), (2001, ""), (2002, "long " * 100_000), (None, "no id")]
    write_tokens(documents(rows, start="x"), scratch_path, definition, segment_tokens=1000)
    found = {r.doc_id: r[1:] for r in read_token_index(spark, scratch_path).collect()}
    rows.sort(key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    for (doc_id, _), ids in zip(rows, plain_ids(definition, [t or "" for _, t in rows])):
        ids = np.array([*ids, 0], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(rows)


def test_empty_table(documents, spark, scratch_path, definition):
    write_tokens(documents([(1, "x")]).limit(0), scratch_path, definition)
    assert read_token_index(spark, scratch_path).count() == 0


def test_sample_documents(spark, tables, definition):
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r[2:] for r in tokenized_documents(spark, tables).collect()}
    for doc, ids in zip(docs, plain_ids(definition, [d.text or "" for d in docs])):
        ids = np.array([*ids, 0], "<u4")
        assert found[doc.doc_id] == (len(ids), zlib.crc32(ids.tobytes()))


def test_the_string_of_an_added_token_has_its_own_id(definition):
    text = "a <|endoftext|> b"
    (_, _, data, offsets), = text_blocks(pa.array(["a b", text, "b"]))
    ids, bounds = TextEncoder(open(definition, encoding="utf-8").read()).encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == plain_ids(definition, ["a b", text, "b"])
    assert bounds[2] - bounds[1] == 4


def test_different_long_words_have_their_own_ids(definition):
    words = ["".join(letters[bin(i).count("1") % 2] for i in range(1024)) for letters in ("ab", "ba")]
    encoder = TextEncoder(open(definition, encoding="utf-8").read())
    (_, _, data, offsets), = text_blocks(pa.array(words))
    ids, bounds = encoder.encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == plain_ids(definition, words)
