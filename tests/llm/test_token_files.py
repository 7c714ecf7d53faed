"""Token files against whole-text tokenizing and exact round trips; all texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pawprint.llm.texts import store_uri
from pawprint.llm.token_files import (
    TextTokens, TokenFile, TokenWriter, from_planes, map_token_files, planes, read_tokenizer, write_token_files)

ODD = ["", " ", "\n", " a", "a ", "a  b", "a\nb", "a \nb", "a\n\n b", "\ta\t\tb", "it's 'tis ,'s", "x\u00a0y \u00a0z", "é\u3000 \u3000 ñ",
       "a\x1cb !\x1c?", "12,5 % <|endoftext|>  <|endoftext|> b", "\r\nline\r\n", "日本語 テキスト 🐶🐶", "\x85 \x85a", "word " * 9000]


def made_up(n: int) -> list[str]:
    rng = random.Random(5)
    parts = ["dog", "Cat", "pup's", "é", "×", "ÿ", "\u0301", "²", "12", ",", ".", " ", "  ", "\n", "\t", "\u00a0", "ing", "!?", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_come_back(bits):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert np.array_equal(from_planes(planes(ids, bits), n), ids)


@pytest.mark.parametrize("bits", [1, 8])
def test_any_stretch_of_a_file_comes_back(bits, tmp_path):
    rng = np.random.default_rng(2)
    docs = [(i or None, rng.integers(0, 50000, n, dtype=np.uint32)) for i, n in enumerate([3, 0, 250, 1, 99, 100, 1000, 5])]
    with open(tmp_path / "x.tokens", "wb") as out:
        writer = TokenWriter(out, bits, chunk_ids=100)
        for doc in docs:
            writer.add(*doc)
        writer.close()
    every = np.concatenate([ids for _, ids in docs])
    with pa.OSFile(str(tmp_path / "x.tokens")) as source:
        found = TokenFile(source)
        assert found.documents == [(i, len(ids)) for i, ids in docs]
        for start, stop in ((0, 5), (99, 101), (100, 200), (250, 1458), (1457, 9999), (7, 7)):
            assert np.array_equal(found.ids(start, stop), every[start:stop])
        for (i, ids), (j, got) in zip(docs, found, strict=True):
            assert i == j and np.array_equal(ids, got)


def test_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    whole, tokens = Tokenizer.from_str(read_tokenizer()), TextTokens(read_tokenizer())
    texts = ODD + made_up(3000)
    for text in texts:
        assert np.frombuffer(tokens(text), tokens.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_come_back_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, *ODD, *made_up(60)]
    rows = [(7 * i - 100, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids int").repartition(3)
    files = write_token_files(docs, read_tokenizer(), 2, str(tmp_path / "out"))
    got = map_token_files(files, lambda ids: (zlib.crc32(ids.tobytes()), ids.tolist()), "crc long, ids array<long>").collect()
    whole, start = Tokenizer.from_str(read_tokenizer()), 0
    assert files.count() > 1 and len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        r = by_id[doc_id]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(docs, read_tokenizer(), 2, str(tmp_path))
    assert files.count() == 0 and map_token_files(files, lambda ids: (1,), "x long").count() == 0


def test_object_store_names_are_translated():
    assert store_uri("s3a://bucket/a") == store_uri("s3n://bucket/a") == store_uri("s3://bucket/a") == "s3://bucket/a"
    assert store_uri("/data/a") == "file:///data/a" and store_uri("hdfs://host/a") == "hdfs://host/a"
