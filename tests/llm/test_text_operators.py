"""Text operators against plain recounts, exact round trips and held-out labels; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pawprint.llm import language_model
from pawprint.llm.language_model import ORDER, Trie, counted, low_bytes, score_texts
from pawprint.llm.packing import pack_documents, read_tokenizer
from pawprint.llm.quality_classifier import classify_quality
from pawprint.llm.quality_rules import rate_documents
from pawprint.llm.secret_scan import find_secrets
from pawprint.llm.source_mixing import SLOT_BITS, mix_documents, schedule
from pawprint.llm.term_fingerprints import fingerprint_documents
from pawprint.llm.toxic_spans import tag_toxic
from pawprint.llm.web_archive import archive_pages

DOCS = "doc_id long, text string, source string, lang string, digest string, is_next string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter") for b in ("ran", "vos", "de") for c in ("", "n", "sta", "li")]


def texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(20, 60))) for _ in range(n)]


def table(spark, found):
    return spark.createDataFrame([(i, t, "ab"[i % 2], "en", "x", "y") for i, t in enumerate(found)], DOCS).repartition(3)


ODD = [None, "", " \n\t", "one", "one", "É é  x", "word " * 3000]


def test_pages_come_back_from_their_archives(spark):
    rows = [(1, "http://b.example.com/x?y=1", "<p>é</p>"), (2, None, None), (3, "http://[bad", ""),
            (4, "http://a.example.com/", "<p>é</p>"), (5, "no url " * 200, "z" * 5000), (6, "http://b.example.com/x", "<p>é</p>")]
    got = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 6
    firsts = {"<p>é</p>": 6, "": 3}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = firsts.get(html or "", page)
        assert (got[page].record_type, got[page].refers_to) == (("response", None) if first == page else ("revisit", first))
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_the_probabilities_of_next_bytes_sum_to_one():
    keys, n = counted([t.encode() for t in texts(30)])
    runs = keys < np.uint64(1 << 63)
    keys, n = keys[runs], n[runs]
    levels = [np.unique(keys & low_bytes(k + 1), return_inverse=True) for k in range(ORDER + 1)]
    trie = Trie(np.concatenate([np.full(len(u), k) for k, (u, _) in enumerate(levels)]), np.concatenate([u for u, _ in levels]),
                np.concatenate([np.bincount(i, n).astype(np.int64) for _, i in levels]))
    for context in (b"karan", b"zzzzz", b"\n\n\n\n\n", b"zz mi"):
        after = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** trie.log_probabilities(after)).sum() - 1) < 1e-9


def test_word_scores_equal_a_recount(spark):
    found = [*texts(40), *ODD]
    held_out = lambda i: i % 4 == 0
    got = {r.doc_id: r for r in score_texts(table(spark, found), F.col("doc_id") % 4 == 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in found]
    counts = {}
    for i, words in enumerate(tokens):
        for w in words if not held_out(i) else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert got[i].train_tokens == total and got[i].n_tokens == len(words)
        assert got[i].n_known == sum(w in counts for w in words) and abs(got[i].base_score - base) < 1e-6
        assert got[i].score < 0


def test_byte_scores_do_not_depend_on_how_many_runs_tasks_have(spark, monkeypatch):
    docs = table(spark, [*texts(40), *ODD, "new zzz 12 \x00 karan"])
    score = lambda: {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 == 3).collect()}
    whole = score()
    for most in (300, 0):
        monkeypatch.setattr(language_model, "MOST_NODES", most)
        assert score() == pytest.approx(whole, abs=1e-6)


def test_quality_and_toxicity_of_held_out_texts(spark):
    found = texts(600)
    shouted = [t.upper() + " !!" if i % 3 == 0 else t for i, t in enumerate(found)]
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 3 != 0).cast("int").alias("quality"),
                                     (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    rows = classify_quality(table(spark, shouted), labels, F.col("doc_id") % 7 == 1).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in rows]) > 0.95
    rude = [t + " you grumbleface, really" if i % 5 == 0 else t for i, t in enumerate(found)]
    rows = tag_toxic(table(spark, rude), labels, F.col("doc_id") % 7 == 1).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in rows]) > 0.95
    marked = [rude[r.doc_id][int(s.split(":")[0]):int(s.split(":")[1])] for r in rows if r.predicted for s in r.spans.split(",")]
    assert any("grumbleface" in m for m in marked)


def test_fingerprints_of_edited_texts(spark):
    found = [*texts(60), *ODD]
    got = {r.doc_id: r for r in fingerprint_documents(table(spark, found)).collect()}
    assert len(got) == len(found)
    for i, t in enumerate(found):
        t, after = t or "", found[(i + 1) % len(found)] or ""
        edited = t[:len(t) - len(t) // 4] + after[:len(t) // 4]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[60 + 3].fingerprint == got[60 + 4].fingerprint


def test_sequences_have_no_gaps_and_hold_every_token(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rows = pack_documents(table(spark, [*texts(80), *ODD]), read_tokenizer(), limit=256).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_document) == 87 and all(p[0][1] == 0 and all(x[2] == 256 for x in p[:-1])
                                          for p in map(sorted, by_document.values()))
    assert len(by_sequence) <= 1.1 * sum(r.length for r in rows) / 256 + 1


def test_packed_ids_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    parts = ["dog", "CAT", "pup's", "É", "ÿ", "ñandú", "e\u0301", "İ", "ß", "12", ",", "-", " ", "\n", "\u00a0", "!?", "'re", "日本", "<|endoftext|>"]
    found = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500))]
    whole = Tokenizer.from_str(read_tokenizer())
    got = {r.doc_id: r for r in pack_documents(table(spark, found), read_tokenizer(), limit=4096).collect()}
    for i, text in enumerate(found):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].length, got[i].ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)


def test_secrets_rules_and_mixture_of_odd_texts(spark):
    token = "q7Zp2XvL9sKd3WmT"  # made up for the test
    docs = table(spark, [*ODD, f'é password = "{token}" ok', *texts(30)])
    secrets = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert secrets[7].n_assign == 1 and secrets[7].spans == "assign:2:30" and secrets[0].spans == ""
    rated = {r.doc_id: r for r in rate_documents(docs).collect()}
    assert rated[0].n_words == 0 and rated[0].base_failed and rated[6].n_repeat_words == 3000 and not rated[6].kept
    mixed = mix_documents(docs).collect()
    assert len(mixed) == 38 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in (0, 1):
        rows = [r for r in mixed if r.doc_id % 2 == source]
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 2


def test_small_sources_beside_a_large_one_reach_their_targets(spark):
    rows = [(i, "w " * 100_000, "a") for i in range(60)] + [(100, "one two three", "b"), (101, "four", "b"), (102, "x y", "c")]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for first, end in ((0, 100), (100, 102), (102, 103)):
        source = [r for r in mixed if first <= r.doc_id < end]
        assert sum(r.taken for r in source) == round(source[0].target)
    assert {r.doc_id: r.taken for r in mixed if r.doc_id >= 100} == {100: 6, 101: 2, 102: 4}
    # Half of the schedule has half of each source's words, to within a document.
    large = [r for r in mixed if r.doc_id < 100]
    assert abs(sum(r.slot < 0.5 for r in large) - large[0].target / 2 / 100_000) <= 1


def test_van_der_corput_points_choose_the_source_of_each_slot(spark):
    targets = spark.createDataFrame([(1, 50.0), (2, 30.0), (3, 1e-6), (4, 20.0), (5, 0.0)], "source_no int, target double")
    found = {}
    for r in schedule(targets).collect():
        found.setdefault(r.source_no, {})[r.block] = r.slot
    n = 2**SLOT_BITS
    point = lambda slot: int(f"{slot:0{SLOT_BITS}b}"[::-1], 2) / n
    share = {1: (0, 0.5), 2: (0.5, 0.8), 4: (0.8, 1)}
    for source, (low, high) in share.items():
        expected = [slot for slot in range(n) if low <= point(slot) < high]
        assert [found[source][block] for block in range(len(found[source]))] == expected
    assert len(found[3]) == 1 and 5 not in found


def test_documents_stand_in_slots_of_their_source(spark):
    rows = [(i, "w " * 50, "abc"[i % 3]) for i in range(600)]
    mixed = [r for r in mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.taken]
    whole = sum({r.doc_id % 3: r.target for r in mixed}.values())
    low = 0
    for source in range(3):
        mine = [r for r in mixed if r.doc_id % 3 == source]
        high = low + mine[0].target / whole
        for r in mine:
            slot = int(r.slot * 2**SLOT_BITS + 1e-6)
            assert low - 1e-3 <= int(f"{slot:0{SLOT_BITS}b}"[::-1], 2) / 2**SLOT_BITS <= high + 1e-3
        low = high


@pytest.mark.parametrize("operator", [find_secrets, rate_documents, mix_documents, fingerprint_documents,
                                      lambda d: score_texts(d, F.lit(False))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
