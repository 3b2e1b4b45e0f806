"""Decontamination, language, quality, packing: brute force, held-out accuracy and exact round trips."""

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from herdlake.llm import boosted_trees, jobs, line_field, quality_classifier
from herdlake.llm.decontamination import contamination
from herdlake.llm.language_id import fit_languages, predict_languages
from herdlake.llm.packing import pack_documents
from herdlake.llm.quality_classifier import fit_line_field, score_quality
from herdlake.llm.quality_rules import document_counts, fit_quality_trees, judge_quality
from herdlake.llm.textarrays import blocks
from herdlake.llm.textstats import FEATURES
from herdlake.sources.tables import read_table

ODD = [None, "", " \n ", "###", "É", "word " * 20_000]


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉ1", k=rng.randint(1, 3))) for _ in range(12)]
    items = [" ".join(rng.choices(words, k=k)) for k in (25, 14, 10, 11, 4, 3)] + [None, "?!", "Rare-Word"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [f"{texts[i]}; {items[i % 4].upper()}, {texts[i + 1]}" for i in range(30)] + ODD + ["rare word", "a rare, WORD."]

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    want = {}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for item, item_text in enumerate(items):
            sought = split(item_text)
            size = min(10, len(sought))
            for window in {tuple(sought[j : j + size]) for j in range(len(sought) - size + 1)} if sought else ():
                for at in range(len(w) - size + 1):
                    if tuple(w[at : at + size]) == window:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark).collect()} == want
    assert contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_language_of_held_out_texts(spark, small):
    got = jobs.document_languages(spark, small).join(read_table(spark, small, "documents").select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_texts_without_letters_are_undetermined(spark):
    model = fit_languages(spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "en"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*ODD, "123", "the"])], "doc_id int, text string, score string")
    got = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [got[i].lang_pred == "und" for i in range(8)] == [True, True, True, True, False, False, True, False]
    assert got[7].lang_pred == "en" and all(0 <= r.score <= 1 for r in got.values())
    nothing = fit_languages(docs.select("text", "score").where("false").withColumnRenamed("score", "lang"))
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_text_counts_equal_brute_force(spark, small):
    texts = [r.text for r in read_table(spark, small, "documents").limit(150).collect()] + ODD + ["a b\na b\n\na b\nc\n", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 0"]
    want = {}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        copies = {w for w in windows if windows.count(w) > 1} if len(windows) < 5000 else set(windows)
        repeats = {k for j, w in enumerate(windows) if w in copies for k in range(j, j + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in document_counts(docs).collect()} == want


def test_quality_of_held_out_documents(spark, small):
    docs, labels = (read_table(spark, small, t) for t in ("documents", "labels"))
    trees, field = fit_quality_trees(docs, labels.where("doc_id % 2 = 0")), fit_line_field(docs, labels.where("doc_id % 2 = 0"))
    held_out = labels.where("doc_id % 2 = 1")
    kept = judge_quality(docs, trees).withColumnRenamed("id", "doc_id").drop("quality").join(held_out, "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in kept]) > 0.9
    scored = score_quality(docs.select("doc_id", "text"), field).join(held_out, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in scored]) > 0.9
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, field).collect())


def test_without_labels_only_the_fixed_rules_decide(spark, small):
    docs, labels = (read_table(spark, small, t) for t in ("documents", "labels"))
    assert fit_quality_trees(docs, labels.where("false")) is None
    assert judge_quality(docs, None).where("kept = base_failed").count() == 0


def test_trees_follow_their_constraint():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) + 0.2 * rng.random(3000) > 0.6).astype(float)
    trees = boosted_trees.fit(x, y, np.array([1, 0, 0]))
    grid = np.column_stack((np.linspace(0, 1, 400), np.full(400, 0.5), np.full(400, 0.5)))
    assert (np.diff(trees.probability(grid)) >= -1e-12).all()
    assert np.mean((trees.probability(x) > 0.5) == y) > 0.85


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    texts, potential, links = np.repeat([0, 1, 2], [1, 4, 3]), rng.normal(size=8), rng.normal(size=(2, 2))
    got, _ = line_field._forward_backward(potential, links, texts)
    for text in range(3):
        own = potential[texts == text]
        weight, good = 0.0, np.zeros(len(own))
        for states in np.ndindex(*[2] * len(own)):
            s = np.array(states)
            w = np.exp((own * (s - 0.5)).sum() + links[s[:-1], s[1:]].sum())
            weight, good = weight + w, good + w * s
        assert np.allclose(got[texts == text], good / weight)


def test_long_texts_are_judged_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    field = line_field.LineField(rng.normal(size=3 * len(FEATURES) + 1), rng.normal(size=(2, 2)), np.zeros(3 * len(FEATURES)), np.full(3 * len(FEATURES), 10.0))
    texts, potential = np.repeat([0, 1, 2, 5], [1, 40, 7, 12]), 3 * rng.normal(size=60)
    whole = line_field._forward_backward(potential, field.links, texts)[0]
    for stretch in (1, 3, 7, 100):
        assert np.allclose(field.marginals(potential, texts, stretch), whole)
    text = "\n".join(" ".join(rng.choice(["a", "long", "word", "#", "1"], rng.integers(0, 9))) for _ in range(3000)) + "\n"
    block = next(blocks(pa.array([text])))
    x, _, length = quality_classifier.line_features(block)
    monkeypatch.setattr(quality_classifier, "BLOCK_BYTES", 1000)
    parts = list(quality_classifier.long_text_features(block))
    assert len(parts) > 10 and np.array_equal(np.concatenate([p[0] for p in parts]), x) and np.array_equal(np.concatenate([p[1] for p in parts]), length)
    monkeypatch.undo()
    began = time.perf_counter()
    potential, texts, length = quality_classifier._judged_lines(next(blocks(pa.array(["ab\n" * 1_000_000]))), field)
    assert len(field.marginals(potential, texts)) == len(length) == 1_000_000 and time.perf_counter() - began < 30


def test_packed_pieces_hold_all_tokens_in_order(spark, small):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [r.text for r in read_table(spark, small, "documents").collect()] + ODD + ["a  b\n\n c \t", " x ", "’tis «so» \u3000 ok"]
    texts += ["<|endoftext|>", "<|endoftext|> a", "a <|endoftext|> b", "a b <|endoftext|>", "word " * 3000 + " <|endoftext|>\n<|endoftext|>x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces, at = sorted(by_doc[i], key=lambda r: r.piece), 0
        for piece in pieces:
            part = np.array(ids[at : at + piece.length], "<u4")
            assert (piece.start, piece.ids_crc32) == (at, zlib.crc32(part.tobytes()))
            at += piece.length
        assert at == len(ids) and all(p.length == 2048 for p in pieces[1:]) and len(pieces) == -(-len(ids) // 2048)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= 1.01 * -(-sum(r.length for r in rows) // 2048) + 1
