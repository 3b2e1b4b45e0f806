"""Groups of aligned tokens equal brute force with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from herdlake.llm.jobs import aligned_tokenizers
from herdlake.llm.tokenizer_alignment import align_tokenizers, common_ends
from herdlake.sources.tables import read_table

ODD = [None, "", " ", "  a", "a  b\n\n c \t", "a\0b", "tab\tand　wide", "one▁mark", "<|endoftext|> <s> text", "日本語 🐄 é", "word " * 20_000, "same text", "same text"]


def test_common_ends_for_any_size_of_piece():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.flatnonzero(rng.random(60) < share) for share in rng.random(2))
        for steps in (1, 2, 7, 64):
            i, j = common_ends(a, b, steps)
            assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_brute_force(spark, small):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable characters by which the vocabulary file writes bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(" ab\né,1▁", k=rng.randint(1, 25))) for _ in range(300)] + [r.text for r in read_table(spark, small, "documents").limit(60).collect()]

    def ends(tokens):
        return np.cumsum([len(t) for t in tokens]).tolist()

    rows, links = {}, Counter()
    for i, text in enumerate(texts):
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(t)) for t in ids_a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t, p in ((t, b.id_to_piece(t)) for t in ids_b)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows[i] = ([], [], [])
            continue
        at_a, at_b = ({end: at for at, end in enumerate(ends(tokens))} for tokens in (bytes_a, bytes_b))
        rows[i] = (ids_a, ids_b, [(at_a[e], at_b[e]) for e in sorted(at_a.keys() & at_b.keys())])
        links.update((ids_a[x], ids_b[y]) for x, y in rows[i][2])
    most = Counter()
    for (_, of_b), n in links.items():
        most[of_b] = max(most[of_b], n)
    want = {}
    for i, (ids_a, ids_b, met) in rows.items():
        groups = [",".join(map(str, ids_a[x0 + 1 : x + 1])) + "|" + ",".join(map(str, ids_b[y0 + 1 : y + 1])) for (x0, y0), (x, y) in zip([(-1, -1), *met], met)]
        counts = [links[ids_a[x], ids_b[y]] for x, y in met]
        best = sum(n == most[ids_b[y]] for n, (_, y) in zip(counts, met))
        want[i] = (len(ids_a), len(ids_b), len(met), len(met), best, sum(counts), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(5)
    found = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).collect()
    assert {r.id: tuple(r)[1:] for r in found} == want


def test_job_columns_and_no_documents(spark, small, scratch):
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    read_table(spark, small, "documents").where("false").write.parquet(f"{scratch}/documents.parquet")
    none = aligned_tokenizers(spark, scratch)
    assert none.columns == names and none.count() == 0
