"""Spelling variants equal brute force."""

import random

import pytest
from pyspark.sql import functions as F

from herdlake.llm import spelling_variants
from herdlake.llm.spelling_variants import count_words, group_variants, letter_runs


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio):
    form, out = {}, {}
    for word in counts:
        near = sorted((-counts[x], x) for x in counts if one_apart(word, x))
        form[word] = near[0][1] if near and -near[0][0] >= ratio * counts[word] else None
        out[word] = [counts[word], len(near), form[word], counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word].append(root)
    return {word: tuple(row) for word, row in out.items()}


@pytest.mark.parametrize("shard_rows", [spelling_variants.SHARD_ROWS, 50])
def test_variants_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(spelling_variants, "SHARD_ROWS", shard_rows)
    rng = random.Random(5)
    words = {"".join(rng.choices("abÿ", k=rng.randint(1, 8))) for _ in range(400)} | {"a" * 70, "a" * 71, "b" + "a" * 70}
    counts = {w: int(3 ** rng.randint(0, 8)) for w in words}
    vocabulary = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_variants(vocabulary, ratio=3).collect()}
    assert got == brute_force(counts, 3)
    assert any(r[4] not in (w, r[2]) for w, r in got.items())


def test_words_of_texts(spark):
    texts = ["Été-Letters LETTERS’ letters2letters", None, "", "éTÉ İstanbul xx", "letters " * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    assert {r.word: r.n for r in count_words(words, shortest=3, least=1).collect()} == {"Été": 1, "étÉ": 1, "letters": 50_004, "stanbul": 1}
    assert group_variants(count_words(words.where("false"))).count() == 0
