"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import xxhash

from herdlake.llm import simhash_dedup
from herdlake.llm.components import connected_components
from herdlake.llm.substring_dedup import remove_repeats


def slow_fingerprint(text):
    words = (text or "").lower().encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, max_bits):
    """Smallest id that links of at most ``max_bits`` reach, by visiting all pairs."""
    out = {}
    for start in sorted(prints):
        if start in out:
            continue
        todo = [start]
        while todo:
            a = todo.pop()
            if a not in out:
                out[a] = start
                todo += [b for b in prints if b not in out and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    return out


def sample_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:25]:
        changed = text.split()
        changed[len(changed) // 2] = "other"
        texts += [text, " ".join(changed)]
    return texts + [None, "", " \n", "one", "one two", "ONE two", "word " * 30_000]


def test_fingerprints_and_groups_equal_brute_force(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i + 1, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp int, component string")
    got = {r.id: (r.fp % (1 << 64), r.component) for r in simhash_dedup.simhash_components(docs).collect()}
    prints = {i + 1: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = groups_of(prints, 3)
    assert got == {i: (prints[i], want[i]) for i in prints}


def test_long_posting_lists_connect_the_same_fingerprints(spark):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        for _ in range(40):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(p)
    signed = {simhash_dedup._signed(p): p for p in prints}
    fps = spark.createDataFrame([(s,) for s in signed], "fp long")
    for max_bits in (1, 2, 3):
        want = groups_of(signed, max_bits)
        for longest in (1000, 1):
            links = simhash_dedup.near_links(fps, max_bits, pairwise_list=longest)
            found = {r.node: r.component for r in connected_components(links).collect()}
            assert all((signed[r.a] ^ signed[r.b]).bit_count() <= max_bits for r in links.collect())
            assert {s: found.get(s, s) for s in signed} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(3)
    words = [str(n) for n in range(400)]
    passages = [rng.choices(words, k=rng.randint(30, 90)) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(1, 60)) for _ in range(rng.randint(1, 4))]
        texts.append(rng.choice(" \n\t").join(w for part in parts for w in part))
    texts += [texts[0], None, "", "a b " * 60, "same " * 500, "ü" * 50_000]
    window = 35
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    want = {}
    for i, w in enumerate(split):
        gone = set()
        for at in range(len(w) - window + 1):
            if seen[tuple(w[at : at + window])] > 1:
                gone |= set(range(at, at + window))
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()} == want


def test_equal_rows_repeat_each_other_and_an_empty_table_stays_empty(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "alone")], "doc_id int, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeats(docs).collect()) == [(1, 0), (40, 40), (40, 40)]
    empty = docs.where("false")
    assert remove_repeats(empty).count() == 0
    assert simhash_dedup.simhash_components(empty).count() == 0
