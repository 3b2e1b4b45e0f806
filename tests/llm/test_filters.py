"""Page rules and reputation, licence texts, personal data and the stages of the corpus pipeline."""

import re

import pytest
from pyspark.sql import functions as F

from herdlake.llm import jobs, pii
from herdlake.llm.licence_scan import scan_licences
from herdlake.llm.licence_texts import FULL_TEXTS, long_texts
from herdlake.llm.url_filter import host_reputation, judge_pages


def test_longest_rule_that_fits_decides(spark):
    urls = {
        "http://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?q=/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr": ("x.com", "/fr", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "x://y://z/": ("y:", "//z/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, jobs.PAGE_RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_pages(pages.where("false"), jobs.PAGE_RULES).count() == 0


def test_reputation_shrinks_to_domain_and_suffix(spark):
    outcomes = [("a.bad.com", 100, 97), ("b.bad.com", 80, 80), ("c.good.com", 100, 2), ("d.good.com", 120, 0), ("e.fine.net", 90, 1)]
    asked = ["a.bad.com", "new.bad.com", "new.good.com", "new.com", "new.net"]
    hosts = spark.createDataFrame([(h,) for h in asked], "host string")
    got = {r.host: r for r in host_reputation(hosts, spark.createDataFrame(outcomes, "host string, n long, bad long")).collect()}
    assert got["a.bad.com"].lower > 0.8 and got["new.bad.com"].mean > 0.8 > 0.2 > got["new.good.com"].mean
    assert got["new.bad.com"].lower < got["a.bad.com"].lower
    assert got["new.com"].mean > got["new.net"].mean and all(r.lower <= r.mean for r in got.values())


def test_licences_are_known_in_any_layout(spark):
    def altered(text):
        text = re.sub(r"\s+", " ", text).replace("License", "Licence").replace('"', "“")
        return "\n".join(["Copyright (c) 2020 A. Person", "All rights reserved.", "", *re.findall(r".{1,50}(?:\s|$)", text)])

    rows = [(i, altered(text)) for i, (_, text) in enumerate(FULL_TEXTS)]
    extra = [(100, None), (101, ""), (102, FULL_TEXTS[0][1] + " And more."), (103, "Prose.\nreleased under the MIT licence\nEnd.")]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows + extra, "doc_id int, text string")).collect()}
    assert [got[i].licence for i, _ in rows] == [name for name, _ in FULL_TEXTS]
    assert [got[i].licence for i, _ in extra] == [None] * 4
    assert got[103].notices == ["MIT"] and got[100].digest == got[101].digest


def test_long_licences_and_notices_in_other_words(spark):
    texts = long_texts()
    rows = [(i, "Copyright 2020 A. Person\n\n" + text.replace("\n", "\r\n  ")) for i, (_, text) in enumerate(texts)]
    lines = {
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        "The source code is made available under the Mozilla Public License, v. 2.0": ["MPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Released under the House Rules.": [],
    }
    notices = [(1000 + i, line) for i, line in enumerate(lines)]
    further = spark.createDataFrame([("House", "Do as\nyou like."), ("None", None)], "licence string, text string")
    docs = spark.createDataFrame(rows + notices + [(2000, "do as you like")], "doc_id int, text string")
    got = {r.doc_id: r for r in scan_licences(docs, further=further).collect()}
    assert len(got) == docs.count() and [got[i].licence for i, _ in rows] == [name for name, _ in texts]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in texts}
    assert [got[i].notices for i, _ in notices] == list(lines.values()) and got[2000].licence == "House"


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}

# Addresses and numbers made up for the test.
PRIVATE = [
    None, "", "mail a.b@c.de, x@y and a@b.c_d@e.f", "é 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (555) 555-0100 +123 +49 30 1234567-", "a@b.c1.2.3.4 +4111111111111111", "10.0.0.1 0.0.0.0 192.168.000.1 127.0.0.256 000.00.0.0000",
    "0" * 4_000 + ".0.0.256", "1" * 50_000, "a" * 50_000 + "@b.c", "+1" + " " * 50_000 + "2",
]


def test_fixed_patterns_equal_plain_regular_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in pii.find_personal_data(docs, None).collect()}
    want = {i: [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, t or "") if ok(m[0])] for i, t in enumerate(PRIVATE)}
    assert got == want


def test_context_gives_away_further_numbers(spark):
    # Numbers made up for the test: a dozen with a country code teach the word before them.
    rows = [(i, f"Please call: +1 (555) 555-01{i:02} today") for i in range(12)] + [(50, "then call: (555) 555-0199 now, room 123 456 789")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    context = pii.learn_context(docs)
    assert [tuple(r) for r in context.collect()] == [("call", "phone")]
    found = {r.doc_id: r for r in pii.find_personal_data(docs, context).collect()}
    assert [(s.kind, rows[-1][1][s.start : s.end]) for s in found[50].learned] == [("phone", "(555) 555-0199")]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs, context).collect()}
    assert masked[50] == "then call: <PHONE> now, room 123 456 789" and masked[3] == "Please call: <PHONE> today"


def test_context_is_followed_to_the_end(spark):
    # Numbers made up for the test.  All words stand before the same ten known numbers or, further down
    # the chain, before the ten numbers that the words above them announce; each adds one of its own.
    seeds, texts, words = [f"+1 (555) 555-{i:04}" for i in range(10)], [], set()
    letters = "abcdefghij"
    for depth in range(6):
        own = [f"(555) 55{depth}-1{i:03}" for i in range(10)]
        for i in range(10):
            word = f"chain{letters[depth]}{letters[i]}"
            words.add(word)
            texts.append("; ".join(f"{word}: {value}" for value in [*seeds, own[i]]))
        seeds = own
    for i in range(1000):
        word = "many" + "".join(letters[int(c)] for c in f"{i:03}")
        words.add(word)
        texts.append("; ".join(f"{word}: +1 (555) 555-{k:04}" for k in range(10)))
    texts.append("manyjjj: (555) 777-0001; other: (555) 777-0002")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    context = pii.learn_context(docs)
    assert {r.pattern: r.announces for r in context.collect()} == dict.fromkeys(words, "phone")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs, context).collect()}
    assert masked.pop(len(texts) - 1) == "manyjjj: <PHONE>; other: (555) 777-0002"
    assert len(masked) == len(texts) - 1 and not any(re.search("[0-9]", t) for t in masked.values())
    assert pii.find_personal_data(docs, context).where("size(learned) > 0").count() == 61


def test_stages_keep_the_columns_and_clean_documents(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small}/documents.parquet").withColumn("n_words", F.nullif(F.lit("extra"), F.lit("")))
    odd = spark.createDataFrame([(-1, None, None, None, None, None), (None, "", "en", "s", 0, "x")], docs.schema)
    kept = docs.unionByName(docs.limit(5)).unionByName(odd)
    for name, stage in pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before.count(), name
    assert kept.count() == kept.select("doc_id").distinct().count() > docs.count() / 2
    assert stage(spark, docs.where("false"), small).count() == 0
    packed = pipeline.STAGES[-1][1](spark, kept, small)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_documents_without_id_are_judged_like_others(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    leak = spark.read.parquet(f"{small}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    # Texts made up for the test.
    texts = ["the herd went up to the high meadow before noon", "milk is weighed twice a day in the old barn", "a collar counts every minute of rumination"]
    rows = [(7, texts[0]), (None, texts[0]), (3, texts[0].upper()), (None, texts[1]), (None, texts[1].upper()), (None, texts[2]), (None, "x " + leak), (9, "y " + leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.keep_one_of_each_group(spark, docs.limit(6), small).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(3, texts[0]), (0, texts[1]), (0, texts[2])])
    clean = pipeline.drop_benchmark_leaks(spark, docs, small).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == sorted((i or 0, t) for i, t in rows[:6])
