"""The final columns of the corpus jobs, written as their readers expect them, and texts made to mislead hashes."""

import hashlib
import re

import pytest

from herdlake.llm import jobs
from herdlake.llm.substring_dedup import remove_repeats
from herdlake.sources.tables import read_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_written_columns(spark, small, scratch):
    docs = [(1, "Write to ann@example.org or 10.0.0.1, é +49 30 1234567."), (2, None), (3, "Nothing here but a few plain words in a row for the benchmark to find again.")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    items = [(7, "a few plain words in a row for the benchmark to find"), (12, "plain words in a row for the benchmark to find again")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r for r in jobs.personal_data(spark, scratch).collect()}
    spans = "email:9:24,ip:28:36,phone:40:54"
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone, found[1].spans, found[1].base_sha256) == (1, 1, 0, 1, spans, digest(spans))
    assert (found[2].spans, found[2].base_sha256) == ("", digest(""))

    hit = {r.doc_id: r for r in jobs.benchmark_contamination(spark, scratch).collect()}
    assert (hit[3].n_words, hit[3].n_hit, hit[3].n_items, hit[3].contaminated, hit[3].items_sha256) == (16, 13, 2, True, digest("12,7"))
    assert (hit[2].n_words, hit[2].n_hit, hit[2].contaminated, hit[2].items_sha256) == (0, 0, False, digest(""))

    prints = {r.doc_id: r for r in jobs.simhash_near_duplicates(spark, scratch).collect()}
    assert prints[2].fingerprint == "0" * 16 and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in prints.values())
    assert all(r.component_id == r.doc_id for r in prints.values())


def test_words_made_to_hash_alike_stay_apart(spark):
    """Two words of a and b whose difference is divisible by high powers of two in any sum of powers."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    common = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join([*common[:20], word, *common[20:]])), (2, " ".join([*common[:20], other, *common[20:]]))], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeats(docs).collect()} == {0}


def test_pipeline_stages_keep_columns_named_like_their_own(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = read_table(spark, small, "documents").limit(20).selectExpr("*", "concat('k', doc_id) AS key")
    for stage in (pipeline.keep_one_of_each_group, pipeline.drop_benchmark_leaks):
        kept = stage(spark, docs, small)
        assert kept.schema == docs.schema and all(r.key == f"k{r.doc_id}" for r in kept.collect())
