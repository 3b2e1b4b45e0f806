"""Recognising licence texts by the digest of their canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm.licence_texts import FULL_TEXTS, licence_names, long_texts

COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*+(?:copyright\s*+(?:\(c\)|©|[0-9<\[{])|\(c\)\s|©|all rights reserved)[^\n]*+"
#: Spellings that count as equal: the part to replace and what stands for it.
SPELLINGS = [
    (r"licenc", "licens"),
    (r"whilst", "while"),
    (r"acknowledgement", "acknowledgment"),
    (r"(?<=\p{L}{3})is(?=(?:e[ds]?|ing|ations?)\b)", "iz"),
    (r"(?<=\p{L}{2})our(?=s?\b)", "or"),
]
#: A canonical line that names a licence, and the name in it.
NOTICE = (r"^(?:(?:(?:this|the|these|all|our) (?:\p{L}+ ){1,4}?(?:is|are) )?(?:made )?(?:licensed|released|distributed|published|available|provided|shared)"
          r" under (?:the )?(?:(?:terms|conditions|terms and conditions) of (?:the )?)?|spdxlicenseidentifier )(.+)$")


def canonical_lines(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, with one spelling; lines stay apart."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for other, usual in SPELLINGS:
        text = F.regexp_replace(text, other, usual)
    text = F.regexp_replace(text, r"(?<=\p{L})-(?=\p{L})", "")
    return F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " "), "\n"), lambda line: F.trim(line))


def whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def scan_licences(docs: DataFrame, text_col: str = "text", further: DataFrame | None = None) -> DataFrame:
    """All columns but the text, with ``digest``, ``licence`` and ``notices``.

    ``digest`` is the SHA-256 of the whole canonical text; ``licence`` names the known licence with the
    same digest, or is null.  ``notices`` lists licences that single lines of the text name.  An empty
    or null text has the digest of nothing and no licence.  ``further`` adds licences to the known ones:
    a table of ``licence`` and whole ``text``.
    """
    spark = docs.sparkSession
    wordings = spark.createDataFrame(FULL_TEXTS + long_texts(), "licence string, text string")
    if further is not None:
        wordings = wordings.unionByName(further.select("licence", "text").where("text IS NOT NULL"))
    known = wordings.select("licence", F.sha2(whole(canonical_lines(F.col("text"))), 256).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))
    called = spark.createDataFrame(licence_names(), "licence string, text string").select("licence", whole(canonical_lines(F.col("text"))).alias("name")).distinct().collect()
    names = F.map_from_arrays(F.lit([n.name for n in called]), F.lit([n.licence for n in called]))
    lines = F.filter("_lines", lambda line: line.rlike(NOTICE))
    named = F.array_sort(F.array_distinct(F.array_compact(F.transform(lines, lambda line: F.try_element_at(names, F.regexp_extract(line, NOTICE, 1))))))
    texts = docs.drop("licence").withColumn("_lines", canonical_lines(F.col(text_col))).withColumns({"digest": F.sha2(whole(F.col("_lines")), 256), "notices": named}).drop("_lines", text_col)
    return texts.join(known, "digest", "left")
