"""Corpus operators on empty tables and on very long runs, made up for the tests."""

import random
import re
import time

from panelspark.llm.language import fit_language, predicted_language
from panelspark.llm.personal_data import base_spans
from panelspark.llm.quality import CUT, fit_quality, quality_score


def test_without_labels_every_document_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    score = quality_score(fit_quality(docs, labels))
    assert all(CUT <= r.s <= 1 for r in docs.select(score("text").alias("s")).collect())
    assert docs.limit(0).select(score("text")).collect() == []


def test_without_training_texts_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "xx")], "doc_id long, text string, lang string")
    predicted = predicted_language(fit_language(docs))
    assert [r.p.lang for r in docs.select(predicted("text").alias("p")).collect()] == ["und", "und"]
    assert docs.limit(0).select(predicted("text")).collect() == []


def test_languages_are_learned_from_any_part_of_a_text(spark):
    words = {"aa": "kato mire solu tenda vika ", "bb": "schrum pfolt grenz wucht kracht "}
    rows = [(i, "12 " * 2_000 + words[lang] * 60, lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(rows + rows[:2] + [(None, words["aa"], "aa"), (99, "", "bb")], "doc_id long, text string, lang string")
    predicted = predicted_language(fit_language(docs))
    short = spark.createDataFrame([(lang, text[:20]) for lang, text in words.items()], "lang string, text string")
    assert all(r.lang == r.p.lang for r in short.select("lang", predicted("text").alias("p")).collect())


def test_addresses_match_the_plain_pattern_and_long_runs_take_no_time():
    plain, rng = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("0129.. a", k=rng.randint(1, 40)))
        expected = [(m.start(), m.end()) for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(start, end) for place, start, end, _ in base_spans(text) if place == 1] == expected
    start = time.perf_counter()
    base_spans("7" * 1_000_000)
    assert time.perf_counter() - start < 20
