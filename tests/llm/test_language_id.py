"""Language identification on texts made up for the test."""

import random

from pyspark.sql import functions as F

from capstan.llm import language_id
from capstan.llm.language_id import identify_languages, keep_identified, train_languages, visible_text

WORDS = {"en": "the and with thing from house over night where though".split(),
         "de": "der und nicht straße über schön auch zwischen mädchen jetzt".split(),
         "fr": "les être où garçon déjà très beaucoup toujours quelque peut".split()}


def _documents(spark):
    draw = random.Random(13)
    rows = []
    for i in range(600):
        lang = ["en", "de", "fr"][i % 3]
        rows.append((i, " ".join(draw.choice(WORDS[lang]) for _ in range(draw.randint(5, 60))),
                     None if i % 10 == 0 else lang, f"{lang}.example.{'org' if i % 2 else lang}", 1))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, prior int")


def test_all_evidence_counts(spark):
    _, documents = _documents(spark)
    model = train_languages(documents)
    assert model.languages == ["de", "en", "fr"]
    known = documents.selectExpr("doc_id", "text", "lang as declared", "source as host")
    odd = [(1000, "", "de", None), (1001, None, None, "en.example.org"), (1002, "123 456", None, "new.example.de"),
           (1003, None, None, None), (1004, "les garçon " * 20_000, "en", "en.example.org"),
           (1005, "der und nicht über schön", "DE-at", "en.example.org"), (1005, "der und nicht über schön", "DE-at", "en.example.org")]
    found = identify_languages(known.union(spark.createDataFrame(odd, known.schema)), model)
    rows = found.collect()
    assert len(rows) == 607 and all(0 < r.confidence <= 1.000001 for r in rows)
    told = {r.doc_id: r for r in rows}
    assert all(told[i].language == ["en", "de", "fr"][i % 3] for i in range(600))
    assert [told[i].language for i in (1000, 1001, 1002, 1004, 1005)] == ["de", "en", "de", "fr", "de"]
    assert told[1000].text_language is None and told[1003].confidence < 0.5
    assert identify_languages(known.filter("false"), model).count() == 0


def test_filter_keeps_clean_documents(spark):
    rows, documents = _documents(spark)
    more = [(2000, None, "en", "x", 1), (2001, "", "en", "x", 1), (2002, "12 34", "en", None, 1), rows[5]]
    kept = keep_identified(documents.union(spark.createDataFrame(more, documents.schema)))
    assert kept.columns == documents.columns
    found = sorted((r.doc_id, r.text, r.lang) for r in kept.collect())
    assert found == sorted([(i, t, ["en", "de", "fr"][i % 3]) for i, t, *_ in [*rows, rows[5]]])


def test_without_known_languages(spark):
    _, documents = _documents(spark)
    unknown = documents.filter("lang is null")
    model = train_languages(unknown)
    assert model.languages == []
    told = identify_languages(unknown.selectExpr("doc_id", "text", "lang as declared", "source as host"), model)
    assert {(r.language, r.confidence, r.text_language) for r in told.collect()} == {(None, 0.0, None)}
    assert told.count() == keep_identified(unknown).count() == 60


def test_visible_text(spark):
    html = '<html lang="en"><style>p{a:b}</style><SCRIPT x>var t="</p>";</SCRIPT><!-- <b> --><p>one&amp;two</p>'
    assert spark.range(1).select(visible_text(F.lit(html))).first()[0].split() == ["one", "two"]


def test_rare_languages_are_learnt(spark, monkeypatch):
    """The sample is smaller than the corpus, and each language still has its texts in it."""
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 30)
    rows, documents = _documents(spark)
    rare = [(3000 + i, "het huis wordt vandaag nieuw gebouwd langs het mooie water", "nl", "nl.example.nl", 1)
            for i in range(3)]
    alike = [(None, "talo rakennetaan uudelleen järven rannalle", "fi", "fi.example.fi", 1)] * 200
    corpus = documents.union(spark.createDataFrame([*rare, *alike], documents.schema))
    assert train_languages(corpus).languages == ["de", "en", "fi", "fr", "nl"]
    kept = {(r.doc_id, r.lang) for r in keep_identified(corpus).collect()}
    assert kept == {(i, ["en", "de", "fr"][i % 3]) for i in range(600)} | {(r[0], "nl") for r in rare} | {(None, "fi")}


def test_stray_values_of_lang_are_no_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    rows = [(i, "some words", "en") for i in range(5)] + [(i, "des mots", "fr") for i in range(5, 8)]
    rows += [(i, "noise", f"x{i}") for i in range(8, 30)]
    assert train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["en", "fr"]
