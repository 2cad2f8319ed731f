"""Every stage of the corpus pipeline on odd tables, and the whole pipeline."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from capstan.llm.piece_encoding import default_model_file
from capstan.llm.quality_rules import judge_quality
from capstan.llm.secret_scan import MARK
from capstan.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["its_key", "its_language", "its_lang", "its_source", "its_id", "its_draw", "limit", "limits",
            "document", "own", "draw", "position", "positions", "size", "slot", "target", "fingerprint",
            "component", "component_id", "label", "features", "start", "length", "host", "h", "s", "hit",
            "starts", "key", "r_host", "k_host", "language", "declared", "letters", "fused", "symbols"]
WORDS = {"en": "the and with thing from house over night where though river bridge old new".split(),
         "de": "der und nicht straße über schön auch zwischen mädchen jetzt haus fluss alt neu".split()}


def _rows():
    """Documents of made-up prose, some with a made-up credential."""
    draw = random.Random(21)
    rows = []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        text = " ".join(draw.choice(WORDS[lang]) for _ in range(40))
        if i % 6 == 0:
            text += f' token = "{draw.getrandbits(160):040x}"'
        rows.append((i, text, lang, "web" if i % 3 else "books", len(text)))
    return rows


ODD = [(None, None, None, None, None), (None, "the old house and the river", None, None, None),
       (500, "", "en", "web", 0), (500, "", "en", "web", 0), (501, " \n\t ", None, "", None),
       (502, "the night " * 50_000, "en", None, 1)]
TABLES = {"odd": [*_rows(), *ODD], "empty": [], "nulls": [(None,) * 5] * 3,
          "no languages": [(i, t, None, s, n) for i, t, _, s, n in _rows()]}


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_tables(spark, name, stage, table):
    documents = spark.createDataFrame(TABLES[table], SCHEMA)
    for extra in CLASHING:
        documents = documents.withColumn(extra, documents["doc_id"])
    out = stage(spark, documents, "")
    rows = out.collect()
    if name == "encode":
        assert len(rows) == len(TABLES[table]) and "text" not in out.columns
    else:
        assert out.columns == documents.columns
        ids = {r[0] for r in TABLES[table]}
        assert {r.doc_id for r in rows} <= ids
        assert table != "odd" or len({r.doc_id for r in rows}) >= 120
    assert all(r[c] == r.doc_id for r in rows for c in CLASHING)


def test_clashing_names_in_other_operators(spark):
    urls = spark.createDataFrame([(1, "https://a.example.com/en/x"), (2, None)], "doc_id long, url string")
    texts = spark.createDataFrame(_rows(), SCHEMA)
    for extra in CLASHING:
        urls, texts = urls.withColumn(extra, urls["doc_id"]), texts.withColumn(extra, texts["doc_id"])
    rules = spark.createDataFrame([("example.com", "/en/", "block")], "host string, path string, verdict string")
    judged = judge_urls(urls, rules).collect()
    assert {(r.doc_id, r.h, r.starts, r.verdict) for r in judged} == {(1, 1, 1, "block"), (2, 2, 2, "allow")}
    judged = judge_quality(texts).collect()
    assert len(judged) == 120 and all(r.limit == r.its_lang == r.doc_id for r in judged)


def test_whole_pipeline(spark, tmp_path):
    """Copies and unreadable texts go, secrets are hidden, and all other documents arrive."""
    rows = _rows()
    copies = [(1000 + i, *rows[i][1:]) for i in range(20)]
    junk = [(2000, "12 34 56", "en", "web", 8), (2001, None, None, None, None)]
    spark.createDataFrame([*rows, *copies, *junk], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: r.ids for r in out}
    # The mix leaves out documents of sources with more words than their target.
    assert set(found) <= set(range(120)) and len(found) > 60
    model = SentencePieceProcessor(model_file=default_model_file())
    for i, ids in found.items():
        text = model.decode(memoryview(bytes(ids)).cast("I").tolist())
        before, sign, _ = rows[i][1].partition(' token = "')
        assert text == (f'{before} token = "{MARK}"' if sign else before)
