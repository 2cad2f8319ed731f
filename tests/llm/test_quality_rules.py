"""Counts against a plain version, and verdicts on planted junk."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from capstan.llm.quality_rules import judge_quality
from capstan.llm.text_statistics import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), len(lines), len(set(words)))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\t\x0b#|é ", max_size=60)), max_size=5))
def test_counts_match(texts):
    found = text_counts(pa.array(texts, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_distinct_words"]
    assert [tuple(int(found[n][i]) for n in names) for i in range(len(texts))] == [*map(_plain, texts)]


def test_junk_goes_and_clean_texts_stay(spark):
    draw = random.Random(6)
    rows = []
    for i in range(900):
        source, lang = f"s{i % 4}", [None, "en", "de"][i % 3]
        text = " ".join("".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 9)))
                        for _ in range(draw.randint(30, 90)))
        kind = ["clean", "symbols", "capitals", "lines"][i % 50 if i % 50 < 4 else 0]
        if kind == "symbols":
            text = text.replace(" ", " ### ")
        elif kind == "capitals":
            text = text.upper()
        elif kind == "lines":
            text = "\n".join(x for x in re.findall(r"(?:\S+ ){4}", text) for _ in range(2))
        rows.append((i, text, lang, source, kind))
    rows += [(1000, None, "en", "s0", "bad"), (1001, "", None, None, "bad"),
             (1002, "too few words", "xx", "lone", "bad"), (1003, rows[0][1], "xx", "lone", "clean"),
             (1004, "a b c d e " * 60_000, "en", "s0", "bad")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    for min_texts in (1, 50, 10_000):
        found = {r.doc_id: r for r in judge_quality(frame, min_texts).collect()}
        assert len(found) == len(rows)
        assert all(found[i].kept == (kind == "clean") for i, *_, kind in rows if i != 1003 or min_texts > 1)
        assert all(found[i].base_failed for i in (1000, 1001, 1002, 1004))
    assert judge_quality(frame.filter("false")).count() == 0
