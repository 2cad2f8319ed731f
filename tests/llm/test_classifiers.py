"""Quality trees and the secrets forest on texts made up for the test."""

import hashlib
import random
import string
from collections import Counter

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from capstan.llm.flat_trees import flatten
from capstan.llm.quality_classifier import score_quality, train_quality
from capstan.llm.secret_scan import FEATURES, MARK, redact_secrets, scan_secrets, train_forest

TEXT_SCHEMA = "doc_id long, text string, score string"


def _sentence(draw, words):
    return " ".join(draw.choice(["the", "river", "runs", "underneath", "old", "bridges", "at",
                                 "night", "while", "internationalization", "sleeps"])
                    for _ in range(words))


def test_flat_trees_agree_with_spark(spark):
    draw = np.random.default_rng(10)
    rows = draw.normal(size=(400, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    frame = spark.createDataFrame([(Vectors.dense(r), float(y)) for r, y in zip(rows, labels, strict=True)],
                                  ["features", "label"])
    for fit in (GBTClassifier(maxIter=4, maxDepth=3), RandomForestClassifier(numTrees=4, maxDepth=4)):
        model = fit.fit(frame)
        wanted = [r.probability[1] for r in model.transform(frame).select("probability").collect()]
        assert np.allclose(flatten(model).probability(rows), wanted)


def test_quality_on_held_out_texts(spark):
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(400):
        text = _sentence(draw, draw.randint(20, 80))
        if i % 4 == 0:
            text = text.replace(" ", " %%% ") if i % 8 else text.upper()
        rows.append((i, text, "own"))
        labels.append((i, int(i % 4 > 0)))
    rows += [(900, None, ""), (901, "", ""), (902, "word " * 100_000, ""), (None, "x", "")]
    frame = spark.createDataFrame(rows, TEXT_SCHEMA)
    known = spark.createDataFrame([*labels, (None, 1), (900, None)], "doc_id long, label int")
    model = train_quality(frame, known.filter("doc_id is null or doc_id < 300 or label is null"))
    found = {r.doc_id: r.score for r in score_quality(frame, model).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == (y == 1) for i, y in labels if i >= 300]) > 0.95
    assert score_quality(frame, train_quality(frame, known.filter("false"))).first().score == 0.5


def _with_secrets(spark):
    """Texts with made-up credentials, numbers, addresses and long words."""
    draw = random.Random(12)
    rows, secrets = [], {}
    for i in range(300):
        text = _sentence(draw, 40)
        digest = hashlib.sha1(str(i).encode()).hexdigest()
        if i % 5 == 0:
            text = f'{text}\napi_token = "{digest}" é {text}'
            secrets[i] = digest
        elif i % 5 == 1:
            text += f" card {draw.randrange(10**15, 10**16)} https://site.example/some/path/to/page.html"
        rows.append((i, text, "own"))
    rows += [(900, None, ""), (901, "", ""), (902, "y" * 200_000, ""), (903, rows[0][1], "")]
    secrets[903] = secrets[0]
    return rows, secrets, spark.createDataFrame(rows, TEXT_SCHEMA)


def test_secrets_are_found_and_nothing_else(spark):
    rows, secrets, frame = _with_secrets(spark)
    texts = {i: t for i, t, _ in rows}
    found = scan_secrets(frame).collect()
    assert len(found) > 2 * len(secrets)
    assert {r.doc_id: texts[r.doc_id][r.start:r.start + r.length]
            for r in found if r.is_secret} == secrets
    assert scan_secrets(frame.filter("doc_id in (900, 901)")).count() == 0


def test_secrets_are_redacted(spark):
    rows, secrets, frame = _with_secrets(spark)
    redacted = redact_secrets(frame)
    assert redacted.schema == frame.schema
    assert {tuple(r) for r in redacted.collect()} == {
        (i, t.replace(secrets[i], MARK) if i in secrets else t, s) for i, t, s in rows}


def test_forest_learns_both_labels_from_many_findings(spark):
    """Each label has more findings than the sample holds."""
    label = (F.col("id") % 5 < 2).cast("int")
    features = F.array(*(label * 0.5 + F.rand(i) * 0.4 for i in range(len(FEATURES))))
    findings = spark.range(150_000).select(F.col("id").alias("doc_id"), F.lit(7).alias("start"),
                                           features.alias("features"), label.alias("label"))
    forest = train_forest(findings)
    low, high = forest.probability(np.array([[0.2] * len(FEATURES), [0.7] * len(FEATURES)]))
    assert low < 0.1 and high > 0.9


def test_secrets_in_every_kind_of_assignment(spark):
    """Made-up credentials in settings, addresses and short passwords, among harmless values."""
    draw = random.Random(14)
    short = lambda: "".join(draw.choice("abcdefghkmnpqrstXYZ") + draw.choice("23456789") for _ in range(4))
    digest = lambda: f"{draw.getrandbits(160):040x}"
    forms = [("api_token={}", digest), ("export AWS_SECRET_ACCESS_KEY={}", digest),
             ("https://site.example/some/path?access_token={}&page=2", digest),
             ("password: {}", short), ('{{"password": "{}"}}', short), ("https://site.example/in?pwd={}", short),
             ("password: underneath", None), ("token = internationalization", None),
             ("https://site.example/some/path/to/page.html?from=/river/bridges/night", None)]
    rows, wanted = [], []
    for i in range(360):
        form, value = forms[i % len(forms)]
        before, after = _sentence(draw, 30), _sentence(draw, 10)
        secret = value() if value else ""
        rows.append((i, f"{before} {form.format(secret) if value else form} {after}", ""))
        wanted.append(rows[-1][1].replace(secret, MARK) if value else rows[-1][1])
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()}
    assert [found[i] for i in range(360)] == wanted


def _letters(draw, alphabet, length):
    return "".join(draw.choices(alphabet, k=length))


# Made-up credentials. The rule that labels findings knows the first kinds by their form or name.
MIXED = string.ascii_letters + string.digits
FAMILIAR = {
    "named": lambda d: ('api_token = "{}"', _letters(d, "0123456789abcdef", 40)),
    "slashes": lambda d: ("export AWS_SECRET_ACCESS_KEY={}", "a1/" + _letters(d, MIXED, 20) + "/" + _letters(d, MIXED, 16)),
    "signed": lambda d: ("token={}", ".".join(["eyJ" + _letters(d, MIXED, 33), "eyJ" + _letters(d, MIXED, 70), _letters(d, MIXED + "-_", 43)])),
    "bearer": lambda d: ("Authorization: Bearer {}", ".".join(["eyJ" + _letters(d, MIXED, 33), "eyJ" + _letters(d, MIXED, 70), _letters(d, MIXED + "-_", 43)])),
    "cloud": lambda d: ("{}", "AKIA" + _letters(d, string.ascii_uppercase + string.digits, 16)),
    "hosting": lambda d: ("{}", "ghp_" + _letters(d, MIXED, 36)),
    "login": lambda d: ("postgres://reader:{}@db.example:5432/river", _letters(d, MIXED + "!$", 9)),
    "key": lambda d: ("{}", "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(_letters(d, MIXED + "+/", 64) for _ in range(4)) + "\n-----END RSA PRIVATE KEY-----"),
}
UNFAMILIAR = {
    "chat": lambda d: ("{}", f"xoxb-{d.randrange(10**11, 10**12)}-{_letters(d, MIXED, 24)}"),
    "package": lambda d: ("{}", "npm_" + _letters(d, MIXED, 36)),
    "payment": lambda d: ("{}", "sk_live_" + _letters(d, MIXED, 24)),
    "mail": lambda d: ("{}", f"SG.{_letters(d, MIXED, 22)}.{_letters(d, MIXED + '-_', 43)}"),
    "bare": lambda d: ("{}", _letters(d, MIXED, 40)),
}
HARMLESS = [
    "internationalization-underneath-bridges", "/river/bridges/underneath/sleeps-2024.txt",
    "https://site.example/some/river/bridges?page=2", "underneath_the_old_bridges",
    "riverRunsUnderneathOldBridges", "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08",
    "123e4567-e89b-12d3-a456-426614174000", "4111111111111111", "password: underneath"]


def test_kinds_of_secrets_in_a_corpus_with_few_of_them(spark):
    """Also kinds that the labels don't tell are found, and harmless strings stay."""
    draw = random.Random(15)
    rows, values = [], {}
    for kind, make in (FAMILIAR | UNFAMILIAR).items():
        for _ in range(20):
            form, value = make(draw)
            values[len(rows)] = kind, value
            rows.append((len(rows), f"{_sentence(draw, 12)} {form.format(value)} {_sentence(draw, 9)}", ""))
    for number in range(200):
        rows.append((len(rows), f"{_sentence(draw, 12)} {HARMLESS[number % len(HARMLESS)]} {_sentence(draw, 9)}", ""))
    found = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()}
    hidden = Counter(kind for i, (kind, value) in values.items() if found[i] == rows[i][1].replace(value, MARK))
    assert {k for k in FAMILIAR if hidden[k] < 20} == set()
    assert sum(hidden[k] for k in UNFAMILIAR) >= 0.9 * 20 * len(UNFAMILIAR), hidden
    changed = {found[i] for i, text, _ in rows if i not in values and found[i] != text}
    assert not changed
