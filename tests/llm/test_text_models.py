"""Toxicity and personal data."""

import re
from decimal import Decimal
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from feedlens.llm import personal_data as pd
from feedlens.llm import toxicity
from tests.llm.rows import none, odd


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts: toxic ones hold one of three marker words."""
    draw = Random(3)
    plain = [f"w{a}{b}" .translate(str.maketrans("0123456789", "abcdefghij")) for a in range(10) for b in range(10)]
    rows, labels = [], []
    for i in range(1500):
        toxic = draw.random() < 0.2
        words = draw.choices(plain, k=30) + ([draw.choice(["grumpfish", "snarkle", "blortish"])] if toxic else [])
        rows.append((i, " ".join(draw.sample(words, len(words)))))
        labels.append((i, int(toxic)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    scored = docs.join(known, "doc_id").where(toxicity.held_out(F.col("doc_id"))).withColumn("score", model.score(F.col("text")))
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.95
    assert odd(spark).select(model.score(F.col("text")).alias("s")).where("s < 0.5").count() == 11


def test_without_labels_nothing_is_toxic(spark):
    model = toxicity.train(odd(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.scores(pa.array(["any text", None])).max() < 0.01
    assert none(spark).select(model.score(F.col("text"))).count() == 0


def test_patterns():
    """All data below is made up."""
    text = "a.b@x.com_c@y.org @no 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in pd.pattern_spans(text)] == [
        ("email", "a.b@x.com"),
        ("email", "_c@y.org"),
        ("ip", "1.2.3.4"),
        ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]


def plain_patterns(text):
    """The kinds as plain patterns, without the shortcuts."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(Decimal(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and pd.luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in fits.items() for m in re.finditer(pattern, text) if right(m)]


def test_patterns_against_plain_ones():
    """Made-up texts of the characters that the patterns care about."""
    draw = Random(9)
    for letters in ["ab@@..-_ 12", "0123456789.. ", "00112345 -+()."]:
        for _ in range(4000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
            assert pd.pattern_spans(text) == plain_patterns(text), text
    cards = [f"{n:016d}" for n in range(4111111111111100, 4111111111111200)]
    assert pd.pattern_spans(";".join(cards)) == plain_patterns(";".join(cards)) != []


def test_very_long_numbers():
    assert pd.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert pd.pattern_spans("9" * 5000 + ".1.1.1") == []


def test_distant_mentions_are_found():
    """All data below is made up."""
    sample = ["Some words here jane.roe77@mail.example and more, call +1 (555) 010-9999 today"] * 50
    field = pd.fit(sample + ["plain text without anything of the kind"] * 50)
    text = "Write to jane.roe77@mail.example soon. " + "filler words " * 50 + "As jane.roe77 said, all is well."
    base = pd.pattern_spans(text)
    assert [text[a:b] for _, a, b in field.related(text, base)] == ["jane.roe77"]
    assert field.related("nothing here", []) == []


def test_numbers_in_parts_are_found_again():
    """All data below is made up."""
    field = pd.fit(["Some words here and more, call +1 (555) 010-9999 today"] * 50 + ["plain text without anything"] * 50)
    for again in ["(171) 555-2028", "171 555 2028", "1 171.555.2028", "555 2028", "555-2028", "1 7 1 5 5 5 2 0 2 8"]:
        text = f"Call +1 (171) 555-2028 now. Some more words, then {again} 10 times in 2024."
        assert [text[a:b] for _, a, b in field.related(text, pd.pattern_spans(text))] == [again]


def test_repeated_numbers_are_found_without_a_pattern():
    """All data below is made up."""
    field = pd.fit(["Some words here and more, call +1 (555) 010-9999 today"] * 50 + ["plain text without anything"] * 50)
    text = "Call 555-123-4567 now. Some more words, then 555-123-4567 again."
    assert pd.pattern_spans(text) == []
    assert [text[a:b] for _, a, b in field.related(text, [])] == ["555-123-4567"] * 2


def test_potentials_count_all_documents(spark):
    """All data below is made up; the only phone number is in a long text."""
    texts = ["plain words only"] * 2500 + ["word " * 5000 + "+1 (555) 010-9999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trained, fitted = pd.train(docs), pd.fit(texts)
    assert trained.shape_odds.tolist() == fitted.shape_odds.tolist()
    assert (trained.chain, trained.skip) == (fitted.chain, fitted.skip)
    assert trained.shape_odds[pd.shape("+1 (555) 010-9999")] > 0


def test_odd_rows(spark):
    found = odd(spark).select("doc_id", pd.find(F.col("text"), pd.train(odd(spark))).alias("f")).select("doc_id", "f.*").collect()
    assert len(found) == 11 and {r.spans for r in found} == {""}
    assert none(spark).select(pd.find(F.col("text"), pd.train(none(spark)))).count() == 0
