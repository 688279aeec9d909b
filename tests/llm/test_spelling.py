"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter
from random import Random

from feedlens.llm import spelling
from tests.llm.rows import none, odd


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :]


def brute_force(words, letters, count, factor):
    n = {w: c for w, c in Counter(words).items() if len(w) >= letters and c >= count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= factor * n[w] else None for w, v in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def made_up_words(draw, letters):
    """Words of every frequency, and misspelt ones of one or more edits."""
    base = ["".join(draw.choices(letters, k=draw.randint(4, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "é" * 400, "é" * 401]
    out = []
    for w in base:
        out += [w] * draw.choice([1, 3, 30, 400])
        for _ in range(12):
            v = w
            for _ in range(draw.randint(1, 3)):
                i = draw.randrange(len(v))
                v = v[:i] + draw.choice(["", draw.choice(letters), v[i] + draw.choice(letters)]) + v[i + 1 :]
            out += [v] * draw.choice([1, 2, 4, 30])
    return out


def test_against_all_pairs(spark):
    words = made_up_words(Random(5), "abcdéÿ")
    table = spark.createDataFrame([(w,) for w in words], "word string")
    want = brute_force(words, 5, 2, 3)
    assert len({r[1] for r in want}) > 20 and any(r[1] != r[2] and r[1] for r in want)
    for size in (1 << 20, 600):  # all at once, and in several turns
        found = spelling.variants(table, letters=5, count=2, factor=3, filter_bytes=size).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ça va, ÉCOLE x2y naïve-ly×"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Ça", "va", "École", "x", "y", "naïve", "ly×"]


def test_odd_rows(spark):
    found = spelling.variants(spelling.words_of(odd(spark)), letters=4).collect()
    assert [(r.word, r.form, r.root, r.n_near) for r in found if r.word == "word"] == [("word", None, "word", 0)]
    assert spelling.variants(spelling.words_of(none(spark))).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,)], "word string")).count() == 0
