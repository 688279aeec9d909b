"""Token counts against the tokenizer library."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import jobs, token_counts
from tests.llm.rows import ODD, none, odd


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_path(name=jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(x) for x in model.encode(list(texts), num_threads=1)]


def test_made_up_texts(path, library):
    draw = Random(7)
    letters = "aabbbcde ABC   ▁▁\n\t.,<s></s>0123é漢字🙂\0eetthhiinn"
    texts = ["".join(draw.choices(some, k=draw.randint(0, 50))) for some in (letters, "ethianosr ") for _ in range(5000)]
    texts += ["", " ", "a" * 5000, "ab" * 5000, " " * 999, "▁ ▁  x", "the" * 3000, "<unk><s></s><0x0A>"]
    assert token_counts.load(path).count_texts(pa.array(texts)).tolist() == library(texts)


def test_merges_of_a_small_vocabulary():
    """With these ranks, joining all pairs at once would miss that "ba" forms "aba"
    before the next "ab"; the expected numbers come from merging one pair at a time."""
    scores = {"a": -9, "b": -9, "c": -9, "ab": -2, "aba": -1, "bc": -3, "abab": -4, "ca": -2}

    def one_by_one(word):
        parts = list(word)
        while True:
            found = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not found:
                return len(parts)
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    draw = Random(1)
    words = ["".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(3000)]
    assert token_counts.Merges.of(scores).count(words).tolist() == [one_by_one(w) for w in words]


def test_memory_can_be_forgotten(path):
    merges = token_counts.load(path)
    texts = pa.array(["one two three", "two three four"])
    before = merges.count_texts(texts)
    merges.known.size = 1 << 40
    assert np.array_equal(merges.count_texts(texts), before)


def test_documents(spark, data_dir, path, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.document_tokens(spark, f"{data_dir}/sf0.001").collect()}
    rows = docs.collect()
    counts = library([r.text or "" for r in rows])
    assert found == {r.doc_id: (len((r.text or "").encode()), n, n > 4096) for r, n in zip(rows, counts)}


def test_odd_rows(spark, path, library):
    found = token_counts.count_tokens(odd(spark), path, limit=3).collect()
    want = [(r[0], len((r[1] or "").encode()), n, n > 3) for r, n in zip(ODD, library([r[1] or "" for r in ODD]))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(none(spark), path).count() == 0
