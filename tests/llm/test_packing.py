"""Token pieces and sequences."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlens.llm import packing
from feedlens.llm.jobs import tokenizer_path
from tests.llm.rows import none, odd


def test_ids_are_those_of_the_tokenizer():
    texts = [None, "", "Don't stop. It's 3.14, e.g. NOW!!\n\nÀ la carte..", "a<|endoftext|>b", "x.́ y. z", "tab\tand space\x1cend.", "日本語 テスト。"]
    plain = Tokenizer.from_file(tokenizer_path())
    found = packing.encode(packing.pa.array(texts), tokenizer_path())
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_bins_hold_what_fits_and_respect_the_bound(seed):
    draw = Random(seed)
    lengths = np.array(sorted((draw.randint(1, 100) for _ in range(300)), reverse=True))
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    for b in set(bins.tolist()):
        inside = sorted((int(o), int(n)) for o, n, c in zip(offsets, lengths, bins) if c == b)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 100
    assert packing.least_bins(lengths, 100) <= bins.max() + 1


def test_bound_counts_lengths_that_exclude_each_other():
    assert packing.least_bins(np.array([60] * 10), 100) == 10
    assert packing.least_bins(np.array([34] * 9), 100) == 5


def test_groups_exchange_pieces(spark):
    draw = Random(1)
    rows = [(i, 0, draw.choice([26, 27, 34, 35, 45, 51])) for i in range(2000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(pieces, capacity=100, group_rows=100).toPandas()
    assert sorted(packed.doc_id) == list(range(2000))
    ordered = packed.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all() and packed.groupby("sequence_id").length.sum().max() <= 100


def test_odd_rows(spark):
    pieces = packing.token_pieces(odd(spark), tokenizer_path(os.environ["TOKENIZER_DIR"]))
    found = packing.pack(pieces).toPandas()
    assert found[found.doc_id.isin([1, 2, 3])].length.tolist() == [1, 1, 1]
    assert found[found.doc_id == 9].length.sum() == 30_001
    assert packing.pack(packing.token_pieces(none(spark), tokenizer_path())).count() == 0


def test_columns_of_like_names(spark):
    pieces = spark.createDataFrame([(i, 0, 5 + i % 7, "x", i, -1, None) for i in range(40)], "doc_id long, piece int, length long, part string, offset long, sequence_id int, settled string")
    found = packing.pack(pieces, 20).toPandas()
    assert set(found.columns) == {"doc_id", "piece", "length", "part", "sequence_id", "offset"}
    assert set(found.part) == {"x"} and len(found) == 40
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 20
