"""Spelling variants: rare words grouped under the frequent word one edit away.

Each word's deletions and replacements are generated in numpy and looked up in
Bloom filters of the vocabulary, one filter for each word length, which every
executor holds.  Only what the filters let through is joined to the vocabulary,
which removes their false positives.  A missing neighbour is impossible: of two
words one edit apart, one is a deletion or a replacement of the other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.exact_dedup import normalised
from feedlens.llm.storage import stored

LETTERS = r"[a-zÀ-ÿ]+"
#: Size of the filters that are broadcast together; a larger vocabulary takes several passes.
FILTER_BYTES = 32 << 20
#: Filter bits per word, in blocks of one 64-bit number, of which a word sets four.
WORD_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``docs`` (doc_id, text),
    with A-Z lower-cased; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(normalised(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit depends on all others."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and each letter's term in the hash of its word, a
    polynomial that an edit changes in a known way."""
    powers = np.cumprod(np.full(letters.shape[1], _BASE))
    return powers, _mix(letters.astype(np.uint64)) * powers


class Filters:
    """Blocked Bloom filters of the words of one pass, a stretch of ``blocks`` for each length."""

    def __init__(self, sizes: dict[int, int], turn: int = 0, turns: int = 1) -> None:
        self.turn, self.turns = np.uint64(turn), np.uint64(turns)
        self.size = {n: max(1, ceil(count * WORD_BITS / 64 / turns)) for n, count in sorted(sizes.items())}
        self.start = dict(zip(self.size, accumulate(self.size.values(), initial=0)))
        self.blocks = np.zeros(0, dtype=np.uint64)

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word belongs to this pass, and its block and bits."""
        mixed = _mix(hashes)
        block = np.uint64(self.start[length]) + ((mixed >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32))
        bits = np.zeros_like(mixed)
        for k in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(k) & np.uint64(63))
        return (mixed >> np.uint64(24) & np.uint64(255)) % self.turns == self.turn, block, bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length not in self.size:
            return np.zeros(hashes.shape, dtype=bool)
        own, block, bits = self.place(length, hashes)
        return own & (self.blocks[block] & bits == bits)


def _by_length(batches: Iterator[pa.RecordBatch], most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of code points, with their places in the
    batch; at most about ``most`` letters at once."""
    for batch in batches:
        words = batch["word"].to_pylist()
        length = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(length).tolist():
            at = np.flatnonzero(length == n)
            for some in np.array_split(at, min(len(at), ceil(len(at) * n / most))):
                yield np.frombuffer("".join([words[i] for i in some]).encode("utf-32-le"), "<u4").reshape(-1, n), some


def _text(letters: np.ndarray) -> list[str]:
    n = letters.shape[1]
    joined = letters.astype("<u4").tobytes().decode("utf-32-le")
    return [joined[i : i + n] for i in range(0, len(joined), n)]


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and edited words that the filters let through: each word without
    one letter, and with one letter replaced by a later one of ``alphabet``.

    Of equal letters in a row only the first is deleted, so no edit comes twice."""
    n = letters.shape[1]
    powers, terms = _terms(letters)
    whole = terms.sum(axis=1)
    new = _mix(alphabet.astype(np.uint64))
    before = np.zeros(len(letters), dtype=np.uint64)
    for i in range(n):
        after = (whole - before - terms[:, i]) * _INVERSE
        fresh = letters[:, i] != letters[:, i - 1] if i else np.ones(len(letters), dtype=bool)
        found = np.flatnonzero(fresh & filters.may_hold(n - 1, before + after))
        if len(found):
            yield found, np.delete(letters[found], i, axis=1)
        row, letter = np.nonzero(alphabet > letters[:, i : i + 1])
        hit = filters.may_hold(n, whole[row] - terms[row, i] + new[letter] * powers[i])
        if hit.any():
            changed = letters[row[hit]]
            changed[:, i] = alphabet[letter[hit]]
            yield row[hit], changed
        before = before + terms[:, i]


def _filters(words: DataFrame, sizes: dict[int, int], turn: int, turns: int) -> Filters:
    """Fill the filters of one pass; tasks send set bits, which Spark combines by block."""
    filters = Filters(sizes, turn, turns)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for letters, _ in _by_length(batches):
            own, block, bits = filters.place(letters.shape[1], _terms(letters)[1].sum(axis=1))
            yield pa.record_batch({"block": pa.array(block[own].astype(np.int64)), "bits": pa.array(bits[own].view(np.int64))})

    set_bits = words.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks = np.zeros(sum(filters.size.values()), dtype=np.uint64)
    filters.blocks[set_bits["block"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return filters


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Each pair of ``words`` (word, n) exactly one edit apart, once: ``a``, ``a_n``,
    ``b`` and ``b_n``.  The words have to be distinct.

    An edit is one inserted, deleted or replaced character.  If the filters would
    take more than ``filter_bytes``, the vocabulary goes through in turns."""
    spark = words.sparkSession
    sizes = {r.n: r.words for r in words.groupBy(F.char_length("word").alias("n")).agg(F.count("*").alias("words")).collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in letters if r.c), dtype=np.uint32)
    turns = min(255, max(1, ceil(sum(sizes.values()) * WORD_BITS / 8 / filter_bytes)))
    pairs = None
    for turn in range(turns):
        shared = spark.sparkContext.broadcast(_filters(words, sizes, turn, turns))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, at in _by_length(iter([batch])):
                    for found, edited in edits(rows, alphabet, shared.value):
                        own = batch.take(pa.array(at[found]))
                        yield pa.record_batch({"a": own["word"], "a_n": own["n"], "b": pa.array(_text(edited), pa.string())})

        likely = words.select("word", "n").mapInArrow(probe, "a string, a_n long, b string")
        found = stored(likely.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b"), "near-words")
        shared.unpersist()
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def roots(words: DataFrame, factor: int) -> DataFrame:
    """Add ``root``, where a ``word`` arrives by following ``form``; without a form,
    the word itself.

    A form occurs at least ``factor`` times as often as its word, so paths are
    short; each join doubles the steps taken."""
    most = words.agg(F.max("n")).first()[0] or 1
    links = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    steps, longest = 1, log(max(most, 2), factor)
    while steps < longest:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
        steps *= 2
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(words: DataFrame, letters: int = 7, count: int = 2, factor: int = 10, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Group the spelling variants among ``words``, one row per occurrence of a ``word``.

    One row per distinct word of at least ``letters`` letters and ``count``
    occurrences: ``word``, ``form`` (the most frequent word one edit away, the
    first in code-point order of several, if it occurs at least ``factor`` times
    as often; else null), ``root`` (where following forms ends), ``n``
    (occurrences), ``n_near`` (words one edit away) and ``form_n``.

    Null words are left out; an empty table gives an empty result.  A word that
    holds a large share of all occurrences is counted within tasks first."""
    counted = words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)
    known = stored(counted, "vocabulary")
    pairs = near_words(known, filter_bytes)
    side = lambda a, b: F.struct(F.col(a).alias("word"), F.col(f"{b}_n").alias("near_n"), F.col(b).alias("near"))
    both = pairs.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent: Column = -F.col("best.less") >= factor * F.col("n")
    formed = known.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    return roots(stored(formed, "word-forms"), factor).select("word", "form", "root", "n", "n_near", "form_n")
