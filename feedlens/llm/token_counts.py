"""Token counts of a byte-pair vocabulary, merged in numpy for many words at once.

A text is cut where no piece of the vocabulary can reach across, and each
distinct word is counted once.  All words of a batch lie one after another in
one array of symbols.  In every round each of them merges its pair of lowest
rank, wherever the pair occurs, until no pair is left to merge; a word has as
many tokens as symbols remain."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.memory import WordMemory, by_bytes

SPACE = "▁"
_NEVER = np.iinfo(np.int32).max


@dataclass
class Merges:
    """A vocabulary as arrays.

    Symbols are the pieces, the characters that occur in pieces, and one symbol
    for other characters of each length in UTF-8.  ``pairs`` holds the sorted
    keys of the pairs that merge, ``merged`` the symbol each gives, ``reach``
    the pairs of characters that stand side by side in some piece."""

    of_character: np.ndarray
    rank: np.ndarray
    tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    reach: np.ndarray
    known: WordMemory = field(default_factory=WordMemory)

    @classmethod
    def of(cls, scores: dict[str, float]) -> Merges:
        """The merges of the pieces with these scores; higher scores merge first.
        A character that is no piece is spelt in bytes, one token each."""
        number = {piece: i for i, piece in enumerate(scores)}
        for c in sorted({c for piece in scores for c in piece}):
            number.setdefault(c, len(number))
        n = len(number) + 4
        point = np.arange(0x110000)
        of_character = len(number) + (point > 0x7F).astype(np.int32) + (point > 0x7FF) + (point > 0xFFFF)
        rank, tokens = np.full(n, _NEVER, np.int32), np.array([1] * len(scores) + [0] * (n - len(scores)))
        order = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        for text, i in number.items():
            if len(text) == 1:
                of_character[ord(text)] = i
            if text in scores:
                rank[i] = order[scores[text]]
            else:
                tokens[i] = len(text.encode())
        tokens[-4:] = range(1, 5)
        made = {number[p[:k]] * n + number[p[k:]]: i for p, i in number.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        beside = {number[a] * n + number[b] for p in scores for a, b in zip(p, p[1:])}
        pairs = np.array(sorted(made), dtype=np.int64)
        merged = np.array([made[k] for k in pairs.tolist()], dtype=np.int32)
        return cls(of_character.astype(np.int32), rank, tokens, pairs, merged, np.array(sorted(beside), dtype=np.int64))

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol that each pair gives and its rank."""
        key = left.astype(np.int64) * len(self.rank) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        made = self.merged[at]
        return made, np.where(self.pairs[at] == key, self.rank[made], _NEVER)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        word = np.repeat(np.arange(len(words)), length)
        if not len(self.pairs) or not len(symbols):
            return np.bincount(word, weights=self.tokens[symbols], minlength=len(words)).astype(np.int64)
        # A sequence is a stretch of a word that pieces may span.
        key = symbols[:-1].astype(np.int64) * len(self.rank) + symbols[1:]
        near = self.reach[np.minimum(np.searchsorted(self.reach, key), len(self.reach) - 1)] == key
        sequence = np.concatenate([[0], np.cumsum(~(near & (word[:-1] == word[1:])))])
        total = np.zeros(len(words))
        made, rank = self._merge(symbols, np.append(symbols[1:], 0))
        while len(symbols):
            first = np.flatnonzero(np.diff(sequence, prepend=-1))
            rank[np.append(first[1:], len(symbols)) - 1] = _NEVER
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            done = best == _NEVER
            total += np.bincount(word[done], weights=self.tokens[symbols[done]], minlength=len(words))
            # Of overlapping pairs the leftmost merges, then every other one.
            chosen = (rank == best) & ~done
            starts = chosen & ~np.append(False, chosen[:-1])
            if starts.sum() < chosen.sum():
                place = np.arange(len(symbols))
                chosen &= (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
            chosen[self._too_soon(symbols, made, np.flatnonzero(chosen), best, sequence)] = False
            symbols = np.where(chosen, made, symbols)
            stay = ~done & ~np.append(False, chosen[:-1])
            changed = np.flatnonzero((chosen | np.append(chosen[1:], False))[stay])
            symbols, sequence, word, made, rank = (x[stay] for x in (symbols, sequence, word, made, rank))
            if len(changed):
                made[changed], rank[changed] = self._merge(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
        return total.astype(np.int64)

    def _too_soon(self, symbols: np.ndarray, made: np.ndarray, at: np.ndarray, best: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """The merges ``at`` which have to wait because an earlier one in their
        sequence forms a pair that merges before them."""
        own = sequence[at]
        again = np.diff(own, prepend=-1) == 0
        several = again | (np.diff(own, append=-1) == 0)
        at, own, again = at[several], own[several], again[several]
        if not len(at):
            return at
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(np.diff(at, prepend=-2) == 2, made[np.maximum(at - 2, 0)], symbols[before])
        joined_left, joined_right = self._merge(left, made[at])[1], self._merge(made[at], symbols[after])[1]
        joined_left[(at == 0) | (sequence[before] != own)] = _NEVER
        joined_right[(at + 2 >= len(symbols)) | (sequence[after] != own)] = _NEVER
        return at[again & np.isin(own, own[np.minimum(joined_left, joined_right) <= best[at]])]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a space goes before a text that isn't empty."""
        texts = pc.fill_null(texts, "")
        # Of several spaces in a row only the first is a place to cut.
        glued = pc.binary_join_element_wise(" ", texts, "")
        for _ in range(2):
            glued = pc.replace_substring_regex(glued, f"([ {SPACE}]) ", rf"\1{SPACE}")
        lists = pc.split_pattern(glued, " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.known.make_room()
        new = [w for w in distinct if w not in self.known]
        self.known.learn(new, self.count([SPACE + w for w in new]).tolist(), 32)
        count = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        # The first part of each text is what stands before its first space: nothing.
        ends = lists.offsets.to_numpy()
        ends = ends - ends[0]
        each = count[words.indices.to_numpy(zero_copy_only=False)]
        each[ends[:-1]] = 0
        summed = np.append(0, np.cumsum(each))
        return np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, summed[ends[1:]] - summed[ends[:-1]], 0)


_models: dict[str, Merges] = {}


def load(path: str) -> Merges:
    """The merges of the SentencePiece byte-pair model at ``path``; read once per worker.

    The model has to spell unknown characters in bytes, to leave texts as they
    are but for a leading space, and to have no piece with a space inside."""
    if path not in _models:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        kept = model.normalize(" ﬁ  Á ") == f" ﬁ  Á ".replace(" ", SPACE).join([SPACE, ""])
        if not kept or not any(map(model.is_byte, ids)) or any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError(f"{path}: not a plain byte-pair model with byte fallback")
        _models[path] = Merges.of(scores)
    return _models[path]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_bytes`` in UTF-8,
    ``n_tokens`` and ``over_limit``, whether these are more than ``limit``.

    Whole texts are counted.  Null and empty texts have no tokens; strings that
    look like special tokens are ordinary text.  Rows are independent, so
    repeated rows and missing ids are kept as they are, and other columns are
    not read.  ``model_path`` is read by the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load(model_path)
        for whole in batches:
            for batch in by_bytes(whole, whole["text"]):
                tokens = merges.count_texts(batch["text"])
                size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
                yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": size, "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
