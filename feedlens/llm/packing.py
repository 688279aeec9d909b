"""Packing documents into training sequences of a fixed number of tokens.

Each group of pieces is packed best-fit decreasing.  Dual-feasible functions
give a lower bound on the sequences that any packing of the group needs; a
group that meets its bound is done.  The others exchange the pieces of their
sequences that are not full and pack them again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.memory import WordMemory, by_bytes
from feedlens.llm.storage import stored

CAPACITY = 2048
GROUP_ROWS = 200_000
#: What a worker remembers about words, which are many and dear to tokenise.
REMEMBERED_BYTES = 128 << 20

_memory: dict[str, tuple[object, WordMemory]] = {}


def _tokenizer(path: str) -> tuple[object, WordMemory]:
    """The tokenizer and the words this Python worker has seen; kept between tasks."""
    if path not in _memory:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _memory[path] = (Tokenizer.from_file(path), WordMemory())
    return _memory[path]


def encode(texts: pa.Array, path: str) -> list[bytes]:
    """The token ids of each text as little-endian unsigned 32-bit numbers.

    The tokenizer treats white space as a boundary, so every distinct word is
    encoded once and texts are put together from the words' ids.  Texts that
    may hold a special token are encoded whole."""
    tokenizer, known = _tokenizer(path)
    known.make_room(REMEMBERED_BYTES)
    texts = pc.fill_null(texts, "")
    apart = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])([ \n]|$)", r"\1 \2\3")
    lists = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    new = [w for w in distinct if w not in known]
    for at in range(0, len(new), 10_000):
        some = new[at : at + 10_000]
        found = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        known.learn(some, [np.array(e.ids, dtype="<u4").tobytes() for e in found], 50)
    ids = [known[w] for w in distinct]
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    first = np.cumsum(length) - length
    flat = np.frombuffer(b"".join(ids), dtype="<u4")
    which = words.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy()
    special = pc.match_substring(texts, "<|").to_pylist()
    out = []
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if special[i]:
            e = tokenizer.encode(texts[i].as_py(), add_special_tokens=False)
            out.append(np.array(e.ids, dtype="<u4").tobytes())
            continue
        n = length[which[a:b]]
        at = np.arange(n.sum()) + np.repeat(first[which[a:b]] - (np.cumsum(n) - n), n)
        out.append(flat[at].tobytes())
    return out


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut each document (doc_id, text) into pieces of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; null and empty texts are
    that one id.  Columns: doc_id, ``piece`` and ``start`` (from 0), ``length``
    and ``token_ids``, little-endian unsigned 32-bit numbers."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, whole["text"]):
                rows, piece, ids = [], [], []
                for i, found in enumerate(encode(batch["text"], tokenizer_path)):
                    found += end
                    parts = [found[k : k + 4 * capacity] for k in range(0, len(found), 4 * capacity)]
                    rows += [i] * len(parts)
                    piece += range(len(parts))
                    ids += parts
                piece = np.array(piece, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                        "piece": pa.array(piece),
                        "start": pa.array(piece.astype(np.int64) * capacity),
                        "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "token_ids": pa.array(ids, pa.binary()),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, token_ids binary")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, given in falling order.

    A length goes into the fullest bin that has room; bins are kept by free
    space, and the bits of ``some`` tell which amounts of it occur."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = n = 0
    for i, length in enumerate(lengths.tolist()):
        if room := some >> length:
            space = length + (room & -room).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                some ^= 1 << space
        else:
            space, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - space
        if left := space - length:
            by_space[left].append(b)
            some |= 1 << left
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``lengths``, from two families of
    dual-feasible functions: one ignores lengths under a threshold and rounds
    up those that leave less than it free, one rounds to k-ths of a bin."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * size)
    low = np.arange(1, capacity // 2 + 1)
    kept = total[capacity - low] - total[low - 1] + capacity * (number[capacity] - number[capacity - low])
    bounds = [-(-int(kept.max(initial=0)) // capacity), -(-int(total[-1]) // capacity)]
    for k in range(1, 41):
        steps = (k + 1) * size
        value = np.where(steps % capacity == 0, k * size, steps // capacity * capacity)
        bounds.append(-(-int((count * value).sum()) // (k * capacity)))
    return max(bounds)


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal the pieces into ``groups`` by hash and pack each group."""
    names = pieces.columns

    def pack(group: pa.Table) -> pa.Table:
        length = group["length"].to_numpy()
        order = pc.sort_indices(group, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]).to_numpy()
        bins, offsets = np.empty_like(length), np.empty_like(length)
        bins[order], offsets[order] = best_fit_decreasing(length[order], capacity)
        used = np.bincount(bins, weights=length)
        settled = (used[bins] == capacity) | (len(used) == least_bins(length, capacity))
        first = (turn << 56) + (group["_group"][0].as_py() << 28)
        columns = {c: group[c] for c in names}
        return pa.table(columns | {"sequence_id": bins + first, "offset": offsets, "settled": settled})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
    return pieces.withColumn("_group", part).groupBy("_group").applyInArrow(
        pack, f"{schema}, sequence_id long, offset long, settled boolean"
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS, turns: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length from
    1 to ``capacity``; other columns are carried along, except ``settled`` and
    earlier values of the two).

    A group has about ``group_rows`` pieces however many there are, so no task
    grows with the input.  Groups above their bound exchange pieces up to
    ``turns`` times; an exchange that saves no sequence is not used.  Repeated
    rows are packed once each; an empty table gives an empty result."""
    pieces = pieces.drop("sequence_id", "offset", "settled")
    names = pieces.columns
    groups = lambda n: max(1, -(-n // group_rows))
    now = stored(_pack_groups(pieces, groups(pieces.count()), 0, capacity), "packed")
    done = now.where("settled").drop("settled")
    for turn in range(1, turns + 1):
        loose = now.where("NOT settled")
        n, sequences = loose.agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).first()
        if not n:
            break
        again = stored(_pack_groups(loose.select(*names), groups(n), turn, capacity), "packed")
        if again.where("offset = 0").count() >= sequences:
            done = done.unionByName(loose.drop("settled"))
            break
        now = again
        done = done.unionByName((now.where("settled") if turn < turns else now).drop("settled"))
    return done
