"""Every column of the jobs over whole tables, against plain Python."""

from collections import Counter, defaultdict
from hashlib import sha1, sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pytest
import xxhash

from feedlens.llm import jobs

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, tables).select("doc_id", "text").collect()}


def simhash_bit_by_bit(text):
    words = text.translate(LOWER).split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, tables, texts):
    prints = {i: simhash_bit_by_bit(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        best = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
        changed, group = best != group, best
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_groups(spark, tables).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_exact_duplicate_groups(spark, tables, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.translate(LOWER)].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    rows = jobs.exact_duplicate_groups(spark, tables).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == want


def test_document_shards(spark, tables, texts):
    rows = jobs.document_shards(spark, tables, 5).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 8, crc32(t.encode())) for i, t in texts.items()
    }
    assert len(rows) == len(texts) and {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in rows)
    assert max(held.values()) - min(held.values()) <= largest


def test_archived_pages(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    response = {}
    for i, payload in pages.items():
        if len(payload) >= 1000:
            response[payload] = max(i, response.get(payload, i))
    want = set()
    for i, payload in pages.items():
        first = response.get(payload, i)
        kind = ("response", None) if first == i else ("revisit", first)
        want.add((i, len(payload), sha1(payload).hexdigest(), *kind))
    rows = jobs.archived_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == want
