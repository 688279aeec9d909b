"""Personal data in texts, found by patterns and a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
A conditional random field over the tokens of a document then looks for what
they miss: neighbouring tokens share a potential, and so do distant tokens
with the same identity, such as a phone number written again without its
country code or the name part of an address used alone.  Loopy belief
propagation settles on labels that are consistent within the document."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

#: The kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "related")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"\S+")
_EDGE = ".,;:!?()[]{}<>\"'"
# Digits without white space, and what may stand between two such parts of a number.
_PART = re.compile(r"(?<!\w)(?<!\w[.-])\+?[0-9]+([.-][0-9]+)*(?![.-]?\w)")
_GAP = re.compile(r"[\x20\xa0().-]{1,3}")
_NOT_DIGITS = re.compile(r"[^0-9]+")
#: A number has at most so many digits, and so many parts.
MOST_DIGITS = 19


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses around each @, which is quicker than trying every position."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            out.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    return out


def pattern_spans(text: str) -> list[Span]:
    """Personal data that the patterns find, by kind and start, in code points."""
    out = _emails(text) if "@" in text else []
    if not _DIGIT.search(text):
        return out
    small = lambda part: len(part) < 4 and int(part or "0") < 256
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(small(p.lstrip("0")) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def identity(token: str) -> str | None:
    """What distant mentions of the same thing have in common: the last ten digits
    of a number, the name part of an address, or a token with an inner digit,
    dot or underscore itself.  Plain words have none."""
    token = token.strip(_EDGE).lower()
    if token.isalpha():
        return None
    digits = "".join(c for c in token if c in "0123456789")
    if len(digits) >= 7 and not any(c.isalpha() for c in token):
        return token if token.count(".") == 3 else digits[-10:]
    name = token.partition("@")[0]
    return name if len(name) >= 5 and any(c in "0123456789._" for c in name) else None


def _endings(key: str) -> list[str]:
    """The identity itself and, of a number, its last seven digits or more."""
    return [key[i:] for i in range(len(key) - 6)] if key.isdigit() and len(key) > 7 else [key]


def links_of(words: list[str]) -> list[tuple[int, int]]:
    """Each mention with the one before it.  Numbers are the same if one ends in
    the other, as without its country or area code."""
    whole: dict[str, int] = {}
    ending: dict[str, int] = {}
    links = []
    for i, word in enumerate(words):
        if key := identity(word):
            ends = _endings(key)
            before = max(ending.get(key, -1), *(whole.get(e, -1) for e in ends))
            if before >= 0:
                links.append((before, i))
            whole[key] = i
            ending.update(dict.fromkeys(ends, i))
    return links


def _split_numbers(text: str, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Numbers in several parts, such as (171) 555-2028, outside the ``found`` ranges.

    Which parts belong together shows where the same digits stand elsewhere in
    the text; of several readings the first and longest counts."""
    places: dict[str, set[int]] = {}
    for a, b in found:
        if (key := identity(text[a:b])) and key.isdigit():
            for e in _endings(key):
                places.setdefault(e, set()).add(b)
    readings = []
    for start, stop in zip([0, *(b for _, b in found)], [*(a for a, _ in found), len(text)]):
        parts = [m.span() for m in _PART.finditer(text, start, stop)]
        for i, (a, _) in enumerate(parts):
            digits = ""
            for j in range(i, min(i + MOST_DIGITS, len(parts))):
                if j > i and not _GAP.fullmatch(text, parts[j - 1][1], parts[j][0]):
                    break
                part, b = text[slice(*parts[j])], parts[j][1]
                digits += _NOT_DIGITS.sub("", part)
                if j > i and len(digits) > MOST_DIGITS:
                    break
                if len(digits) < 7 or j == i and part.count(".") == 3:
                    continue
                for e in _endings(digits[-10:]):
                    places.setdefault(e, set()).add(b)
                if j > i:
                    bracket = a > start and text[a - 1] == "(" and ")" in text[a:b]
                    readings.append((a - bracket, b, digits[-10:]))
    out, end = [], 0
    for a, b, key in sorted(readings, key=lambda r: (r[0], -r[1])):
        if a >= end and len(places[key]) > 1:
            out.append((a, b))
            end = b
    return out


def tokens_of(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Token ranges and whether the patterns found them; a span is one token, and
    so is a number in several parts that the text repeats."""
    found: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if not found or a >= found[-1][1]:
            found.append((a, b))
    numbers = _split_numbers(text, found) if _DIGIT.search(text) else []
    ranges: list[tuple[int, int]] = []
    known: list[bool] = []
    end = 0
    for a, b, hit in sorted([(a, b, True) for a, b in found] + [(a, b, False) for a, b in numbers]):
        between = [m.span() for m in _TOKEN.finditer(text, end, a)]
        ranges += [*between, (a, b)]
        known += [False] * len(between) + [hit]
        end = b
    ranges += [m.span() for m in _TOKEN.finditer(text, end)]
    known += [False] * (len(ranges) - len(known))
    return ranges, np.array(known, dtype=bool)


def shape(token: str) -> int:
    """A token's class for its own potential: digits and their number, an @, inner
    marks, or a plain word."""
    if token.isalpha():
        return 0
    digits = sum(c in "0123456789" for c in token)
    return 0 if not digits and "@" not in token else 1 + min(digits, 15) // 4 + 4 * ("@" in token) + 8 * any(c.isalpha() for c in token)


SHAPES = 17


@dataclass
class SkipChainField:
    """Log-odds of being personal per token shape, and the potentials that
    neighbours and mentions of the same identity share."""

    shape_odds: np.ndarray
    chain: float
    skip: float
    rounds: int = 12

    def related(self, text: str, spans: list[Span]) -> list[Span]:
        """Tokens that are personal because of the others in the document.

        Only repeated mentions are looked at, whether or not a pattern found
        one of them.  They are linked in a row, each to the next, so a token
        repeated many times has no more links than mentions."""
        ranges, known = tokens_of(text, spans)
        words = [text[a:b] for a, b in ranges]
        links = links_of(words)
        if not any(known[i] != known[j] or not known[i] for i, j in links):
            return []
        own = np.where(known, 12.0, self.shape_odds[[shape(w) for w in words]])
        belief = self._propagate(own, np.array(links, dtype=np.int64))
        linked = {i for link in links for i in link}
        out = []
        for i in sorted(linked):
            if not known[i] and belief[i] > 0:
                word, core = words[i], words[i].strip(_EDGE)
                skipped = word.index(core)
                if ")" in core.partition("(")[0] and word[:skipped].endswith("("):
                    core, skipped = "(" + core, skipped - 1
                out.append(("related", ranges[i][0] + skipped, ranges[i][0] + skipped + len(core)))
        return out

    def _propagate(self, own: np.ndarray, links: np.ndarray) -> np.ndarray:
        """Log-odds of each token after sum-product messages along both kinds of links."""
        n = len(own)
        ends = np.concatenate([np.stack([np.arange(n - 1), np.arange(1, n)], 1), links])
        strength = np.repeat([self.chain, self.skip], [n - 1, len(links)])
        source, to = np.concatenate([ends, ends[:, ::-1]]).T
        strength = np.tanh(np.concatenate([strength, strength]) / 4)
        back = np.roll(np.arange(len(source)), len(ends))
        message = np.zeros(len(source))
        for _ in range(self.rounds):
            total = own + np.bincount(to, weights=message, minlength=n)
            new = 2 * np.arctanh(strength * np.tanh((total[source] - message[back]) / 2))
            if np.abs(new - message).max(initial=0) < 1e-3:
                break
            message = (message + new) / 2
        return own + np.bincount(to, weights=message, minlength=n)


def tally(texts: Iterable[str]) -> np.ndarray:
    """What the potentials are estimated from, as counts that can be added up:
    tokens and pattern hits by shape, neighbours by whether each is a hit, and
    linked mentions that differ or agree in that."""
    seen, hits, pairs, same = (np.zeros(n, dtype=np.int64) for n in (SHAPES, SHAPES, 4, 2))
    for text in texts:
        ranges, known = tokens_of(text, pattern_spans(text))
        words = [text[a:b] for a, b in ranges]
        shapes = np.array([shape(w) for w in words], dtype=np.int64)
        seen += np.bincount(shapes, minlength=SHAPES)
        hits += np.bincount(shapes[known], minlength=SHAPES)
        pairs += np.bincount(2 * known[:-1] + known[1:], minlength=4)
        for i, j in links_of(words):
            same[int(known[i] == known[j])] += 1
    return np.concatenate([seen, hits, pairs, same])


def field_of(counts: np.ndarray) -> SkipChainField:
    """The potentials for the counts of :func:`tally`.

    The shape potentials are smoothed log-odds; the shared ones are twice the
    log-odds that linked tokens agree, for neighbours relative to chance."""
    seen, hits, pairs, same = np.split(counts.astype(float), [SHAPES, 2 * SHAPES, 2 * SHAPES + 4])
    seen, hits, pairs, same = seen + 2, hits + 1, pairs + 1, same + [1, 50]
    odds = np.log(hits) - np.log(np.maximum(seen - hits, 0.5))
    chain = np.log(pairs[0] * pairs[3] / (pairs[1] * pairs[2])) / 2
    return SkipChainField(odds, float(np.clip(chain, -4, 1)), float(2 * np.log(same[1] / same[0])))


def fit(texts: list[str]) -> SkipChainField:
    """Estimate the potentials from what the patterns find in ``texts``."""
    return field_of(tally(texts))


def train(docs: DataFrame) -> SkipChainField:
    """Fit on all documents; each task counts its own, and only counts are moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = tally(text.as_py() or "" for batch in batches for text in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts)], ["item", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "item int, n long")
    counts = np.zeros(2 * SHAPES + 6, dtype=np.int64)
    for r in counted.groupBy("item").agg(F.sum("n").alias("n")).collect():
        counts[r["item"]] = r.n
    return field_of(counts)


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by kind as in ``KINDS`` and then start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


def find(text: Column, field: SkipChainField) -> Column:
    """A struct for each text: the number of spans of each pattern kind, the digest
    of those spans, and all spans.  Null counts as empty."""

    def search(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            base = pattern_spans(text)
            count = Counter(k for k, _, _ in base)
            out.append(
                {f"n_{k}": count[k] for k in KINDS[:4]}
                | {"base_sha256": sha256(listed(base).encode()).hexdigest(), "spans": listed(base + field.related(text, base))}
            )
        return pa.array(out, kind)

    counts = [(f"n_{k}", pa.int64()) for k in KINDS[:4]]
    kind = pa.struct([*counts, ("base_sha256", pa.string()), ("spans", pa.string())])
    schema = ", ".join(f"{n} long" for n, _ in counts) + ", base_sha256 string, spans string"
    return F.arrow_udf(search, schema)(text.cast("string"))
