"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Well-formed items follow fixed patterns.  A character tagger trained on them,
and on distorted copies of them, adds items in unusual spelling (``name @
host.org``, a phone number without its plus sign).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48

_local = re.compile(r"[A-Za-z0-9._%+-]")
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_card = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_word_tail = re.compile(r"[A-Za-z0-9._%+()@/-]*\Z")
_word_head = re.compile(r"[A-Za-z0-9_%()@/-]*(?:[.+][A-Za-z0-9_%()@/-]+)*")
_digits = re.compile(r"[0-9]")
_marks = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _passes(kind: str, item: str) -> bool:
    digits = "".join(_digits.findall(item))
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in item.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all well-formed items, by kind and start."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _local.match(text, start - 1):
            start -= 1
        host = _domain.match(text, at) if start < at else None
        if host:
            spans.append(("email", start, host.end()))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    for kind, pattern in (("ip", _ip), ("card", _card), ("phone", _phone)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _passes(kind, m.group())]
    return spans


def _classes(text: str) -> np.ndarray:
    """Letters 1, digits 2, each sign of the patterns its own class, white space 3, the rest 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CLASS[np.minimum(points, 255)]


_CLASS = np.array([1 if chr(b).isalpha() else 2 if 48 <= b < 58 else 3 if chr(b).isspace() else 0 for b in range(256)])
_SIGNS = "@.+-_%()/:"
_CLASS[[ord(c) for c in _SIGNS]] = 4 + np.arange(len(_SIGNS))
CLASSES = 4 + len(_SIGNS)


def _distorted(kind: str, item: str, random: np.random.Generator) -> str:
    """An unusual spelling of a well-formed item."""
    if kind == "email":
        return item.replace("@", str(random.choice([" @ ", " @", "@ "])))
    if kind == "phone":
        return item.lstrip("+").replace(" ", str(random.choice([" ", "-", "."])))
    if kind == "card":
        digits = "".join(_digits.findall(item))
        return str(random.choice([".", "  ", "/"])).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return item.replace(".", " . ")


def train_tagger(texts: list[str], steps: int = 150, seed: int = 9) -> Tagger:
    """Learn from the well-formed items of ``texts``, half of them distorted, and from windows without items."""
    random = np.random.default_rng(seed)
    windows, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        free = np.ones(len(text), dtype=bool)
        for _, start, end in spans:
            free[start:end] = False
        for kind, start, end in spans:
            item = text[start:end]
            if random.random() < 0.5:
                item = _distorted(kind, item, random)
            before = int(random.integers(0, WINDOW // 2))
            left = text[max(0, start - before):start]
            if not free[start - len(left):start].all() or not free[end:end + WINDOW].all():
                continue
            piece = (left + item + text[end:end + WINDOW])[:WINDOW]
            tag = np.zeros(WINDOW, dtype=np.int64)
            tag[len(left):len(left) + len(item)] = 1 + KINDS.index(kind)
            windows.append(np.pad(_classes(piece), (0, WINDOW - len(piece))))
            tags.append(tag)
        for m in [m for m in _marks.finditer(text) if free[max(0, m.start() - 8):m.end() + 8].all()][:2] or [None]:
            start = max(0, (m.start() if m else 0) - WINDOW // 2)
            piece = text[start:start + WINDOW]
            if piece and free[start:start + WINDOW].all():
                windows.append(np.pad(_classes(piece), (0, WINDOW - len(piece))))
                tags.append(np.zeros(WINDOW, dtype=np.int64))
    tagger = Tagger(CLASSES, 1 + len(KINDS))
    if windows:
        tagger.train(np.stack(windows), np.stack(tags), steps)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """The items that the tagger finds in each text.

    Overlapping windows cover every digit and @; stretches without either hold
    no item.  Where windows overlap, each character takes its tag from the
    window in which it stands farthest from an edge, and runs of one tag across
    windows become one span, widened to whole words."""
    owner, begins, pieces = [], [], []
    for i, text in enumerate(texts):
        wanted = sorted({b for m in _marks.finditer(text) for b in (m.start() // STRIDE - 1, m.start() // STRIDE) if b >= 0 or len(text) <= STRIDE})
        if not wanted:
            continue
        classes = np.pad(_classes(text), (0, 2 * WINDOW))
        for b in wanted:
            b = max(b, 0)
            owner.append(i)
            begins.append(b * STRIDE)
            pieces.append(classes[b * STRIDE:b * STRIDE + WINDOW])
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not pieces:
        return found
    tags = np.concatenate([tagger.decode(np.stack(pieces[k:k + 4096])) for k in range(0, len(pieces), 4096)])
    depth = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW))
    first = 0
    while first < len(owner):
        last = first
        while last < len(owner) and owner[last] == owner[first]:
            last += 1
        text, own = texts[owner[first]], tags[first:last]
        if own.any():
            place = (np.array(begins[first:last])[:, None] + np.arange(WINDOW)).ravel()
            order = np.lexsort((np.tile(depth, last - first), place))
            place, tag = place[order], own.ravel()[order]
            final = np.append(place[1:] != place[:-1], True) & (place < len(text))
            place, tag = place[final], tag[final]
            cut = np.flatnonzero((np.diff(tag) != 0) | (np.diff(place) != 1)) + 1
            for a, b in zip(np.append(0, cut).tolist(), np.append(cut, len(tag)).tolist()):
                if a < b and tag[a]:
                    start, end = int(place[a]), int(place[b - 1]) + 1
                    start -= len(_word_tail.search(text[max(0, start - WINDOW):start]).group())
                    end += len(_word_head.match(text, end).group())
                    found[owner[first]].append((KINDS[tag[a] - 1], start, end))
        first = last
    return found


def _plausible(kind: str, item: str) -> bool:
    """An unusual spelling must still hold what its kind is made of."""
    if kind == "email":
        return re.fullmatch(r"[\w.%+-]+\s?@\s?[\w-]+(\.[\w-]+)+", item) is not None
    if kind == "ip":
        parts = re.split(r"\s?\.\s?", item)
        return len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    return re.fullmatch(r"[\d\s()./+-]+", item) is not None and _passes(kind, item)


def find_personal_data(docs: DataFrame, max_training: int = 2_000) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs`` (doc_id, text, ...).

    ``base`` lists the well-formed items and ``added`` those that only the
    tagger finds, as (kind, start, end) in characters, end exclusive; added
    items overlap no base item.  The tagger learns from at most
    ``max_training`` documents with a digit or @, picked by a hash of doc_id.
    A missing or empty text has no items.  Repeated rows come back once each."""
    spark = docs.sparkSession
    marked = docs.where(F.col("text").rlike("[0-9]{3}|@") & (F.length("text") < 20_000))
    picked = marked.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    texts = [r["text"] for r in docs.join(F.broadcast(picked), "doc_id", "left_semi").select("text").collect() if r["text"]]
    tagger = spark.sparkContext.broadcast(train_tagger(texts))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                base, added = [], []
                for text, tagged in zip(texts, tagged_spans(texts, tagger.value)):
                    known = pattern_spans(text)
                    more = []
                    for kind, a, b in tagged:
                        item = text[a:b].strip()
                        a += len(text[a:b]) - len(text[a:b].lstrip())
                        b = a + len(item)
                        if all(b <= s or e <= a for _, s, e in known) and _plausible(kind, item):
                            more.append((kind, a, b))
                    base.append([dict(zip(("kind", "start", "end"), s)) for s in known])
                    added.append([dict(zip(("kind", "start", "end"), s)) for s in more])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(base, _SPANS), pa.array(added, _SPANS)],
                                                 ["doc_id", "base", "added"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, base array<struct<kind: string, start: long, end: long>>, "
             "added array<struct<kind: string, start: long, end: long>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
