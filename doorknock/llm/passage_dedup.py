"""Remove passages that an earlier document already holds.

A window is a run of consecutive words.  Every window is represented by the
phrase inside it with the smallest hash, so copies of a window always agree on
their phrase, and a window can only recur if its phrase does.  One count of
phrases over the corpus therefore clears most windows.  The pieces of text that
are left meet by phrase; there the recurring windows are confirmed and compiled
into Aho-Corasick automata, through which the pieces of all documents are
streamed to locate every occurrence.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.staging import Staging
from doorknock.llm.text_blocks import _PLACE, mix, span_hashes, text_blocks, words

PHRASE = 5
# The filter of recurring phrases has 16 bits for each, up to 32 MB. Beyond that more windows
# are looked at in vain; results stay the same.
FILTER_BITS = 16
MOST_FILTER_BITS = 1 << 28
BITMAP_BITS = 32768
# A phrase with more than this share of all phrases, at least COMMON documents, is split by window.
COMMON_SHARE = 1 << 17
COMMON = 2000
# Documents handled at once.
SLICE = 1500
# Words that one automaton is made for. Small automata stay in the processor's cache, which makes them many times
# faster; and each word that matters needs one of the million characters there are.
AUTOMATON_WORDS = 100_000
SYMBOLS = 0x10FFFF - 0xE000

PIECES = "key long, doc_id long, version int, place int, length int, piece string"
SPANS = "doc_id long, version int, span long"


def _slices(batches):
    for batch in batches:
        for row in range(0, batch.num_rows, SLICE):
            yield batch.slice(row, SLICE)


def _runs(hashed: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words."""
    out = np.zeros(max(0, len(hashed) - width + 1), dtype=np.uint64)
    for j in range(width if len(out) else 0):
        out += hashed[j:j + len(out)] * _PLACE[j]
    return mix(out)


def _windows(data: np.ndarray, offsets: np.ndarray, width: int):
    """Words of a block and, for each window: its first word, its text, its phrase's place and hash."""
    starts, ends, first = words(data, offsets)
    hashed = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    n = max(0, len(hashed) - width + 1)
    phrases = _runs(hashed, min(PHRASE, width))
    least, place = phrases[:n].copy(), np.arange(n)
    for j in range(1, width - min(PHRASE, width) + 1):
        smaller = phrases[j:j + n] < least
        least[smaller] = phrases[j:j + n][smaller]
        place[smaller] = np.flatnonzero(smaller) + j
    at = np.flatnonzero(owner[:n] == owner[width - 1:width - 1 + n])
    return (starts, ends, first, hashed), at, owner[at], place[at], least[at]


def _phrase_counts(width: int):
    """Each slice's phrases with the number of its documents that hold them."""
    def run(batches):
        for batch in _slices(batches):
            found = [np.zeros(0, dtype=np.uint64)]
            for _, data, offsets in text_blocks(batch.column("text")):
                _, _, text, place, phrase = _windows(data, offsets, width)
                new = np.ones(len(place), dtype=bool)
                new[1:] = place[1:] != place[:-1]
                text, phrase = text[new], phrase[new]
                order = np.lexsort((text, phrase))
                text, phrase = text[order], phrase[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (phrase[1:] != phrase[:-1])
                found.append(phrase[new])
            phrase, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(n, pa.int64())], ["phrase", "n"])
    return run


def _probe_columns(bits: int):
    """The filter's two bit numbers of a phrase, from 1."""
    return F.array(*(F.shiftrightunsigned("phrase", shift).bitwiseAND(bits - 1) + 1 for shift in (0, 32)))


def _passes(phrase: np.ndarray, bits: np.ndarray) -> np.ndarray:
    out = np.ones(len(phrase), dtype=bool)
    for shift in (0, 32):
        bit = (phrase >> np.uint64(shift)) & np.uint64(8 * len(bits) - 1)
        out &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def _phrase_filter(repeated: DataFrame) -> np.ndarray:
    """A Bloom filter of the recurring phrases: Spark sets the bits, the driver joins bitmaps of bounded size."""
    bits = BITMAP_BITS
    while bits < min(MOST_FILTER_BITS, FILTER_BITS * repeated.count()):
        bits *= 2
    maps = (repeated.select(F.explode(_probe_columns(bits)).alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for r in maps:
        out[r["part"] - 1] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out.reshape(-1)


def _merged(text: np.ndarray, at: np.ndarray, width: int):
    """Sorted windows as spans: index of the first window, and the first word behind each span."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (at[1:] > at[:-1] + width)
    opens = np.flatnonzero(new)
    return opens, at[np.append(opens[1:], len(at)) - 1] + width if len(at) else at


def _pieces(width: int, shared):
    """Text around recurring phrases, keyed by phrase, and spans already known to repeat.

    A window that a document with a smaller id in the same slice holds is settled
    at once, so a passage that very many documents share is sent once a slice."""
    def run(batches):
        bits, common = shared.value
        for batch in _slices(batches):
            ids = batch.column("doc_id").to_numpy()
            versions = batch.column("version").to_numpy()
            blocks, held = [], []
            for row, data, offsets in text_blocks(batch.column("text")):
                (starts, ends, first, hashed), at, text, place, phrase = _windows(data, offsets, width)
                keep = _passes(phrase, bits)
                at, text, place, phrase = at[keep], text[keep], place[keep], phrase[keep]
                window = _runs(hashed, width)[at]
                split = np.isin(phrase, common)
                blocks.append((row, data, starts, ends, first))
                held.append((np.full(len(at), len(blocks) - 1), at, row + text, np.where(split, at, -1 - place),
                             np.where(split, window, phrase), window))
            if not held:
                continue
            block, at, text, group, key, window = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((ids[text], window))
            new = np.ones(len(order), dtype=bool)
            new[1:] = window[order[1:]] != window[order[:-1]]
            least = ids[text[order[new]]]
            settled = np.zeros(len(order), dtype=bool)
            settled[order] = ids[text[order]] > least[np.cumsum(new) - 1]
            base = np.concatenate([first[:-1] for *_, first in blocks])
            s_text, s_at = text[settled], (at - base[text])[settled]
            opens, ends_at = _merged(s_text, s_at, width)
            yield _piece_rows(ids[s_text[opens]], ids[s_text[opens]], versions[s_text[opens]], s_at[opens],
                              ends_at - s_at[opens], pa.nulls(len(opens), pa.string()))
            block, at, text, group, key = (x[~settled] for x in (block, at, text, group, key))
            new = np.ones(len(at), dtype=bool)
            new[1:] = (group[1:] != group[:-1]) | (block[1:] != block[:-1]) | (at[1:] != at[:-1] + 1)
            opens = np.flatnonzero(new)
            last = at[np.append(opens[1:], len(at)) - 1] + width - 1 if len(at) else at
            pieces = []
            for b in range(len(blocks)):
                _, data, starts, ends, _ = blocks[b]
                mine = block[opens] == b
                raw = data.tobytes()
                pieces += [raw[s:e] for s, e in zip(starts[at[opens[mine]]].tolist(), ends[last[mine]].tolist())]
            t = text[opens]
            for a in range(0, len(opens), 50_000):
                z = slice(a, a + 50_000)
                yield _piece_rows(key[opens[z]].view(np.int64), ids[t[z]], versions[t[z]], (at[opens] - base[t])[z],
                                  (last + 1 - at[opens])[z], pa.array(pieces[z], pa.binary()).cast(pa.string()))
    return run


def _piece_rows(key, doc_id, version, place, length, piece) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(version, pa.int32()),
         pa.array(place.astype(np.int32)), pa.array(length.astype(np.int32)), piece],
        ["key", "doc_id", "version", "place", "length", "piece"])


def _span_rows(doc_id, version, start, end) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(version, pa.int32()),
         pa.array((start.astype(np.int64) << 32) + end.astype(np.int64))], ["doc_id", "version", "span"])


def _occurrences(pieces: pa.Table, width: int) -> pa.RecordBatch:
    """Spans of the pieces' windows that a document with a smaller id holds too."""
    ids, versions, places = (pieces.column(c).to_numpy() for c in ("doc_id", "version", "place"))
    hashed, counts = [], []
    for _, data, offsets in text_blocks(pieces.column("piece").combine_chunks()):
        starts, ends, first = words(data, offsets)
        hashed.append(span_hashes(data, starts, ends))
        counts.append(np.diff(first))
    hashed, counts = np.concatenate(hashed), np.concatenate(counts)
    piece = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    window = _runs(hashed, width)
    at = np.flatnonzero(piece[:len(window)] == piece[width - 1:])
    order = at[np.lexsort((ids[piece[at]], window[at]))]
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = window[order[1:]] != window[order[:-1]]
    opens = np.flatnonzero(opens)
    closes = np.append(opens[1:], len(order)) - 1
    least = ids[piece[order[opens]]]
    recurring = least < ids[piece[order[closes]]] if len(order) else opens == -1
    pattern, least = order[opens][recurring], least[recurring]
    if not len(pattern):
        return _span_rows(*(np.zeros(0, dtype=np.int64),) * 4)
    needed = np.zeros(len(hashed) + 1, dtype=np.int64)
    np.add.at(needed, pattern, 1)
    np.add.at(needed, pattern + width, -1)
    vocabulary = np.unique(hashed[np.cumsum(needed[:-1]) > 0])
    place = np.minimum(np.searchsorted(vocabulary, hashed), len(vocabulary) - 1)
    # One character a word, from above the surrogates; words of no pattern share the character before those.
    symbol = np.where(vocabulary[place] == hashed, 0xE001 + place % SYMBOLS, 0xE000).astype("<u4")
    text = symbol.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    for k, start in enumerate(pattern.tolist()):
        automaton.add_word(text[start:start + width], k)
    automaton.make_automaton()
    hits = np.fromiter(chain.from_iterable(automaton.iter(text)), dtype=np.int64).reshape(-1, 2)
    start, found = hits[:, 0] - (width - 1), hits[:, 1]
    true = (piece[start] == piece[hits[:, 0]]) & (window[start] == window[pattern[found]])
    true &= ids[piece[start]] > least[found]
    start = start[true]
    owner = piece[start]
    opens, ends = _merged(owner, start, width)
    owner, start = owner[opens], start[opens]
    shift = places[owner] - first[owner]
    return _span_rows(ids[owner], versions[owner], start + shift, ends + shift)


def _automaton_parts(pieces: pa.Table):
    """Pieces sorted by key, cut between keys into parts of about one automaton's words."""
    key, n = pieces.column("key").to_numpy(), np.cumsum(pieces.column("length").to_numpy(), dtype=np.int64)
    opens = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    part = (n[opens] - n[0]) // AUTOMATON_WORDS
    cuts = [*opens[np.flatnonzero(np.append(True, part[1:] != part[:-1]))].tolist(), len(key)]
    for a, b in zip(cuts, cuts[1:]):
        yield pieces.slice(a, b - a)


def _locate(width: int):
    """Compile the pieces of whole keys into automata and stream the pieces through them."""
    def run(batches):
        held = []
        for batch in batches:
            known = batch.filter(batch.column("piece").is_null())
            if known.num_rows:
                start = known.column("place").to_numpy()
                yield _span_rows(known.column("doc_id").to_numpy(), known.column("version").to_numpy(),
                                 start, start + known.column("length").to_numpy())
            batch = batch.filter(batch.column("piece").is_valid())
            if not batch.num_rows:
                continue
            # The last key may go on in the next batch.
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or held and held[-1].column("key")[-1].as_py() != key[0]:
                for part in _automaton_parts(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()):
                    yield _occurrences(part, width)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _occurrences(pa.Table.from_batches(held), width)
    return run


def _rewrite(batches):
    """Texts without the words of their spans, the others joined by single spaces."""
    for batch in _slices(batches):
        spans = batch.column("spans")
        lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        until = np.concatenate([[0], np.cumsum(lengths)])
        for row, data, offsets in text_blocks(batch.column("text")):
            starts, ends, first = words(data, offsets)
            n = len(offsets) - 1
            mine = flat[until[row]:until[row + n]]
            base = np.repeat(first[:-1], lengths[row:row + n])
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, base + (mine >> 32), 1)
            np.add.at(change, base + (mine & 0xFFFFFFFF), -1)
            stay = np.cumsum(change[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(stay)])[first]
            begin, end = starts[stay], ends[stay].copy()
            # Each kept word takes the white space behind it along, but for the last of a text.
            more = np.ones(len(end), dtype=bool)
            more[kept[1:][np.diff(kept) > 0] - 1] = False
            data = np.append(data, np.uint8(32))
            data[end[more]] = 32
            cover = np.zeros(len(data) + 1, dtype=np.int8)
            cover[begin] += 1
            np.subtract.at(cover, end + more, 1)
            taken = np.cumsum(cover[:-1], dtype=np.int8) > 0
            size = np.concatenate([[0], np.cumsum(taken)])[offsets]
            text = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[taken])])
            total = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, n), text.cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(total - np.diff(kept), pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``docs`` (doc_id, text, ...).

    Words are what white space separates.  A word goes if it lies in a run of
    ``window`` words that also starts in a document with a smaller doc_id; all
    runs are judged on the texts as given.  The words that stay are joined by
    single spaces.  A missing text has no words.  Rows without a doc_id count as
    no document and keep their words; rows with equal doc_id don't clear each
    other."""
    spark = docs.sparkSession
    staging = Staging(spark)
    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))
    named = texts.where("doc_id is not null")
    counts = (named.select("text").mapInArrow(_phrase_counts(window), "phrase long, n long")
              .groupBy("phrase").agg(F.sum("n").alias("n")))
    repeated = staging.keep(counts.where("n > 1"))
    total = repeated.agg(F.sum("n")).first()[0] or 0
    common = repeated.where(F.col("n") >= max(COMMON, total // COMMON_SHARE)).select("phrase").collect()
    shared = spark.sparkContext.broadcast(
        (_phrase_filter(repeated), np.array([r[0] for r in common], dtype=np.int64).view(np.uint64)))
    staging.release(repeated)
    spans = (named.mapInArrow(_pieces(window, shared), PIECES).repartition("key").sortWithinPartitions("key")
             .mapInArrow(_locate(window), SPANS))
    spans = staging.keep(spans.groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans")))
    return (texts.join(spans.hint("merge"), ["doc_id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_rewrite, "doc_id long, text string, n_words long, n_removed long"))
