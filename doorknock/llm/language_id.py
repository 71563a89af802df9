"""Language identification by prediction by partial matching.

For each language, the bytes that followed every context of up to four bytes
are counted.  A byte seen in a context is predicted by its count; otherwise the
model escapes to the next shorter context, leaving out what the longer one
already covers.  Counts are frozen after training, so each language assigns a
text an exact code length, and the shortest one wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.byte_contexts import byte_windows, counted
from doorknock.llm.text_blocks import text_blocks

UNKNOWN = "und"
ORDER = 4


def _language_grams(batches):
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            found = [np.unique(byte_windows(data, offsets, ORDER)[0], return_counts=True)
                     for _, data, offsets in text_blocks(batch.filter(pc.equal(langs, lang)).column("text"))]
            codes, counts = counted([c for c, _ in found], [n for _, n in found])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                             ["lang", "gram", "n"])


def _shortened(codes: np.ndarray, depth: int) -> np.ndarray:
    """The byte of each code with the nearest ``depth`` bytes of its context."""
    return codes & ((1 << 8 * (depth + 1)) - 1)


class CodeLengths:
    """log2 P(byte | context) under each language, for every context seen in training.

    Per context length there are the bytes seen in a context (``grams``) with
    their values, and the contexts with what escaping from them adds to the
    value of the next shorter one; both have a column for each language."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, language: np.ndarray, languages: int):
        self.grams, self.values, self.contexts, self.escapes = [], [], [], []
        for depth in range(ORDER + 1):
            grams, at = np.unique(_shortened(codes, depth), return_inverse=True)
            n = np.bincount(at * languages + language, counts, len(grams) * languages).reshape(-1, languages)
            contexts, first, place = np.unique(grams >> 8, return_index=True, return_inverse=True)
            total, kinds = np.add.reduceat(n, first), np.add.reduceat(n > 0, first, dtype=np.int64)
            if depth:
                below = np.searchsorted(self.grams[-1], _shortened(grams, depth - 1))
                shorter, values = shorter_n[below], self.values[-1][below]
                shorter_whole = whole[np.searchsorted(self.contexts[-1], contexts & ((1 << 8 * (depth - 1)) - 1))]
            else:
                shorter, values, shorter_whole = np.ones_like(n), np.full(n.shape, -8.0), 256.0
            # The shorter context's chance of a byte that this one has not seen.
            left = (shorter_whole - np.add.reduceat(np.where(n > 0, shorter, 0), first)) / np.maximum(shorter_whole, 1)
            shorter_n, whole = n, total + kinds
            escapes = np.log2(np.where(total > 0, kinds / np.maximum(whole, 1) / np.where(total > 0, left, 1), 1))
            seen = np.log2(np.where(n > 0, n, 1) / np.maximum(whole, 1)[place])
            self.grams.append(grams)
            self.values.append(np.where(n > 0, seen, escapes[place] + values).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escapes.astype(np.float32))

    def sums(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The sum over each text (with its end) of the values of its bytes, a column for each language."""
        codes, starts = byte_windows(data, offsets, ORDER)
        out = np.zeros((len(codes), self.values[0].shape[1]), dtype=np.float32)
        rest = np.arange(len(codes))
        for depth in range(ORDER, -1, -1):
            wanted = _shortened(codes[rest], depth)
            at = np.minimum(np.searchsorted(self.grams[depth], wanted), len(self.grams[depth]) - 1)
            seen = self.grams[depth][at] == wanted
            out[rest[seen]] += self.values[depth][at[seen]]
            rest, wanted = rest[~seen], wanted[~seen] >> 8
            at = np.minimum(np.searchsorted(self.contexts[depth], wanted), len(self.contexts[depth]) - 1)
            seen = self.contexts[depth][at] == wanted
            out[rest[seen]] += self.escapes[depth][at[seen]]
        out[rest] -= 8
        return np.add.reduceat(out, starts, axis=0, dtype=np.float64)


class LanguageModel:
    def __init__(self, languages: list[str], table: CodeLengths | None):
        self.languages, self.table = languages, table


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn every language of ``docs`` (text, lang); rows without a text or a language teach nothing."""
    grams = (docs.where("text is not null and lang is not null").select("text", "lang")
             .mapInArrow(_language_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(grams.column("lang").unique().to_pylist())
    if not languages:
        return LanguageModel([], None)
    codes, counts = grams.column("gram").to_numpy(), grams.column("n").to_numpy()
    language = pc.index_in(grams.column("lang"), pa.array(languages)).to_numpy()
    return LanguageModel(languages, CodeLengths(codes, counts, language, len(languages)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, bits_per_byte) for every row of ``docs`` (doc_id, text, ...).

    ``score`` is the chance of the predicted language against the others, by
    the code lengths of a typical stretch of 32 bytes.  A text that is missing
    or has no letter is ``und`` with score 0, as is every text if no language
    was learned.  Equal code lengths go to the first language by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                texts = batch.column("text").slice(row, n)
                worded = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], dtype=bool)
                pick, score, bits = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n)
                if known.table is not None:
                    length = np.diff(offsets) + 1
                    sums = known.table.sums(data, offsets) / length[:, None]
                    best = sums.argmax(1)
                    stretch = np.exp2((sums - sums.max(1, keepdims=True)) * np.minimum(length, 32)[:, None])
                    pick = np.where(worded, best, pick)
                    score = np.where(worded, 1 / stretch.sum(1), 0.0)
                    bits = -sums.max(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(names[pick], pa.string()), pa.array(score), pa.array(bits)],
                    ["doc_id", "lang_pred", "score", "bits_per_byte"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, bits_per_byte double")
