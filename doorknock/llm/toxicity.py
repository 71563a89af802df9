"""Toxicity of documents, seen through disguised spelling.

A noisy channel explains how a word was disguised: letters replaced by
look-alikes (``1d10t``), separators put between them (``i.d.i.o.t``,
``i d i o t``) or letters drawn out (``idiooot``).  For a word with such marks,
every reading forms a lattice, and a Viterbi search under a character language
model picks the likeliest original.  The restored words are then looked up in
a lexicon learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorknock.llm.components import connected_components
from doorknock.llm.staging import Staging

# Characters that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
# Costs of the channel, as negative natural logarithms.
REPLACED, SEPARATED, DRAWN_OUT, STRAY = 1.0, 2.0, 2.5, 12.0
STEMS = (4, 5, 6, 7)
CACHED_WORDS = 400_000

# A near copy shares one of eight keys, each made of eight least hashes.  Keys of fewer would also join some
# unrelated texts, and with many documents chains of those would join them all.
_TIMES = np.random.default_rng(5).integers(1, 1 << 31, (64, 1), dtype=np.uint64)
_drawn = re.compile(r"(.)\1\1")
_spaced = re.compile(r"(?<!\S)\w(?:[ ]\w){2,}(?!\S)")
_edges = re.compile(r"^[\W_]+|[\W_]+$")


class CharacterModel:
    """Letter trigrams with add-one smoothing, learned from plain words."""

    def __init__(self, triples: dict[str, int]):
        self.triples = Counter(triples)
        self.pairs: Counter = Counter()
        for triple, n in triples.items():
            self.pairs[triple[:2]] += n
        self.letters = len({t[2] for t in self.triples}) + 1

    def cost(self, context: str, letter: str) -> float:
        return -math.log((self.triples[context + letter] + 0.1) / (self.pairs[context] + 0.1 * self.letters))

    def restore(self, word: str) -> str:
        """The likeliest original of a lower-case word."""
        best = {"  ": (0.0, None)}
        for c in word:
            options = [(c, 0.0)] if c.isalpha() else [(x, REPLACED) for x in LOOKALIKES.get(c, "")]
            lost = SEPARATED if not c.isalnum() else STRAY
            step: dict[str, tuple] = {}
            for context, (cost, path) in best.items():
                moves = [(context[1] + x, cost + more + self.cost(context, x), (path, x)) for x, more in options]
                if not c.isalpha():
                    moves.append((context, cost + lost, path))
                elif c == context[1]:
                    moves.append((context, cost + DRAWN_OUT, path))
                for key, total, way in moves:
                    if key not in step or total < step[key][0]:
                        step[key] = (total, way)
            best = step
        path = min((cost + self.cost(context, " "), i, path) for i, (context, (cost, path)) in enumerate(best.items()))[2]
        letters = []
        while path is not None:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


def _plain(word: str) -> bool:
    return word.isalpha() and not _drawn.search(word)


class Remembered(dict):
    """Answers of ``answer`` by word; starts over when ``CACHED_WORDS`` of them are held."""

    def __init__(self, answer):
        self.answer = answer

    def __missing__(self, word: str):
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.answer(word)
        return found

    def of(self, words: set[str]):
        return map(self.__getitem__, words)


def written_words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; letters spaced out also count as one word."""
    text = (text or "").lower()
    words = set(text.split())
    words.update(run.group().replace(" ", "") for run in _spaced.finditer(text))
    return words


def readings(word: str, model: CharacterModel) -> tuple[str, ...]:
    """What a written word may have been before any disguise."""
    if _plain(word):
        return (word,)
    # Signs at either end may be decoration (``word!!``) or letters (``$illy``).
    inner = _edges.sub("", word)
    found = (inner if _plain(inner) else model.restore(inner),) if inner else ()
    if inner != word and word[0] in LOOKALIKES or word[-1] in "$@":
        found += (model.restore(word),)
    return found


def _features(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in STEMS if len(word) >= k)]


class ToxicityModel:
    """A lexicon of words and word stems (``stem*``) with the share of toxic documents among those that hold them."""

    def __init__(self, characters: CharacterModel, lexicon: dict[str, float], base: float):
        self.characters, self.lexicon, self.base = characters, lexicon, base

    def word_score(self, word: str) -> float:
        """The highest score of any reading of a written word."""
        features = (f for w in readings(word, self.characters) for f in _features(w))
        return max((self.lexicon[f] for f in features if f in self.lexicon), default=self.base)

    def scorer(self):
        """A function from text to score; it remembers the words it has seen."""
        scores = Remembered(self.word_score)
        return lambda text: max(self.base, max(scores.of(written_words(text)), default=self.base))


def _triple_counts(batches):
    """Letter triples of the plain words, each word once per document."""
    for batch in batches:
        words: Counter = Counter()
        for text in batch.column("text").to_pylist():
            words.update(w for w in set((text or "").lower().split()) if _plain(w))
        triples: Counter = Counter()
        for word, n in words.items():
            padded = f"  {word} "
            for i in range(2, len(padded)):
                triples[padded[i - 2:i + 1]] += n
        yield pa.RecordBatch.from_arrays([pa.array(triples.keys(), pa.string()), pa.array(triples.values(), pa.int64())],
                                         ["triple", "n"])


def _feature_counts(characters):
    def run(batches):
        features = Remembered(lambda word: [f for w in readings(word, characters.value) for f in _features(w)])
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(set().union(*features.of(written_words(text))))
            found = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([c[f] for f in found], pa.int64()) for c in counts)],
                ["feature", "clean", "toxic"])
    return run


def _found_features(characters, wanted):
    def run(batches):
        original = Remembered(lambda word: readings(word, characters.value))
        for batch in batches:
            found, keys = [], []
            for text in batch.column("text").to_pylist():
                words = set().union(*original.of(written_words(text)))
                found.append([f for f in {f for w in words for f in _features(w)} if f in wanted.value])
                hashes = np.array([zlib.crc32(w.encode()) for w in words] or [0], dtype=np.uint64)
                least = (hashes * _TIMES % np.uint64(4294967291)).min(axis=1).reshape(8, 8)
                keys.append([int.from_bytes(blake2b(key.tobytes(), digest_size=8).digest(), signed=True) for key in least])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.string())),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "features", "keys"])
    return run


def _distinct_documents(toxic: DataFrame, staging: Staging) -> DataFrame:
    """(document, features) of ``toxic`` (id, features, keys), where near copies, which share a key, carry one document number."""
    shared = toxic.select("id", F.posexplode("keys").alias("i", "key")).select(
        F.xxhash64(F.lit("document"), "id").alias("a"), F.xxhash64("i", "key").alias("b"))
    roots = connected_components(shared, staging)
    return toxic.withColumn("node", F.xxhash64(F.lit("document"), "id")).join(roots, "node", "left").select(
        F.coalesce("root", "node").alias("document"), "features")


def _chance(toxic: int, clean: int, rate: float) -> float:
    """The probability of at least so many toxic documents among the holders of a word without meaning."""
    n = toxic + clean
    if rate >= 1:
        return 1.0
    return math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                              + k * math.log(rate) + (n - k) * math.log1p(-rate)) for k in range(toxic, n + 1))


def train_toxicity(docs: DataFrame, labels: DataFrame, chance: float = 1e-6) -> ToxicityModel:
    """Learn from every document of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0, 1 or missing) marks.

    Rows without a label or text teach nothing.  A word or stem enters
    the lexicon if three in four documents that hold it are toxic and that would
    happen to a meaningless word with a probability below ``chance``.  Without toxic examples the lexicon is
    empty and every score is the same.  Only the counts of letter triples and of
    words that may enter the lexicon reach the driver."""
    spark = docs.sparkSession
    staging = Staging(spark)
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    learned = staging.keep(docs.select("doc_id", "text").where("text is not null").join(marked, "doc_id")
                           .select(F.monotonically_increasing_id().alias("id"), "text", "toxic"))
    triples = (learned.select("text").mapInArrow(_triple_counts, "triple string, n long").groupBy("triple")
               .agg(F.sum("n").alias("n")).collect())
    characters = CharacterModel({r["triple"]: r["n"] for r in triples})
    shared = spark.sparkContext.broadcast(characters)
    total = dict(learned.groupBy("toxic").count().collect())
    rate = total.get(1, 0) / max(1, sum(total.values()))
    # Fewer toxic holders than this are never unlikely enough, even without a clean one.
    fewest = math.log(chance) / math.log(rate) if 0 < rate < 1 else 0
    counts = {r["feature"]: r["clean"] for r in
              learned.select("text", "toxic").mapInArrow(_feature_counts(shared), "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") > F.col("clean") * 3) & (F.col("toxic") >= fewest - 0.01)).select("feature", "clean").collect()}
    wanted = spark.sparkContext.broadcast(frozenset(counts))
    toxic = staging.keep(learned.where("toxic = 1").select("id", "text").mapInArrow(
        _found_features(shared, wanted), "id long, features array<string>, keys array<long>"))
    holders = (_distinct_documents(toxic, staging).select("document", F.explode("features").alias("feature")).distinct()
               .groupBy("feature").agg(F.count("*").alias("n")).collect())
    lexicon = {f: (n + 1) / (n + counts[f] + 2) for f, n in holders
               if n > 3 * counts[f] and _chance(n, counts[f], rate) < chance}
    known = spark.createDataFrame([(f,) for f in lexicon], "feature string")
    explained = toxic.select("id", F.explode("features").alias("feature")).join(known, "feature").select("id").distinct().count()
    unexplained = total.get(1, 0) - explained
    staging.release(learned, toxic)
    base = (unexplained + 1) / (total.get(0, 0) + unexplained + 20)
    return ToxicityModel(characters, lexicon, min(base, 0.49))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the estimated chance, 0 to 1, that the document is toxic.

    A missing or empty text gets the score of a text without any known word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        score = shared.value.scorer()
        for batch in batches:
            scores = [score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
