"""The text operators against plain versions, on small made-up rows with odd cases."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from doorknock.llm import jobs
from doorknock.llm.decontamination import benchmark_overlaps
from doorknock.llm.fingerprints import PrefixHashes, common_extension, compare_fingerprints, span_equal
from doorknock.llm.language_id import predict_languages, train_languages
from doorknock.llm.language_model import score_texts
from doorknock.llm.line_dedup import drop_repeated_lines
from doorknock.llm.mixing import mix_sources
from doorknock.llm.personal_data import find_personal_data, pattern_spans
from doorknock.llm.sharding import shard_documents
from doorknock.llm.similarity_join import near_duplicate_groups
from doorknock.llm.toxicity import _chance, toxicity_scores, train_toxicity

SCHEMA = "doc_id long, text string, source string, node string, copy string, block string, row string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, f"s{i % 3}" if i % 7 else None, "x", "y", "z", "w")
                                  for i, t in enumerate(texts)], SCHEMA)


def sentence(i, n=60):
    """A made-up text of n words that differ from one i to the next."""
    return " ".join(f"w{(i * 7919 + j * j * 31) % 5003}" for j in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 200)
    words = base.split()
    near = [" ".join(words[:k] + ["new"] + words[k + 1:]) for k in (10, 100, 150)]
    far = [" ".join(words[:100] + sentence(9, 100).split())]
    line = "A line that many documents repeat, Letter for letter."
    repeated = [f"{sentence(20 + i, 8)}\n  {line.upper() if i % 2 else line}\t\nend {i}" for i in range(7)]
    return [base, base, *near, *far, *repeated, None, "", " \n\t", "a b", "A b", "ünï çødé 漢字 " * 3, sentence(3, 20_000), base.upper()]


def test_near_duplicates_equal_brute_force(spark, texts):
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(table(spark, texts)).collect()}
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_groups_of_near_copies_become_one(spark):
    words = sentence(5, 120).split()
    copies = [" ".join(words[:i % 110] + [f"x{i}"] + words[i % 110 + 1:]) for i in range(400)]
    groups = {r["component_id"] for r in near_duplicate_groups(table(spark, copies)).collect()}
    assert groups == {0}


def test_line_dedup_equals_plain_version(spark, texts):
    got = {r[0]: tuple(r)[1:] for r in drop_repeated_lines(table(spark, texts)).collect()}
    strip = " \t\n\x0b\x0c\r"
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for l in (t or "").split("\n"):
            if len(lower(l.strip(strip))) >= 40:
                holders[lower(l.strip(strip))].add(i)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [l for l in lines if not (len(h := holders.get(lower(l.strip(strip)), ())) >= 5 and i != max(h))]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_fingerprints_and_edited_texts(spark, texts):
    got = {r["doc_id"]: r for r in compare_fingerprints(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        assert got[i]["edited_text"] == t[:len(t) - len(t) // 4] + after[:len(t) // 4]
        assert 0 <= got[i]["near_next"] <= 1 and got[i]["n_chars"] == len(t)
    assert got[0]["fingerprint"] == got[1]["fingerprint"] != got[2]["fingerprint"]
    assert got[0]["near_next"] == 1 and got[1]["near_next"] > 0.8 and got[0]["near_edited"] > 0.5


def test_spans_and_common_extensions():
    a, b = PrefixHashes("xxabcdefgh"), PrefixHashes("abcdefzz")
    assert span_equal(a, 2, b, 0, 6) and not span_equal(a, 2, b, 0, 7)
    assert common_extension(a, 2, b, 0) == 6 and common_extension(a, 0, b, 0) == 0


def test_word_counts_and_base_scores(spark, texts):
    docs = table(spark, texts).selectExpr("*", "doc_id % 3 != 0 as train")
    got = {r["doc_id"]: r for r in score_texts(docs).collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert r["score"] < 0


def test_languages_are_told_apart(spark):
    english, german = "the cat and the other thing with that ", "der hund und die andere sache mit dem "
    docs = spark.createDataFrame([(i, (english if i % 2 else german) * (1 + i % 5), "en" if i % 2 else "de") for i in range(40)]
                                 + [(90, None, "en"), (91, "123 !", "en"), (92, "the other cat", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in predict_languages(docs, train_languages(docs)).collect()}
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(40))
    assert (got[90], got[91], got[92]) == ("und", "und", "en")
    assert {r["lang_pred"] for r in predict_languages(docs, train_languages(docs.limit(0))).collect()} == {"und"}


def test_code_lengths_use_every_context(spark):
    """A rare language beside a large one, both of random made-up words, against counting byte by byte."""
    draw = random.Random(4)
    words = {x: ["".join(draw.choices(letters, k=6)) for _ in range(n)]
             for x, letters, n in (("large", "abcdefghijklmnoP", 4000), ("rare", "klmnopqrstuvwxyzé", 300))}
    rows = [(i, " ".join(w[k:k + 100]), x) for i, (x, w, k) in enumerate((x, w, k) for x, w in words.items() for k in range(0, len(w), 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    seen = {x: defaultdict(Counter) for x in words}
    windows = lambda t: [((b"\xff" * 4 + t.encode())[i:i + 4], c) for i, c in enumerate(t.encode() + b"\xff")]
    for _, t, x in rows:
        for before, c in windows(t):
            for d in range(5):
                seen[x][before[4 - d:]][c] += 1

    def chances(x, before):
        p = [1 / 256] * 256
        for d in range(5):
            if n := seen[x].get(before[4 - d:]):
                whole, left = sum(n.values()) + len(n), sum(q for c, q in enumerate(p) if c not in n)
                p = [n[c] / whole if c in n else len(n) / whole * q / left for c, q in enumerate(p)]
        return p

    asked = [(0, words["rare"][7] + " " + words["rare"][200]), (1, words["large"][3000][:5] + "q é"), (2, "Zß klmno")]
    got = {r["doc_id"]: r for r in predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), train_languages(docs)).collect()}
    for i, t in asked:
        bits = {x: -sum(math.log2(chances(x, before)[c]) for before, c in windows(t)) / (len(t.encode()) + 1) for x in words}
        assert got[i]["lang_pred"] == min(bits, key=bits.get) and got[i]["bits_per_byte"] == pytest.approx(min(bits.values()), rel=1e-5)


def test_disguised_insults_are_found(spark):
    """Made-up insults for the test."""
    docs = spark.createDataFrame([(i, sentence(i, 30) + (" blockhead" if i % 4 == 0 else " friend")) for i in range(200)]
                                 + [(900, "you bl0ckhead there"), (901, "b.l.o.c.k.h.e.a.d"), (902, "a friend"), (903, None), (904, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, train_toxicity(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert got[900] >= 0.5 and got[901] >= 0.5 and max(got[902], got[903], got[904]) < 0.5


def test_every_labelled_document_teaches(spark):
    """Made-up insults for the test, each in seven of many documents."""
    docs = spark.createDataFrame([(i, sentence(i, 20) + (f" dolt{'abcdefghij'[i // 70]}" if i < 700 else "")) for i in range(40_000)],
                                 "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "if(doc_id < 700, concat(text, chr(97 + cast(doc_id / 7 % 10 as int)), 'q'), text) as text")
    model = train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 700) as toxic"))
    asked = spark.createDataFrame([(i, f"dolt{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}q") for i in range(100)], "doc_id long, text string")
    assert {f"dolt{a}{b}q" for a in "abcdefghij" for b in "abcdefghij"} <= model.lexicon.keys()
    assert toxicity_scores(asked, model).where("score < 0.5").count() == 0


def test_chance_of_very_frequent_words():
    assert _chance(3000, 100, 0.1) < 1e-6 < _chance(300, 2700, 0.1)


def test_benchmark_passages_with_replaced_words(spark):
    item = sentence(77, 40)
    changed = item.split()
    changed[7], changed[19], changed[31] = "one", "two", "three"
    docs = table(spark, [f"{sentence(1)} {item.upper()}! {sentence(2)}", f"{sentence(3)} {' '.join(changed)}", sentence(4, 300), None, ""])
    items = spark.createDataFrame([(5, item), (6, sentence(78, 40)), (7, None), (8, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in benchmark_overlaps(docs, items).collect()}
    assert got == {(0, 5): 40, (1, 5): 37}
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_mixing_meets_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) as source")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    got = {r["source"]: r["n"] for r in mix_sources(docs, weights).groupBy("source").count().withColumnRenamed("count", "n").collect()}
    assert got.keys() == {"a", "b"} and abs(got["a"] - 4500) < 300 and abs(got["b"] - 1500) < 200
    first = [r[0] for r in mix_sources(docs, weights).select("doc_id").collect()]
    assert first == [r[0] for r in mix_sources(docs, weights).select("doc_id").collect()] != sorted(first)
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, texts):
    rows = [sentence(i % 150, 12) if i < 300 else None for i in range(331)]
    got = shard_documents(table(spark, rows)).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert len(got) == 331 and len(sizes) == 8 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()
    linked = got[got["size"] > 1].groupby("text_crc32")["shard"].nunique()
    assert (linked > 1).mean() < 0.3


@pytest.mark.parametrize("largest", [49, 170])
def test_groups_that_fit_into_a_shard_are_whole(spark, largest):
    """One large group of copies, as large as a shard or larger, beside pairs and single documents."""
    rows = [sentence(0, 12)] * largest + [sentence(1 + i // 2, 12) for i in range(160)]
    rows += [sentence(200 + i, 12) for i in range(392 - len(rows))]
    got = shard_documents(table(spark, rows)).toPandas().sort_values("doc_id")
    assert sorted(zip(got["shard"], got["slot"])) == [(s, i) for s in range(8) for i in range(49)]
    spread = got.assign(text=rows).groupby("text")["shard"].nunique()
    assert (spread.drop(rows[0]) == 1).all() and (largest > 49 or spread[rows[0]] == 1)


def test_personal_data_patterns():
    """Made-up addresses and numbers."""
    text = "a@b.c_d@e.fg, 10.2.3.400 and 10.2.3.40; 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-44778 @x.y"
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a@b.c"), ("email", "_d@e.fg"), ("ip", "10.2.3.40"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-44778")]


def test_personal_data_keeps_base_items(spark, texts):
    texts = [*texts, "mail jo@ex.org or call +1 555 010 4477 now", "pay 4111111111111111"]
    got = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in find_personal_data(table(spark, texts)).collect()}
    assert got == {i: pattern_spans(t or "") for i, t in enumerate(texts)}


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_repeated_lines, compare_fingerprints, find_personal_data, shard_documents])
def test_empty_tables_and_missing_ids(spark, operator):
    docs = table(spark, ["a b c d e f", None])
    assert operator(docs.limit(0)).count() == 0
    missing = docs.selectExpr("cast(null as long) as doc_id", "text").union(docs.select("doc_id", "text"))
    assert operator(missing).count() == 4


def test_toxicity_is_trained_on_training_documents_only(spark, tmp_path, monkeypatch):
    spark.range(40).selectExpr("id as doc_id", "'some text' as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(40).selectExpr("id as doc_id", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(jobs, "train_toxicity", lambda *tables: tables)
    for table in jobs._toxicity_model(spark, str(tmp_path)):
        assert 0 < table.count() < 40 and table.where("crc32(string(doc_id)) % 5 = 0").isEmpty()
