import random
import re
import string
from collections import Counter

import pytest

from tidemark.llm import phrases, queries

LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}


def plain_phrases(rows, least, top, covered=80):
    """Counts every run of up to four words and ranks them in plain Python."""
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts[()] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= covered * f[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, f[()], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sampling", [{}, {"sample": 2, "sample_least": 40}, {"sample": 1000}])
def test_phrases_equal_counts_of_all_runs(spark, sampling, monkeypatch):
    """Made-up lines; with a poor sample the later passes must find what it missed."""
    monkeypatch.setattr(phrases, "PIECE", 2000)
    rng = random.Random(2)
    words = ["New", "york", "The", "of", "é", "x\x1cy", " ", "city", "a", "b"]
    rows = [(rng.choice(["en", None]), "".join(
        rng.choice(["new York city", *words]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " "]) for _ in range(60)))
        for _ in range(80)] + [("en", None), ("en", ""), ("fr", " . "), ("de", "one two")]
    frame = spark.createDataFrame([(i % 70, lang, text, "x") for i, (lang, text) in enumerate(rows)],
                                  "doc_id long, lang string, text string, phrase string")
    found = phrases.mine_phrases(frame, least=20, top=25, **sampling).collect()
    assert found and sorted(map(tuple, found)) == plain_phrases(rows, 20, 25)


def test_phrases_of_stored_documents(spark, tables_dir, documents):
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert sorted(map(tuple, queries.fixed_phrases(spark, tables_dir).collect())) == plain_phrases(rows, 30, 2000)


def test_documents_without_phrases(odd, no_documents):
    assert phrases.mine_phrases(no_documents).count() == 0
    found = {r.phrase: r for r in phrases.mine_phrases(odd).collect()}  # one text repeats a word 30,000 times
    assert found["word word word word"].a == 29_997 and found.keys() == {"word word word word"}


def test_ratios_past_64_bits_are_exact(spark):
    a, total = 9_000_000_000_000_000_000, 13_000_000_000_000_000_001
    row = spark.createDataFrame([(a, total - a)], "a long, b long").selectExpr(
        "a", "cast(a as decimal(20,0)) + b as t").select(phrases._exact_ratio(*map(phrases.F.col, "at"))).first()
    assert row[0] == 2_000_000 * a // total


def test_all_that_a_sample_missed_is_counted_in_one_pass(spark, monkeypatch):
    """Made-up lines; the sample is empty, so even the words of the phrase are missed."""
    passes = []
    count = phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda *args, **more: passes.append(1) or count(*args, **more))
    frame = spark.createDataFrame([(i, "en", f"one two three four {i}") for i in range(40)], "doc_id long, lang string, text string")
    found = phrases.frequent_phrases(frame, sample=1 << 40).where("words = 4").collect()
    assert [(r.phrase, r.n) for r in found] == [("one two three four", 40)] and len(passes) == 1


def test_texts_come_in_small_batches(spark, documents):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    phrases.frequent_phrases(documents)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
