import gc
import hashlib
import os
import random
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, decontaminate, personal_data, quality, queries, toxicity, url_filter


@pytest.fixture(scope="module")
def ranks():
    return queries.byte_ranks()


@pytest.fixture(scope="module")
def coder(ranks):
    return byte_bpe.ByteBpe(ranks, queries.SPLIT)


def test_ids_equal_those_of_the_tokenizer_library(ranks, coder):
    library = tiktoken.Encoding("own", pat_str=queries.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    pools = ["a", "ab", " a", "a\n ", " \t\n\x1c\x85\xa0\u3000", "aeé'st", "🙂é\u0301x", "0½²Ⅷ1", "'s'tre'LL", "ththe re"]
    for _ in range(3000):
        pool = rng.choice([*pools, string.printable])
        text = "".join(rng.choice(pool) for _ in range(rng.randrange(80)))
        assert coder.encode(text) == array("I", library.encode_ordinary(text)).tobytes(), repr(text)


def test_appending_and_editing_equal_a_new_encoding(coder):
    rng = random.Random(4)
    coded = byte_bpe.PrefixEncoding(coder)
    for _ in range(300):
        new = "".join(rng.choice("the ando") for _ in range(rng.randrange(8))).encode()
        if rng.random() < 0.5:
            coded.append(new)
        else:
            start = rng.randrange(len(coded.data) + 1)
            coded.replace(start, min(len(coded.data), start + rng.randrange(20)), new)
        assert coded.ids() == byte_bpe.PrefixEncoding(coder, coded.data).ids()


def test_tokens_decode_to_the_text(odd, documents, no_documents, ranks):
    for frame in (odd, documents):
        encoded = byte_bpe.encode_texts(frame, ranks, queries.SPLIT)
        found = byte_bpe.token_digests(encoded, ranks).collect()
        texts = sorted((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in frame.collect())
        assert sorted((r.doc_id, r.decoded_sha256) for r in found) == texts
    assert byte_bpe.encode_texts(no_documents, ranks, queries.SPLIT).count() == 0


def test_encoder_leaves_workers_with_its_job(spark, ranks, odd):
    byte_bpe.encode_texts(odd, ranks, queries.SPLIT).collect()

    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, byte_bpe.ByteBpe) for x in gc.get_objects())]})

    found = spark.range(0, 8, 1, 8).mapInArrow(encoders, "n long").collect()
    assert [r.n for r in found] == [0] * 8


def hits_by_all_windows(text, items, window=10):
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {ord(c): c.lower() for c in string.ascii_uppercase}
    words = split.findall((text or "").translate(lower))
    hit, found = set(), set()
    for name, item in items:
        own = split.findall((item or "").translate(lower))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("shard_words", [100_000, 60])
def test_benchmark_hits_equal_all_windows(spark, documents, tables_dir, shard_words):
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    first = items.first().text.split()
    odd_items = [(900, None), (901, ""), (902, "the of"), (903, "a a a a a a a a a a a a"), (904, items.first().text)]
    items = items.union(spark.createDataFrame(odd_items, items.schema))
    # Made-up documents: part of an item, repeated words, and two runs that touch.
    more = [(-1, " ".join(first[3:13])), (-2, " ".join(first[3:12])), (-3, "x " + "A " * 15), (-4, None),
            (-5, " ".join([*first[:10], *first[:10], "y"])), (-6, "")]
    frame = documents.select("doc_id", "text").limit(60).union(spark.createDataFrame(more, "doc_id long, text string"))
    listed = [(r.item_id, r.text) for r in items.collect()]
    expected = {r.doc_id: hits_by_all_windows(r.text, listed) for r in frame.collect()}
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
             for r in decontaminate.benchmark_hits(frame, items, shard_words=shard_words).collect()}
    assert found == expected


def test_benchmark_text_is_cut_or_its_document_dropped(spark, odd, no_documents):
    item = " ".join(f"w{i}" for i in range(12))
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    frame = spark.createDataFrame([(1, "Before it. " + item.upper() + "! After é."), (2, "clean"), (3, None)],
                                  "doc_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.remove_benchmark_text(frame, items).collect()) == [2, 3]
    cut = decontaminate.remove_benchmark_text(frame, items, max_coverage=0.9).collect()
    assert {r.doc_id: r.text for r in cut} == {1: "Before it. ! After é.", 2: "clean", 3: None}
    assert decontaminate.remove_benchmark_text(odd, items.where("false")).count() == odd.count()
    assert decontaminate.benchmark_hits(no_documents, items).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_equal_their_plain_form():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("aB1.@-+ é9") for _ in range(40))
        found = personal_data.pattern_spans(text)
        assert found["email"] == [m.span() for m in EMAIL.finditer(text)], text
        assert found["ip"] == [m.span() for m in IP.finditer(text)
                               if all(int(p) < 256 for p in m[0].split("."))], text


def test_personal_data(spark, documents, no_documents, odd):
    # Numbers and addresses made up for the test.
    card, phone = "4012888888881881", "+1 (212) 555-0187"
    rows = [(-1, f"a.b@mail.example.com é {phone} x 10.0.0.256 10.0.0.25"), (-2, f"{card} {card}"), (-3, "1" * 200_000),
            (-4, f"call {phone} or later (212) 555-0187"), (-5, "plain words"), (-6, None)]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    first = found[-1]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 0, 1)
    assert first.spans == "email:0:20,ip:54:63,phone:23:40"
    assert hashlib.sha256(first.spans.encode()).hexdigest() == first.base_sha256
    assert found[-2].n_card == 0 and found[-2].spans == "card:0:16,card:17:33"  # each alone is one
    assert found[-5].spans == found[-6].spans == "" and found[-3].n_card == 0
    assert personal_data.find_personal_data(odd).count() == odd.count()
    assert personal_data.find_personal_data(no_documents).count() == 0


@pytest.mark.parametrize("query, label, least", [("document_quality", "quality", 0.95), ("document_toxicity", "toxic", 0.95)])
def test_held_out_accuracy(spark, tables_dir, query, label, least):
    folder = os.path.join(os.path.dirname(tables_dir), "sf0.01")
    found = getattr(queries, query)(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_classifiers_take_odd_rows(spark, odd, no_documents):
    labels = spark.createDataFrame([(4, 1), (8, 0), (9, None), (4, 1)], "doc_id long, label int")
    vectors = quality.document_statistics(odd)
    model = quality.fit_quality(vectors.join(labels, "doc_id"))
    assert quality.score_quality(vectors, model).where("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality.document_statistics(no_documents).count() == 0
    with pytest.raises(ValueError):
        quality.fit_quality(vectors.join(labels.where("false"), "doc_id"))
    for some in (labels, labels.where("false")):
        fitted = toxicity.fit_toxicity(odd, some)
        assert toxicity.score_toxicity(odd, fitted).where("score BETWEEN 0 AND 1").count() == odd.count()
        assert toxicity.drop_toxic(odd, fitted).schema == odd.schema


def test_chain_marginals_equal_all_labellings():
    import itertools

    import numpy as np

    model = toxicity.ToxicityModel({}, np.array([[0.1, -1.5], [-0.7, 0.4]]), np.zeros(4))
    evidence = np.array([0, 0, 1.5, 0, 0, 0, -0.7, 2.0, 0])
    total, toxic = 0.0, np.zeros(len(evidence))
    for tags in itertools.product((0, 1), repeat=len(evidence)):
        weight = np.exp(sum(model.chain[a, b] for a, b in zip((0, *tags), tags)) + evidence @ np.array(tags))
        total += weight
        toxic += weight * np.array(tags)
    at, found = model.marginals(evidence)
    assert at.tolist() == [2, 6, 7] and np.allclose(found, (toxic / total)[at])


def test_url_verdicts(spark, tables_dir):
    rows = [(1, "HTTP://WWW.Example.ORG/es/x?y"), (2, "https://example.org/en/12"), (3, "https://a.com/fr/1#z"),
            (4, "http://org"), (5, None), (6, "no scheme"), (7, "https://m.example.com/DE/1"), (8, "a://b.com/x://c/de/"),
            (9, "https://freebets.example.net/en/1"), (10, "https://notorg/")]
    made = spark.createDataFrame([(i, u, None) for i, u in rows], "page_id long, url string, html string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    frame = pages.withColumn("page_id", F.col("page_id") + 1000).union(made)
    found = {r.page_id: r for r in url_filter.judge_urls(frame, queries.URL_RULES).collect()}
    assert len(found) == frame.count()
    assert [found[i].rule for i, _ in rows] == [
        "example.org/es/", "example.org/en/1", "com/fr/", None, None, None, None, None, None, None]
    assert [found[i].verdict for i in (1, 2, 3)] == ["block", "block", "allow"]
    assert (found[1].host, found[1].path) == ("www.example.org", "/es/x")
    assert (found[5].host, found[5].path) == ("", "") == (found[6].host, found[6].path)
    assert found[8].host == "b.com" and found[9].verdict == "block"
    assert url_filter.judge_urls(made.where("false")).count() == 0


def test_rare_words_count_in_url_verdicts(spark):
    # Made-up pages: some words are on one page only.
    rows = [(i, f"https://{name}.example.com/{path}", f"<p>{text} page page of</p>") for i, (name, path, text) in enumerate([
        ("freebets", "win", "free bets"), ("freepills", "winbig", "pills win big"), ("news", "ofpage", "news"),
        ("bigwin", "free", "win"), ("pagenews", "news/page", "example"), ("freebets", "win", "com")] * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    one, other = ({r.page_id: r.block_odds for r in url_filter.judge_urls(pages, least_share=share).collect()}
                  for share in (1e-9, 0.2))
    assert one == pytest.approx(other) and len(one) == len(rows) and one[1] > 0 > one[4]


def test_names_split_into_words():
    split = url_filter.Splitter({"free": -3.0, "bets": -5.0, "be": -3.0, "freeb": -9.0})
    assert split.words("freebets") == ("free", "bets")
    assert split.words("bexx") == ("be", "x", "x")


def test_clean_documents_stay_when_few_labelled_rows_are_fitted_on(spark, tables_dir):
    """Made-up documents: clean ones hold rare words of their own, toxic ones are
    copied often, and far more rows are labelled than the sample takes."""
    rng = random.Random(5)
    common = ["".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 7))) for _ in range(400)]
    rows = []
    for i in range(3000):
        words = [rng.choice(common) for _ in range(60)] + [f"rare{rng.randrange(3000)}"]
        if i % 10 == 0:
            words[rng.randrange(60)] = rng.choice(["badword", "worseword"])
        rng.shuffle(words)
        rows += [(len(rows) + k, " ".join(words), int(i % 10 == 0)) for k in range(9 if i % 100 == 0 else 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(frame.drop("label"), frame.drop("text"), toxic_rows=40, clean_rows=80)
    found = {r.label: r.right for r in toxicity.score_toxicity(frame, model).join(frame, "doc_id")
             .groupBy("label").agg(F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("right")).collect()}
    assert found[0] > 0.95 and found[1] > 0.95


def test_only_found_spellings_meet_the_labels(spark):
    """Made-up documents: the first two are copies, and the last has no label."""
    texts = [(1, b"a bad day"), (2, b"a bad day"), (3, b"so bad bad"), (4, b"good"), (5, b"very bad")]
    documents = spark.createDataFrame([(i, bytearray(t)) for i, t in texts], "doc_id long, text binary")
    known = spark.createDataFrame([(1, True), (2, True), (3, False), (4, False)], "doc_id long, label boolean")
    places = toxicity.spelling_places(documents, known, {"bad"})
    assert sorted(map(tuple, places.collect())) == [("bad", False, "bad"), ("bad", False, "so"), ("bad", True, "a")]
    plan = places._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")


@pytest.mark.parametrize("length", [2, 7, 60])
def test_mentions_agree_however_far_apart(length):
    """Similar tokens in a row, of which only the first shows what it is."""
    size = len(personal_data.KINDS) + 1
    alike = 4.0 * np.eye(size)
    unary = np.zeros((1, size))
    unary[0, 2] = 6.0
    features = np.zeros((length, 1))
    features[0] = 1.0
    links = np.array([(i, i + 1) for i in range(length - 1)])
    graph = personal_data.Graph(np.zeros(length, int), [(i, i + 1) for i in range(length)], features,
                                np.zeros((0, 2), int), links)
    found = personal_data.FieldModel(unary, np.zeros((size, size)), alike).marginals(graph)
    # On a chain, exact probabilities are products of the potentials' matrix.
    expected = np.exp(unary[0])
    for i in range(length):
        assert np.allclose(found[i], expected / expected.sum(), atol=0.01)
        expected = expected @ np.exp(alike)
        expected /= expected.sum()


def test_messages_of_one_text_do_not_depend_on_others():
    texts = ["call +49 30 1234567, again 1234567, or 030 1234567", "no data", "1234567 " * 50]
    model = personal_data.fit_field(texts, steps=50)
    together = model.marginals(personal_data.token_graph(texts))
    alone = np.concatenate([model.marginals(personal_data.token_graph([t])) for t in texts])
    assert np.allclose(together, alone)
