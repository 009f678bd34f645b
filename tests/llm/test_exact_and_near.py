import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import exact_dedup, line_dedup, near_dedup
from tidemark.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def folded(text):
    return (text or "").translate(LOWER)


def check_copies(rows, found):
    groups = {}
    for r in rows:
        groups.setdefault(folded(r.text), []).append(r.doc_id)
    expected = Counter((r.doc_id, max(groups[folded(r.text)]), len(groups[folded(r.text)]),
                        hashlib.sha256(folded(r.text).encode()).hexdigest()) for r in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(
        hashlib.sha256(t.encode()).hexdigest() for t in groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates(documents, odd, no_documents):
    for frame in (documents, odd, no_documents):
        check_copies(frame.collect(), exact_dedup.exact_duplicates(frame).collect())


def test_colliding_digests_are_told_apart_by_content(odd):
    check_copies(odd.collect(), exact_dedup.exact_duplicates(odd, digest=lambda text: F.lit(b"same")).collect())


def test_one_row_of_each_exact_group_stays_with_all_columns(odd):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.schema == odd.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 8, 9]


def test_texts_move_once_to_find_the_rows_that_stay(odd):
    plan = exact_dedup.drop_exact_duplicates(odd)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan and "WindowGroupLimit" in plan


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", folded(text)) if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def components(rows, percent=85):
    """Smallest id reachable, by comparing all pairs."""
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[top(i)] = top(j)
    smallest = {}
    for i, r in enumerate(rows):
        smallest[top(i)] = min(r.doc_id, smallest.get(top(i), r.doc_id))
    return Counter((r.doc_id, len(s), smallest[top(i)]) for i, (r, s) in enumerate(zip(rows, sets)))


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, documents):
    rng = random.Random(7)
    base = " ".join(f"v{rng.randrange(900)}" for _ in range(160))
    near = [(10_000 + i, edited(base, rng, rng.randrange(6))) for i in range(150)]
    frame = documents.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    found = near_dedup.near_duplicates(frame).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(frame.collect())
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_when_groups_do_not_fit_a_task(spark, monkeypatch):
    rng = random.Random(8)
    base = " ".join(f"v{rng.randrange(900)}" for _ in range(120))
    rows = [(i, edited(base, rng, rng.randrange(5))) for i in range(120)]
    monkeypatch.setattr(near_dedup, "TOGETHER", 25)
    monkeypatch.setattr(near_dedup, "SHINGLES", 3000)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(frame).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(frame.collect())


def test_near_duplicates_of_odd_texts(odd, no_documents):
    found = near_dedup.near_duplicates(odd).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(odd.collect())
    assert Counter(r.doc_id for r in found if r.kept) == Counter([1, 2, 3, 4, 6, 7, 8, 9])
    assert near_dedup.near_duplicates(no_documents).count() == 0


def test_near_duplicates_without_ids_or_with_repeated_ones(spark):
    rng = random.Random(10)
    one, two, three, four = (" ".join(f"v{rng.randrange(900)}" for _ in range(120)) for _ in range(4))
    rows = [(None, one), (None, edited(one, rng, 1)), (None, two), (None, two), (None, ""), (None, ""),
            (7, three), (7, four), (8, edited(four, rng, 1))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(frame).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter({
        (None, None, True): 4, (None, None, False): 2, (7, 7, True): 2, (8, 7, False): 1})
    kept = Counter(r.text for r in near_dedup.drop_near_duplicates(frame).collect())
    assert kept[one] + kept[rows[1][1]] == 1
    assert (kept[two], kept[""], kept[three], kept[four]) == (1, 2, 1, 1) and kept.total() == 6


def test_pipeline_drops_near_copies_from_80_percent_on(spark):
    words = [f"v{i}" for i in range(100)]
    copy = [*words[:30], "other", *words[31:60], "other", *words[61:]]  # shares 86 of 106 shingles
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_near_copies(spark, frame, "").collect()] == [1]


def test_components_of_a_long_chain(spark):
    chain = [(str(i).encode(), str(i + 1).encode()) for i in range(100, 160)] + [(b"900", b"901"), (b"901", b"900")]
    found = {bytes(r.node): bytes(r.component)
             for r in connected_components(spark.createDataFrame(chain, "a binary, b binary")).collect()}
    assert found == {str(i).encode(): b"100" for i in range(100, 161)} | {b"900": b"900", b"901": b"900"}


def test_repeated_passages_of_several_lines_go(spark):
    shared = "\n".join(f"shared line {i} of a passage" for i in range(40))
    rows = [(i, "\n".join(f"own {i} {j}" for j in range(3 + i)) + f"\n{shared}\nlast {i}") for i in range(5)]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1] and not found[0].removed
    for i in range(1, 5):
        assert f"own {i} 0" in found[i].text and f"last {i}" in found[i].text
        assert "shared line" not in found[i].text


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(9)

    def own():
        return [f"own {rng.random()}" for _ in range(rng.randrange(1, 6))]

    rows, rest = [], {}
    for n in range(2, 9):
        passage = [f"passage of {n}, line {i}" for i in range(n)]
        for doc_id in (n, 100 + n, None):
            before, after = own(), own()
            rows.append((doc_id, "\n".join([*before, *passage, "", *after])))
            rest[rows[-1][1]] = rows[-1][1] if doc_id == n else "\n".join([*before, *after])
    rows.append((500, "passage of 2, line 0\nown"))  # a single line is no passage
    rest[rows[-1][1]] = rows[-1][1]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, rest[t]) for i, t in rows)


def test_every_two_repeated_lines_stay_once(spark):
    rows = [(1, "a\nb"), (2, "a\nb\nc"), (3, "b\nc"), (4, "d\nd\nd\nd"), (5, "e\nf\ng\ne\nf")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "a\nb", 2: "b\nc", 3: "", 4: "d\nd\n", 5: "e\nf\ng\n"}


def test_chunks_do_not_depend_on_what_stands_before():
    lines = [f"line {i}".encode() for i in range(60)]
    own = {tuple(lines[a:b]) for a, b in line_dedup.chunks(lines)}
    moved = [b"x", b"y", b"z", *lines, b"end"]
    again = {tuple(moved[a:b]) for a, b in line_dedup.chunks(moved)}
    assert len(own) > 5 and len(own - again) <= 2
    assert line_dedup.chunks([]) == line_dedup.chunks([b"one"]) == []


def test_repeated_lines_agree_with_brute_force(spark):
    """Made-up texts from few different lines, so that passages of all lengths repeat,
    overlap and stand twice in one text."""
    rng = random.Random(4)
    passages = [[f"p{i} {j}" for j in range(rng.randrange(2, 30))] for i in range(12)]
    texts = {}
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            lines += passage[start:] + [rng.choice(["a", "b", f"own {rng.random()}"])]
        texts[doc_id] = lines
    first, expected = {}, {}
    for doc_id, lines in texts.items():
        for i, pair in enumerate(zip(lines, lines[1:])):
            first.setdefault(pair, (doc_id, i))
    places = Counter(pair for lines in texts.values() for pair in zip(lines, lines[1:]))
    for doc_id, lines in texts.items():
        gone, stays = set(), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if places[pair] > 1:
                (stays if first[pair] == (doc_id, i) else gone).update((i, i + 1))
        expected[doc_id] = [line for i, line in enumerate(lines) if i not in gone - stays]
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text.splitlines() for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert found == expected and sum(map(len, expected.values())) < sum(map(len, texts.values())) / 2


def test_line_dedup_of_odd_texts(odd, no_documents):
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(odd).collect()}
    assert found == {r.doc_id: r.text or "" for r in odd.collect()}
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0
