"""URL verdicts from rules, and from the words that hosts and paths are made of.

A Viterbi search splits names such as ``freebets`` into the words that best explain
them, by how often pages use each word. A multinomial naive Bayes model then
scores the words of host and path. It learns from all pages: those whose host has
one of a few given words are examples of what to block, the others of what to
allow.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import lru_cache
from types import MappingProxyType

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, stored, text_column
from tidemark.llm.exact_dedup import normalised

#: (host, path start, verdict). A rule holds for its host and all subdomains.
Rule = tuple[str, str, str]
#: Words that mark a host as one to block, to learn from.
UNWANTED = ("adult", "ads", "bets", "casino", "pills", "spam")
#: Share of the text that such a word is taken to have if no page has it.
KNOWN_SHARE = 1e-5

_LETTERS = re.compile(r"[^\W\d_]+|\d+")
_TAG = re.compile(r"<[^<>]*>")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return normalised(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one, and its verdict; NULL
    where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for name, start, action in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


class Splitter:
    """Splits names into words by the words' log probabilities. A stretch that
    is no word costs as much as a rare word for each of its letters. ``least`` is
    the log probability of the rarest word, if ``chances`` doesn't have it."""

    def __init__(self, chances: dict[str, float], longest: int = 24, least: float | None = None) -> None:
        self.chances, self.longest = chances, longest
        self.unknown = (min(chances.values(), default=-10.0) if least is None else least) - 2.0
        self.words = lru_cache(100_000)(self.words_with)

    def words_with(self, name: str, more: Mapping[str, float] = MappingProxyType({})) -> tuple[str, ...]:
        """The words of a name, some of whose chances are in ``more``."""
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + self.unknown, end - 1)]
            for start in range(max(0, end - self.longest), end):
                chance = self.chances.get(name[start:end], more.get(name[start:end]))
                if chance is not None:
                    options.append((best[start] + chance, start))
            score, start = max(options)
            best.append(score)
            cut.append(start)
        out, end = [], len(name)
        while end:
            out.append(name[cut[end] : end])
            end = cut[end]
        return tuple(out[::-1])

    def unlisted(self, name: str) -> set[str]:
        """Parts of a name that may be words, but have no chance here."""
        parts = {name[i:j] for i in range(len(name)) for j in range(i + 1, min(len(name), i + self.longest) + 1)}
        return parts - self.chances.keys()

    def tokens(self, host: str, path: str, split: Mapping[str, Sequence[str]] = MappingProxyType({})) -> list[str]:
        """Words of host and path, told apart; numbers count as one word. ``split``
        has the words of names that are split already."""
        return [f"{side}:{word}" for side, text in (("h", host), ("p", path.lower())) for part in _LETTERS.findall(text)
                for word in (("0",) if part.isdigit() else split.get(part) or self.words(part))]


def _names(host: str, path: str) -> set[str]:
    return {part for part in _LETTERS.findall(f"{host} {path.lower()}") if not part.isdigit()}


def page_words(pages: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often the pages' text has it."""
    def make():
        def run(batch: pa.RecordBatch) -> dict:
            counts: Counter[str] = Counter()
            for html in batch["html"].to_pylist():
                counts.update(_LETTERS.findall(_TAG.sub(" ", html.decode()).lower()))
            return {"word": list(counts), "n": list(counts.values())}
        return run

    counted = map_batches(pages.select(text_column("html").alias("html")), make, "word string, n long")
    return stored(counted.where("NOT word RLIKE '^[0-9]'").groupBy("word").agg(F.sum("n").alias("n")), "page-words")


def _split_urls(urls: DataFrame, words: DataFrame, known: Sequence[str], least_share: float) -> tuple[DataFrame, Broadcast]:
    """``urls`` with ``split``, the words of those names that rare words split in
    another way, and a splitter's arguments. These have words that make up at least
    ``least_share`` of the text, so at most ``1 / least_share``, and ``known`` ones."""
    total, fewest = words.agg(F.sum("n"), F.min("n")).first()
    total, fewest = total or 1, fewest or 1
    often = (F.col("n") >= least_share * total) | F.col("word").isin(list(known))
    chances = dict.fromkeys(known, math.log(KNOWN_SHARE)) | {
        r.word: math.log(r.n / total) for r in words.where(often).collect()}
    least = min([math.log(fewest / total), *chances.values()])
    shared = urls.sparkSession.sparkContext.broadcast({"chances": chances, "least": least})

    def name():
        def run(batch: pa.RecordBatch) -> dict:
            found = [(h, p, n) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist()) for n in _names(h, p)]
            return dict(zip(("host", "path", "name"), zip(*found) if found else ((), (), ())))
        return run

    def look_up():
        splitter = Splitter(**shared.value)

        def run(batch: pa.RecordBatch) -> dict:
            found = [(n, w) for n in batch["name"].to_pylist() for w in splitter.unlisted(n)]
            return dict(zip(("name", "word"), zip(*found) if found else ((), ())))
        return run

    def split():
        splitter = Splitter(**shared.value)

        def run(batch: pa.RecordBatch) -> dict:
            found = []
            for name, rare in zip(batch["name"].to_pylist(), batch["rare"].to_pylist()):
                own = splitter.words_with(name, {r["word"]: math.log(r["n"] / total) for r in rare})
                if own != splitter.words(name):
                    found.append((name, own))
            return dict(zip(("name", "words"), zip(*found) if found else ((), ())))
        return run

    names = map_batches(urls.select("host", "path").distinct(), name, "host string, path string, name string")
    rare = (map_batches(names.select("name").distinct(), look_up, "name string, word string")
            .join(words.where(~often), "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("rare")))
    changed = map_batches(rare, split, "name string, words array<string>")
    of_url = names.join(changed, "name").groupBy("host", "path").agg(
        F.collect_list(F.struct("name", "words")).alias("split"))
    return stored(urls.join(of_url, ["host", "path"], "left"), "urls"), shared


def _tokens(splitter: Splitter, batch: pa.RecordBatch) -> list[list[str]]:
    return [splitter.tokens(host, path, {s["name"]: s["words"] for s in split or ()})
            for host, path, split in zip(*(batch[c].to_pylist() for c in ("host", "path", "split")))]


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), unwanted: Sequence[str] = UNWANTED,
               least_share: float = 1e-5) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict`` (allow or block) and ``block_odds``, the log odds that
    the model gives.

    Rules come before the model. A NULL URL, or one without ``://``, has an empty
    host and path, which the model judges by the shares of its classes alone. If
    no host has an unwanted word, the model allows everything. Words that make up
    less than ``least_share`` of all are looked up by joins instead of in memory, which
    changes no result.
    """
    host, path = host_and_path(F.col("url"))
    urls, splitter = _split_urls(pages.select("page_id", host.alias("host"), path.alias("path")),
                                 page_words(pages), unwanted, least_share)
    marks = {f"h:{w}" for w in unwanted}

    def make_examples():
        split = Splitter(**splitter.value)

        def run(batch: pa.RecordBatch) -> dict:
            counts: Counter[tuple[str, bool]] = Counter()
            for tokens in _tokens(split, batch):
                bad = not marks.isdisjoint(tokens)
                counts.update((t, bad) for t in [*tokens, ""])  # "" counts the pages
            return {"token": [t for t, _ in counts], "bad": [b for _, b in counts], "n": list(counts.values())}
        return run

    counted = map_batches(urls.select("host", "path", "split"), make_examples, "token string, bad boolean, n long")
    by_class = stored(counted.groupBy("token").agg(
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).alias("bad"),
        F.coalesce(F.sum(F.when(~F.col("bad"), F.col("n"))), F.lit(0)).alias("good")), "url-words")
    size = by_class.where("token != ''").agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad, good, types = (x or 0 for x in size)
    often = (F.col("token") == "") | (F.col("bad") + F.col("good") >= least_share * (bad + good))
    rows = by_class.where(often).collect()
    odds = {r.token: math.log((r.bad + 0.5) / (bad + 0.5 * types)) - math.log((r.good + 0.5) / (good + 0.5 * types))
            for r in rows if r.token}
    pages_by = next(((r.bad, r.good) for r in rows if not r.token), (0, 0))
    odds[""] = math.log((pages_by[0] + 0.5) / (pages_by[1] + 0.5)) if bad else -math.inf
    weights = pages.sparkSession.sparkContext.broadcast(odds)

    def make():
        split, known = Splitter(**splitter.value), weights.value

        def run(batch: pa.RecordBatch) -> dict:
            tokens = _tokens(split, batch)
            return {**{c: batch[c] for c in ("page_id", "host", "path")},
                    "odds": [known[""] + sum(known.get(t, 0.0) for t in own) for own in tokens],
                    "rare": [[t for t in own if t not in known] for own in tokens]}
        return run

    kind = pages.schema["page_id"].dataType.simpleString()
    scored = stored(map_batches(urls, make, f"page_id {kind}, host string, path string, odds double, rare array<string>"),
                    "url-odds")
    log_odds = (F.log((F.col("bad") + 0.5) / (bad + 0.5 * types)) - F.log((F.col("good") + 0.5) / (good + 0.5 * types)))
    rest = (scored.where(F.size("rare") > 0).dropDuplicates(["host", "path"])
            .select("host", "path", F.explode("rare").alias("token"))
            .join(by_class.where(~often).select("token", log_odds.alias("more")), "token")
            .groupBy("host", "path").agg(F.sum("more").alias("more")))
    scored = scored.join(rest, ["host", "path"], "left").withColumn(
        "block_odds", F.col("odds") + F.coalesce("more", F.lit(0.0)))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    model = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, model).alias("verdict"), "block_odds")
