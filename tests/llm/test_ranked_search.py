"""Ranked search, against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cinelake.llm import ranked_search
from cinelake.session import new_location

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in x) for x in TERM.findall(text or "")]


def plain(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    bags = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    rows = set()
    for query, text in queries:
        scores = []
        for i, bag in bags:
            norm = 100 - 25 + (25 * bag.total() * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * norm)) for t in terms(text))
            scores.append((-score, i is None, i))
        best = sorted(x for x in scores if x[0] < 0)[:k]
        rows |= {(query, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)}
    return rows


def found(spark, docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    rows = spark.createDataFrame([(*x, 0, "q") for x in docs], "doc_id long, text string, score int, query string")
    path = new_location(spark, "index")
    ranked_search.write_index(rows.repartition(3), path)
    return [tuple(r) for r in ranked_search.search(spark, path, spark.createDataFrame(queries, "query long, text string"), k).collect()]


def test_search_equals_the_plain_version(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["École", "ÉCOLE", "it's", "漢字", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda most: rng.choice([" ", ", "]).join(rng.choices(words, weights, k=rng.randint(0, most)))
    docs = [(3 * i, text(40)) for i in range(3000)]
    docs += [(3 * i + 1, "w50 w51 w50 copy") for i in range(500)]
    docs += [(100_001, None), (100_002, ""), (100_003, "?!"), (100_004, "w7 " * 30_000), (None, "w50 w51 w50 copy rare")]
    rng.shuffle(docs)
    queries = [(i, text(12)) for i in range(40)] + [(50, None), (51, ""), (52, "nowhere"), (53, "w50 w51 w51"), (54, "rare w0")]
    got = found(spark, docs, queries, 20)
    assert len(got) == len(set(got))
    assert set(got) == plain(docs, queries, 20)


def test_queries_in_several_blocks_and_an_empty_index(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 3)
    docs, queries = [(1, "a b"), (2, "b c"), (2, "b c"), (3, "d")], [(1, "a"), (2, "c b"), (3, "b")]
    got = found(spark, docs, queries, 2)
    assert [(q, r, d) for q, r, d, _ in sorted(got)] == [(1, 1, 1), (2, 1, 2), (2, 2, 2), (3, 1, 1), (3, 2, 2)]
    assert found(spark, [], queries, 2) == []
