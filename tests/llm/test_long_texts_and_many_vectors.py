"""Secrets against a plain version in Python, and how work and recall hold up as input grows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cinelake.llm import embedding_dedup, secrets

HEX = "0123456789abcdef"
# All credentials here are made up for the test.
PIECES = [
    'password = hunter22x', "token:abc", "AKIA" + "Q7" * 10, "é😀 ", "word ", 'Xk39fLq02ZmvR7sTqB1nYw8e', "\n", "x" * 30,
    'secret="0123456789abcdef0123456789abcdef"', "5f" * 12, "5" * 23, "AKIA" + HEX[::-1] * 2 + "/x", "api_key", "'", "=", ",", " ",
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the known kinds."""
    found = []
    for kind, (pattern, group, least) in enumerate(secrets.BASE):
        for m in re.finditer(pattern.replace("((?i)password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))"), text):
            if len(m.group(group)) >= least:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def plain_redacted(text: str, spans: list) -> str:
    out, at = "", 0
    for start, end in spans:
        if start >= at:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def test_secrets_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(300)]
    texts += ["", "é" * 5000 + PIECES[0] + "é" * 5000 + " " + PIECES[9], " ".join(PIECES * 300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5]), (5, texts[5]), (9999, None)], "doc_id long, text string")
    samples = spark.createDataFrame(
        [(t, True) for t in secrets.random_strings(40)] + [(t, False) for t in secrets.ordinary_strings()], "token string, secret boolean"
    )
    rows = secrets.with_secrets(docs, samples).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = r["text"] or ""
        base = plain_spans(text)
        assert [(x["start"], x["kind"], x["end"]) for x in r["_base"]] == base
        tokens = {m.span() for m in re.finditer(secrets.TOKEN, text) if not any(a < m.end() and m.start() < b for a, _, b in base)}
        added = [x for x in r["_spans"] if x["kind"] == 3]
        assert {(x["start"], x["end"]) for x in added} <= tokens and len(added) + len(base) == len(r["_spans"])
    want = sorted(str(None if r["text"] is None else plain_redacted(r["text"], [(x["start"], x["end"]) for x in r["_spans"]])) for r in rows)
    assert sorted(str(r["text"]) for r in secrets.redact_secrets(docs, samples).collect()) == want


def test_a_text_of_very_many_keys(spark):
    n = 50_000
    one = spark.range(1).selectExpr("id AS doc_id", f"array_join(transform(sequence(1, {n}), i -> md5(string(i))), ' ') AS text")
    samples = spark.createDataFrame([("Xk39fLq02Zmv", True), ("ordinary_name", False)], "token string, secret boolean")
    assert secrets.find_secrets(one, samples).first()["n_hex"] == n
    assert secrets.redact_secrets(one, samples).first()["text"] == " ".join(["[SECRET]"] * n)


@pytest.mark.parametrize("vectors", [1_000, 50_000, 1_000_000])
def test_buckets_keep_near_vectors_and_part_others(vectors):
    tables, each = embedding_dedup.shape(vectors)
    rng = np.random.default_rng(1)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 4000, 64)))
    apart = b - (a * b).sum(1, keepdims=True) * a
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * apart / np.linalg.norm(apart, axis=1, keepdims=True)
    first, second, other = (embedding_dedup.signatures(x, tables, each) for x in (a, near, b))
    assert (first == second).any(1).mean() > 0.985
    # Few unrelated vectors meet in a table, however many there are.
    assert (first == other).mean() * vectors < 2 * embedding_dedup.STRANGERS
