"""Token alignment, against a plain version that encodes whole texts and counts pairs one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cinelake.llm.alignment import align_tokens
from cinelake.llm.tokens import byte_level_tokens

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(BYTE_FILE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    spelled = byte_level_tokens(first)

    def piece(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found, pairs = [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or b"".join(spelled[i] for i in a) != (" " + text).encode() or b"".join(map(piece, b)) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends = [{}, {}]
        for side, ids, token in ((0, a, spelled.__getitem__), (1, b, piece)):
            at = 0
            for k, i in enumerate(ids):
                at += len(token(i))
                ends[side][at] = k
        groups, links, past = [], [], (0, 0)
        for at in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][at] + 1, ends[1][at] + 1
            groups.append(",".join(map(str, a[past[0] : i])) + "|" + ",".join(map(str, b[past[1] : j])))
            links.append((a[i - 1], b[j - 1]))
            past = i, j
        pairs.update(links)
        found.append((a, b, groups, links))
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in found
    ]


def aligned(spark, texts: list[str | None]) -> list[tuple]:
    # Columns named like those made inside must not matter.
    rows = spark.createDataFrame([(i, x, 1, "x") for i, x in enumerate(texts)], "doc_id long, text string, slice int, pair string")
    got = sorted(align_tokens(rows.repartition(3), BYTE_FILE, PIECE_FILE).collect())
    assert [r.doc_id for r in got] == list(range(len(texts)))
    return [tuple(r[c] for c in COLUMNS) for r in got]


def test_alignment_equals_the_plain_version(spark):
    rng = random.Random(4)
    # Made-up words and odd characters.
    words = ["tion", "running", "Ab", "naïve", "<|endoftext|>", "</s>", "x" * 40, "don't", "3141", "。漢字", "▁", "-", "\n", "\t\n", "", " ", "\u0000", "🙂", "<0x41>"]
    texts = [" ".join(rng.choice(words[: rng.choice([8, len(words)])]) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " ", "  ", "a ", " a", "same words here", "same words here", "long " * 50_000]
    assert aligned(spark, texts) == plain(texts)


def test_empty_table_and_rows_without_an_id(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, BYTE_FILE, PIECE_FILE).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (None, None), (5, "a b"), (5, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_groups) for r in align_tokens(rows, BYTE_FILE, PIECE_FILE).collect()) == [(0, 0), (0, 2), (5, 2), (5, 2)]
