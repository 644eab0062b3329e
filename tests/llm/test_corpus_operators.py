"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinelake.llm import (
    embedding_dedup,
    fingerprints,
    lm_scoring,
    mixing,
    packing,
    secrets,
    simhash_dedup,
    substring_dedup,
    token_files,
    toxicity,
)
from cinelake.llm.components import components
from cinelake.llm.tokens import END_ID, Encoder, byte_level
from cinelake.session import new_location

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, copy string, _text string"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def corpus(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 9.5, "own", "own") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, null and empty texts, a long text, a repeated row and a null id."""
    rng = random.Random(3)
    passage = words(rng, 60)
    found = [(i, words(rng, rng.randrange(5, 200)), f"s{i % 3}") for i in range(60)]
    found += [(100 + i, words(rng, 20) + " " + passage + "\n" + words(rng, 9), "s0") for i in range(12)]
    base = words(rng, 400)
    found += [(200 + i, base if i % 2 else base + f" tail{i}", "s0") for i in range(10)]
    found += [(300, None, "s1"), (301, "", None), (302, " \t\n", "s1"), (303, words(rng, 30_000), "s2"), (304, "Ünï ſ   İ 😀 one", "s1")]
    return [*found, found[0], (None, base, "s1"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return corpus(spark, rows).repartition(5).persist()


def reachable(n: int, near) -> list[int]:
    labels = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in near[i]:
                if labels[j] < labels[i]:
                    labels[i], changed = labels[j], True
    return labels


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (150, 170)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 160), 170]}


def test_simhash_groups_equal_brute_force(spark, docs, rows):
    def simhash(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", folded)
        shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    some = [r for r in rows if len(r[1] or "") < 10_000]
    prints = [simhash(t) for _, t, _ in some]
    near = [[j for j, y in enumerate(prints) if (x ^ y).bit_count() <= 4] for x in prints]
    labels = reachable(len(some), near)
    least = {}
    for (i, _, _), label in zip(some, labels):
        least[label] = min(least.get(label, 2**63), 2**63 if i is None else i)
    want = Counter((i, f"{p:016x}", least[label]) for (i, _, _), p, label in zip(some, prints, labels))
    got = simhash_dedup.near_duplicates(corpus(spark, some)).collect()
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in got) == want
    kept = simhash_dedup.drop_near_duplicates(corpus(spark, some))
    assert kept.columns == docs.columns and kept.count() == len(set(labels))


def test_gray_index_finds_all_links_of_dense_groups():
    rng = np.random.default_rng(1)
    prints = np.unique(np.bitwise_xor(rng.integers(0, 2**63, 20, dtype=np.uint64)[:, None], np.uint64(1) << rng.integers(0, 64, (20, 90), dtype=np.uint64)))
    block = (prints % np.uint64(2)).astype(int)
    order = np.lexsort((simhash_dedup.gray_rank(prints), block))
    prints, block = prints[order], block[order]
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (block[:, None] == block)
    assert simhash_dedup.linked(prints, block, 4).tolist() == reachable(len(prints), [np.flatnonzero(x) for x in near])


def test_repeated_passages_equal_brute_force(docs, rows):
    def order(i):
        return 2**63 - 1 if i is None else i

    first = {}
    for i, text, _ in rows:
        found = (text or "").encode().split()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            first[window] = min(first.get(window, (2**63, 0)), (order(i), k))
    want = Counter()
    for i, text, _ in rows:
        found = (text or "").encode().split()
        gone = set()
        for k in range(len(found) - 19):
            if first[tuple(found[k : k + 20])] < (order(i), k):
                gone.update(range(k, k + 20))
        want[i, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()] += 1
    got = substring_dedup.drop_repeated_passages(docs, bucket_windows=500).collect()
    assert Counter(map(tuple, got)) == want and sum(r["n_removed"] for r in got) > 1000


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * 0.04 * (i % 4)).tolist() for i in range(240)]
    data = [(i, v, i % 2) for i, v in enumerate(vectors)]
    data += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [None] * 16, 1), (905, [], 1), (906, [1.0, 2.0], 1)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    labels = reachable(240, [np.flatnonzero(x) for x in near])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    found = sum(got[i][0] for i in range(240))
    assert found >= 0.98 * (near.sum() - 240) and all(got[i][0] <= near[i].sum() - 1 for i in range(240))
    assert [got[i][1] for i in range(240)] == labels
    assert all(got[i] == (0, i) for i in range(900, 907))


def test_secrets_are_found_added_and_redacted(spark):
    # All credentials below are made up for this test.
    hexes = ["0123456789abcdef" * 2, "9f8e7d6c5b4a39281706f5e4d3c2b1a0"]
    rng = random.Random(5)
    training = [("".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=40)), True) for _ in range(300)]
    training += [("_".join(rng.choices(["user", "name", "count", "total", "first", "value", "index", "list"], k=6)), False) for _ in range(300)]
    samples = spark.createDataFrame(training, "token string, secret boolean")
    odd = "x Xk9Qz7Lw2Rt5Vb8Nm3Jd6Hf1Ps4Gc0 y user_name_total_count_first"
    texts = [f'ü Password = "abc123" {hexes[0]}', "token= token: abcdefgh", "AKIA" + "Q7" * 8 + " AKIAshort", odd, None, "", hexes[1]]
    table = corpus(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = {r["doc_id"]: r for r in secrets.find_secrets(table, samples).collect()}
    assert got[0]["spans"] == "assign:2:20,hex:22:54"
    assert [got[i]["n_assign"] for i in range(7)] == [1, 0, 0, 0, 0, 0, 0]
    assert got[2]["spans"] == "access:0:20" and got[3]["spans"] == "random:2:32" and got[6]["n_hex"] == 1
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(table, samples).collect()}
    assert clean[0]["text"] == 'ü [SECRET]" [SECRET]' and clean[0]["n_chars"] == len(clean[0]["text"])
    assert clean[3]["text"] == "x [SECRET] y user_name_total_count_first"
    assert clean[4]["text"] is None and clean[1]["text"] == texts[1] and clean[0]["_text"] == "own"


def test_random_keys_of_each_alphabet_are_found_without_samples(spark):
    # All keys below are made up for this test.
    rng = random.Random(11)
    small, capitals, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [small + capitals + digits, small + capitals + digits + "+/", small + capitals + digits + "-_", small + digits, capitals + digits, digits + "ABCDEF"]
    keys = [(i, f"use {''.join(rng.choices(a, k=40))} here", str(n)) for i, (n, a) in enumerate((n, a) for n, a in enumerate(alphabets) for _ in range(100))]
    ordinary = ["user_name_total_count_first", "InternalConnectionManagerFactory", "-" * 60, "=" * 30, "articles/2024/05/17/weather-report", "MAX_CONNECTION_POOL_SIZE", "12345678901234567890123", "2024-01-02_2024-02-03"]
    table = corpus(spark, keys + [(1000 + i, f"see {x} there", "s") for i, x in enumerate(ordinary)])
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table).collect()}
    found = Counter(source for i, _, source in keys if got[i] == "random:4:44")
    assert min(found[str(n)] for n in range(len(alphabets))) >= 97
    assert [got[1000 + i] for i in range(len(ordinary))] == [""] * len(ordinary)


def test_mix_follows_weights_and_repeats_exactly(spark):
    rng = random.Random(1)
    table = corpus(spark, [(i, words(rng, 20), "big" if i % 4 else "small") for i in range(4000)] + [(9000, "x", None)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(table, weights)
    assert mixed.columns == [c for c in table.columns if c != "copy"] + ["copy"]
    sizes = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert set(sizes) == {"big", "small"} and abs(sizes["big"] / sizes["small"] - 1) < 0.1
    times = Counter(r["n"] for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.max("copy").alias("n")).collect())
    assert abs(times[1] / 1000 - 2 * np.exp(-2)) < 0.05  # Poisson with mean 2
    again = mixing.mix_sources(table.repartition(3), weights)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))
    many = mixing.mix_sources(table.where("doc_id < 40"), epochs=1500.0).count()
    assert abs(many / 60_000 - 1) < 0.05


def test_encoder_equals_the_tokenizer(tokenizer):
    import pyarrow as pa

    rng = random.Random(2)
    texts = ["".join(rng.choices(list(" \n\tab1,'sé") + ["<|endoftext|>"], k=rng.randrange(16))) for _ in range(3000)]
    encoder = Encoder(tokenizer)
    ids, ends = encoder(pa.array([None, *texts]))
    want = [[], *(x.ids for x in byte_level(tokenizer).encode_batch(texts, add_special_tokens=False))]
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [[*x, END_ID] for x in want]


def test_best_fit_opens_as_many_sequences_as_one_by_one():
    rng = random.Random(4)
    for capacity in (1, 7, 64, 1024):
        for _ in range(10):
            lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randrange(500))]
            rooms = []
            for length in sorted(lengths, reverse=True):
                fits = [r for r in rooms if r >= length]
                rooms.append((min(fits) if fits else capacity) - length)
                if fits:
                    rooms.remove(min(fits))
            counts = Counter(lengths)
            plan = packing.best_fit(counts, capacity)
            ends = plan.groupby("length")["rank"].shift(-1).fillna(plan["length"].map(counts)).astype(int)
            used = (plan["sequence"] + ends - plan["rank"]).max() if len(plan) else 0
            assert used == len(rooms)


def test_pieces_fill_sequences_without_gaps(docs, rows, tokenizer):
    got = packing.pack(docs, tokenizer, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    after = (got["offset"] + got["length"]).groupby(got["sequence_id"]).shift(fill_value=0)
    assert (after == got["offset"]).all() and (got["offset"] + got["length"]).max() <= 256
    encode = byte_level(tokenizer).encode
    ids = {i: np.array(encode(t or "", add_special_tokens=False).ids + [END_ID], "<u4") for i, t, _ in rows if i is not None}
    for piece in got[got["doc_id"].notna()].itertuples():
        part = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert len(part) == piece.length and zlib.crc32(part) == piece.ids_crc32
    assert got["length"].sum() == sum(len(encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)


def test_wavelet_matrix_answers_like_the_ids():
    rng = np.random.default_rng(0)
    for n, most in ((0, 5), (1, 1), (5, 3), (1000, 50_000), (777, 7), (64, 70_000)):
        ids = rng.integers(0, most, n).astype(np.uint32)
        matrix = token_files.WaveletMatrix.of(ids)
        assert (matrix.all() == ids).all() and (matrix.access(np.arange(n)) == ids).all()
        for token in [*np.unique(ids)[:9].tolist(), most + 5]:
            assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token, n // 2) == (ids[: n // 2] == token).sum()


def test_token_files_read_back(spark, docs, rows, tokenizer):
    path = new_location(spark, "tokens")
    token_files.write_token_files(docs, tokenizer, path)
    got = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert len(got) == len(rows) and got["doc_id"].dropna().is_monotonic_increasing
    assert (got["start"].to_numpy()[1:] == np.cumsum(got["n_tokens"])[:-1]).all()
    encoded = [x.ids + [END_ID] for x in byte_level(tokenizer).encode_batch([r["text"] or "" for r in docs.collect()], add_special_tokens=False)]
    assert Counter(zip(got["n_tokens"], got["ids_crc32"])) == Counter((len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in encoded)


def test_toxicity_of_held_out_texts(spark):
    # Insults and ordinary words are made up for this test.
    rng = random.Random(8)
    data = []
    for i in range(900):
        found = words(rng, rng.randrange(5, 60), 800).split()
        if i % 4 == 0:
            found[rng.randrange(len(found))] = rng.choice(["Grumbling!", "snarkface", "snarknose", "BLARGH"])
        data.append((i, " ".join(found), "s"))
    table = corpus(spark, data)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    got = toxicity.classify(table, model, drop=("text",)).toPandas()
    held = got[got["doc_id"] >= 600]
    assert ((held["score"] >= 0.7) == (held["doc_id"] % 4 == 0)).mean() > 0.97
    assert toxicity.classify(table, model, keep_toxic=False).count() == (~got["toxic"]).sum()


def test_toxicity_threshold_follows_all_labels_not_the_balanced_sample(spark):
    # The texts are made up for this test: all toxic ones have the word, but most that have it are clean.
    data = [(i, f"some {'grumble' if i % 20 == 0 or i % 5 == 1 else 'plain'} words", "s") for i in range(4000)]
    table = corpus(spark, data)
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(4000)], "doc_id long, toxic int")
    got = toxicity.classify(table, toxicity.fit(table, labels, max_rows=400)).toPandas()
    assert (got["toxic"] != (got["doc_id"] % 20 == 0)).mean() < 0.1


def test_target_like_documents_score_higher(spark):
    rng = random.Random(9)
    table = corpus(spark, [(i, " ".join(rng.choices([f"{'ab'[i % 2]}{k}" for k in range(60)] + ["the", "of"], k=40)), "s") for i in range(400)] + [(900, None, "s"), (901, "", "s")])
    wanted = spark.createDataFrame([(i,) for i in range(0, 200, 2)], "doc_id long")
    got = lm_scoring.cross_entropy_difference(table, wanted).toPandas().set_index("doc_id")["score"]
    fresh = got[(got.index >= 200) & (got.index < 400)]
    assert fresh[fresh.index % 2 == 0].min() > fresh[fresh.index % 2 == 1].max()
    assert got[900] == got[901] == 0


def test_scores_follow_from_exact_counts_of_words_and_pairs(spark, docs, rows):
    good = {i for i, _, _ in rows if i is not None and i % 3 == 0}
    found = [(i, re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))) for i, t, _ in rows]
    models = [(Counter(), Counter()), (Counter(), Counter())]
    for i, text in found:
        models[i in good][0].update(text)
        models[i in good][1].update(zip(text, text[1:]))
    vocabulary = len(models[0][0] | models[1][0])

    def without(i, text, m):
        own = (Counter(text), Counter(zip(text, text[1:]))) if (i in good) == m else (Counter(), Counter())
        return [model - mine for model, mine in zip(models[m], own)]

    def loss(i, text, m):
        both, total = [without(i, text, x) for x in (0, 1)], 0
        words, pairs = both[m]
        size, matched = words.total(), min(x.total() for x, _ in both)
        for before, word in zip([None, *text], text):
            chance = (words[word] * matched / max(1, size) + 1) / (matched + vocabulary)
            if both[0][0][before] or both[1][0][before]:
                chance = 0.6 * min(1, pairs[before, word] / max(1, words[before])) + 0.4 * chance
            total -= np.log(chance)
        return total / max(1, len(text))

    want = Counter((i, len(text), round(loss(i, text, 1), 6), round(loss(i, text, 0), 6)) for i, text in found)
    wanted = spark.createDataFrame([(i,) for i in [*good, 0, None, 7777]], "doc_id long")
    got = lm_scoring.cross_entropy_difference(docs, wanted, bucket_bytes=20_000).collect()
    assert Counter((r["doc_id"], r["n_words"], round(r["target_loss"], 6), round(r["background_loss"], 6)) for r in got) == want


def test_meaningless_text_favours_neither_model(spark):
    rng = random.Random(3)
    # Made up for this test: documents of common words, of which few are wanted, and some of random letters.
    data = [(i, " ".join(rng.choices([f"w{k}" for k in range(300)], k=60)), "s") for i in range(400)]
    noise = {i: " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(60)) for i in range(900, 910)}
    wanted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = lm_scoring.cross_entropy_difference(corpus(spark, data + [(i, t, "s") for i, t in noise.items()]), wanted)
    assert all(abs(r["score"]) < 1e-9 for r in got.collect() if r["doc_id"] in noise)


def test_fingerprints_and_search_within_a_radius(spark, docs):
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(texts, ["doc_id"]).collect()}
    assert prints[201] == prints[203] and prints[300] == prints[301] == 0 and (prints[200] ^ prints[201]).bit_count() < 20
    rng = random.Random(6)
    values = {rng.getrandbits(63) for _ in range(50)}
    values |= {x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in list(values)[:30] for _ in range(3)}
    signed = [x - (1 << 64) if x >> 63 else x for x in values]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = Counter((r["wanted"], r["found"]) for r in fingerprints.within_radius(table, table, 3).collect())
    assert got == Counter((x, y) for x in signed for y in signed if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3)


def test_texts_of_short_words_have_fingerprints_of_their_own(spark):
    table = spark.createDataFrame([(0, "1 2 3 10"), (1, "a b c d"), (2, " ")], "doc_id long, text string")
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(table, ["doc_id"]).collect()}
    assert got[2] == 0 and len(set(got.values())) == 3


def test_empty_tables(spark, tokenizer):
    none = corpus(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = new_location(spark, "tokens")
    token_files.write_token_files(none, tokenizer, path)
    results = [
        simhash_dedup.near_duplicates(none),
        simhash_dedup.drop_near_duplicates(none),
        substring_dedup.drop_repeated_passages(none),
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        secrets.find_secrets(none),
        secrets.redact_secrets(none),
        mixing.mix_sources(none),
        packing.pack(none, tokenizer),
        token_files.read_token_files(spark, path),
        toxicity.classify(none, toxicity.fit(none, labels)),
        lm_scoring.cross_entropy_difference(none, labels),
        fingerprints.fingerprints(none, ["doc_id"]),
    ]
    assert [x.count() for x in results] == [0] * len(results)
