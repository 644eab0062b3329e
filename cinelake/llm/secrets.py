"""Secrets in texts: three known kinds by pattern, and random strings by character statistics.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained on labelled tokens. A token whose characters follow
each other far more as in random strings than as in identifiers is a secret
too. All work on texts is done by column expressions.
"""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Pattern and, for values that must not be too short, the group to measure and its least length.
BASE = (
    (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Words of letters that stand alone, in lower case behind at most one capital.
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Z]?[a-z]++(?![A-Za-z0-9+/_=-])"
#: What random keys are written in: base62, base64 and its form for URLs, base32, hex, and small letters or capitals with digits.
ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + "234567",
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
)
#: Parts of common identifiers, for texts that have few words in these letters.
NAMES = """access account action address array base batch buffer build cache call check class client close code column config
connection content context control count create current data date default delete description device document domain
element enable entry error event example field file filter first format function global group handler header height
host image index info input instance internal item key language last length level library line link list local
location login manager max member message method min mode model module name network next node number object option
order output package page parameter parent password path pattern permission position previous process project
property public query range read record reference register request resource response result return root row sample
schema script search section select server service session set size source start state status string style system
table target task template test text time title token total type update url user value version view width window write""".split()
CODES = 128
BLOCK = 4096
FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it.

    Reaches twice as far back in each step, so the work grows little faster than the array.
    """
    kind = "array<int>"
    first = F.struct(F.lit(1).alias("reach"), numbers.cast(kind).alias("done"))

    def double(state: Column, _: Column) -> Column:
        reach, done = state["reach"], state["done"]
        before = F.concat(F.array_repeat(F.lit(None).cast("int"), reach), F.slice(done, 1, F.greatest(F.size(done) - reach, F.lit(0))))
        more = F.zip_with(done, before, lambda x, y: F.when(y.isNull(), x).otherwise(combine(x, y))).cast(kind)
        far = reach >= F.size(done)
        return F.struct(F.when(far, reach).otherwise(reach * 2).alias("reach"), F.when(far, done).otherwise(more).alias("done"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(31)), first, double, lambda state: state["done"])


def _matches(text: str, pattern: str, group: int, least: int, kind: int) -> Column:
    """Places of a pattern's matches, leftmost first and not overlapping.

    The text between matches and the matches, in turn, make up the whole text,
    so the sums of their lengths are the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")] if group else []
    sizes = F.zip_with(whole, F.split(text, pattern, -1), lambda match, gap: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    found = F.transform(
        F.arrays_zip(_running(sizes, lambda x, y: x + y).alias("end"), whole.alias("whole"), *value),
        lambda x: F.struct(
            (x["end"] - F.length(x["whole"])).alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"),
            x["value" if group else "whole"].alias("value"),
        ),
    )
    # Behind the last match comes the rest of the text, which has no value.
    found = F.filter(found, lambda x: F.length(x["value"]) >= least)
    return F.when(F.col(text).rlike(pattern), found.cast(FOUND)).otherwise(F.array().cast(FOUND))


def _apart(tokens: str, base: str) -> Column:
    """The tokens that overlap no base match.

    In order of their starts, a token is free if all base matches before it end
    by its start, and the next one begins at its end or later.
    """
    spans = F.array_sort(F.concat(tokens, base))
    known = F.lit(KINDS.index("random"))
    ends = F.transform(spans, lambda x: F.when(x["kind"] == known, 0).otherwise(x["end"]))
    starts = F.transform(F.reverse(spans), lambda x: F.when(x["kind"] == known, 2**31 - 1).otherwise(x["start"]))
    rows = F.arrays_zip(
        spans.alias("span"), _running(ends, F.greatest).alias("before"), F.reverse(_running(starts, F.least)).alias("next")
    )
    free = F.filter(rows, lambda x: (x["span"]["kind"] == known) & (x["before"] <= x["span"]["start"]) & (x["next"] >= x["span"]["end"]))
    some = (F.size(tokens) > 0) & (F.size(base) > 0)
    return F.when(some, F.transform(free, lambda x: x["span"]).cast(FOUND)).otherwise(F.col(tokens))


def _scanned(docs: DataFrame) -> DataFrame:
    """Adds _text (null: empty), _base (matches of the known kinds, by start, then kind) and _tokens (long tokens apart from these)."""
    rows = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    base = F.concat(*(_matches("_text", pattern, group, least, kind) for kind, (pattern, group, least) in enumerate(BASE)))
    rows = rows.withColumns({"_base": F.array_sort(base), "_tokens": _matches("_text", TOKEN, 0, 0, 3)})
    return rows.withColumn("_tokens", _apart("_tokens", "_base"))


def random_strings(each: int = 400, length: int = 40, seed: int = 1) -> list[str]:
    """As many strings in each alphabet."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=length)) for alphabet in ALPHABETS for _ in range(each)]


def ordinary_strings(seed: int = 1) -> list[str]:
    """Numbers, dates, versions and ruled lines, which are long tokens too."""
    rng = random.Random(seed)
    dates = [f"{rng.randint(1900, 2099)}{sep}{rng.randint(1, 12):02}{sep}{rng.randint(1, 28):02}" for sep in "-/_" for _ in range(300)]
    numbers = [str(rng.randrange(10 ** rng.randint(2, 20))) for _ in range(600)]
    named = [f"{rng.choice(NAMES)}{sep}{rng.randrange(1000)}{sep}{rng.choice(NAMES)}" for sep in ("", "-", "_", "/") for _ in range(300)]
    return [*dates, *numbers, *named, *(c * 400 for c in "-_=+/"), *(c * 40 for c in string.ascii_letters + string.digits)]


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples to train on: token, and secret (true or false).

    Secrets are random strings in each alphabet that keys are written in.
    Ordinary are all different words of the texts and common names, joined in
    the ways of identifiers, and numbers, dates and ruled lines.
    """
    def made(tokens: list[str]) -> DataFrame:
        return docs.sparkSession.range(1).select(F.explode(F.split(F.lit(" ".join(tokens)), " ")).alias("token"))

    words = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("token"))
    word = F.lower("token")
    joined = [F.concat_ws(sep, word, word) for sep in "_-/"] + [F.concat(F.initcap(word), F.initcap(word)), F.concat_ws("_", F.upper(word), F.upper(word))]
    identifiers = words.union(made(NAMES)).select(word.alias("token")).distinct().select(F.explode(F.array(*joined)).alias("token"))
    ordinary = identifiers.union(made(ordinary_strings()))
    return made(random_strings()).withColumn("secret", F.lit(True)).union(ordinary.withColumn("secret", F.lit(False)))


def train(samples: DataFrame, smoothing: float = 5.0) -> list[float] | None:
    """Log-likelihood ratio (random string to identifier) of each pair of characters; entry 128 * first + second.

    Behind a character with few samples, a character counts as in any place.
    None if a sort has no samples. What is fetched from the cluster is a count
    for each pair of ASCII characters, however many samples there are.
    """
    codes = F.transform(F.split("token", ""), lambda c: F.ascii(c))
    pairs = samples.where(F.length("token") > 1).select("secret", codes.alias("codes"))
    pairs = pairs.select("secret", F.explode(F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("x"))
    counts = Counter({(r["secret"], r["a"], r["b"]): r["count"] for r in pairs.where(f"x.a < {CODES} and x.b < {CODES}").groupBy("secret", "x.a", "x.b").count().collect()})
    totals = Counter()
    anywhere = Counter()
    for (secret, a, b), n in counts.items():
        totals[secret, a] += n
        totals[secret] += n
        anywhere[secret, b] += n
    if not totals[True] or not totals[False]:
        return None
    symbols = len({x for _, a, b in counts for x in (a, b)})

    def chance(secret: bool, a: int, b: int) -> float:
        share = (anywhere[secret, b] + 0.5) / (totals[secret] + 0.5 * symbols)
        return (counts[secret, a, b] + smoothing * share) / (totals[secret, a] + smoothing)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(CODES) for b in range(CODES)]


def _ratio(token: Column, model: Column) -> Column:
    """Mean log-likelihood ratio of a token's pairs of characters."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(state: Column, code: Column) -> Column:
        more = F.when(state["last"] >= 0, F.get(model, state["last"] * CODES + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + more).alias("sum"))

    return F.aggregate(codes, start, add, lambda state: state["sum"]) / (F.length(token) - 1)


def with_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = 0.5) -> DataFrame:
    """Adds _text, _base and _spans: the known kinds, and these with random strings added.

    Spans are structs with start, kind (a number, see KINDS), end (exclusive) and value, counted in
    code points and sorted by start, then kind. A null text counts as empty.
    samples: labelled tokens to train on; by default those of labelled_tokens.
    """
    model = train(labelled_tokens(docs) if samples is None else samples)
    rows = _scanned(docs)
    if model is None:
        return rows.withColumn("_spans", F.col("_base")).drop("_tokens")
    # One constant; an array of 16,384 expressions would burden the planner.
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    found = F.filter("_tokens", lambda t: _ratio(t["value"], table) >= least_ratio)
    return rows.withColumn("_spans", F.array_sort(F.concat("_base", found))).drop("_tokens")


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """For each row doc_id, the number of matches of each known kind, a hash of these matches and all spans as text.

    Rows are judged one by one: repeated ones get equal results. Other columns are ignored.
    """
    kinds = F.transform("_base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return with_secrets(docs.select("doc_id", "text"), samples).select(
        "doc_id", *counts, F.sha2(written("_base"), 256).alias("base_sha256"), written("_spans").alias("spans")
    )


def redact_secrets(docs: DataFrame, samples: DataFrame | None = None, by: str = "[SECRET]") -> DataFrame:
    """All rows and columns of ``docs``, with ``by`` in place of each secret in text; n_chars, if there, follows.

    Overlapping secrets are replaced once. A null text stays null.
    """
    # Cut into blocks first: a place far into a long string takes long to find.
    blocks = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.ceil(end / BLOCK).cast("int") - first), "")
        return F.when(end > start, F.substr(near, start - first * BLOCK + 1, end - start)).otherwise("")

    # Each piece of text lies between the last end so far and the next start beyond it.
    ends = _running(F.transform("_spans", lambda x: x["end"]), F.greatest)
    opens = F.concat(F.array(F.lit(0)), ends)
    closes = F.concat(F.transform("_spans", lambda x: x["start"]), F.array(F.length("_text")))
    gaps = F.arrays_zip(opens.alias("start"), closes.alias("end"))

    # The input's columns travel in one struct, so that none can clash with the columns made here.
    rows = with_secrets(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "text"), samples)
    found = F.size("_spans") > 0
    # A gap of negative length is none: its span overlaps one before it and is replaced with that.
    real = F.filter(gaps, lambda x: x["end"] >= x["start"])
    # As an element of an array, the blocks are made once for a text, not for each piece.
    parts = F.flatten(F.transform(F.array(blocks), lambda b: F.transform(real, lambda x: piece(b, x["start"], x["end"]))))
    rows = rows.select("_row", F.when(found, F.array_join(parts, by)).alias("_redacted"))
    made = {"text": F.col("_redacted")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("_redacted").cast(docs.schema["n_chars"].dataType)
    old = F.col("_row")
    return rows.select(*(F.coalesce(made[c], old[c]).alias(c) if c in made else old[c].alias(c) for c in docs.columns))
