"""Find and mask personal data with DataFrame functions only.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns and checks.
Credentials do not: any longer run of letters and digits may be one.  Three labelers, none of them
reliable, vote on each such candidate: its shape (regular expression), the word before it (word
list) and the characters around it (context).  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is, and the resulting probabilities train a span
classifier on features of the candidate.  Only those counts reach the driver; their number depends
on the number of patterns, not on the data.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import Workspace

KINDS = ("email", "ip", "card", "phone", "credential")
BASE_KINDS = KINDS[:4]
#: Each pattern finds the leftmost matches that do not overlap.  A match may begin where the last
#: one ended or where its first run of characters begins; elsewhere it would fail all the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "credential": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+",
}
#: A text without this character has no match of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Words before a value that say it is a credential, and words that say it is an ordinary number.
CREDENTIAL_WORDS = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "login")
NUMBER_WORDS = ("page", "chapter", "version", "isbn", "figure", "table", "volume", "section", "year", "part")

#: Matches are placed in blocks of this many, so that a text with very many stays fast.
MATCH_BLOCK = 256
SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind with their places in code points and the text next to them."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before")))
    pairs = F.zip_with(pairs, F.slice(gaps, 2, F.size(found)), lambda pair, gap: F.struct(pair["value"].alias("value"), pair["gap"].alias("gap"), pair["before"].alias("before"), F.left(gap, F.lit(1)).alias("after")))

    def placed(items: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {SPAN})").alias("spans"))
        return F.aggregate(items, start, lambda done, m: F.struct(
            (done["end"] + m["gap"] + F.length(m["value"])).alias("end"),
            F.concat(done["spans"], F.array(F.struct(
                (done["end"] + m["gap"]).alias("start"), (done["end"] + m["gap"] + F.length(m["value"])).alias("end"),
                m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after")))).alias("spans")))

    n_blocks = F.ceil(F.size(pairs) / MATCH_BLOCK).cast("int")
    parts = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda b: placed(F.slice(pairs, b * MATCH_BLOCK + 1, F.lit(MATCH_BLOCK))))
    joined = F.aggregate(parts, F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans")), lambda done, part: F.struct(
        (done["end"] + part["end"]).alias("end"),
        F.concat(done["spans"], F.array(F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + done["end"]).alias("start"), (s["end"] + done["end"]).alias("end"), s["value"].alias("value"), s["before"].alias("before"), s["after"].alias("after"))))).alias("spans")))
    none = F.expr(f"cast(array() as {SPAN})")
    spans = F.when(F.size(found) > 0, F.flatten(joined["spans"])).otherwise(none)
    return F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(none) if kind in NEEDS else spans


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of a fixed kind must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 a credential, -1 not one, 0 nothing."""
    value, before, after = span["value"], F.lower(span["before"]), span["after"]
    mixed = value.rlike("[a-zA-Z]") & value.rlike("[0-9].*[0-9].*[0-9]")
    return {
        "shape": F.when(mixed & (F.length(value) >= 16), 1).when(~mixed | (F.length(value) < 12), -1).otherwise(0),
        "word": F.when(before.rlike(f"(?:{'|'.join(CREDENTIAL_WORDS)})[^a-z]*$"), 1).when(before.rlike(rf"\b(?:{'|'.join(NUMBER_WORDS)})[^a-z]*$"), -1).otherwise(0),
        "context": F.when(before.rlike("""[=:"'][ "']*$"""), 1).when(before.rlike("(?:^|[a-z,.] )$") & after.isin("", " ", ",", "."), -1).otherwise(0),
    }


def features(span: Column) -> dict[str, Column]:
    """What the span classifier sees of a candidate."""
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "size": F.least(F.floor(F.length(value) / 8), F.lit(6)).cast("int"),
        "digits": F.floor(4 * digits / F.length(value)).cast("int"),
        "letters": F.when(value.rlike("^[0-9]+$"), 0).when(value.rlike("^[0-9a-f]+$"), 1).when(value.rlike("[a-z]") & value.rlike("[A-Z]"), 2).otherwise(3),
        "quoted": F.when(span["before"].rlike("""["'=]$"""), 1).otherwise(0),
    }


LABELERS, FEATURES = ("shape", "word", "context"), ("size", "digits", "letters", "quoted")


def estimate_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that candidates with each vote pattern are credentials.

    Starts from the majority of votes, then alternates between how often each labeler votes each
    way on either class and what that says about each pattern.
    """
    belief = {v: min(max(0.5 + 0.3 * sum(v), 0.02), 0.98) for v in counts}
    for _ in range(rounds):
        weight = {c: sum(n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items()) for c in (0, 1)}
        rate: dict[tuple, float] = defaultdict(float)
        for v, n in counts.items():
            for labeler, vote in enumerate(v):
                rate[1, labeler, vote] += n * belief[v]
                rate[0, labeler, vote] += n * (1 - belief[v])
        for v in counts:
            odds = math.log((weight[1] + 1) / (weight[0] + 1))
            odds += sum(math.log((rate[1, i, x] + 1) / (weight[1] + 3)) - math.log((rate[0, i, x] + 1) / (weight[0] + 3)) for i, x in enumerate(v))
            belief[v] = 1 / (1 + math.exp(-min(max(odds, -30), 30)))
    return belief


def train_classifier(rows: list[tuple[tuple, tuple, int]]) -> tuple[float, dict[tuple[int, int], float]]:
    """Log-odds of a credential, and what each feature value adds; ``rows`` are votes, features
    and a count."""
    counts: dict[tuple, int] = defaultdict(int)
    for v, _, n in rows:
        counts[v] += n
    belief = estimate_reliability(counts)
    total, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for v, f, n in rows:
        for c, share in enumerate((1 - belief[v], belief[v])):
            total[c] += n * share
            for item in enumerate(f):
                seen[item][c] += n * share
    return math.log(total[1] / total[0]), {item: math.log(n[1] / total[1]) - math.log(n[0] / total[0]) for item, n in seen.items()}


def personal_data(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Find personal data in every text.

    Returns the columns named in ``keep`` (``doc_id`` if none are) and ``spans``, an array of
    ``start``, ``kind`` (a number in KINDS) and ``end``, sorted, in code points with ends
    exclusive.  Spans of different kinds may overlap, but a credential never overlaps another
    kind.  A null text has no spans.  Each row stands for itself, repeated ones too.
    """
    work = Workspace(documents.sparkSession, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    keep = keep or ["doc_id"]
    found = documents.select(F.struct(*keep).alias("row"), *[matches(text, kind).alias(kind) for kind in KINDS])

    def numbered(kind: str) -> Column:
        valid = F.filter(kind, lambda s: is_valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    candidates = F.transform("credential", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), *[c.alias(name) for name, c in (votes(s) | features(s)).items()]))
    found = work.save(found.select("row", F.array_sort(F.concat(*[numbered(kind) for kind in BASE_KINDS])).alias("base"), candidates.alias("candidates")), "candidates")

    patterns = found.select(F.explode("candidates").alias("c")).groupBy(*[F.col(f"c.{name}").alias(name) for name in LABELERS + FEATURES]).count().collect()
    prior, weights = train_classifier([(tuple(r[name] for name in LABELERS), tuple(r[name] for name in FEATURES), r["count"]) for r in patterns])

    def odds(candidate: Column) -> Column:
        total = F.lit(prior)
        for i, name in enumerate(FEATURES):
            known = [F.when(candidate[name] == value, weight) for (feature, value), weight in weights.items() if feature == i]
            total = total + F.coalesce(*known, F.lit(0.0))
        return total

    chosen = F.filter("candidates", lambda c: (odds(c) > 0) & ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    credentials = F.transform(chosen, lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("credential")).alias("kind"), c["end"].alias("end")))
    return found.select("row.*", F.array_sort(F.concat("base", credentials)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    state = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<string>)").alias("parts"))
    done = F.aggregate(spans, state, lambda d, s: F.when(s["start"] < d["end"], F.struct(F.greatest(d["end"], s["end"]).alias("end"), d["parts"].alias("parts"))).otherwise(F.struct(
        s["end"].alias("end"), F.concat(d["parts"], F.array(F.substring(text, d["end"] + 1, s["start"] - d["end"]), F.element_at(names, s["kind"] + 1))).alias("parts"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the whole documents table, with counts and a digest of the fixed kinds."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
