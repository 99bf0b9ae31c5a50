"""Personal data in texts, from formats and from weak labels that are weighed against each other.

Formats find e-mail and IP addresses, card and phone numbers.  Numbers and
addresses that fail a format's test can still be personal data with a typing
error.  Four labelers vote on each candidate; expectation-maximisation estimates
how far each can be trusted, and a classifier learns from the outcome which
failing candidates to report.  All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.session import table

#: Possessive forms of the formats: they find the same, but never go back over long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Words near a value that tell its kind, in the corpus's languages.
CUES = {
    "email": "mail|contact|write|escrib|écri|schreib",
    "ip": r"\bip\b|host|server|addr|login",
    "card": "card|visa|credit|carte|karte|tarjeta|iban|account|konto",
    "phone": "phone|call|tel|mobile|fax|handy|móvil",
}
#: Known beginnings or ends of real values: domains, address ranges, card issuers, country codes.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])",
}
LABELERS = ("valid", "cue", "listed", "apart")
ROUNDS = 30


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """Does a match pass its format's test?"""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    size = F.length(digits(value))
    return F.when(size.between(12, 19), F.call_function("luhn_check", digits(value))).otherwise(False) if kind == "card" else size.between(9, 15)


def candidates(text: Column, kind: str) -> Column:
    """All matches of a kind with their places and votes.

    The text between the matches gives their places: a match starts where the
    lengths of all before it end.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), F.split(text, PATTERNS[kind], -1)
    none = F.array().cast("array<struct<kind:int,start:int,end:int,valid:int,cue:int,listed:int,apart:int>>")

    def add(acc: Column, pair: Column) -> Column:
        value, before, after = pair["value"], pair["before"], pair["after"]
        start = acc["at"] + F.length(before)
        end = start + F.length(value)
        edge = F.concat(F.right(before, F.lit(1)), F.lit(" "), F.substring(after, 1, 1))
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            is_valid(kind, value).cast("int").alias("valid"),
            F.lower(F.right(before, F.lit(40))).rlike(CUES[kind]).cast("int").alias("cue"),
            value.rlike(GAZETTEER[kind]).cast("int").alias("listed"),
            (~edge.rlike(r"[\p{L}\p{N}]")).cast("int").alias("apart"),
        )
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def place(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]
        pairs = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])

    # As an array's only element, the matches and gaps are worked out once for all that follows.
    spans = F.transform(F.array(F.struct(found.alias("found"), gaps.alias("gaps"))), place)[0]
    if kind == "card":  # short numbers are no candidates
        spans = F.filter(spans, lambda s: s["end"] - s["start"] >= 12)
    return F.when(text.rlike(PATTERNS[kind]), spans).otherwise(none)


def estimate_reliabilities(votes: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """The share of true candidates, and how often each labeler votes for true and for false ones.

    ``votes`` has each pattern of votes, 16 at most, with its count.
    """
    share, rates = 0.5, [(0.8, 0.3)] * len(LABELERS)
    for _ in range(ROUNDS):
        true = [n * posterior(pattern, share, rates) for pattern, n in votes]
        total, all_true = sum(n for _, n in votes), sum(true)
        share = (all_true + 1) / (total + 2)
        rates = [
            (
                (sum(t for t, (p, _) in zip(true, votes) if p[i]) + 0.8) / (all_true + 1),
                (sum(n - t for t, (p, n) in zip(true, votes) if p[i]) + 0.3) / (total - all_true + 1),
            )
            for i in range(len(LABELERS))
        ]
    return share, rates


def log_odds(pattern, share: float, rates: list[tuple[float, float]]):
    """Of a candidate being true, given its votes as numbers or as columns."""
    terms = [v * log(a / b) + (1 - v) * log((1 - a) / (1 - b)) for v, (a, b) in zip(pattern, rates)]
    return sum(terms[1:], terms[0]) + log(share / (1 - share))


def posterior(pattern: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    return 1 / (1 + 2.718281828459045 ** -log_odds(pattern, share, rates))


def train_classifier(spans: DataFrame) -> Column | None:
    """Learn which spans are personal data; returns a test of a span's fields, by way of ``x``.

    The spans come in as counts of each kind and pattern of votes, so the
    classifier is fitted on 64 rows at most, however large the corpus.
    """
    patterns = stored(spans.groupBy("kind", *LABELERS).agg(F.count("*").alias("n")), "votes")
    votes = [(tuple(r[x] for x in LABELERS), r["n"]) for r in patterns.groupBy(*LABELERS).agg(F.sum("n").alias("n")).collect()]
    if not votes:
        return None
    share, rates = estimate_reliabilities(votes)
    true = 1 / (1 + F.exp(-log_odds([F.col(x) for x in LABELERS], share, rates)))
    kinds = [(F.col("kind") == i).cast("int").alias(f"is_{kind}") for i, kind in enumerate(KINDS)]
    rows = patterns.select(*LABELERS, *kinds, "n", true.alias("true"))
    both = rows.withColumn("label", F.lit(1.0)).withColumn("weight", F.col("n") * F.col("true")).union(
        rows.withColumn("label", F.lit(0.0)).withColumn("weight", F.col("n") * (1 - F.col("true")))
    )
    names = [*LABELERS, *(f"is_{kind}" for kind in KINDS)]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(both)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(data)
    weights = dict(zip(names, model.coefficients.toArray().tolist()))
    return lambda span: (
        sum((span[x] * weights[x] for x in LABELERS), F.lit(float(model.intercept)))
        + reduce(lambda acc, i: F.when(span["kind"] == i, weights[f"is_{KINDS[i]}"]).otherwise(acc), range(len(KINDS)), F.lit(0.0))
    ) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the values that pass their
    format's test, and ``base_sha256`` is a digest of their places.  ``spans`` lists
    them and, as ``likely_<kind>``, failing candidates that the classifier takes
    for personal data.  Spans are ``kind:start:end`` in code points, the end
    exclusive, in order of their start.  Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", F.concat(*(candidates(text, kind) for kind in KINDS)).alias("found")), "candidates")
    accept = train_classifier(found.select(F.explode("found").alias("span")).select("span.*"))
    base = F.filter("found", lambda s: s["valid"] == 1)
    more = F.filter("found", lambda s: (s["valid"] == 0) & accept(s)) if accept else F.filter("found", lambda s: F.lit(False))

    def listed(spans: Column) -> Column:
        """Spans as text, ordered by their start and then by kind, those that pass first."""
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (1 - s["valid"]).alias("extra"), s["kind"], s["end"])))
        name = lambda s: F.concat(F.when(s["extra"] == 1, "likely_").otherwise(""), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.concat(base, more)).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents, so that it can be masked before training."""
    return find_personal_data(table(spark, sf_dir, "documents"))
