"""Secrets in texts: known formats, and hard-to-guess values where a credential is named."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf, log10

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.llm.url_filter import BloomFilter
from cellguard.session import ship_package, table


def either_case(words: str) -> str:
    """A pattern that takes ASCII letters in either case, and no others that fold to them."""
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


ASSIGN = re.compile("(" + either_case("password|passwd|secret|token|api_?key") + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
#: Names of credentials, alone or with an ending that starts a new word: token_prod, keyId.
NAMES = ("pass(?:word|wd|phrase|code)?", "pwd", "secret", "tokens?", "credentials?", "login", "pin", "key")
#: Places that name a credential, with the value after it; wider than the known formats.  A name starts a word.
CONTEXT = re.compile(
    "(?:(?<![A-Za-z])(?:" + either_case("|".join(NAMES))
    + ")|(?<=[a-z])(?:" + "|".join(name.capitalize() for name in NAMES)
    + r"""))(?:_[A-Za-z_]{0,12}|[A-Z][A-Za-z_]{0,12})?["']?\s{0,3}(?:[:=]>?|is\s)\s{0,3}["'`]?([^\s"'`]{6,})"""
)
KINDS = ("assign", "access", "hex", "guess")
#: A value that takes 10 to this power guesses or more is a secret.
HARD = 10.0
#: A guesser knows so many of the corpus's words at most, each from so many different texts at least.
WORDS, LEAST_TEXTS = 50_000, 5
#: Most keys that the filter of repeated texts is made for, one byte each.
FILTER_KEYS = 20_000_000
WORD = re.compile(r"[^\W\d_]{3,}")

#: Words that people put into passwords, most common first.
COMMON = (
    "password admin welcome login letmein monkey dragon master sunshine princess football baseball shadow superman "
    "secret hello freedom whatever trustno test guest root user changeme default example demo summer winter spring autumn"
).split()
#: Keyboard rows and orders of characters that people walk along.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "0123456789")
STEPS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
#: A word or date in a value has so many characters at most; repeats and walks have any length.
LONGEST = 24
#: Guesses, as powers of 10, for one character repeated and for a walk: where it starts, which way, and up to 100 lengths.
REPEAT, WALK = log10(95 * 100), log10(2 * len(WALKS) * 10 * 100)
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)")


def span_cost(part: str, ranks: dict[str, int]) -> float:
    """Guesses, as a power of 10, for a part by its cheapest explanation other than trying all characters."""
    low, cost = part.lower(), inf
    if low in ranks:
        cost = log10(ranks[low] + 1) + (0 if part == low else 0.3 if part in (low.capitalize(), low.upper()) else 0.15 * len(part))
    if len(part) >= 3:
        if part == part[0] * len(part):
            cost = min(cost, REPEAT)
        if all(pair in STEPS for pair in zip(low, low[1:])):
            cost = min(cost, WALK)
        if 4 <= len(part) <= 10 and DATE.fullmatch(part):
            cost = min(cost, log10(366 * 120))
    return cost


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The least number of guesses, as a power of 10, over all ways to cut a value into parts.

    Parts are words by rank, dates, repeats, keyboard walks, or characters that
    must be tried one by one.  Each part costs a little besides, for its place.
    """
    best, low = [0.0], [c.lower() for c in value]
    runs = [inf, inf]  # cheapest start of a repeat and of a walk that go on to here
    for end in range(1, len(value) + 1):
        last = value[end - 1]
        cost = best[end - 1] + log10(10 if last.isdigit() else 26 if last.isalpha() else 33)
        for kind, (goes_on, price) in enumerate(((lambda i: value[i - 1] == value[i], REPEAT), (lambda i: (low[i - 1], low[i]) in STEPS, WALK))):
            if end < 3 or not goes_on(end - 1):
                runs[kind] = inf
            elif goes_on(end - 2):
                runs[kind] = min(runs[kind], best[end - 3])
                cost = min(cost, runs[kind] + 0.3 + price)
        for start in range(max(0, end - LONGEST), end - 1):
            if best[start] + 0.3 < cost:
                cost = min(cost, best[start] + 0.3 + span_cost(value[start:end], ranks))
        best.append(cost)
    return best[-1]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the known formats; each kind's matches don't overlap."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def guess_spans(text: str, cost) -> list[tuple[int, int, int]]:
    """Values after the name of a credential that are hard to guess."""
    found = []
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}")
        if len(value) >= 6 and cost(value) >= HARD:
            found.append((m.start(1), 3, m.start(1) + len(value)))
    return found


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _scanner(ranks: Broadcast):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = lru_cache(10_000)(lambda value: guess_cost(value, ranks.value))
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                known = known_spans(text or "")
                kinds = [kind for _, kind, _ in known]
                rows.append((*map(kinds.count, range(3)), hashlib.sha256(joined(known).encode()).hexdigest(), joined(known + guess_spans(text or "", cost))))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text, without the values after a credential's name."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        words = [sorted(set(WORD.findall(CONTEXT.sub(" ", text).lower()))) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column("text_hash"), pa.array(words, pa.list_(pa.string()))], ["text_hash", "words"])


def text_counts(docs: DataFrame) -> DataFrame:
    """In how many different texts each word occurs.

    Texts that a Bloom filter of repeated hashes doesn't know are met once, so their words
    are summed up where they are.  Only the word lists of the others are shuffled, to
    drop repeats; a fuller filter sends more of them there and changes no count.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    repeated = stored(texts.groupBy(F.col("text_hash").alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-texts")
    known = BloomFilter(repeated, min(repeated.count(), FILTER_KEYS), 0).may_have(F.col("text_hash"))
    words = lambda rows: rows.mapInArrow(_words, "text_hash long, words array<string>")
    once = words(texts.where(~known)).unionByName(words(texts.where(known)).dropDuplicates(["text_hash"]))
    return once.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def word_ranks(docs: DataFrame) -> dict[str, int]:
    """Ranks of words that a guesser tries first: common password words, then the corpus's by the number of different texts."""
    counts = stored(text_counts(docs).where(F.col("n") >= LEAST_TEXTS), "word-counts")
    # The count at which the list is full comes first, so that only words of the list are fetched.
    cut, room = 0, WORDS
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(WORDS).collect():
        if r["words"] >= room:
            cut = r["n"]
            break
        room -= r["words"]
    above, at_cut = counts.where(F.col("n") > cut), counts.where(F.col("n") == cut).orderBy("word").limit(room)
    words = [word for word, _ in sorted(above.union(at_cut).collect(), key=lambda r: (-r["n"], r["word"]))]
    return {word: i for i, word in enumerate(dict.fromkeys([*COMMON, *words]), 1)}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every text, one row per input row.

    Known formats are assignments to a credential's name, access keys and long
    hexadecimal strings: ``n_assign``, ``n_access`` and ``n_hex`` count them, and
    ``base_sha256`` is a digest of their places.  ``spans`` lists these and, as
    ``guess``, the values after a credential's name that take 10**HARD guesses.
    Spans are ``kind:start:end`` in code points, the end exclusive, in order of
    their start.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scanner(ranks), f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents, so that they can be cut out before training."""
    return find_secrets(table(spark, sf_dir, "documents"))
