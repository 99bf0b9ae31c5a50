"""Rearranged texts against a plain version that works on one text at a time."""

import hashlib
import re

from corpus import frame, rows

from cellguard.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return "plain", text, n, None, None
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", n, len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", n, len(prefix), len(middle)


def data():
    """Odd texts, each under many ids so that every form comes up."""
    texts = [None, "", " ", "\n\t \r", " lead", "trail \x0b", "a<P>b", "a<b >c< S>", "é ü 𝒳 y  z", "x\x00 y\x1c z\x85", "one", "< P> <", "<S <M P>"]
    more = [(1000 + i, texts[i % len(texts)], *[None] * 7) for i in range(400)]
    return [*rows(), *more, (None, "no id at all", *[None] * 7), (5000, "w " * 300_000, *[None] * 7), (5001, "w " * 300_000, *[None] * 7)]


def test_outputs_equal_the_plain_version(spark):
    result = fim.fill_in_middle(frame(spark, data())).withColumn("back", fim.restored(fim.F.col("output"), fim.F.col("form")))
    got = {r["doc_id"]: r for r in result.collect()}
    assert len(got) == len(data())
    forms = set()
    for doc_id, text, *_ in data():
        row = got[doc_id]
        assert (row["form"], row["output"], row["n"], row["prefix_chars"], row["middle_chars"]) == plain_version(doc_id, text or "")
        assert row["back"] == (text or "")
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}


def test_an_empty_table_gives_an_empty_table(spark):
    assert fim.fill_in_middle(frame(spark, [])).count() == 0
