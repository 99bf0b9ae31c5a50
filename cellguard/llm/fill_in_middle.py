"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix between words.  The middle then goes
to the end, behind markers that name the parts.  Texts are cut and put together
for whole batches at once with pyarrow.compute.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.hashing import groups
from cellguard.session import ship_package, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are rearranged in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 22
#: A byte that UTF-8 never uses.
CUT = b"\xff"


def draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the row's ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def split_units(texts: pa.Array) -> pa.ListArray:
    """Cut UTF-8 texts into units: a word with the white space before it, or white space at the end."""
    marked = pc.replace_substring_regex(texts, pattern=rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])", replacement=rb"\1" + CUT + rb"\2")
    return pc.split_pattern(marked, pattern=CUT)


def rearrange(texts: pa.Array, draw: list[np.ndarray], split: np.ndarray, spm: np.ndarray) -> list[pa.Array]:
    """Output, number of units, and the lengths of prefix and middle for each text.

    ``draw`` has two numbers a text that choose its cuts, ``split`` says whether it is
    rearranged, and ``spm`` whether its suffix comes first.
    """
    lists = split_units(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    n = np.where(pc.binary_length(texts).to_numpy() > 0, sizes, 0)
    cuts = np.sort(np.stack([d % (n + 1) for d in draw]), axis=0)
    bounds = [np.zeros_like(n), cuts[0], cuts[1], n]
    ordinals = np.arange(len(units)) - (offsets[parents] - offsets[0])

    def piece(role: int) -> pa.Array:
        """The units of one role, joined again for each text."""
        first, end = np.where(split, bounds[role], 0), np.where(split, bounds[role + 1], 0)
        own = pc.filter(units, pa.array((ordinals >= first[parents]) & (ordinals < end[parents])))
        ends = np.concatenate([[0], np.cumsum(end - first)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), own), pa.scalar(b"", own.type))

    prefix, middle, suffix = (piece(role) for role in range(3))
    p, s, m, none = (pa.scalar(x.encode(), texts.type) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    suffix_first = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none)
    prefix_first = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none)
    output = pc.if_else(pa.array(split), pc.if_else(pa.array(spm), suffix_first, prefix_first), texts)
    lengths = [pc.if_else(pa.array(split), pc.utf8_length(x.cast(pa.large_string())).cast(pa.int64()), None) for x in (prefix, middle)]
    return [output.cast(pa.large_string()).cast(pa.string()), pa.array(n, pa.int64()), *lengths]


def _rearranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "form", "output", "n", "prefix_chars", "middle_chars"]
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        for first, end in groups(ends, GROUP_BYTES):
            part = batch.slice(first, end - first)
            form = part.column("form")
            draw = [part.column(c).to_numpy() for c in ("one", "other")]
            kinds = [pc.equal(form, x).to_numpy(zero_copy_only=False) for x in ("plain", "spm")]
            columns = rearrange(texts.slice(first, end - first), draw, ~kinds[0], kinds[1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), form, *columns], names)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts for training on missing middles.

    Returns one row per input row: ``doc_id``, ``form``, ``output``, ``n`` (units of the
    text), ``prefix_chars`` and ``middle_chars`` (code points; null if plain).  Forms:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, ``suffix_first_percent`` of the rearranged;
    - ``plain``: the text as it is, also for each text that is empty or holds a marker.

    The choices depend on ``seed`` and ``doc_id`` alone, so rows with one id get equal
    draws, and so do rows without an id.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    one, other, rate, order = draws(seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (rate % 100 >= percent), "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), other.alias("other")).mapInArrow(
        _rearranged, f"doc_id {id_type}, form string, output string, n long, prefix_chars long, middle_chars long"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "<[PSM]>", -1)
    first, second = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    whole = F.when(form == "psm", F.concat(first, F.get(parts, F.lit(3)), second)).otherwise(F.concat(second, F.get(parts, F.lit(3)), first))
    return F.when(form == "plain", output).otherwise(whole)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of its output and of the text rebuilt from it."""
    return fill_in_middle(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
