"""Token counts of whole texts from a two-tier table of pre-token lengths.

A text's pieces never reach over a space or a line feed, so its token count is
the sum over its pre-tokens: words with the spaces before them.  The lengths of
the corpus's frequent pre-tokens are broadcast; each worker encodes the others
once and remembers them.  No pre-token is shuffled.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.session import ship_package, table

#: Most pre-tokens in the broadcast tier: some 2 MB.
FREQUENT = 50_000
#: Most pre-tokens that a task reports as frequent, and that it counts at a time.
REPORTED, COUNTED = 20_000, 400_000
#: Most pre-tokens that a worker remembers, some 120 bytes each, before it starts afresh.
REMEMBERED = 1_000_000
META = "▁"


def pre_tokens(text: str) -> list[str]:
    """Cut a text into parts whose token counts add up to the text's.

    A part is a word with the spaces before it but one, or a line feed with the
    word after it, or a run of spaces before a line feed or at the end.
    """
    if META in text:  # the model writes spaces so
        text = text.replace(META, " ")
    parts = text.replace("\n", " \n").split(" ") if text else []
    if "" not in parts:
        return parts
    out, spaces = [], 0
    for part in parts:
        if not part:
            spaces += 1
        elif part[0] == "\n":
            if spaces:
                out.append(" " * spaces)
            out.append(part)
            spaces = 0
        else:
            out.append(" " * spaces + part)
            spaces = 0
    return out + [" " * spaces] if spaces else out


class Lengths(dict):
    """Token counts by pre-token: the broadcast tier, and what this worker has met besides."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.frequent = frequent or {}
        super().__init__(self.frequent)

    def __missing__(self, part: str) -> int:
        if part.isspace() and part.strip(" ") == "":
            n = len(self.encode(part[1:])) or 1  # the model itself puts one space before a text
        else:
            n = len(self.encode(part)) - (part[0] == "\n")
        self[part] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))

    def trim(self) -> None:
        if len(self) > REMEMBERED + len(self.frequent):
            self.clear()
            self.update(self.frequent)


def _frequent_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pre-tokens of a task's texts; rare ones are forgotten on the way."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if text:
                counts.update(pre_tokens(text))
                if len(counts) > COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED // 4)))
    top = counts.most_common(REPORTED)
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in top], kind) for i, kind in enumerate((pa.string(), pa.int64()))], ["part", "n"])


def frequent_parts(docs: DataFrame, most: int = FREQUENT) -> list[str]:
    """The corpus's most frequent pre-tokens, ``most`` at most, from summaries of all tasks."""
    ship_package(docs.sparkSession)
    found = docs.select("text").mapInArrow(_frequent_parts, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return [r["part"] for r in found.orderBy(F.desc("n"), "part").limit(most).collect()]


#: The table of the run that this worker last counted for.
_WORKER: dict[str, Lengths] = {}


def _counter(model: Broadcast, frequent: Broadcast):
    run = uuid.uuid4().hex

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _WORKER:
            _WORKER.clear()
            _WORKER[run] = Lengths(model.value, frequent.value)
        lengths = _WORKER[run]
        for batch in batches:
            counts = [lengths.count(text) if text else 0 for text in batch.column("text").to_pylist()]
            lengths.trim()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, frequent: int = FREQUENT) -> DataFrame:
    """Count the tokens of every text as the sentencepiece model at ``model_path`` gives them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each input row.  Begin and end
    tokens are not counted, and strings of special tokens are ordinary text.  A
    null or empty text has no bytes and no tokens.  The model's pieces must not
    reach over spaces, which is checked.
    """
    from sentencepiece import SentencePieceProcessor

    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    pieces = SentencePieceProcessor(model_proto=model)
    if any(META in (p := pieces.id_to_piece(i)).lstrip(META) or "\n" in p for i in range(pieces.get_piece_size())):
        raise ValueError(f"{model_path} has pieces that reach over white space")
    lengths = Lengths(model)
    known = {part: lengths[part] for part in frequent_parts(docs, frequent)}
    count = _counter(spark.sparkContext.broadcast(model), spark.sparkContext.broadcast(known))
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, to find those over a context of 4,096 tokens."""
    return token_counts(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
