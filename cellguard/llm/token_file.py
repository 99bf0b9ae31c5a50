"""Token files: whole corpora as canonical, length-limited Huffman codes.

A token file is a folder with two Parquet tables.  ``codebook`` has the code
length of each token id; the codes follow from these.  ``blocks`` has runs of
whole documents in ascending order, each block with its own bit stream and a
checkpoint every STRIDE tokens, so blocks can be decoded apart and from within.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.session import new_output_path, ship_package, table

#: No code is longer; a decoding table has 2**LONGEST entries at most.
LONGEST = 20
#: Tokens between checkpoints, and tokens after which a block is closed.
STRIDE, BLOCK = 64, 1 << 17
#: Most text chunks, and most words, whose ids a worker remembers, some 200 bytes each.
REMEMBERED = 600_000
LATIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,;:!?*#$%&|]*)")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal prefix code lengths up to ``longest`` for symbols of these counts, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols need codes of more than {longest} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.int64)
    weights, leaves = coins, [np.ones(n, dtype=bool)]
    for _ in range(longest - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([coins, pairs])
        place = np.argsort(merged, kind="stable")
        weights = merged[place]
        leaves.append(place < n)
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(leaves):  # what is taken from a list is its start, and so are the leaves in it
        used = int(leaf[:taken].sum())
        lengths[order[:used]] += 1
        taken = 2 * (taken - used)
    return lengths


class Codebook:
    """Canonical codes: ascending by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(self.lengths[-1]) if len(ids) else 1
        shares = np.left_shift(1, self.longest - self.lengths)
        firsts = np.cumsum(shares) - shares
        size = int(self.ids.max()) + 1 if len(ids) else 1
        self.code_of, self.length_of = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.code_of[self.ids], self.length_of[self.ids] = firsts >> (self.longest - self.lengths), self.lengths
        rest = (1 << self.longest) - int(shares.sum())
        self.next_id = np.append(np.repeat(self.ids, shares), np.zeros(rest, dtype=np.int64)).astype(np.uint32)
        self.next_length = np.append(np.repeat(self.lengths, shares), np.ones(rest, dtype=np.int64)).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit stream, and the number of bits of each STRIDE tokens as 16-bit integers."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        window = self.code_of[ids] << (32 - lengths - (at & 7))
        size = int(ends[-1]) // 8 + 5
        stream = np.zeros(size)
        for i in range(4):
            stream += np.bincount((at >> 3) + i, weights=(window >> (24 - 8 * i)) & 255, minlength=size)
        steps = np.diff(np.append(at[::STRIDE], ends[-1])).astype("<u2")
        return stream.astype(np.uint8)[: -(-int(ends[-1]) // 8)].tobytes(), steps.tobytes()

    def decode(self, stream: bytes, steps: bytes, n: int) -> np.ndarray:
        """All checkpoints are read side by side, a token of each at a time."""
        bits = np.frombuffer(steps, dtype="<u2").astype(np.int64)
        raw = np.frombuffer(stream + bytes(8), dtype=np.uint8).astype(np.int64)
        windows = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = np.cumsum(bits) - bits
        out = np.zeros((STRIDE, len(bits)), dtype="<u4")
        mask, last = (1 << self.longest) - 1, 8 * len(stream)
        for i in range(STRIDE):
            peek = (windows[at >> 3] >> (32 - self.longest - (at & 7))) & mask
            out[i] = self.next_id[peek]
            at = np.minimum(at + self.next_length[peek], last)
        return out.T.reshape(-1)[:n]


class ChunkIds(dict):
    """Token ids, as bytes, of the chunks of text between spaces and line feeds.

    The tokenizer never joins characters over white space, so a text's ids are
    those of its chunks, one after the other.  A Latin word with punctuation after
    it is further cut in two, and its word is shared by all its spellings in
    capitals, if the tokenizer reads words in lower case.
    """

    def __init__(self, tokenizer: str, width: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.kind, self.words = Tokenizer.from_str(tokenizer), f"<u{width}", {"": b""}
        samples = ("ThE", "zebras,*", "ÉTÉ!!", "größe", "x|")
        self.cuts = all(self.word_by_word(x) == self.whole(x) for x in samples)

    def whole(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype=self.kind).tobytes()

    def word(self, part: str) -> bytes:
        ids = self.words.get(part)
        if ids is None:
            if part.isalpha():  # already as the tokenizer normalises it
                pieces = [part] if part.isascii() else [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
                ids = b"".join(t.id.to_bytes(int(self.kind[2]), "little") for x in pieces for t in self.tokenizer.model.tokenize(x))
            else:
                ids = self.whole(part)
            self.words[part] = ids
        return ids

    def word_by_word(self, chunk: str) -> bytes | None:
        found = LATIN_WORD.fullmatch(chunk.lower())
        return self.word(found[1]) + self.word(found[2]) if found else None

    def __missing__(self, chunk: str) -> bytes:
        ids = self.word_by_word(chunk) if self.cuts else None
        self[chunk] = ids = self.whole(chunk) if ids is None else ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        for known in (self, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        self.words[""] = b""
        return [b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) for text in texts]


#: The chunks of the run that this worker last encoded for.
_WORKER: dict[str, ChunkIds] = {}


def _encoder(tokenizer: Broadcast, end_id: int, width: int):
    run, end = uuid.uuid4().hex, end_id.to_bytes(width, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _WORKER:
            _WORKER.clear()
            _WORKER[run] = ChunkIds(tokenizer.value, width)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [x + end for x in _WORKER[run].encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode


def _count_ids(kind: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found = np.bincount(np.frombuffer(ids, dtype=kind), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["id", "n"])

    return count


def _writer(book: Broadcast, kind: str, id_type: str):
    names = ["part", "first_token", "doc_ids", "doc_tokens", "stream", "steps"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        codes, docs, held, size = Codebook(*book.value), [], [], 0

        def block() -> pa.RecordBatch:
            stream, steps = codes.encode(np.frombuffer(b"".join(held), dtype=kind))
            counts = pa.array([len(x) // int(kind[2]) for x in held], pa.int64())
            ids = pa.concat_arrays(docs)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, counts)]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([first], pa.int64()), *lists, pa.array([stream], pa.binary()), pa.array([steps], pa.binary())], names)

        for batch in batches:
            ids = batch.column("ids").to_pylist()
            begin = 0
            for i, x in enumerate(ids):
                held.append(x)
                size += len(x) // int(kind[2])
                if size >= BLOCK:
                    docs.append(batch.column("doc_id").slice(begin, i + 1 - begin))
                    yield block()
                    docs, held, first, size, begin = [], [], first + size, 0, i + 1
            if begin < len(ids):
                docs.append(batch.column("doc_id").slice(begin))
        if held:
            yield block()

    return write


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None) -> str:
    """Encode all texts and write them as a token file; returns its folder.

    ``tokenizer_path`` is a JSON file of the tokenizers library whose rules never
    join characters over white space.  Each document's ids are followed by
    ``end_id``.  Documents lie in ascending order of ``doc_id``, those without one
    first; rows that share an id follow each other.  A null text counts as empty
    and has the end id alone.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    kind, id_type = f"<u{width}", docs.schema["doc_id"].dataType.simpleString()
    encode = _encoder(spark.sparkContext.broadcast(tokenizer), end_id, width)
    coded = stored(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary"), "token-ids")

    # At most one row for each id of the vocabulary.
    counts = coded.select("ids").mapInArrow(_count_ids(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids, lengths = counts["id"].to_numpy(dtype=np.int64), code_lengths(counts["n"].to_numpy(dtype=np.int64))
    path = path or new_output_path(spark, "tokens")
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(os.path.join(path, "codebook"))
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = coded.repartitionByRange(lots, "doc_id").sortWithinPartitions("doc_id", "ids")
    write = _writer(spark.sparkContext.broadcast((ids, lengths)), kind, id_type)
    blocks = ordered.mapInArrow(write, f"part long, first_token long, doc_ids array<{id_type}>, doc_tokens array<long>, stream binary, steps binary")
    blocks.write.option("compression", "none").parquet(os.path.join(path, "blocks"))
    return path


def _reader(book: Broadcast, before: Broadcast):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value)
        for batch in batches:
            for i in range(len(batch)):
                ids, counts = batch.column("doc_ids")[i].values, batch.column("doc_tokens")[i].values.to_numpy()
                part, first, stream, steps = (batch.column(c)[i].as_py() for c in ("part", "first_token", "stream", "steps"))
                ends = np.cumsum(counts)
                raw = codes.decode(stream, steps, int(ends[-1])).tobytes()
                tokens = pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())], pa.binary())
                starts = pa.array(before.value[part] + first + ends - counts, pa.int64())
                yield pa.RecordBatch.from_arrays([ids, starts, pa.array(counts, pa.int64()), tokens], ["doc_id", "start", "n_tokens", "ids"])

    return read


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: ``doc_id``, ``start`` (tokens before it in the file), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    book = spark.read.parquet(os.path.join(path, "codebook")).toPandas()
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    ends = F.max(F.col("first_token") + F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    before, total = {}, 0
    for row in blocks.groupBy("part").agg(ends).orderBy("part").collect():  # one for each part that was written
        before[row["part"]] = total
        total += row["n"]
    read = _reader(*map(spark.sparkContext.broadcast, ((book["id"].to_numpy(), book["length"].to_numpy()), before)))
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token file and read back where each lies, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = write_tokens(table(spark, sf_dir, "documents"), tokenizer, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
