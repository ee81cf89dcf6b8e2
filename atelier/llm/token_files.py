"""Token ids of a corpus in binary files: one array of ids per file and Elias-Fano coded bounds.

A file holds the ids of consecutive documents, concatenated, each document closed by an end id.
Where documents begin, and which ids they bear, are rising sequences; both are kept in Elias-Fano
form, about two bits and the low bits of a mean gap per document, with a sparse directory through
which any single bound is found without reading the others.

Layout: the bytes ``ATELIER1``, seven little-endian 64-bit numbers (documents, documents without an
id, ids, bytes per id, least document id, sizes of the two coded sequences), the coded document ids,
the coded bounds, then the ids.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm.tables import arrow_batches, in_order, read_table, scratch_path, shared_file, written
from atelier.llm.texts import Fingerprints, mix, text_slices

MAGIC = b"ATELIER1"
HEADER = struct.Struct("<8s3QQq2Q")

# Text bytes per file, pieces whose ids a task remembers, text bytes encoded at once, and set bits between directory entries.
FILE_BYTES = 32 << 20
REMEMBERED = 300_000
SLICE_BYTES = 3 << 20
EVERY = 256


@dataclass
class EliasFano:
    """A sequence of non-decreasing whole numbers in near-minimal space."""

    count: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        lower = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, lower, np.packbits(bits, bitorder="little"), ones[::EVERY].astype(np.uint32))

    def low(self, first: int, last: int) -> np.ndarray:
        """The low bits of the values from ``first`` up to ``last``."""
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.lower[start // 8 : (end + 7) // 8], bitorder="little")
        bits = bits[start % 8 :][: end - start].reshape(last - first, self.low_bits).astype(np.uint64)
        return (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")) - np.arange(self.count)
        return (ones.astype(np.uint64) << np.uint64(self.low_bits)) | self.low(0, self.count)

    def select(self, i: int) -> int:
        """The value at place i, from the directory entry before it."""
        start, left = int(self.directory[i // EVERY]), i % EVERY
        byte, found = start // 8, -int(np.bitwise_count(self.upper[start // 8] & ((1 << start % 8) - 1)))
        while (ones := int(np.bitwise_count(self.upper[byte]))) + found <= left:
            byte, found = byte + 1, found + ones
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.upper[byte : byte + 1], bitorder="little"))[left - found])
        return ((place - i) << self.low_bits) | int(self.low(i, i + 1)[0])

    def to_bytes(self) -> bytes:
        sizes = (self.count, self.low_bits, len(self.lower), len(self.upper), len(self.directory))
        return struct.pack("<5Q", *sizes) + self.lower.tobytes() + self.upper.tobytes() + self.directory.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, lower, upper, directory = struct.unpack_from("<5Q", data)
        at = np.cumsum([40, lower, upper])
        return cls(
            count, low_bits, np.frombuffer(data, np.uint8, lower, at[0]), np.frombuffer(data, np.uint8, upper, at[1]),
            np.frombuffer(data, np.uint32, directory, at[2]),
        )


@lru_cache(maxsize=1)
def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """0 for white space, 1 for letters, 2 for numbers and 3 for the rest, and a random value, by code point."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype(np.uint32)
    characters = points.tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, 3, np.int8)
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            kinds[points[run.start() : run.end()]] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces begin into which byte-level tokenizers split texts before they merge bytes.

    A piece is a run of letters, of numbers or of other characters with a space that stands before
    it, an English contraction, or white space left over.  ``bounds`` are those of the texts.
    """
    kinds = character_kinds()[0][points]
    opens = np.zeros(len(points) + 1, bool)
    opens[1:-1] = kinds[1:] != kinds[:-1]
    opens[bounds] = True
    edges = np.flatnonzero(opens)
    starts, ends = edges[:-1], edges[1:]
    if not len(starts):
        return starts
    kind = kinds[starts]
    closes = np.isin(ends, bounds)
    before_word = (kind == 0) & ~closes
    lent = before_word & (points[ends - 1] == 32)
    opens[starts[lent & (ends - starts == 1)]] = True
    opens[ends[lent]] = False
    opens[ends[before_word] - 1] = True
    mark = (kind == 3) & (ends - starts == 1) & (points[starts] == ord("'")) & ~closes
    mark[1:] &= ~lent[:-1]
    for i in np.flatnonzero(mark & np.append(kind[1:] == 1, False)):
        at, end = ends[i], ends[i + 1]
        after = points[at : min(at + 2, end)].tobytes().decode("utf-32-le")
        size = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
        if size:
            opens[at] = False
            opens[at + size] = opens[at + size] or at + size < end
    return np.flatnonzero(opens[:-1])


@lru_cache(maxsize=1)
def shown_bytes() -> np.ndarray:
    """The characters by which byte-level vocabularies write bytes: themselves where they print, else from 256 up."""
    plain = np.r_[33:127, 161:173, 174:256]
    shown = np.arange(256, dtype=np.uint32)
    shown[np.setdiff1d(shown, plain)] = 256 + np.arange(256 - len(plain))
    return shown


class Encoder:
    """Token ids of whole texts by a tokenizer of the ``tokenizers`` library, without special tokens.

    Where the tokenizer splits texts into byte-level pieces first, equal pieces are encoded once.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token["content"] for token in rules.get("added_tokens") or []]
        self.by_piece = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(rules.get(part) for part in ("normalizer", "truncation", "padding"))
        )
        self.known: dict[int, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, whose bytes the model knows as printable characters."""
        data = [piece.encode() for piece in pieces]
        shown = shown_bytes()[np.frombuffer(b"".join(data), np.uint8)].tobytes().decode("utf-32-le")
        ends = np.cumsum([len(part) for part in data]).tolist()
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(shown[a:b])] for a, b in zip([0, *ends], ends)]
        flat = np.fromiter((i for ids in found for i in ids), np.uint32).tobytes()
        ends = np.cumsum([4 * len(ids) for ids in found]).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the number of each."""
        joined = "".join(texts)
        if not self.by_piece or any(token in joined for token in self.added):
            found = [done.ids for done in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
        starts = piece_starts(points, bounds)
        ends = np.append(starts[1:], len(points))[: len(starts)]
        codes = Fingerprints(points, character_kinds()[1]).of(starts, ends)
        codes, first, entry = np.unique(codes, return_index=True, return_inverse=True)
        codes = codes.tolist()
        new = [i for i, code in enumerate(codes) if code not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, range(len(codes))
        pieces = [joined[starts[first[i]] : ends[first[i]]] for i in new]
        self.known.update(zip([codes[i] for i in new], self.encode_pieces(pieces)))
        parts = [self.known[code] for code in codes]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.array([len(part) // 4 for part in parts], np.int64)
        begins = np.cumsum(sizes) - sizes
        sizes, begins = sizes[entry], begins[entry]
        passed = np.cumsum(sizes)
        ids = flat[np.repeat(begins - (passed - sizes), sizes) + np.arange(passed[-1] if len(passed) else 0)]
        totals = np.concatenate([[0], passed])[np.searchsorted(starts, bounds)]
        return ids, np.diff(totals)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def file_bytes(keys: np.ndarray, missing: int, sizes: np.ndarray, ids: list[np.ndarray], width: int) -> Iterator[bytes]:
    """The parts of a file; ``keys`` are the rising document ids after ``missing`` documents without one."""
    least = int(keys[0]) if len(keys) else 0
    names = EliasFano.encode(keys.astype(np.int64).view(np.uint64) - np.uint64(least % (1 << 64))).to_bytes()
    bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(sizes)])).to_bytes()
    yield HEADER.pack(MAGIC, len(sizes), missing, int(sizes.sum()), width, least, len(names), len(bounds)) + names + bounds
    for part in ids:
        yield part.astype(f"<u{width}").tobytes()


@dataclass
class TokenFile:
    """A file read back: document ids (None where there was none), bounds and ids."""

    keys: list[int | None]
    bounds: EliasFano
    ids: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        magic, _, missing, count, width, least, names, bounds = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        at = HEADER.size
        keys = EliasFano.from_bytes(data[at : at + names]).values() + np.uint64(least % (1 << 64))
        coded = EliasFano.from_bytes(data[at + names : at + names + bounds])
        ids = np.frombuffer(data, f"<u{width}", count, at + names + bounds)
        return cls([None] * missing + keys.view(np.int64).tolist(), coded, ids)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.bounds.select(i) : self.bounds.select(i + 1)]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text",
                      end_id: int = 0) -> DataFrame:
    """Encode whole texts into files under ``folder``, in rising order of their ids.

    Returns the written files: ``shard`` (their order), ``path``, ``documents`` and ``ids``.  Each
    attempt of a task writes a file of its own, and only files listed there count, so a task that is
    run again leaves no double rows.  Null and empty texts give the end id alone; documents without an
    id come first; repeated rows are each written.  Without documents there are no files.
    """
    arrow_batches(documents.sparkSession)
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = in_order(rows, "id", F.coalesce(F.octet_length("text"), F.lit(0)), FILE_BYTES, together=False)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        keys, sizes, ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        missing = 0
        for batch in batches:
            missing += batch.column(0).null_count
            keys.append(batch.column(0).drop_null().to_numpy())
            for part in text_slices(batch.column(1), SLICE_BYTES):
                found, counts = encode.encode([value or "" for value in part.to_pylist()])
                ids.append(np.insert(found, np.cumsum(counts), end_id).astype(f"<u{width}"))
                sizes.append(counts + 1)
        if len(sizes) > 1:
            shard, lengths = TaskContext.get().partitionId(), np.concatenate(sizes)
            path = f"{folder}/ids-{shard:06}-{uuid.uuid4().hex}.bin"
            with shared_file(path, "wb") as file:
                for part in file_bytes(np.concatenate(keys), missing, lengths, ids, width):
                    file.write(part)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "path": path, "documents": len(lengths), "ids": int(lengths.sum())}]
            )

    return written(ordered.mapInArrow(write, "shard long, path string, documents long, ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and the CRC-32 of its ids."""
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with shared_file(path, "rb") as file:
                    found = TokenFile.from_bytes(file.read())
                bounds = found.bounds.values().astype(np.int64)
                sums = [zlib.crc32(found.ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys, pa.int64()), pa.array(bounds[:-1] + start), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    count = int(files.agg(F.max("shard")).first()[0] or 0) + 1
    return placed.repartitionById(count, F.col("shard").cast("int")).select("path", "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_corpus(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to files in the shared folder and read them back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(documents, scratch_path(spark, "ids"), tokenizer))


def corpus_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, as read back from their binary files."""
    return encode_corpus(spark, read_table(spark, base_dir, "documents"))
