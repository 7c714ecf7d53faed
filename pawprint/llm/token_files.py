"""Token ids in compressed binary files that can be read in part.

A file holds the ids of consecutive documents. They are cut into chunks of a fixed number of ids. The
32-bit numbers of a chunk are transposed into planes, one for each byte (or bit) of a number, and each
plane is compressed by itself: the low bytes carry most of the information, the high ones almost
vanish. A chunk index at the end of the file tells where each plane lies, so that a reader fetches only
the chunks it needs; beside it stand the documents' ids and lengths.

Layout: MAGIC, the planes chunk by chunk, the directory (an Arrow stream of three columns: doc_id and
length of each document, then the compressed size of each plane, as one row), and a TAIL.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from pawprint.llm.texts import documents, opened, stored
from pawprint.workspace import fresh_folder

MAGIC = b"TOKENS01"
#: Offset and size of the directory, number of ids, ids in a chunk, bits in a plane.
TAIL = struct.Struct("<QQQII")
CHUNK_IDS = 1 << 16
DIRECTORY = pa.schema([("doc_id", pa.list_(pa.int64())), ("length", pa.list_(pa.int64())), ("plane", pa.list_(pa.int64()))])
#: Text pieces whose ids a task keeps.
KNOWN_PIECES = 700_000

#: White space, as the tokenizer's splitting rule has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES_TOGETHER = re.compile(f"[{SPACE}]{{2}}")
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Marks a piece that is tokenized as it stands; the others follow a space, which splitting took away.
AS_IT_IS = "\n\n"
#: Latin letters, and ASCII characters that follow them to the end of a piece.
WORD_AND_REST = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++)([\x00-\x7f]*+)\Z")
#: Byte-level tokenizers write each byte as a character: printable ones of Latin-1 stand for themselves, and the
#: others for the characters from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
SPACE_LETTER = " ".translate(BYTE_LETTERS)


def planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The ids' little-endian 32-bit numbers transposed into planes of 8 bits or of 1 bit each."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [table[:, i].tobytes() for i in range(4)]
    return [row.tobytes() for row in np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)]


def from_planes(found: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that :func:`planes` transposed."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in found])
    if len(found) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class TokenWriter:
    """Writes documents to one token file, chunk by chunk."""

    def __init__(self, out, bits: int = 8, chunk_ids: int = CHUNK_IDS) -> None:
        self._out, self._bits, self._chunk = out, bits, chunk_ids
        self._packer = zstandard.ZstdCompressor(level=3)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self.n_ids = 0
        self._docs: list[tuple[int | None, int]] = []
        self._planes: list[int] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Appends one document."""
        self._docs.append((doc_id, len(ids)))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        if self._n_waiting >= self._chunk:
            ids = np.concatenate(self._waiting)
            whole = len(ids) - len(ids) % self._chunk
            for lo in range(0, whole, self._chunk):
                self._write(ids[lo:lo + self._chunk])
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        for plane in planes(ids, self._bits):
            data = self._packer.compress(plane)
            self._planes.append(len(data))
            self._out.write(data)

    def close(self) -> None:
        """Writes the last chunk, the chunk index and the documents."""
        if self._n_waiting:
            self._write(np.concatenate(self._waiting))
        sink = pa.BufferOutputStream()
        doc_ids, lengths = zip(*self._docs, strict=True) if self._docs else ((), ())
        with pa.ipc.new_stream(sink, DIRECTORY) as stream:
            stream.write_batch(pa.RecordBatch.from_pydict(
                {"doc_id": [doc_ids], "length": [lengths], "plane": [self._planes]}, DIRECTORY))
        directory = self._packer.compress(sink.getvalue().to_pybytes())
        self._out.write(directory)
        self._out.write(TAIL.pack(len(MAGIC) + sum(self._planes), len(directory), self.n_ids, self._chunk, self._bits))
        self._out.close()


class TokenFile:
    """Reads a token file: its ``documents`` (doc_id, length) and any stretch of its ids."""

    def __init__(self, source) -> None:
        self._source = source
        source.seek(source.size() - TAIL.size)
        start, size, self.n_ids, self._chunk, bits = TAIL.unpack(source.read(TAIL.size))
        self._unpacker, self._per_chunk = zstandard.ZstdDecompressor(), 32 // bits
        source.seek(start)
        row = pa.ipc.open_stream(self._unpacker.decompress(source.read(size))).read_all()
        doc_ids, lengths, sizes = (row.column(c).combine_chunks().flatten() for c in DIRECTORY.names)
        self.documents = list(zip(doc_ids.to_pylist(), lengths.to_pylist(), strict=True))
        #: Where each plane begins, and the end of the last one.
        self._places = len(MAGIC) + np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False)))).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only the chunks that hold them are read."""
        stop = min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // self._chunk, (stop - 1) // self._chunk
        places = self._places[first * self._per_chunk:(last + 1) * self._per_chunk + 1]
        self._source.seek(int(places[0]))
        data, places = self._source.read(int(places[-1] - places[0])), places - places[0]
        found = []
        for i in range(last - first + 1):
            at = places[i * self._per_chunk:(i + 1) * self._per_chunk + 1]
            n = min(self._chunk, self.n_ids - (first + i) * self._chunk)
            found.append(from_planes([self._unpacker.decompress(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], n))
        return np.concatenate(found)[start - first * self._chunk:stop - first * self._chunk]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids; of the file's ids, some chunks and one document are held at a time."""
        held, first, start = np.zeros(0, np.uint32), 0, 0
        for doc_id, length in self.documents:
            if start + length > first + len(held):
                first = start
                held = self.ids(start, start + max(length, 16 * self._chunk))
            yield doc_id, held[start - first:start - first + length]
            start += length


def text_pieces(text: str) -> list[str]:
    """The text cut where white space begins, which no token crosses."""
    if SPACES_TOGETHER.search(text):
        return [AS_IT_IS + p for p in PIECE.findall(text)]
    pieces = text.replace("\n", " \n").split(" ")  # many times faster than the pattern
    pieces[0] = AS_IT_IS + pieces[0]
    return pieces


class TextTokens(dict):
    """Token ids of pieces of text, for byte-level tokenizers; the tokenizer sees each different piece once.

    Calling it gives the ids of whole texts. It is emptied when it holds KNOWN_PIECES pieces.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._encoder = Tokenizer.from_str(tokenizer)
        self._model = self._encoder.model
        #: The type of the ids.
        self.dtype = np.dtype("<u2" if self._encoder.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, piece: str) -> bytes:
        word = WORD_AND_REST.match(piece)
        if word is None:
            text = piece[2:] if piece.startswith(AS_IT_IS) else piece if piece.startswith("\n") else f" {piece}"
            found = self._ids(self._encoder.encode(text, add_special_tokens=False).ids)
        elif word[2]:  # letters end a token, whatever follows
            found = self[word[1]] + self[AS_IT_IS + word[2]]
        else:  # a word is split no further, so it can go straight to the model
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = self._ids([t.id for t in self._model.tokenize(SPACE_LETTER + letters)])
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = found
        return found

    def _ids(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text_pieces(text)))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str, bits: int = 8) -> DataFrame:
    """Writes the token ids of ``docs`` (doc_id, text) to files in ``folder``, in ascending order of doc_id.

    ``tokenizer`` is the JSON of a byte-level tokenizer; ``end_id`` closes each document. Returns a row per file:
    path, start (the number of ids in the files before it), n_ids. There are as many files as shuffle partitions at most.
    A null text is an empty one. Null doc_ids come first; rows with the same doc_id lie side by side in
    one file, in any order. Other columns are ignored. An empty table gives no file. A task that is run again
    writes a new file, and only the files of the tasks that ended well are returned.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array(F.lit(0.5))
    cuts = np.array(docs.agg(F.percentile_approx("doc_id", shares, 10 * n)).first()[0] or [0], np.int64)
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TextTokens(shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                doc_ids, texts = batch.slice(lo, 500).columns
                part = np.searchsorted(cuts, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy())
                ids = [tokens(t or "") for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), doc_ids, pa.array(ids, pa.binary())],
                                                 ["part", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype, out, part, name = TextTokens(shared.value).dtype, None, 0, f"part-{uuid.uuid4().hex}.tokens"
        for batch in batches:
            for number, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    fs, root = opened(folder)
                    fs.create_dir(root, recursive=True)
                    out, part = TokenWriter(fs.open_output_stream(f"{root}/{name}", compression=None), bits), number
                out.add(doc_id, np.append(np.frombuffer(ids, dtype).astype(np.uint32), np.uint32(end_id)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "part": pa.array([part], pa.int32()), "n_ids": [out.n_ids]})

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "part int, doc_id long, ids binary")
    files = stored(rows.repartitionById(n, F.col("part")).sortWithinPartitions("doc_id")
                   .mapInArrow(write, "path string, part int, n_ids long"), "token-file-list")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # a row per file
    return files.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"),
                        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def map_token_files(files: DataFrame, function: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """Each document of ``files`` (path, start): doc_id, start (ids before it, in all files), n_tokens, and what
    ``function`` returns for its ids, one value for each column of ``schema``."""
    out = T.StructType([*_parse_datatype_string("doc_id long, start long, n_tokens long"), *_parse_datatype_string(schema)])
    arrow = to_arrow_schema(out)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                folder, name = path.rsplit("/", 1)
                fs, root = opened(folder)
                with fs.open_input_file(f"{root}/{name}") as source:
                    for rows in batched(TokenFile(source), 500):
                        found = []
                        for doc_id, ids in rows:
                            found.append((doc_id, start, len(ids), *function(ids)))
                            start += len(ids)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), arrow, strict=True)], schema=arrow)

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, out)


def read_tokenizer(folder: str | None = None) -> str:
    """The JSON of the byte-level tokenizer in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` as its token file returns it: place, number of ids and their checksum."""
    files = write_token_files(documents(spark, folder), read_tokenizer(), 2, fresh_folder(spark, "token-files"))
    return map_token_files(files, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")
