"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames, each with the ids of a few
hundred documents, then a skippable frame with the document index, then a seek
table in zstandard's seekable format: the compressed size, the size and a
checksum of every frame. Any zstandard tool can decompress the file; a reader
that wants a few documents reads the two tables and decompresses only the frames
that hold them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.llm.common import stored, values
from webloom.llm.subwords import encoder

#: Magic numbers of zstandard's skippable frames and of the seekable format's footer.
INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
#: Bytes of ids after which a frame ends.
FRAME_BYTES = 1 << 20
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("first", "<u4"), ("n", "<u4")])


class TokenFileWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, out, width: int = 4):
        self._out, self._type = out, f"<u{width}"
        self._zstd = zstandard.ZstdCompressor(level=3)
        self._parts: list[bytes] = []
        self._size = self._tokens = 0
        self._seek: list[tuple[int, int, int]] = []
        self._documents: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(self._type).tobytes()
        self._documents.append((doc_id or 0, doc_id is not None, len(self._seek), self._tokens, len(ids)))
        self._parts.append(data)
        self._size += len(data)
        self._tokens += len(ids)
        if self._size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self._parts)
        packed = self._zstd.compress(data)
        self._out.write(packed)
        self._seek.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self._parts, self._size, self._tokens = [], 0, 0

    def close(self) -> None:
        if self._parts:
            self._end_frame()
        index = self._zstd.compress(np.array(self._documents, _DOCUMENT).tobytes())
        self._out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self._seek.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(struct.pack("<III", *entry) for entry in self._seek)
        footer = struct.pack("<IBI", len(self._seek), 0x80, FOOTER_MAGIC)
        self._out.write(struct.pack("<II", SEEK_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFileReader:
    """Reads documents of one file; only the frames that hold them are decompressed."""

    def __init__(self, source, width: int = 4):
        self._source, self._type, self._width = source, f"<u{width}", width
        end = source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError("not a token file: the seek table is missing")
        self._seek = np.frombuffer(self._at(end - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._seek[:, 0], dtype=np.int64)])
        index = self._at(int(self._starts[-2]) + 8, int(self._seek[-1, 0]) - 8)
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompress(index), _DOCUMENT)
        self._frame: tuple[int, np.ndarray] = (-1, np.empty(0))

    def _at(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)

    def frame(self, number: int) -> np.ndarray:
        """The ids of one frame, checked against its checksum."""
        if self._frame[0] != number:
            packed, size, checksum = map(int, self._seek[number])
            data = zstandard.ZstdDecompressor().decompress(self._at(int(self._starts[number]), packed), max_output_size=size)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} does not match its checksum")
            self._frame = (number, np.frombuffer(data, self._type))
        return self._frame[1]

    def read(self, place: int) -> tuple[int | None, np.ndarray]:
        """The document at ``place`` in the file: its id and its token ids."""
        d = self.documents[place]
        ids = self.frame(int(d["frame"]))[int(d["first"]) : int(d["first"]) + int(d["n"])]
        return int(d["doc_id"]) if d["has_id"] else None, ids

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The token ids of every document with this id."""
        return [self.read(int(i))[1] for i in np.flatnonzero((self.documents["doc_id"] == doc_id) & (self.documents["has_id"] == 1))]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, width: int = 4) -> DataFrame:
    """Write every text of ``docs (doc_id, text)`` to token files in ascending ``doc_id`` order.

    ``folder`` is a location that every executor can write to. Each document ends
    with ``end_id``; ids take ``width`` bytes. A null text has only its end id;
    documents without an id come first; repeated rows are written repeatedly.
    Returns the list of files: ``path``, ``start`` (ids in all files before it) and
    ``n_tokens``. A task that is run again writes a file of another name, and only
    the one that Spark accepted is listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        writer = out = None
        for batch in batches:
            for doc_id, text in zip(values(batch["doc_id"]), values(batch["text"]), strict=True):
                if writer is None:
                    fs, root = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                    fs.create_dir(root, recursive=True)
                    name, total, first = f"{uuid.uuid4().hex}.zst", 0, doc_id
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(out, width)
                ids = np.append(np.frombuffer(encode(text), "<u4"), np.uint32(end_id))
                writer.add(doc_id, ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [0], "path": [f"{folder}/{name}"], "first": pa.array([first], pa.int64()), "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInArrow(write, "part long, path string, first long, n_tokens long")
    files = stored(parts.withColumn("part", F.spark_partition_id().cast("long")), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(files: DataFrame, width: int = 4) -> DataFrame:
    """Read every document of the listed files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                fs, name = pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                with fs.open_input_file(name) as source:
                    reader = TokenFileReader(source, width)
                    for at in range(0, len(reader.documents), 1000):
                        rows = []
                        for place in range(at, min(at + 1000, len(reader.documents))):
                            doc_id, ids = reader.read(place)
                            rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                            start += len(ids)
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = files.sparkSession.sparkContext.defaultParallelism
    spread = files.repartition(max(n, 4 * n), "path")
    return spread.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
