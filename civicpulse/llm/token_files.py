"""Token ids as files of independent zstandard frames with a trailing seek table.

Each document is one frame with a checksum, so a reader finds it through the
table and decompresses nothing else. The files follow the seekable zstandard
format: any zstandard tool decompresses a whole file, which is then the ids of
its documents as little-endian unsigned 32-bit integers. Before the table stands
a skippable frame with the document ids. Documents are in ascending order of
their ids within a file and from file to file.

Spark's text writer stores the bytes, so files go to any store that Spark can
write to and appear only when their job is committed. It ends each record with
a separator: here that is the last four bytes of the format itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicpulse.llm.encoding import tokenizer_path, word_encoder
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import scan_table

FILE_BYTES = 8 << 20
END_OF_DOCUMENT = 1
SEEK_TABLE, DOCUMENT_IDS, FOOTER = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
NO_ID = np.iinfo(np.int64).min
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _skippable(magic: int, body: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(body).to_bytes(4, "little") + body


def file_of(frames: list[bytes], entries: list[tuple[int, int, int]], ids: list[int]) -> bytes:
    """A whole file from the frames of its documents, their table entries and their ids."""
    names = _skippable(DOCUMENT_IDS, np.array(ids, "<i8").tobytes())
    table = np.array([*entries, (len(names), 0, 0)], ENTRY).tobytes()
    footer = (len(entries) + 1).to_bytes(4, "little") + b"\x80" + FOOTER.to_bytes(4, "little")
    return b"".join([*frames, names, _skippable(SEEK_TABLE, table + footer)])


def seek_table(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of the documents' frames, their first bytes, and the document ids."""
    if len(file) < 17 or int.from_bytes(file[-4:], "little") != FOOTER:
        raise ValueError("not a file of token frames: no seek table at its end")
    n = int.from_bytes(file[-9:-5], "little")
    entries = np.frombuffer(file[-9 - n * ENTRY.itemsize:-9], ENTRY)
    starts = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
    return entries[:-1], starts[:-2], np.frombuffer(file[starts[-2] + 8:starts[-1]], "<i8")


def read_frame(file: bytes, start: int, entry: np.void) -> bytes:
    """One document's ids; an error if they differ from what was written."""
    ids = zstandard.ZstdDecompressor().decompress(file[start:start + int(entry["packed"])])
    if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
        raise ValueError("a frame's checksum doesn't match its token ids")
    return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int | None = END_OF_DOCUMENT) -> None:
    """Encode all texts and write them to a new folder, in ascending order of ids (null first).

    ``end_id`` is appended to each document. Null and empty texts are documents
    without further tokens. Rows given twice are written twice. An empty table
    gives a folder without token files.
    """
    ordered = (docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def files(batches):
        packer, encoder = zstandard.ZstdCompressor(level=3), word_encoder(tokenizer)
        frames, entries, ids, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encoder.encode(text.as_py()) + end
                frames.append(packer.compress(tokens))
                entries.append((len(frames[-1]), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
                ids.append(NO_ID if doc_id is None else doc_id)
                size += len(frames[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": [file_of(frames, entries, ids)[:-4]]})
                    frames, entries, ids, size = [], [], [], 0
        if frames:
            yield pa.RecordBatch.from_pydict({"file": [file_of(frames, entries, ids)[:-4]]})

    separator = FOOTER.to_bytes(4, "little").decode("latin-1")
    (ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", separator).text(folder))


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files, all or the wanted ones; only their frames are decompressed.

    Returns ``doc_id``, ``start`` (number of ids in all documents before it),
    ``n_tokens`` and ``token_ids``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0").select("path", "content"))
    chosen = None if wanted is None else np.array(sorted(set(wanted)), np.int64)

    def totals(batches):
        for batch in batches:
            tables = [seek_table(c.as_py()) for c in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "path": batch.column(0), "first_id": pa.array([int(t[2][0]) for t in tables], pa.int64()),
                "n_ids": pa.array([int(t[0]["plain"].sum(dtype=np.int64)) // 4 for t in tables], pa.int64())})

    def documents(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = content.as_py()
                entries, starts, ids = seek_table(file)
                before = np.concatenate(([0], np.cumsum(entries["plain"], dtype=np.int64) // 4))
                rows = np.arange(len(ids)) if chosen is None else np.flatnonzero(np.isin(ids, chosen))
                tokens = [read_frame(file, starts[i], entries[i]) for i in rows]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(rows), pa.string()), "doc_id": pa.array([None if ids[i] == NO_ID else int(ids[i]) for i in rows], pa.int64()),
                    "within": pa.array(before[rows], pa.int64()), "n_tokens": pa.array([len(t) // 4 for t in tokens], pa.int64()),
                    "token_ids": pa.array(tokens, pa.binary())})

    # One row a file: the only window without a partition key, over as many rows as there are files.
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    bases = (files.mapInArrow(totals, "path string, first_id long, n_ids long")
             .select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base")))
    found = files.mapInArrow(documents, "path string, doc_id long, within long, n_tokens long, token_ids binary")
    return found.join(bases, "path").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "token_ids")


def stored_token_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and CRC-32."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(scan_table(spark, base_dir, "documents", ["doc_id", "text"]), folder, tokenizer_path())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
