"""Token ids in Arrow files of equal-length sequences.

Each part holds one Arrow random-access file whose record batches have two
fixed-size-list columns: ``ids`` and ``mask`` (false for padding). A reader
that maps the file takes any sequence, or any run of ids, without copying
more than the run. A second small Arrow file lists the part's documents.
Documents run through the parts in ascending ``doc_id`` order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.llm.tokens import tokenizer
from adloom.session import scratch_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
END_ID = 2
DOCS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
PARTS_SCHEMA = "part int, ids_file string, docs_file string, n_docs long, n_tokens long"


def _open_fs(path: str):
    """The file system of a path and the path within it."""
    from pyarrow import fs
    found, inner = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), inner


class SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them in batches."""

    def __init__(self, sink, id_type: pa.DataType, length: int):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._out = pa.ipc.new_file(sink, self.schema)
        self._waiting: list[np.ndarray] = []
        self._size = self.total = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._size += len(ids)
        self.total += len(ids)
        if self._size >= self.length * SEQUENCES_PER_BATCH:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids, step = np.concatenate(self._waiting or [np.zeros(0, np.uint32)]), self.length * SEQUENCES_PER_BATCH
        dtype = self.id_type.to_pandas_dtype()
        for at in range(0, len(ids) if last else len(ids) - len(ids) % step, step):
            piece = ids[at: at + step].astype(dtype)
            padding = -len(piece) % self.length
            mask = np.arange(len(piece) + padding) < len(piece)
            piece = np.concatenate([piece, np.zeros(padding, dtype)])
            self._out.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (piece, mask)],
                schema=self.schema))
        self._waiting = [] if last else [ids[len(ids) - len(ids) % step:]]
        self._size = sum(map(len, self._waiting))

    def close(self) -> None:
        self._flush(last=True)
        self._out.close()


class SequenceReader:
    """Random access to the sequences and to runs of ids of one file."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self.length = self._file.schema.field("ids").type.list_size
        self._batch = (-1, None, None)

    def _load(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if self._batch[0] != number:
            batch = self._file.get_batch(number)
            self._batch = (number, batch.column(0).flatten().to_numpy(), batch.column(1))
        return self._batch[1:]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        ids, mask = self._load(number // SEQUENCES_PER_BATCH)
        at = number % SEQUENCES_PER_BATCH
        return ids[at * self.length: (at + 1) * self.length], np.array(mask[at].as_py())

    def run(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from a place in the stream, over as many batches as they take."""
        step, out = self.length * SEQUENCES_PER_BATCH, []
        while count > 0:
            ids = self._load(start // step)[0][start % step:][:count]
            if not len(ids):
                raise EOFError("the run goes beyond the file")
            out.append(ids)
            start, count = start + len(ids), count - len(ids)
        return out[0] if len(out) == 1 else np.concatenate(out or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None,
                      sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write the token files; returns one row per part.

    Every document ends with id 2; a null or empty text is that id alone.
    Rows with equal ``doc_id`` each get their own entry, nulls first. An
    empty table writes no parts. A task that runs again writes files of a new
    name, and only the files listed in the stored result count, so lost
    executors and repeated attempts leave the result whole.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        fs, inner = _open_fs(folder)
        stem, encoder, end = f"part-{part:06d}-{uuid.uuid4().hex[:12]}", tokenizer(tokenizer_path), np.uint32([END_ID])
        writer, sink, ids_out, start = None, None, None, 0
        n_docs = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                fs.create_dir(inner, recursive=True)
                ids_out = fs.open_output_stream(f"{inner}/{stem}.ids.arrow")
                writer = SequenceWriter(ids_out, pa.uint16() if encoder.vocabulary <= 1 << 16 else pa.uint32(),
                                        sequence_length)
                sink = fs.open_output_stream(f"{inner}/{stem}.docs.arrow")
                listing = pa.ipc.new_file(sink, DOCS_SCHEMA)
            sizes = np.zeros(batch.num_rows, np.int64)
            for i, found in enumerate(encoder.encode_column(batch.column(1))):
                ids = np.concatenate([np.frombuffer(found, "<u4"), end])
                writer.add(ids)
                sizes[i] = len(ids)
            starts = start + np.cumsum(sizes) - sizes
            listing.write_batch(pa.record_batch([batch.column(0), pa.array(starts), pa.array(sizes)],
                                                schema=DOCS_SCHEMA))
            start, n_docs = start + int(sizes.sum()), n_docs + batch.num_rows
        if writer is not None:
            writer.close()
            listing.close()
            ids_out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "ids_file": [f"{folder}/{stem}.ids.arrow"],
                "docs_file": [f"{folder}/{stem}.docs.arrow"], "n_docs": [n_docs], "n_tokens": [start]})

    rows = tb.texts_of(docs)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = f"{folder}/parts"
    ordered.mapInArrow(write, PARTS_SCHEMA).write.parquet(listed)
    return spark.read.schema(PARTS_SCHEMA).parquet(listed)


def read_token_files(parts: DataFrame) -> DataFrame:
    """Each document's place, token count and checksum, read back from the files of ``parts``.

    ``start`` counts the ids of all documents before it in all parts.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, ids_path = _open_fs(row["ids_file"])
                docs_path = _open_fs(row["docs_file"])[1]
                with fs.open_input_file(ids_path) as ids_in, fs.open_input_file(docs_path) as docs_in:
                    ids, listing = SequenceReader(ids_in), pa.ipc.open_file(docs_in)
                    for number in range(listing.num_record_batches):
                        docs = listing.get_batch(number)
                        starts, sizes = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                        sums = [zlib.crc32(ids.run(int(s), int(n)).astype("<u4").tobytes())
                                for s, n in zip(starts, sizes)]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": docs.column(0), "start": starts + row["before"], "n_tokens": docs.column(2),
                            "ids_crc32": pa.array(sums, pa.int64())})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per part
    placed = parts.select("part", "ids_file", "docs_file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                          .alias("before"))
    spread = placed.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
