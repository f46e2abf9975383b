"""Write a corpus as token ids in seekable Zstandard files, with random access to each document.

A dataset is a folder of ``part-*.zst`` files and a Parquet ``manifest``. Sorted by name, the files
contain the documents in ascending ``doc_id`` order. Each document is one frame of little-endian ids
terminated by the end-of-document id, so running ``zstd -d`` on the files yields the raw token stream.
The documents are followed by a skippable frame listing their ids, and then by the seek table.

Each task attempt writes to a unique temporary path and renames the file on completion. Spark commits
the manifest after all tasks succeed, and readers open only the files it lists, so task retries are safe.
The folder can be any URI that both Spark and ``pyarrow.fs`` can open.

Edge cases: a null or empty text is encoded as just the end-of-document id. Null ``doc_id`` values sort
first. Rows with a duplicate ``doc_id`` are all written, consecutively and in a deterministic order.
Empty input produces an empty manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapledger.llm.arrays import lengths_to_offsets, iter_batch_slices
from lapledger.llm.seekable import FrameReader, FrameWriter
from lapledger.llm.tables import materialize_to_scratch, text_or_empty
from lapledger.llm.texts import iter_text_slices
from lapledger.llm.tokenizing import TextEncoder
from lapledger.operators.ranking import with_running_totals
from lapledger.runtime import files
from lapledger.runtime.scratch import scratch_scope

_MANIFEST_NAME = "manifest"
_WRITTEN_FILE_SCHEMA = "file string, documents long, tokens long, id_bytes long"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, frame long, id_bytes long"
)
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)

_ENCODE_BATCH_BYTES = 6 << 20
_READ_BATCH_TOKENS = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenFormat:
    """Export settings: tokenizer JSON file, end-of-document id, target tokens per file and compression level."""

    tokenizer_file: str
    end_id: int
    tokens_per_file: int = 1 << 26
    level: int = 1


def write_tokens(
    docs_df: DataFrame, folder: str, token_format: TokenFormat
) -> TokenFiles:
    """Tokenize all documents and write them to ``folder``, which must be new or empty.

    The tokenizer file is read on the driver and broadcast to the executors. Token ids are stored
    as uint16 if they all fit, otherwise as uint32.
    """
    spark = docs_df.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; give each export a folder of its own"
        )
    definition = Path(token_format.tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        token_format.end_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    writer = _PartitionWriter(
        _resolve_uri(spark, folder),
        tokenizer_broadcast,
        token_format,
        2 if max_token_id < 1 << 16 else 4,
    )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    df = docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with scratch_scope():
        written = materialize_to_scratch(
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(writer.write, _WRITTEN_FILE_SCHEMA)
        )
        manifest_df = with_running_totals(
            written.rows, ["file"], ["tokens"]
        ).withColumnRenamed("tokens_before", "start")
        manifest_df.drop("tokens_total").write.options(
            **files.SUCCESS_MARKER_OPTIONS
        ).parquet(f"{folder}/{_MANIFEST_NAME}")
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a committed dataset. ``manifest`` lists each ``file`` with its ``documents``, ``tokens`` and ``start``."""

    def __init__(self, spark: SparkSession, folder: str):
        if not files.is_committed(spark, f"{folder}/{_MANIFEST_NAME}"):
            raise FileNotFoundError(f"{folder} holds no finished token files")
        self._folder = _resolve_uri(spark, folder)
        self.manifest = spark.read.parquet(f"{folder}/{_MANIFEST_NAME}")

    def index(self) -> DataFrame:
        """Return each document's location from the file footers, without decompressing any documents."""
        folder = self._folder

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield _read_file_index(folder, entry)

        return self.manifest.repartitionByRange(
            max(1, self.manifest.count()), "file"
        ).mapInArrow(index_partition, _INDEX_SCHEMA)

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Decompress and verify the documents whose ``doc_id`` is in ``doc_ids_df`` (all documents by default).

        The output columns are ``doc_id``, ``start`` (the offset in the token stream), ``n_tokens``,
        ``ids_crc32`` (the checksum of the ids as little-endian 32-bit integers) and ``ids``.
        """
        folder = self._folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in pc.unique(batch["file"]):
                    yield from _read_documents(
                        folder, batch.filter(pc.equal(batch["file"], name))
                    )

        index_df = self.index()
        if doc_ids_df is not None:
            index_df = index_df.join(doc_ids_df.select("doc_id"), "doc_id", "left_semi")
            index_df = index_df.repartition("file").sortWithinPartitions(
                "file", "frame"
            )
        return index_df.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that Python tasks open the same location as Spark."""
    fs, path = files.resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


class _PartitionWriter:
    """Writes one sorted partition of documents as a series of files."""

    def __init__(
        self,
        folder: str,
        tokenizer_broadcast: Broadcast,
        token_format: TokenFormat,
        id_bytes: int,
    ):
        self._folder = folder
        self._shared = tokenizer_broadcast
        self._format = token_format
        self._id_type = np.dtype(f"<u{id_bytes}")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = self._encode(batches)
        for file_index, first_doc in enumerate(documents):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
            yield pa.RecordBatch.from_pylist(
                [self._write_file(name, chain([first_doc], documents))]
            )

    def _encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        end_token_bytes = np.array([self._format.end_id], self._id_type).tobytes()
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                encoded = worker_state["encoder"].encode(batch["text"][row_slice])
                for doc_id, token_ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoded
                ):
                    yield doc_id, token_ids.astype(
                        self._id_type
                    ).tobytes() + end_token_bytes

    def _write_file(
        self, name: str, documents: Iterable[tuple[int | None, bytes]]
    ) -> dict:
        """Write documents until the file reaches ``tokens_per_file``, and return its manifest entry."""
        fs, folder = FileSystem.from_uri(self._folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
        doc_ids = []
        num_tokens = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as file:
            writer = FrameWriter(file, self._format.level)
            for doc_id, content in documents:
                writer.add(content)
                doc_ids.append(doc_id)
                num_tokens += len(content) // self._id_type.itemsize
                if num_tokens >= self._format.tokens_per_file:
                    break
            writer.add_note(
                ",".join(
                    "" if doc_id is None else str(doc_id) for doc_id in doc_ids
                ).encode()
            )
            writer.finish()
        fs.move(temp_path, f"{folder}/{name}")
        return {
            "file": name,
            "documents": len(doc_ids),
            "tokens": num_tokens,
            "id_bytes": self._id_type.itemsize,
        }


@contextmanager
def _open_frame_reader(folder: str, name: str) -> Iterator[FrameReader]:
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        yield FrameReader(file)


def _read_file_index(folder: str, entry: dict) -> pa.RecordBatch:
    num_docs = entry["documents"]
    with _open_frame_reader(folder, entry["file"]) as reader:
        doc_ids = [
            int(doc_id) if doc_id else None
            for doc_id in reader.read_note(num_docs).split(b",")
        ]
        token_counts = reader.sizes[:num_docs] // entry["id_bytes"]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entry["start"] + lengths_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
            "file": pa.repeat(entry["file"], num_docs),
            "frame": np.arange(num_docs),
            "id_bytes": np.full(num_docs, entry["id_bytes"]),
        }
    )


def _read_documents(
    folder: str, index_batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Read the documents referenced by ``index_batch``, whose rows must all belong to the same file."""
    id_dtype = f"<u{index_batch['id_bytes'][0].as_py()}"
    with _open_frame_reader(folder, index_batch["file"][0].as_py()) as reader:
        for row_slice in iter_batch_slices(
            index_batch["n_tokens"].to_numpy(), _READ_BATCH_TOKENS
        ):
            contents = map(reader.read, index_batch["frame"][row_slice].to_pylist())
            token_ids = [
                np.frombuffer(content, id_dtype).astype("<i4") for content in contents
            ]
            token_counts = np.array([len(document) for document in token_ids], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": index_batch["doc_id"][row_slice],
                    "start": index_batch["start"][row_slice],
                    "n_tokens": token_counts,
                    "ids_crc32": [zlib.crc32(document) for document in token_ids],
                    "ids": pa.ListArray.from_arrays(
                        lengths_to_offsets(token_counts).astype(np.int32),
                        np.concatenate(token_ids),
                    ),
                }
            )
