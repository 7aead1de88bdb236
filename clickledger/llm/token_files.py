"""Store token IDs in Arrow IPC files as fixed-length, masked sequences that a trainer can memory-map and index.

A dataset is a directory containing ``data/*.arrow`` and ``manifest``, a Parquet table listing the files in order. Each
file is an Arrow stream with a footer that indexes its record batches. All batches but the last have the same row count:

- ``input_ids``: a fixed-size list of unsigned 16-bit IDs, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of each document that starts in this sequence.

Documents can span sequences, but never files. The EOS token may also occur within a text, so use ``documents`` to find
document boundaries. Each task attempt writes its own file, and only files from successful tasks are added to the
manifest, so a lost executor leaves at most an orphan file that is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.documents import KEY, document_key
from clickledger.llm.sharding import compute_prefix_sums
from clickledger.llm.tasks import configure_text_processing, iter_slices
from clickledger.llm.tokens import (
    ID_TYPE,
    Encoder,
    library_encoder,
    pack_ids,
    broadcast_tokenizer,
    unpack_ids,
)
from clickledger.workspace import distribute_library

_DOC_STARTS_TYPE = pa.list_(
    pa.struct(
        [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
    )
)
_MANIFEST_SCHEMA = (
    "part long, file string, n_sequences long, n_tokens long, ids_crc32 long"
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("token_ids", pa.binary()),
    ]
)


@dataclass(frozen=True)
class BatchLayout:
    """Dimensions and token ID type of a file's record batches."""

    sequence_length: int
    sequences_per_batch: int
    id_type: pa.DataType

    @property
    def schema(self) -> pa.Schema:
        ids_type, mask_type = (
            pa.list_(dtype, self.sequence_length)
            for dtype in (self.id_type, pa.bool_())
        )
        return pa.schema(
            [
                ("input_ids", ids_type),
                ("attention_mask", mask_type),
                ("documents", _DOC_STARTS_TYPE),
            ]
        )

    def batches(
        self, documents: Iterable[tuple[int | None, bytes]]
    ) -> Iterator[pa.RecordBatch]:
        """Concatenate packed token IDs into record batches, buffering one batch and one document at a time."""
        batch_bytes = self.sequence_length * self.sequences_per_batch * ID_TYPE.itemsize
        buffer, doc_starts = bytearray(), []
        for doc_id, packed in documents:
            doc_starts.append(
                (
                    doc_id,
                    len(buffer) // ID_TYPE.itemsize,
                    len(packed) // ID_TYPE.itemsize,
                )
            )
            buffer += packed
            while len(buffer) >= batch_bytes:
                yield self._batch(unpack_ids(buffer[:batch_bytes]), doc_starts)
                del buffer[:batch_bytes]
                doc_starts = []
        if buffer:
            yield self._batch(unpack_ids(buffer), doc_starts)

    def _batch(self, ids: np.ndarray, doc_starts: list[tuple]) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % self.sequence_length))
        documents = [[] for _ in range(len(padded) // self.sequence_length)]
        for doc_id, start, n_tokens in doc_starts:
            sequence_index, offset = divmod(start, self.sequence_length)
            documents[sequence_index].append((doc_id, offset, n_tokens))
        flat_arrays = pa.array(padded).cast(self.id_type), pa.array(
            np.arange(len(padded)) < len(ids)
        )
        list_arrays = [
            pa.FixedSizeListArray.from_arrays(array, self.sequence_length)
            for array in flat_arrays
        ]
        return pa.record_batch(
            [*list_arrays, pa.array(documents, _DOC_STARTS_TYPE)], schema=self.schema
        )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _locate(uri)
        self.source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self.reader = pa.ipc.open_file(self.source)
        self.sequences_per_batch = self.reader.get_batch(0).num_rows

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.source.close()

    def __len__(self) -> int:
        last_batch_index = self.reader.num_record_batches - 1
        return (
            last_batch_index * self.sequences_per_batch
            + self.reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(f"The file has no sequence {index}.")
        batch_index, row = divmod(index, self.sequences_per_batch)
        batch = self.reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.reader.get_batch, range(self.reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 4096,
    sequences_per_batch: int = 128,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, write in ascending ``doc_id`` order and return the manifest.

    ``output_dir`` must be a new directory on a filesystem that PyArrow can open from every executor. Documents are
    range-partitioned in a single shuffle, with one file per non-empty partition. A null or empty text produces only
    the EOS token, and a long text spans as many sequences as needed. Null document IDs sort last, ties are broken by
    a hash of the text, and duplicate rows are preserved. Other columns are ignored. Empty input gives an empty manifest.
    """
    if min(sequence_length, sequences_per_batch) < 1:
        raise ValueError("Sequences and batches must not be empty.")
    spark = docs.sparkSession
    configure_text_processing(spark)
    get_encoder = broadcast_tokenizer(spark, tokenizer_path, library_encoder)
    max_token_id = max(
        eos_token_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    layout = BatchLayout(
        sequence_length,
        sequences_per_batch,
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encode = get_encoder()
        packed_eos = pack_ids([eos_token_id])
        partition_id = first_batch["part"][0].as_py()
        documents = (
            (doc_id, packed + packed_eos)
            for batch in chain([first_batch], batches)
            for doc_id, packed in zip(
                batch["doc_id"].to_pylist(), _iter_encoded_texts(batch["text"], encode)
            )
        )
        relative_path = f"data/{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        file_stats = _write_file(
            f"{output_dir}/{relative_path}", layout.schema, layout.batches(documents)
        )
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": relative_path, **file_stats}]
        )

    sort_keys = [F.asc_nulls_last(name) for name in KEY]
    keyed = docs.select(*document_key(), F.col("text").cast("binary").alias("text"))
    partitioned = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    manifest, _ = compute_prefix_sums(
        partitioned.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        ["part"],
        "n_tokens",
        "number",
        "start",
    )
    manifest.drop("part").write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``.

    The job fails if a file's token IDs do not match the checksum in the manifest.
    """
    distribute_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with TokenFile(f"{input_dir}/{manifest_entry['file']}") as token_file:
                yield from _read_documents(token_file, manifest_entry)

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    partitioned_by_file = manifest.repartitionById(
        max(manifest.count(), 1), F.col("number").cast("int")
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _iter_encoded_texts(texts: pa.Array, encode: Encoder) -> Iterator[bytes]:
    return chain.from_iterable(map(encode, iter_slices(texts)))


def _write_file(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> dict[str, int]:
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    n_sequences = n_tokens = checksum = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            ids = _unpadded_ids(batch)
            n_sequences += batch.num_rows
            n_tokens += len(ids)
            checksum = zlib.crc32(ids, checksum)
    return {"n_sequences": n_sequences, "n_tokens": n_tokens, "ids_crc32": checksum}


def _read_documents(
    token_file: TokenFile, manifest_entry: dict
) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    pending_docs = []
    start = manifest_entry["start"]
    checksum = 0
    for batch in token_file.batches():
        ids = _unpadded_ids(batch)
        checksum = zlib.crc32(ids, checksum)
        buffer += ids.astype(ID_TYPE).data
        pending_docs += batch["documents"].flatten().to_pylist()
        complete_docs = []
        for document in pending_docs:
            n_bytes = document["n_tokens"] * ID_TYPE.itemsize
            if n_bytes > len(buffer):
                break
            complete_docs.append(
                document | {"start": start, "token_ids": buffer[:n_bytes]}
            )
            start += document["n_tokens"]
            del buffer[:n_bytes]
        del pending_docs[: len(complete_docs)]
        yield pa.RecordBatch.from_pylist(complete_docs, _DOCUMENT_SCHEMA)
    if checksum != manifest_entry["ids_crc32"] or pending_docs or buffer:
        raise ValueError(
            f"{manifest_entry['file']} does not hold the ids that were written to it."
        )


def _unpadded_ids(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["input_ids"]
        .flatten()
        .to_numpy()[: batch["attention_mask"].flatten().true_count]
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a PyArrow filesystem and path."""
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
