"""Token ids packed into Arrow files of fixed-length sequences, which a trainer can memory-map and index.

Documents are concatenated in ascending ``doc_id`` order and may cross sequence boundaries. Each row is one
sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``doc_ids`` and ``doc_offsets`` locate the
documents that start in it. Only the last row of a file is padded. The Parquet table ``manifest`` orders the files.
It is committed last and excludes files from failed tasks, so readers never see them.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimtrail.llm.batches import Columns, map_partitions, slice_batches
from claimtrail.llm.byte_level import read_tokenizer_definition
from claimtrail.llm.frames import select_id_and_text, get_shuffle_partitions
from claimtrail.llm.ragged import Ragged
from claimtrail.llm.tokenizing import SharedTokenizer
from claimtrail.sources.storage import Folder

_BATCH_SEQUENCES = 1024
_BATCH_DOCUMENTS = 1024


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Arrow uses the "s3" scheme instead of Hadoop's "s3a".
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFile:
    """Reader for a token file at a path or URI. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)

    def __len__(self) -> int:
        full_batches = self._reader.num_record_batches - 1
        return full_batches * _BATCH_SEQUENCES + len(
            self._reader.get_batch(full_batches)
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence, as views of the file."""
        if not 0 <= number < len(self):
            raise IndexError(f"The file has no sequence {number}")
        batch = self._reader.get_batch(number // _BATCH_SEQUENCES)
        row = number % _BATCH_SEQUENCES
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> tuple[pa.Array, Ragged]:
        """Return the ``doc_id`` and token ids of each document."""
        rows = pa.concat_batches(self._reader.read_all().to_batches())
        ids = (
            rows["input_ids"]
            .flatten()
            .to_numpy()[: rows["attention_mask"].flatten().true_count]
        )
        offsets = Ragged.of_lists(rows["doc_offsets"])
        starts = offsets.owners() * rows["input_ids"].type.list_size + offsets.values
        return rows["doc_ids"].flatten(), Ragged(ids, np.append(starts, len(ids)))


def _write_file(
    uri: str, doc_ids: pa.Array, ids: Ragged, length: int, pad_id: int
) -> int:
    """Write the documents' token ids and return the number of sequences."""
    padding = (0, -len(ids.values) % length)
    padded = np.pad(ids.values, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(ids.values), bool), padding)
    starts = ids.offsets[:-1]
    list_offsets = pa.array(
        np.searchsorted(starts, np.arange(0, len(padded) + 1, length)), pa.int32()
    )
    table = pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, pa.array(starts % length, pa.int32())
            ),
        }
    )
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table, _BATCH_SEQUENCES)
    return len(table)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 2,
    pad_id: int = 0,
    file_tokens: int = 1 << 23,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to files in a new ``folder``.

    Files roll over at a document boundary soon after ``file_tokens`` tokens. Ids use 16 bits if all fit, otherwise 32.
    The manifest has ``file``, ``start`` (global token offset), ``n_tokens`` and ``n_sequences``. A null or empty text
    produces only ``end_id``, duplicate rows are kept, and a null ``doc_id`` sorts first. Empty input produces no
    token files.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        SharedTokenizer(read_tokenizer_definition(tokenizer_path))
    )
    target = Folder(spark, folder)
    if target.last_match("manifest"):
        raise FileExistsError(f"{target.location('manifest')} already exists")
    files_uri = target.uri("sequences")

    def tokenize_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        encoder = tokenizer.value.encoder
        id_type = (
            np.uint16
            if max(encoder.id_count - 1, end_id, pad_id) < 1 << 16
            else np.uint32
        )
        doc_ids, encoded = [], []
        for batch in slice_batches(batches):
            ids = encoder.encode(batch["text"]).ended_with(end_id)
            # Copy the column, since a slice would keep the texts of its whole batch in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            encoded.append(Ragged(ids.values.astype(id_type), ids.offsets))
            if sum(len(tokens.values) for tokens in encoded) >= file_tokens:
                yield pa.concat_arrays(doc_ids), Ragged.stacked(encoded)
                doc_ids, encoded = [], []
        if encoded:
            yield pa.concat_arrays(doc_ids), Ragged.stacked(encoded)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_index, (doc_ids, ids) in enumerate(tokenize_in_chunks(batches)):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.arrow"
            num_sequences = _write_file(
                f"{files_uri}/{name}", doc_ids, ids, sequence_length, pad_id
            )
            yield [name], [len(ids.values)], [num_sequences]

    ordered = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files = map_partitions(
        ordered, write_partition, "file string, n_tokens long, n_sequences long"
    )
    # The unpartitioned window is small: one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("start", start).write.parquet(target.location("manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian 32-bit integers, regardless of their width in the files.
    """
    source = Folder(spark, folder)
    files_uri = source.uri("sequences")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, ids = TokenFile(f"{files_uri}/{quote(entry['file'])}").documents()
            for rows in np.split(
                np.arange(len(ids)), range(_BATCH_DOCUMENTS, len(ids), _BATCH_DOCUMENTS)
            ):
                tokens = ids.take(rows)
                widened = Ragged(tokens.values.astype("<u4"), tokens.offsets)
                yield doc_ids.take(rows), entry["start"] + ids.offsets[
                    rows
                ], tokens.lengths, widened.to_binary()

    manifest = spark.read.parquet(source.location("manifest"))
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest), "file")
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
