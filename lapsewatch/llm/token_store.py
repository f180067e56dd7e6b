"""A store of token ids with random access to individual documents.

Short documents compress poorly on their own, so all share one zstandard dictionary, trained on
serialised id arrays. A store is a directory containing:

- ``dictionary.zdict``: the shared dictionary.
- ``shards/NAME.ids``: one zstandard frame per document, in ascending ``doc_id`` order. A frame
  holds little-endian ids of 2 bytes each, or 4 if the vocabulary needs them.
- ``shards/NAME.index``: a header with the dictionary's SHA-256 and the id width, followed by one
  :data:`INDEX_ENTRY_DTYPE` entry per frame.
- ``manifest/``: Parquet with one row per shard. It is written last and marks the store complete.
"""

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm import storage
from lapsewatch.llm.arrays import bounded_ranges
from lapsewatch.llm.frames import document_id, get_shuffle_partitions
from lapsewatch.llm.token_encoder import TokenEncoder
from lapsewatch.sources import files

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_MAGIC = b"TOKIDX01"
_HEADER_FORMAT = "<8s32sB"
_MANIFEST_SCHEMA = (
    "shard int, name string, first_id bigint, last_id bigint, n_tokens bigint"
)
_FRAMES_SCHEMA = "doc_id bigint, tie bigint, shard int, n_tokens bigint, frame binary"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# The store's sort key. It ends with the input partition id so duplicate rows can span shards.
_SORT_KEY_DTYPE = np.dtype(
    [("unnamed", "?"), ("doc_id", "<i8"), ("tie", "<i8"), ("origin", "<i4")]
)
_TOKENS_PER_BATCH = 2**20
_SAMPLE_CHARS = 2048
_SAMPLES_PER_SHARD = 32


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_docs: int = 500_000,
    dictionary_docs: int = 2000,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 5,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store to ``store_dir``.

    The dictionary is trained on excerpts of at most ``dictionary_docs`` documents; it affects only
    the size of the store. Texts are encoded and compressed map-side, so only frames are shuffled.
    Each shard holds at most about ``shard_docs`` documents, even if many share an id.

    A null text is treated as empty and stored as just the end id. Rows with duplicate ids are all
    stored, ordered by a hash of their text, and null ids sort last. Empty input writes no shards.
    """
    if files.glob(docs.sparkSession, f"{store_dir}/*"):
        raise FileExistsError(f"{store_dir} is not empty")
    docs = docs.select(document_id(), "text")
    n_docs = docs.count()
    encoder = TokenEncoder(storage.read_bytes(tokenizer_path).decode())
    id_bytes = 2 if max(end_id, encoder.largest_id) < 2**16 else 4
    end_marker = end_id.to_bytes(id_bytes, "little")

    def serialise(ids: np.ndarray) -> bytes:
        return ids.astype(f"<u{id_bytes}").tobytes() + end_marker

    samples = map(
        serialise, encoder.encode(_sample_excerpts(docs, n_docs, dictionary_docs))
    )
    dictionary = _train_dictionary(list(samples), dictionary_bytes, level)
    with storage.create(f"{store_dir}/dictionary.zdict") as file:
        file.write(dictionary)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, hashlib.sha256(dictionary).digest(), id_bytes
    )
    keyed_docs = docs.withColumns(
        {
            "unnamed": F.isnull("doc_id"),
            "tie": F.xxhash64("text"),
            "origin": F.spark_partition_id(),
        }
    )
    boundaries = _compute_shard_boundaries(
        keyed_docs,
        n_docs,
        max(math.ceil(n_docs / shard_docs), get_shuffle_partitions(docs)),
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True
        )
        for batch in batches:
            lengths, frames = [], []
            for ids in encoder.encode(batch["text"]):
                lengths.append(len(ids) + 1)
                frames.append(compressor.compress(serialise(ids)))
            shard_ids = np.searchsorted(boundaries, _to_sort_keys(batch), "right")
            yield (
                batch.select(["doc_id", "tie"])
                .append_column("shard", pa.array(shard_ids, pa.int32()))
                .append_column("n_tokens", pa.array(lengths, pa.int64()))
                .append_column("frame", pa.array(frames, pa.binary()))
            )
        encoder.close()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            yield _write_shard(store_dir, shard_id, header, shard_rows)

    (
        keyed_docs.mapInArrow(compress, _FRAMES_SCHEMA)
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie")
        .mapInArrow(write_shards, _MANIFEST_SCHEMA)
        .write.parquet(f"{store_dir}/manifest")
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, ready for ``numpy.frombuffer``. The job fails if a frame is corrupt or
    the dictionary differs from the one the shards were written with.
    """
    manifest = _read_manifest(spark, store_dir)
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _ShardReader(store_dir, row["name"]).read_all(row["start"])

    shards = manifest.withColumn("start", token_offset).repartitionById(
        max(manifest.count(), 1), "shard"
    )
    return shards.mapInArrow(read_shards, _DOCUMENTS_SCHEMA)


def read_document(spark: SparkSession, store_dir: str, doc_id: int) -> np.ndarray:
    """Return the ids of the first document with ``doc_id``, reading one index and one frame."""
    in_id_range = F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
    for row in (
        _read_manifest(spark, store_dir).filter(in_id_range).orderBy("shard").take(1)
    ):
        reader = _ShardReader(store_dir, row.name)
        entries = reader.entries[
            reader.entries["has_id"] & (reader.entries["doc_id"] == doc_id)
        ]
        if len(entries):
            return reader.read(entries[:1])
    raise KeyError(doc_id)


class _ShardReader:
    def __init__(self, store_dir: str, name: str):
        index = storage.read_bytes(f"{store_dir}/shards/{name}.index")
        dictionary = storage.read_bytes(f"{store_dir}/dictionary.zdict")
        magic, dictionary_hash, self.id_bytes = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
            raise ValueError(
                f"shard {name} was not written with the dictionary in {store_dir}"
            )
        self.entries = np.frombuffer(
            index, INDEX_ENTRY_DTYPE, offset=struct.calcsize(_HEADER_FORMAT)
        )
        self.path = f"{store_dir}/shards/{name}.ids"
        self.decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of consecutive index entries."""
        bounds = np.cumsum([0, *entries["n_bytes"].tolist()]).tolist()
        with storage.open_file(self.path) as file:
            data = file.read_at(bounds[-1], int(entries["offset"][0]))
        frames = (data[start:stop] for start, stop in zip(bounds, bounds[1:]))
        serialised = b"".join(map(self.decompressor.decompress, frames))
        return np.frombuffer(serialised, f"<u{self.id_bytes}").astype("<u4")

    def read_all(self, token_offset: int) -> Iterator[pa.RecordBatch]:
        for start, stop in bounded_ranges(self.entries["n_tokens"], _TOKENS_PER_BATCH):
            entries = self.entries[start:stop]
            bounds = np.cumsum([0, *entries["n_tokens"].tolist()])
            buffers = [
                None,
                *map(pa.py_buffer, (4 * bounds.astype(np.int32), self.read(entries))),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(entries), buffers),
                }
            )
            token_offset += bounds[-1]


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")


def _sample_excerpts(docs: DataFrame, n_docs: int, max_samples: int) -> pa.Array:
    """Sample document prefixes, since the dictionary helps most before a frame has any history."""
    id_hash = F.xxhash64("doc_id")
    sampled = docs.filter(id_hash % max(n_docs // (2 * max_samples), 1) == 0)
    excerpts = sampled.select(
        id_hash.alias("lot"), F.left("text", F.lit(_SAMPLE_CHARS)).alias("text")
    )
    return pa.array(
        [row.text for row in excerpts.orderBy("lot", "text").take(max_samples)],
        pa.string(),
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a zstandard dictionary, falling back to raw content if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[: size - 8]


def _compute_shard_boundaries(
    keyed_docs: DataFrame, n_docs: int, n_shards: int
) -> np.ndarray:
    """Estimate range boundaries for evenly sized shards by sampling a few rows per shard."""
    fraction = min(n_shards * _SAMPLES_PER_SHARD / max(n_docs, 1), 1.0)
    keys = np.sort(
        _to_sort_keys(
            keyed_docs.select(*_SORT_KEY_DTYPE.names).sample(fraction, seed=0).toArrow()
        )
    )
    return (
        np.unique(keys[np.arange(1, n_shards) * len(keys) // n_shards])
        if len(keys)
        else keys
    )


def _to_sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    keys = np.empty(len(rows), _SORT_KEY_DTYPE)
    for name in _SORT_KEY_DTYPE.names:
        keys[name] = rows[name].cast(pa.int64()).fill_null(0).to_numpy()
    return keys


def _write_shard(
    store_dir: str, shard_id: int, header: bytes, rows: Iterable[dict]
) -> pa.RecordBatch:
    """Write the frames and index of one shard, and return its manifest row."""
    name = storage.attempt_file_name(f"{shard_id:06d}")
    entries, offset = bytearray(), 0
    with storage.create(f"{store_dir}/shards/{name}.ids") as file:
        for row in rows:
            doc_id, size = row["doc_id"], len(row["frame"])
            entry = doc_id or 0, doc_id is not None, offset, size, row["n_tokens"]
            entries += np.array(entry, INDEX_ENTRY_DTYPE).tobytes()
            offset += file.write(row["frame"])
    with storage.create(f"{store_dir}/shards/{name}.index") as file:
        file.write(header + entries)
    index = np.frombuffer(entries, INDEX_ENTRY_DTYPE)
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "first_id": pa.array(doc_ids[:1], pa.int64()),
            "last_id": pa.array(doc_ids[-1:], pa.int64()),
            "n_tokens": [int(index["n_tokens"].sum())],
        }
    )
