"""Token files: flat arrays of token ids with 64-bit document offsets.

Documents are range-partitioned by id. Each partition writes three flat
little-endian files: ``.tokens`` (unsigned 16 or 32-bit ids, by the size of the
vocabulary), ``.offsets`` (64-bit, one more than documents) and ``.docs``
(64-bit document ids). A part's first global token position is the sum of the
parts before it. ``.tokens`` can be memory-mapped as they are.

Every task attempt writes files of its own name, and only those of attempts
that Spark counted are in the part list, so lost executors and repeated tasks
do no harm. A null text is empty and holds just the end id; a null document id is
written as the smallest 64-bit number; rows with equal ids are ordered by text hash.
"""

from __future__ import annotations

import os
import threading
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import new_run_dir
from carelake.tables import read_table

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
NO_ID = -(1 << 63)
CACHE_PIECES = 3_000_000  # known to a Python worker at a time, some 40 bytes each; fewer only cost time
SLICE_BYTES = 8 << 20     # of text encoded at a time, which takes about ten times as much memory
IDLE_SECONDS = 3          # after which a worker forgets them, as later jobs may need its memory


class PieceEncoder:
    """Encodes texts with the tokenizers library, each different piece between single spaces once.

    A byte-level pre-tokenizer always cuts before a single space between two other characters, so the
    ids of a text are those of its pieces, put together. Texts with other white space beside a space go
    to the library whole. Pieces and ids are Arrow arrays, so that a column of texts is looked up at once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)  # which ids begin with a space, written \u0120
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.uses = 0
        self.forget()

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> pa.Array:
        """Encode new pieces as one text, and cut its ids where tokens begin with a space. Null: not to be cut."""
        can_cut = np.array([bool(p) and not p[0].isspace() and not p[-1].isspace() for p in new])
        whole = [p for p, can in zip(new, can_cut) if can]
        data, sizes = [], [np.zeros(0, np.int64)]
        for at in range(0, len(whole), 1000):
            some = whole[at:at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids)
            starts = np.flatnonzero(self.after_space[ids])
            if len(starts) == len(some):
                data.append(ids.astype(self.dtype).tobytes())
                sizes.append(np.diff(starts, append=len(ids)) * self.dtype.itemsize)
            else:  # a token of its own, such as an end mark, took a space with it
                encoded = self._whole([f" {p}" for p in some])
                data.append(b"".join(encoded))
                sizes.append(np.array([len(e) for e in encoded]))
        ends = np.zeros(len(new) + 1, np.int64)
        ends[1:][can_cut] = np.concatenate(sizes)
        found = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(np.cumsum(ends)), pa.py_buffer(b"".join(data))])
        return pc.if_else(pa.array(can_cut), found, pa.scalar(None, pa.large_binary()))

    def forget(self, uses: int | None = None) -> None:
        """Empty the cache, unless a task began since ``uses`` was read."""
        if uses in (None, self.uses):
            self.known = pa.array([], pa.large_string()), pa.array([], pa.large_binary())  # pieces with a space before, their ids
            pa.default_memory_pool().release_unused()

    def forget_when_idle(self) -> None:
        timer = threading.Timer(IDLE_SECONDS, self.forget, [self.uses])
        timer.daemon = True
        timer.start()

    def _look_up(self, pieces: pa.Array, cache_pieces: int) -> tuple[np.ndarray, pa.Array]:
        """Where the ids of each of the different ``pieces`` stand in an array, and the array."""
        if len(self.known[0]) > cache_pieces:
            self.forget()
        known, ids = self.known
        found = pc.index_in(pieces, known)
        places, is_new = found.fill_null(0).to_numpy().copy(), found.is_null()
        new = pieces.filter(is_new)
        if len(new):
            places[is_new.to_numpy(zero_copy_only=False)] = np.arange(len(known), len(known) + len(new))
            self.known = known, ids = pa.concat_arrays([known, new]), pa.concat_arrays([ids, self._learn(new.to_pylist())])
        return places, ids

    def encode(self, texts: pa.Array, end_id: int, cache_pieces: int = CACHE_PIECES) -> tuple[pa.Buffer, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and how many each text has. A null text is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        cut = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(cut).to_numpy().astype(np.int64)
        firsts = np.cumsum(counts) - counts
        words = cut.flatten().dictionary_encode()
        places, ids = self._look_up(words.dictionary, cache_pieces)
        places = places[words.indices.to_numpy()]
        # a text's first piece has no space before it; where a piece can't be cut off, the whole text takes its place
        uncut = np.logical_or.reduceat(ids.is_null().to_numpy(zero_copy_only=False)[places], firsts) & (counts > 1)
        opening = self._whole(pc.if_else(pa.array(uncut), texts, pc.list_element(cut, 0)).to_pylist())
        places[firsts] = len(ids) + np.arange(len(texts))
        keep = np.repeat(~uncut, counts)
        keep[firsts] = True
        ends = np.cumsum(np.where(uncut, 1, counts))
        ids = pa.concat_arrays([ids, pa.array([*opening, np.array([end_id], self.dtype).tobytes()], pa.large_binary())])
        taken = ids.take(pa.array(np.insert(places[keep], ends, len(ids) - 1)))
        edges = np.frombuffer(taken.buffers()[1], np.int64)[np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])]
        return taken.buffers()[2].slice(0, int(edges[-1])), np.diff(edges) // self.dtype.itemsize


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of some SLICE_BYTES."""
    run = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Write (doc_id, text) as token files below ``folder``; returns and stores the part list with global starts.

    ``folder`` must be one that all executors share. ``tokenizer``: a tokenizer file that every executor has.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]

    def write(batches):
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        encoder.uses += 1
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        sizes, ids = [np.zeros(1, np.int64)], []
        with store.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in batches:
                for texts in _slices(batch.column(1)):
                    data, n_ids = encoder.encode(texts, end_id, cache_pieces)
                    out.write(data)
                    sizes.append(n_ids)
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
        encoder.forget_when_idle()
        offsets = np.cumsum(np.concatenate(sizes))
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate(ids) if ids else offsets[:0])):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": encoder.dtype.itemsize, "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}],
                                         pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    parts = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    parts.mapInArrow(write, "part int, name string, width int, n_docs long, n_tokens long").write.parquet(f"{folder}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written = docs.sparkSession.read.parquet(f"{folder}/written").where("n_docs > 0")
    written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped on a local or mounted store, read otherwise."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (global), n_tokens and ids_crc32 (of the ids as 32-bit numbers) of each stored document."""
    parts = spark.read.parquet(f"{folder}/parts").select("name", "width", "base")

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, docs = (_mapped(store, f"{root}/{row['name']}.{suffix}", dtype)
                                         for suffix, dtype in (("tokens", f"<u{row['width']}"), ("offsets", "<i8"), ("docs", "<i8")))
                crc = np.fromiter((zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])), np.int64, len(docs))
                yield pa.RecordBatch.from_arrays([pa.array(np.asarray(docs), mask=np.asarray(docs == NO_ID)), pa.array(offsets[:-1] + row["base"]),
                                                  pa.array(np.diff(offsets)), pa.array(crc)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return parts.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None, cache_pieces: int = CACHE_PIECES) -> DataFrame:
    """Write the documents as token files in a new shared folder and list what the files hold.

    ``tokenizer`` defaults to the byte-level file in the folder that TOKENIZER_DIR names.
    """
    folder = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), cache_pieces=cache_pieces)
    return read_token_files(docs.sparkSession, folder)


def run_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Tokenise every document under ``path`` into files and read them back."""
    return tokenize_documents(read_table(spark, path, "documents"))
