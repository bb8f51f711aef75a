"""Token ids of whole documents in Arrow files that readers can map into memory.

The ids of all documents, in ascending doc_id order, form one stream.  Each file holds a stretch of
it in the Arrow IPC file format, cut into sequences of equal length.  Ids and mask are
fixed-size lists, so sequence i of a batch lies at a known place and is read without copying or
parsing.  The mask tells ids from the padding behind a file's last document.  Two more columns
list the documents that end in a sequence and where.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokewise.session import scratch_path, stored

SEQUENCE_IDS = 1024
BATCH_SEQUENCES = 256
END_ID = 0                      # closes each document
CACHED_WORDS = 200_000          # encoded words each Python worker remembers twice over, about 80 MB

SLICE_BYTES = 4_000_000         # of texts encoded together

SPACE = "[\t-\r\x1c-\x20\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"

MANIFEST = "part int, path string, n_ids long, n_docs long"


class WordEncoder:
    """Encodes texts with the tokenizers library, and each word of a batch only once.

    The vocabulary's pre-tokenizer starts a new piece at every space that follows another
    character than white space, so texts can be cut there.  Where white space surrounds a
    space, the text is encoded whole, and so is one with the character by which texts are cut.
    New words are cut once more, between letters and signs.  What remains are mostly plain words
    with few different ones among them, and these go to the merge model directly.

    When the memory for words is full, those not met since it was last full make room.
    """

    unsafe = f"{SPACE} (?:{SPACE}|$)|\\x00"
    parts = re.compile(f"(?<=[{LETTERS}])(?=[!-/:-@\\[-`{{-~\n])").split
    is_plain = re.compile(f" ?[{LETTERS}]+").fullmatch

    def __init__(self, tokenizer_path: str, id_type: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs a worker for each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.code = id_type.char
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenize = self.tokenizer.model.tokenize
        # Each byte of a text stands as one character in the model's vocabulary: printable ones as
        # themselves, the others as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.as_characters = dict(zip((b for b in range(256) if b not in printable), map(chr, range(256, 512))))
        self.is_byte_level = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None

    def _encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain_word(self, word: str) -> bytes:
        if word.isascii():
            characters = word.replace(" ", self.as_characters[32])
        else:
            characters = word.encode().decode("latin-1").translate(self.as_characters)
        return array(self.code, [t.id for t in self.tokenize(characters)]).tobytes()

    def _new_word(self, word: str) -> bytes:
        if not self.is_byte_level:
            return self._encode(word)
        if self.is_plain(word):
            return self._plain_word(word)
        parts = self.parts(word)
        return b"".join(map(self._word, parts)) if len(parts) > 1 else self._encode(word)

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.older.get(word) or self._new_word(word)
        return ids

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text, as bytes of the id type."""
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
        bounds = [0, *np.flatnonzero(np.diff(part)) + 1, len(texts)]
        for start, stop in zip(bounds, bounds[1:]):
            yield from self._encode_together(texts.slice(start, stop - start))

    def _encode_together(self, texts: pa.StringArray) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, self.unsafe)
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        cut = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(whole)), " ", "\0 "), "\0")
        words = cut.flatten().dictionary_encode()
        known = [self._word(w) for w in words.dictionary.to_pylist()]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        pool = np.frombuffer(b"".join(known), self.code)
        length = np.fromiter(map(len, known), np.int64, len(known)) // pool.itemsize
        word = words.indices.to_numpy()
        n = length[word]
        ends = np.cumsum(n)
        ids = pool[np.repeat((np.cumsum(length) - length)[word] - ends + n, n) + np.arange(n.sum())]
        bounds = iter(np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False)))])
        start = next(bounds)
        for text, is_whole in zip(texts, whole.to_pylist()):
            if is_whole:
                yield self._encode(text.as_py())
            else:
                stop = next(bounds)
                yield ids[start:stop].tobytes()
                start = stop


@cache
def encoder_for(tokenizer_path: str, id_type: np.dtype) -> WordEncoder:
    """One encoder per Python worker, so that a task profits from the words of those before it."""
    return WordEncoder(tokenizer_path, id_type)


class SequenceWriter:
    """Writes documents' ids to one file as equal-length sequences."""

    def __init__(self, path: str, id_type: np.dtype):
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(id_type), SEQUENCE_IDS)), ("mask", pa.list_(pa.bool_(), SEQUENCE_IDS)),
            ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        filesystem, name = fs.FileSystem.from_uri(path)
        self.sink = filesystem.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.id_type, self.waiting = id_type, bytearray()
        self.ends: list[tuple[int, int | None]] = []        # (end in the waiting ids, doc_id)
        self.n_ids = self.n_docs = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting += ids
        self.n_ids += len(ids) // self.id_type.itemsize
        self.n_docs += 1
        self.ends.append((len(self.waiting) // self.id_type.itemsize, doc_id))
        while len(self.waiting) >= BATCH_SEQUENCES * SEQUENCE_IDS * self.id_type.itemsize:
            self._write(BATCH_SEQUENCES)

    def _write(self, n: int) -> None:
        size = n * SEQUENCE_IDS
        ids = np.frombuffer(bytes(self.waiting[:size * self.id_type.itemsize]), self.id_type)
        mask = np.arange(size) < len(ids)
        ids = np.pad(ids, (0, size - len(ids)))
        here: list[list[tuple]] = [[] for _ in range(n)]
        for end, doc_id in self.ends:
            if end <= size:     # the last id of a document is at end - 1
                here[(end - 1) // SEQUENCE_IDS].append((doc_id, (end - 1) % SEQUENCE_IDS + 1))
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), SEQUENCE_IDS),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE_IDS),
            pa.array([[d for d, _ in h] for h in here], pa.list_(pa.int64())),
            pa.array([[e for _, e in h] for h in here], pa.list_(pa.int32()))], schema=self.schema))
        del self.waiting[:size * self.id_type.itemsize]
        self.ends = [(end - size, doc_id) for end, doc_id in self.ends if end > size]

    def close(self) -> None:
        if self.waiting:
            self._write(-(-len(self.waiting) // self.id_type.itemsize // SEQUENCE_IDS))
        self.file.close()
        self.sink.close()


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Writes the ids of all ``documents`` (doc_id, text) below ``folder`` and lists the files.

    Returns part (files in stream order), path, n_ids and n_docs.  Every attempt at a task writes a file of its
    own, and the list names those of the attempts that counted, so lost executors and repeated
    tasks do no harm.  A missing text is an empty one: it consists of its end id.  Documents
    without a doc_id come first; rows with equal doc_id are ordered by text.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    id_type = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    end = np.array([END_ID], id_type).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        encoder = encoder_for(tokenizer_path, id_type)
        path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                writer = writer or SequenceWriter(path, id_type)
                writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_ids": writer.n_ids, "n_docs": writer.n_docs}],
                                             pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                        ("n_ids", pa.int64()), ("n_docs", pa.int64())]))

    ordered = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A local token file, mapped into memory."""
    return pa.ipc.open_file(pa.memory_map(path))


def read_sequence(file: pa.ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Ids and mask of sequence ``i`` of a file, without copying them.  All batches but the last are full."""
    k, row = divmod(i, len(file.get_batch(0)))
    if not 0 <= k < file.num_record_batches or row >= len(batch := file.get_batch(k)):
        raise IndexError(i)
    return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of each document of a file, one batch in memory at a time."""
    filesystem, name = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(name) as source:
        file = pa.ipc.open_file(source)
        begun: list[np.ndarray] = []
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()
            start = 0
            for i, (doc_ids, ends) in enumerate(zip(batch.column("doc_ids").to_pylist(), batch.column("doc_ends").to_pylist())):
                for doc_id, end in zip(doc_ids, ends):
                    stop = i * SEQUENCE_IDS + end
                    yield doc_id, np.concatenate([*begun, ids[start:stop]])
                    begun, start = [], stop
            begun.append(ids[start:])


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files listed.

    ``start`` counts the ids of all documents before it, and ids_crc32 is the checksum of its ids
    as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    # The rows are few but each stands for a file, so their number sets the number of tasks.
    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes the token files to a new scratch folder and reads them back."""
    folder = new_folder(documents.sparkSession)
    return read_token_files(write_token_files(documents, tokenizer_path, folder))


def new_folder(spark: SparkSession) -> str:
    """A new folder for token files below the session's shared scratch folder, as a URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "token-ids"))
    filesystem = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    return re.sub("^file:/+", "file:///", filesystem.makeQualified(path).toString())
