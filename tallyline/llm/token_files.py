"""Token-id files: one compressed frame per document, sharing a trained dictionary.

Short documents compress badly on their own, so all frames use one Zstandard dictionary trained on
id arrays. Frames stand alone: the index of a file gives the place of each document's frame, and a
reader decompresses that frame only. A data file ``NAME.ids`` holds frames one after another; its
index ``NAME.index`` is an Arrow file with doc_id, offset and n_tokens, whose schema names the hash of
the dictionary that its frames need. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.tables import read_table, stored
from tallyline.session import work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ROWS_PER_FILE = 8192
#: The dictionary is trained on about this many documents, and on this many ids of each.
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_IDS = 2048
DICTIONARY_BYTES = 64 << 10
#: Bytes of words and ids that a process remembers, bytes of text encoded at once, and words in one text for the library.
REMEMBERED_BYTES = 64 << 20
TEXT_BYTES = 12 << 20
WORDS_PER_CALL = 5000


def _bytes_in(chars: str) -> np.ndarray:
    """For each byte, whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode()))


def _codes(first: int, last: int, test: Callable[[str], bool]) -> list[int]:
    """The UTF-8 bytes, as one number, of the characters in a range that pass a test."""
    return [int.from_bytes(chr(c).encode(), "big") for c in range(first, last + 1) if test(chr(c))]


SPACES = _bytes_in(" \t\n\r")
MARKS = _bytes_in(",.;:!?")
LETTERS = _bytes_in(string.ascii_letters)
WIDE_SPACES = _codes(0x80, 0x3000, str.isspace)
LATIN_LETTERS = _codes(0xC0, 0x24F, str.isalpha)


def _ends_a_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place in UTF-8 text is surely no white space."""
    solid = data[at - 1] > ord(" ")
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    pairs = data[at[wide] - 2].astype(np.int32) << 8 | data[at[wide] - 1]
    triples = data[np.maximum(at[wide] - 3, 0)].astype(np.int32) << 16 | pairs
    solid[wide] = ~(np.isin(pairs, WIDE_SPACES) | np.isin(triples, WIDE_SPACES))
    return solid


def _ends_in_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place in UTF-8 text is a Latin letter."""
    letter = LETTERS[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    letter[wide] = np.isin(data[at[wide] - 2].astype(np.int32) << 8 | data[at[wide] - 1], LATIN_LETTERS)
    return letter


def cut_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts without nulls into words that byte-level BPE encodes on their own; also the number of words before each text.

    Pre-tokenization always parts white space from a character before it, and a punctuation mark from a letter
    before it. White space stays at the front of the word that follows.
    """
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    low, high = int(bounds[0]), int(bounds[-1])
    if low == high:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffer, np.uint8)[low:high]
    spaces, marks = (np.flatnonzero(kind[data[1:]]) + 1 for kind in (SPACES, MARKS))
    starts = np.zeros(len(data) + 1, bool)
    starts[spaces[_ends_a_word(data, spaces)]] = True
    starts[marks[_ends_in_letter(data, marks)]] = True
    starts[bounds - low] = True
    places = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer((places + low).astype(np.int32)), buffer])
    return words, np.searchsorted(places, bounds - low)


class WordMemory:
    """A byte-level BPE tokenizer that encodes each different word once and remembers its ids.

    New words go to the library many at a time. Every token stands for a known number of bytes, which
    tells where the ids of each word end. Texts that hold one of the tokenizer's added tokens, which have
    ids of their own and rules for the white space around them, are left to the library whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = "|".join("".join(f"\\x{{{ord(c):x}}}" for c in content) for content in added)
        # Words from different texts may spell an added token when they stand side by side.
        self.plain = Tokenizer.from_str(json.dumps({**json.loads(tokenizer_json), "added_tokens": []}))
        vocabulary = self.plain.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: pa.StringArray) -> None:
        """Encode new words and remember their ids in the order of the words."""
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        # Words with white space in front only are encoded side by side, as they would stand in a text, others alone.
        alone = np.flatnonzero(~(SPACES[data[bounds[:-1]]] & _ends_a_word(data, bounds[1:]))).tolist()
        texts, at = [], 0
        for i in [*alone, len(words)]:
            texts += [data[bounds[j] : bounds[min(j + WORDS_PER_CALL, i)]] for j in range(at, i, WORDS_PER_CALL)]
            texts += [data[bounds[i] : bounds[i + 1]]] if i < len(words) else []
            at = i + 1
        found = self.plain.encode_batch_fast([t.tobytes().decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        word_ends, token_ends = bounds[1:] - bounds[0], np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] != len(ids) - 1 or not np.array_equal(token_ends[last], word_ends):
            raise ValueError("the tokenizer is no byte-level BPE that keeps every byte")
        self.ends = np.concatenate([self.ends, len(self.ids) + last + 1])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, words])

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Where different words stand in the memory, after learning the new ones."""
        found = pc.index_in(words, value_set=self.words)
        new, known = found.is_null(), len(self.words)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        if found.null_count:
            self.learn(words.filter(new))
            places[new.to_numpy(zero_copy_only=False)] = np.arange(known, len(self.words))
        return places

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Ids of whole texts (null: none) as little-endian unsigned 32-bit integers."""
        if self.words.nbytes + self.ids.nbytes >= REMEMBERED_BYTES:
            self.forget()
        texts = texts.cast(pa.string()).fill_null("")
        special = pc.match_substring_regex(texts, self.added).to_pylist() if self.added else [False] * len(texts)
        words, firsts = cut_words(texts)
        coded = words.dictionary_encode()
        places = self.places(coded.dictionary)
        starts, counts, order = self.ends[places], np.diff(self.ends)[places], coded.indices.to_numpy()
        for i, (first, end) in enumerate(zip(firsts.tolist(), firsts[1:].tolist())):
            if special[i]:
                found = self.tokenizer.encode_batch_fast([texts[i].as_py()], add_special_tokens=False)[0]
                yield np.array(found.ids, "<u4").tobytes()
                continue
            count = counts[order[first:end]]
            before = np.cumsum(count) - count
            ids = self.ids[np.repeat(starts[order[first:end]] - before, count) + np.arange(count.sum())]
            yield ids.astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def word_memory(tokenizer_json: str) -> WordMemory:
    """The tokenizer, kept with its memory for the tasks of one process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordMemory(tokenizer_json)


def document_ids(texts: pa.StringArray, tokenizer_json: str) -> Iterator[bytes]:
    """For each document, its ids (null: none) and the end id."""
    for ids in word_memory(tokenizer_json).encode(texts):
        yield ids + END_ID.to_bytes(4, "little")


def by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TEXT_BYTES``: short texts share the search for their words, long ones fit in memory."""
    waiting, size = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(start, end - start))
            size += waiting[-1].nbytes
            if size >= TEXT_BYTES:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def train_dictionary(documents: DataFrame, tokenizer_json: str) -> bytes:
    """Train the shared dictionary on a bounded number of documents picked by a hash of their ids.

    Returns no dictionary where there is too little text to train one.
    """
    share = min(1.0, DICTIONARY_DOCUMENTS / max(1, documents.count()))
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = document_ids(pc.utf8_slice_codeunits(batch.column("text"), 0, 8 * DICTIONARY_IDS), tokenizer_json)
            yield pa.RecordBatch.from_arrays([pa.array([i[: 4 * DICTIONARY_IDS] for i in ids], pa.binary())], ["ids"])

    samples = [bytes(r["ids"]) for r in picked.select("text").mapInArrow(encode, "ids binary").limit(2 * DICTIONARY_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(documents: DataFrame, target: str, tokenizer_json: str, dictionary: bytes) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order; return the list of files.

    Null ids come first; repeated ids are ordered by a hash of their texts. Each task writes one file
    under a name of its own attempt, and only files in the returned list count, so repeated or lost
    attempts do no harm. The list has file_no (in order), name and n_tokens.
    """
    files = max(1, -(-documents.count() // ROWS_PER_FILE))
    order = ["doc_id", "text_hash"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, root = fs.FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        doc_ids, offsets, counts, at = [], [], [], 0
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in by_text_size(batches):
                doc_ids.append(batch.column("doc_id"))
                for ids in document_ids(batch.column("text"), tokenizer_json):
                    frame = compressor.compress(ids)
                    out.write(frame)
                    offsets.append(at)
                    counts.append(len(ids) // 4)
                    at += len(frame)
        table = pa.table({
            "doc_id": pa.chunked_array(doc_ids, pa.int64()), "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64()),
        }).replace_schema_metadata({"dictionary": hashlib.sha256(dictionary).hexdigest()})
        with store.open_output_stream(f"{root}/{name}.index") as out, pa.ipc.new_file(out, table.schema) as index:
            index.write_table(table)
        yield pa.RecordBatch.from_pylist([{"file_no": task.partitionId(), "name": name, "n_tokens": sum(counts)}])

    ordered = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange(files, *order).sortWithinPartitions(*order)
    )
    return stored(ordered.select("doc_id", "text").mapInArrow(write, "file_no long, name string, n_tokens long"), "token-file-list")


def open_token_file(target: str, name: str, dictionary: bytes) -> tuple[pa.Table, Iterator[bytes]]:
    """The index of a file and, lazily, the ids of its documents in order."""
    store, root = fs.FileSystem.from_uri(target)
    index = pa.ipc.open_file(store.open_input_file(f"{root}/{name}.index")).read_all()
    if index.schema.metadata[b"dictionary"].decode() != hashlib.sha256(dictionary).hexdigest():
        raise ValueError(f"{name} was written with another dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def frames() -> Iterator[bytes]:
        with store.open_input_file(f"{root}/{name}.ids") as data:
            starts = index.column("offset").to_pylist()
            for start, end in zip(starts, [*starts[1:], data.size()]):
                yield decompressor.decompress(data.read_at(end - start, start))

    return index, frames()


def read_document(target: str, name: str, dictionary: bytes, row: int) -> np.ndarray:
    """The ids of one document, reading no other frame."""
    store, root = fs.FileSystem.from_uri(target)
    index = pa.ipc.open_file(store.open_input_file(f"{root}/{name}.index")).read_all()
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    with store.open_input_file(f"{root}/{name}.ids") as data:
        start = index.column("offset")[row].as_py()
        end = index.column("offset")[row + 1].as_py() if row + 1 < len(index) else data.size()
        return np.frombuffer(decompressor.decompress(data.read_at(end - start, start)), dtype="<u4")


def read_token_files(files: DataFrame, target: str, dictionary: bytes) -> DataFrame:
    """Read all listed files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch.column("name").to_pylist(), batch.column("first").to_pylist()):
                index, frames = open_token_file(target, name, dictionary)
                counts = index.column("n_tokens").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        index.column("doc_id").combine_chunks(), pa.array(first + np.cumsum(counts) - counts),
                        pa.array(counts), pa.array([zlib.crc32(ids) for ids in frames], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return placed.select("name", "first").repartition(max(1, files.count()), "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files in doc_id order and read the files back."""
    documents = read_table(spark, folder, "documents")
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()
    target = work_path(spark, "token-files")
    dictionary = train_dictionary(documents, tokenizer_json)
    return read_token_files(write_token_files(documents, target, tokenizer_json, dictionary), target, dictionary)
