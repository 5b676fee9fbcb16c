"""SentencePiece BPE encoding and decoding of whole texts.

A text is encoded by backtracking instead of merging it from characters up. An Aho-Corasick
automaton finds all pieces in a stretch of text. The longest one that is compatible with the piece
before it is taken; where none fits, the position is marked as failed and the piece before it gives
way to a shorter one. Two pieces are compatible if merging their joined text gives the same two
pieces again. As every prefix has one encoding only, a failed position never has to be tried twice.

No piece of a BPE model spans the end of a word, so stretches from space to space are encoded on
their own and remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from tallyline.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words that a task remembers; the memory is emptied when it is full.
REMEMBERED = 300_000


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        kinds = {p.type or NORMAL for p in spec.pieces}
        if (
            spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError("only BPE models with byte fallback and without text normalisation are supported")
        self.pieces = [p.piece for p in spec.pieces]
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.end_id = next(i for i, p in enumerate(spec.pieces) if p.piece == spec.trainer_spec.eos_piece)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.surfaces = {}
        for i, p in enumerate(spec.pieces):
            surface = p.piece.replace(SPACE, " ")
            if p.type == BYTE:
                byte = int(p.piece[3:5], 16)
                surface = chr(byte) if byte < 0x80 else chr(0xDC00 + byte)  # joined again when the text is decoded
            elif p.type == CONTROL:
                surface = ""
            elif p.type == UNKNOWN:
                surface = spec.trainer_spec.unk_surface
            self.surfaces[str(i)] = surface
        self.compatible: dict[str, dict[str, bool]] = {}
        self.names = {piece: str(i) for piece, i in self.ids.items()}
        self.words: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by definition: merge the best-scored neighbours, leftmost first, to the end."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (score := self.scores.get(joined := parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (-score, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces (``left`` may be empty) stay as they are when their text is merged anew."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters that no piece has stand for themselves."""
        starts: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            starts[end + 1 - len(piece)].append(piece)  # shorter ones come first, as they end first
        taken: list[str] = []
        open_choices: list[int] = []
        at, failed, size, last = 0, 0, len(text), ""
        choice = -1
        while at < size:
            choices = starts[at]
            if not choices:
                choices.append(text[at])
            after = self.compatible.get(last)
            if after is None:
                after = self.compatible[last] = {}
            while -choice <= len(choices):
                piece = choices[choice]
                fits = after.get(piece)
                if fits is None:
                    fits = after[piece] = self.fits(last, piece)
                if fits and not (failed and failed >> (at + len(piece)) & 1):
                    taken.append(piece)
                    open_choices.append(choice)
                    at, last, choice = at + len(piece), piece, -1
                    break
                choice -= 1
            else:
                failed |= 1 << at
                at -= len(taken.pop())
                choice = open_choices.pop() - 1
                last = taken[-1] if taken else ""
        return taken

    def word_ids(self, word: str) -> str:
        """Decimal ids, joined by spaces, of a space followed by ``word``."""
        text = SPACE + word.replace(" ", SPACE)
        # All runs of spaces score the same, so position decides there and only merging gives the pieces.
        found = self.merge(text) if SPACE * 2 in text else self.split(text)
        names = self.names
        return " ".join([names.get(piece) or " ".join(str(self.byte_ids[b]) for b in piece.encode()) for piece in found])

    def encode(self, text: str) -> str:
        """Decimal ids of the whole text and the end id, joined by spaces."""
        if not text:
            return str(self.end_id)
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in re.findall(r" +[^ ]+| +$", f" {text}")]
        if len(self.words) >= REMEMBERED:
            self.words.clear()
            self.compatible.clear()
        known, ids = self.words, []
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self.word_ids(word)
            ids.append(found)
        ids.append(str(self.end_id))
        return " ".join(ids)

    def decode(self, ids: str) -> bytes:
        """UTF-8 text of decimal ids joined by spaces, without the space that encoding put before it."""
        text = "".join(map(self.surfaces.__getitem__, ids.split(" "))).encode("utf-8", "surrogateescape")
        return text[1:] if text.startswith(b" ") else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model file's content, kept for the tasks of one process."""
    return PieceCodec(model)


@contextmanager
def task_codec(model: bytes) -> Iterator[PieceCodec]:
    """The codec for one task, which leaves no remembered words to the process when it ends."""
    own = codec(model)
    try:
        yield own
    finally:
        own.words.clear()
        own.compatible.clear()


def with_piece_ids(documents: DataFrame, model: bytes) -> DataFrame:
    """One row per document: doc_id, ids (decimal, joined by spaces, the end id last), n_tokens and
    the text decoded from the ids. A null text counts as empty and has the end id only."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_codec(model) as own:
            for batch in batches:
                for row in range(0, batch.num_rows, 500):
                    part = batch.slice(row, 500)
                    ids = [own.encode(text or "") for text in part.column("text").to_pylist()]
                    texts = [own.decode(i).decode("utf-8", "replace") for i in ids]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(ids), pa.array([i.count(" ") + 1 for i in ids]), pa.array(texts)],
                        ["doc_id", "ids", "n_tokens", "decoded"],
                    )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids string, n_tokens long, decoded string")


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Like ``with_piece_ids``, with SHA-256 digests in place of ids and decoded text.

    The digests are taken where the ids are made, so ids and texts need not leave the task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_codec(model) as own:
            for batch in batches:
                counts, of_ids, of_texts = [], [], []
                for text in batch.column("text"):
                    ids = own.encode(text.as_py() or "")
                    counts.append(ids.count(" ") + 1)
                    of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                    of_texts.append(hashlib.sha256(own.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole document into piece ids and decode them again."""
    return piece_digests(read_table(spark, folder, "documents"), read_model())
