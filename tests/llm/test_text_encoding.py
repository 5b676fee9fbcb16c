"""Piece ids and token files against the libraries they must agree with."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tallyline.llm import piece_codec, token_files
from tallyline.session import work_path


def test_pieces_equal_the_library(make_documents, odd_texts, tokenizer_dir):
    model = piece_codec.read_model(tokenizer_dir)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_codec.with_piece_ids(make_documents(list(enumerate(odd_texts))), model).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        want = library.encode(odd_texts[r.doc_id] or "")
        assert r.ids == " ".join(map(str, [*want, 2])) and r.n_tokens == len(want) + 1
        assert r.decoded == library.decode(want)


def test_token_files_read_back_in_order(make_documents, odd_texts, tokenizer_dir):
    definition = (Path(tokenizer_dir) / token_files.TOKENIZER_FILE).read_text()
    library = Tokenizer.from_str(definition)
    texts = [*odd_texts, "a<|endoftext|>b", " <|endoftext|> <|endoftext|>  two words <|endoftext", "<|endoftext|>"]
    docs = make_documents([(100 - i, t) for i, t in enumerate(texts)] + [(None, "no id")])
    target = work_path(docs.sparkSession, "token-file-test")
    dictionary = token_files.train_dictionary(docs, definition)
    files = token_files.write_token_files(docs, target, definition, dictionary)
    rows = token_files.read_token_files(files, target, dictionary).orderBy("start").collect()
    start = 0
    for r, (doc_id, text) in zip(rows, [(None, "no id"), *sorted((100 - i, t) for i, t in enumerate(texts))], strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    name = files.first()["name"]
    assert token_files.read_document(target, name, dictionary, 0).tolist() == [*library.encode("no id").ids, 0]


def library_ids(library: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def remembered_ids(memory: token_files.WordMemory, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, "<u4").tolist() for ids in memory.encode(pa.array(texts, pa.string()))]


def test_words_are_cut_where_the_library_cuts(tokenizer_dir):
    definition = (Path(tokenizer_dir) / token_files.TOKENIZER_FILE).read_text()
    chars = [chr(c) for c in [*range(0x3100), *range(0xAC00, 0xAD00), *range(0x1F600, 0x1F640)]]
    texts = [text for c in chars for text in (f"a{c} b{c}, {c}\nc{c}", f"{c}  {c}.{c}", f" {c}")]
    assert remembered_ids(token_files.WordMemory(definition), texts) == library_ids(Tokenizer.from_str(definition), texts)


def test_words_side_by_side_spell_no_added_token(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(Path(tokenizer_dir) / token_files.TOKENIZER_FILE))
    tokenizer.add_tokens(["<a b>"])
    texts = ["x <a", "x b>", "x <a b> <a"]
    assert remembered_ids(token_files.WordMemory(tokenizer.to_str()), texts) == library_ids(tokenizer, texts)


def test_different_words_go_to_the_library_once_and_together(tokenizer_dir):
    memory = token_files.WordMemory((Path(tokenizer_dir) / token_files.TOKENIZER_FILE).read_text())
    library, calls = memory.plain, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            calls.append(texts)
            return library.encode_batch_fast(texts, **options)

    memory.plain = Recorder()
    texts = [" one two, three", " two three one."] * 500
    assert remembered_ids(memory, texts) == library_ids(library, texts)
    assert remembered_ids(memory, texts[::-1]) == library_ids(library, texts[::-1])
    assert len(calls) == 1 and sorted("".join(calls[0])) == sorted(" one two three,.")
