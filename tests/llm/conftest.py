"""Small made-up documents with odd rows, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, entry string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang); score and entry clash with operators' own names."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, None, None, 1.0, "x") for r in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\nline", "▁low▁ line", "naïve café – “quoted”…", "日本語 テキスト", "𓀀 x",
            "<s>tag</s> <unk>", "12 345 !?", "it's we'll", "\x00nul", "x" * 5000, " " * 70, "word " * 3000]
