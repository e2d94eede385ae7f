"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from documents import prose, table
from tokenizers import Tokenizer

from clickpath.llm import bpe

PARTS = [" ", "  ", "\n", "'", "s", "t", "re", "ll", "a", "th", "e", "in", "é", "ñ", "1", "23", "!", "...", " ", "　", "\U0001f600", "中", "_", "\t", "A", "<|endoftext|>", "ing", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


def test_ids_equal_the_librarys(library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(5000)]
    texts += ["", "I'll don't  x\n\n a's'ss 's  ", "a" * 3000, prose(1, 5000), "<|endo", "ftext|>"]
    own = bpe.vocabulary(bpe.vocabulary_path())
    ids = own.encode(pa.array(texts))
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == wanted
    assert own.decode(ids).to_pylist() == library.decode_batch(wanted, skip_special_tokens=False)


def test_bytes_that_are_no_text_are_replaced(library):
    ids = library.encode("😀", add_special_tokens=False).ids[:1]
    assert bpe.vocabulary(bpe.vocabulary_path()).decode(pa.array([ids, None, []], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids), "", ""]


def test_documents_keep_their_columns(spark):
    documents = table(spark, [None, "", "Hello there", "Hello there"], ids=["x"] * 4)
    rows = bpe.encoded_texts(documents, bpe.vocabulary_path()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 2, 2]
    assert rows[2].ids == "x" and "text" not in rows[2]
    assert bpe.encoded_texts(documents.where("false"), bpe.vocabulary_path()).count() == 0
