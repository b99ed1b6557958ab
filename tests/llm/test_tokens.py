"""Token counts and pieces equal those of the tokenizer libraries."""

import os

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routecast.llm.piece_encoding import encode_pieces, original_spans, piece_bytes, plain_prefix
from routecast.llm.token_counts import count_tokens, safe_pieces

TEXTS = [
    None, "", " ", "\n\n", "It's  a test, isn't it?\tYes 123 ", "é漢字🙂ß", "a<|endoftext|>b", "▁x", "word " * 30_000, "x" * 5_000,
    "tab\there  two spaces line", "It's  a test, isn't it?\tYes 123 ",
]


def test_counts_equal_the_library(make_docs, tokenizer_dir):
    definition = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(definition)
    docs = make_docs(list(enumerate(TEXTS)))
    for options in ({}, {"batch_bytes": 10, "piece_chars": 7}):
        count = count_tokens(docs.text, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, definition, **options)
        got = {r.doc_id: r.n for r in docs.select("doc_id", count.alias("n")).collect()}
        assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_endless_runs_of_one_character(make_docs, tokenizer_dir):
    definition = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(definition)
    texts = ["a" + " " * 2_000_000 + "b c", "\n" * 2_000_000, "\t \n" * 9_000 + "end", "word " * 20_000 + " " * 60_000 + "word " * 20_000]
    docs = make_docs(list(enumerate(texts)))
    count = count_tokens(docs.text, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, definition)
    got = {r.doc_id: r.n for r in docs.select("doc_id", count.alias("n")).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


@given(st.text(alphabet="ab \n\t.é"), st.integers(1, 5))
def test_pieces_of_long_texts_join_to_the_text(text, size):
    assert "".join(safe_pieces(text, size)) == text


def test_ids_and_decoded_texts_equal_the_library(make_docs, tokenizer_dir):
    model_file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = make_docs(list(enumerate(TEXTS)))
    rows = docs.select("doc_id", encode_pieces(docs.text, model_file, chunk=5).alias("p")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.p.ids, "<u4").tolist() == ids
        assert r.p.decoded == library.decode(ids)
        assert len(r.p.starts) == len(r.p.ends) == len(ids)
    empty = make_docs([])
    assert empty.select(encode_pieces(empty.text, model_file)).count() == 0


LETTERS = st.text(alphabet="a the\n\té漢🙂▁ßﬁ", max_size=20)


@settings(max_examples=300, deadline=None)
@given(LETTERS)
def test_spans_tile_the_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        definition = file.read()
    model = test_spans_tile_the_text.__dict__.setdefault("model", sentencepiece.SentencePieceProcessor(model_proto=definition))
    sizes = test_spans_tile_the_text.__dict__.setdefault("sizes", piece_bytes(model))
    raw, ids = text.encode(), np.array(model.encode(text, add_bos=True, add_eos=True))
    starts, ends = original_spans(model, raw, ids, sizes, plain_prefix(definition))
    # The general way over the library's own record of places gives the same spans.
    again = original_spans(model, raw, ids, sizes, None)
    assert np.array_equal(starts, again[0]) and np.array_equal(ends, again[1])
    spans = sorted(set(zip(starts.tolist(), ends.tolist())))
    assert b"".join(raw[a:b] for a, b in spans) == raw
    for i, a, b in zip(ids.tolist(), starts, ends):
        if sizes[i] > 1 and a < b:
            assert model.id_to_piece(i).replace("▁", " ").endswith(raw[a:b].decode().replace("▁", " "))
