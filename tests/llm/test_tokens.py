"""Token encoding, packing, token files and token counts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.huffman import Codebook, code_lengths
from strata.llm.packing import best_fit, pack_documents
from strata.llm.token_counts import count_in_sections, section_token_counts
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.tokens import encoder, tokenizer_file

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
LIBRARY = {name: Tokenizer.from_file(tokenizer_file(name)) for name in NAMES}
PIECES = ["a", "The", "word", "é", "ß", "İ", "Σ", "́", " ", "  ", "\n", "\r\n", "\t", "\x1c", " ", ".", ",", "'s", "'ll", "12",
          "_", "!", "-", "<|endoftext|>", "日本"]


def _ids(name, text):
    return LIBRARY[name].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join) | st.text(max_size=12), st.sampled_from(NAMES))
def test_cached_encoding_equals_the_library(text, name):
    assert np.frombuffer(encoder(tokenizer_file(name)).encode(text), "<u4").tolist() == _ids(name, text)


def test_packing_keeps_all_ids_and_fills_sequences(odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer_file(NAMES[1]), end_id=0, most_tokens=512).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.start)):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, text in {r.doc_id: r.text for r in odd_docs.where("doc_id <> 5 OR doc_id IS NULL").collect()}.items():
        assert texts[doc_id] == _ids(NAMES[1], text) + [0]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and len(filled) <= sum(filled.values()) / 512 + 2
    assert pack_documents(no_docs, tokenizer_file(NAMES[1])).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    sizes = np.sort(np.random.default_rng(0).integers(1, 100, 700))[::-1].astype(float)
    demands, most = np.column_stack([sizes, np.ones_like(sizes), sizes ** 2]), np.array([100.0, 4.0, 6000.0])
    demands[:, 2] = np.minimum(demands[:, 2], 6000)
    bins = best_fit(demands, most, np.array([1.0, 0.5, 0.5]), rule)
    for column in range(3):
        assert (np.bincount(bins, demands[:, column]) <= most[column] + 1e-6).all()


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2 ** i for i in range(25)])
    lengths = code_lengths(counts, 8)
    assert lengths.max() == 8 and (2.0 ** -lengths.astype(float)).sum() == 1


@pytest.mark.parametrize("symbols, count", [(1, 1), (1, 5000), (3, 4097), (40000, 90000)])
def test_codebook_round_trip(symbols, count):
    ids = np.random.default_rng(2).zipf(1.2, count) % symbols
    codebook = Codebook.from_counts(*np.unique(ids, return_counts=True))
    data, offsets = codebook.encode(ids, 100)
    assert (codebook.decode(data, count, offsets, 100) == ids).all()


def test_token_files_round_trip(odd_docs, no_docs):
    found = read_token_files(write_token_files(odd_docs, tokenizer_file(NAMES[0]), end_id=2)).orderBy("start").collect()
    position = 0
    for r, row in zip(found, odd_docs.orderBy("doc_id", "text").collect(), strict=True):
        ids = _ids(NAMES[0], row.text) + [2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (row.doc_id, position, len(ids), ids)
        position += len(ids)
    assert read_token_files(write_token_files(no_docs, tokenizer_file(NAMES[0]), end_id=2)).count() == 0


@pytest.mark.parametrize("name", NAMES)
def test_section_counts_add_up(odd_docs, no_docs, name):
    counts = section_token_counts(odd_docs, tokenizer_file(name)).where("doc_id <> 5").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("chars"))
    found = {r.doc_id: (r.n, r.chars) for r in counts.collect()}
    for r in odd_docs.where("doc_id <> 5").collect():
        assert found[r.doc_id] == (len(_ids(name, r.text)), len(r.text or ""))
    assert section_token_counts(no_docs, tokenizer_file(name)).count() == 0


@pytest.mark.parametrize("rule, counts", [("first", [2, 0, 1]), ("last", [1, 0, 2]), ("most", [1, 1, 1])])
def test_boundary_rule(rule, counts):
    starts, ends = np.array([0, 3, 9]), np.array([3, 9, 12])
    assert count_in_sections(starts, ends, np.array([0, 4, 8]), rule).tolist() == counts
