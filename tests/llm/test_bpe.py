import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from auditcast.llm import bpe, jobs, token_cache
from auditcast.llm.token_cache import resolve_tokenizer_path
from auditcast.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column, write_corpus
from tests.support import load

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "the",
    "aaa",
    "É",
    "7",
    "²",
    "😀",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def model(path):
    return bpe.BytePairModel(path)


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_encoding_matches_library(library, model, texts):
    expected = [
        packed(encoded.ids)
        for encoded in library.encode_batch(texts, add_special_tokens=False)
    ]
    actual = model.encode(pa.array(texts))
    assert actual.to_pylist() == expected and model.decode(actual).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_library_and_round_trips(library, model, texts):
    assert_encoding_matches_library(library, model, texts)


def test_tokenization_matches_library_across_unicode_code_points(library, model):
    chars = [
        chr(code)
        for code in range(0, min(sys.maxunicode, 0x34000), 7)
        if not 0xD800 <= code < 0xE000
    ]
    assert_encoding_matches_library(
        library, model, [f"a{char}'s 1{char}  {char}!" for char in chars]
    )


def test_encodes_very_long_words_in_reasonable_time(library, model):
    assert_encoding_matches_library(
        library, model, ["a" * 100_001, "thing" * 20_000, " " * 50_000 + "x"]
    )


def test_full_cache_does_not_change_token_ids(library, model, small_dir, monkeypatch):
    monkeypatch.setattr(token_cache, "CACHE_BYTES", 5000)
    for text in load(small_dir, "documents").text[:20]:
        assert_encoding_matches_library(library, model, [text])


def test_decoding_unknown_ids_and_invalid_utf8_matches_library(spark, library, path):
    rows = [
        [],
        [50256, 60000, 13],
        *np.random.default_rng(0).integers(90, 300, (50, 6)).tolist(),
    ]
    df = create_small_df(
        spark, [(packed(ids),) for ids in rows] + [(None,)], "ids binary"
    )
    actual = [row[0] for row in df.select(bpe.decode("ids", path)).collect()]
    assert actual == [*library.decode_batch(rows, skip_special_tokens=False), ""]


def test_edge_case_texts_round_trip(spark, path):
    assert evaluate_column(
        spark, EDGE_CASE_TEXTS, bpe.decode(bpe.encode("text", path), path)
    ) == [t or "" for t in EDGE_CASE_TEXTS]


def test_round_trip_job_returns_digests_for_every_row(spark, library, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    actual = jobs.token_round_trip(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairModel(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
