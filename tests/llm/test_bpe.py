"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
import os
import subprocess
import sys
from itertools import batched, filterfalse
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from slopewise.llm.bpe import Decoder, Encoder, decode, encode
from slopewise.llm.vocabulary import Vocabulary, _newer_unicode_pattern
from tests.helpers import assert_rows
from tests.llm.helpers import get_executed_plan, generate_sentence, table

EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> </w> 's 'LL ΑΣ İ e\u0301 aa".split(),
    "\x1c",
    "\x85",
    "  ",
    "\n",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / request.param)
    vocabulary = Vocabulary(path)
    return SimpleNamespace(
        path=path,
        library=Tokenizer.from_file(path),
        encoder=Encoder(vocabulary),
        decoder=Decoder(vocabulary),
    )


def round_trip_with_library(codec, texts):
    ids = [
        encoding.ids
        for encoding in codec.library.encode_batch(texts, add_special_tokens=False)
    ]
    return ids, codec.library.decode_batch(ids, skip_special_tokens=False)


def assert_matches_library(codec, texts):
    ids = codec.encoder.ids(texts)
    results = zip(ids.to_pylist(), codec.decoder.texts(ids).to_pylist())
    assert not [
        text
        for text, actual, expected in zip(
            texts, results, zip(*round_trip_with_library(codec, texts))
        )
        if actual != expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text() | st.text("aehnrt.!")
        ).map("".join),
        min_size=1,
    )
)
def test_matches_library_on_arbitrary_text(codec, texts):
    assert_matches_library(codec, texts)


def test_matches_library_on_unicode_characters(codec):
    characters = [
        chr(code)
        for code in range(min(sys.maxunicode, 0x1FFFF))
        if not 0xD800 <= code <= 0xDFFF
    ]
    older_unicode_chars = list(filterfalse(_newer_unicode_pattern().match, characters))
    groups = [*batched(older_unicode_chars, 8), *batched(characters[::7], 8)]
    assert_matches_library(
        codec,
        [" ".join(f"a{char}\u0323.{char}1" for char in group) for group in groups],
    )


def test_matches_library_on_all_tokens_and_repeated_characters(codec):
    tokens = [
        token.removesuffix("</w>").replace("Ġ", " ")
        for token in sorted(codec.library.get_vocab())
    ]
    assert_matches_library(
        codec, [f"{left}\n{left}{right}" for left, right in zip(tokens, tokens[::-1])]
    )
    assert_matches_library(
        codec, [char * length for char in "a.o-!😂" for length in range(1, 150)]
    )


def test_encodes_and_decodes_edge_case_rows(spark, codec):
    texts = [
        None,
        "",
        " \n",
        "Hello, World's end<|endoftext|>",
        generate_sentence(60_000, 1),
        "ha" * 100_000,
        "same",
        "same",
    ]
    doc_ids = [0, 1, 2, 3, 4, None, 6, 6]
    df = table(spark, zip(doc_ids, texts))
    ids, decoded = round_trip_with_library(codec, [text or "" for text in texts])
    assert_rows(encode(df, codec.path, with_decoded=True), zip(doc_ids, ids, decoded))
    assert_rows(decode(encode(df, codec.path), codec.path), zip(doc_ids, decoded))


def test_decoding_skips_unknown_ids_and_replaces_invalid_bytes(spark, codec):
    df = table(
        spark,
        [(1, None), (2, [500, None, -1, 10**6, 158, 501])],
        "doc_id long, ids array<int>",
    )
    assert_rows(
        decode(df, codec.path), [(1, ""), (2, codec.library.decode([500, 158, 501]))]
    )


def test_handles_empty_input_and_encodes_without_shuffle(spark, codec):
    assert decode(encode(table(spark, []), codec.path), codec.path).count() == 0
    assert "Exchange" not in get_executed_plan(
        encode(spark.range(9).selectExpr("id AS doc_id", "'x' AS text"), codec.path)
    )


def test_codec_unpickles_without_slopewise_installed(codec, tmp_path):
    script = "import pickle, sys; sys.modules['slopewise'] = None; pickle.load(sys.stdin.buffer)[0].ids(['Hello 😀'])"
    payload = cloudpickle.dumps((codec.encoder, codec.decoder))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_rejects_unsupported_tokenizer_config(codec, tmp_path):
    config = json.loads(Path(codec.path).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(tmp_path / "other.json")
