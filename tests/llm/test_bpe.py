from __future__ import annotations

import subprocess
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from cardwatch.llm.bpe import BytePairCodec
from cardwatch.llm.bpe_automaton import TokenAutomaton
from cardwatch.llm.jobs import BPE_FILE, get_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(get_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BPE_FILE)))


@st.composite
def merge_lists(draw):
    tokens, merges = [b"a", b"b"], []
    for _ in range(draw(st.integers(0, 14))):
        left = draw(st.sampled_from(tokens))
        right = draw(st.sampled_from(tokens))
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def apply_merges_in_order(word, merges):
    tokens = [bytes([value]) for value in word]
    for left, right in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
    return tokens


@settings(deadline=None, derandomize=True, database=None)
@given(merge_lists())
def test_automaton_paths_match_sequential_merges(merges):
    automaton = TokenAutomaton.compile(merges)
    words = [
        bytes(word) for size in (0, 1, 5, 8) for word in product(b"ab", repeat=size)
    ]
    words.insert(9, b"".join(words))
    tokens, offsets = automaton.paths(pa.array(words))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [
            automaton.labels[n] for n in tokens[start:end]
        ] == apply_merges_in_order(word, merges)


def test_pre_tokenization_of_short_texts_matches_tokenizers_library(codec, library):
    texts = [
        "".join(text) for size in range(6) for text in product("'sle1! \n", repeat=size)
    ]
    words, counts = codec.splitter.split(pa.array(texts))
    expected = [library.pre_tokenizer.pre_tokenize_str(text) for text in texts]
    assert list(counts) == [len(splits) for splits in expected]
    assert [len(word) for word in words.to_pylist()] == [
        len(w) for splits in expected for w, _ in splits
    ]


def test_encoding_matches_tokenizers_library_and_round_trips(spark, codec, library):
    code_points = (
        code for code in range(0, sys.maxunicode, 3) if not 0xD800 <= code < 0xE000
    )
    characters = [
        chr(code) for code in code_points if code < 0x40000 or code % 1000 == 0
    ]
    texts = [
        *(text for _, text in make_edge_case_rows()),
        *(
            "".join(f"{c}'s {c}" for c in characters[i : i + 500])
            for i in range(0, 88_000, 500)
        ),
        " ".join(library.decode([token]) for token in range(library.get_vocab_size())),
        "It's  I'LL\n\n  we've\t \r\n",
        "<|endoftext|>",
        " a <|endoftext|><|endoftext|> b<|endoftext",
        "=" * 1001 + " " * 77 + "0" * 501,
    ]
    encoded = documents(spark, enumerate(texts)).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = encoded.withColumn("decoded", codec.decode("ids")).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_tolerates_malformed_id_lists(spark, codec, library):
    partial_char_ids = library.encode("\U0001f600").ids[:1]
    id_lists = [None, [], [None, 64, -1, 10**6], partial_char_ids]
    decoded = make_df(spark, "ids ARRAY<INT>", zip(id_lists)).select(
        codec.decode("ids")
    )
    expected = ["", "", "a", library.decode(partial_char_ids)]
    assert [text for (text,) in decoded.collect()] == expected


def test_codec_unpickles_without_package_installed(codec, tmp_path):
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=cloudpickle.dumps(codec), cwd=tmp_path, check=True)


def test_rejects_non_byte_level_tokenizer_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="out of order"):
        TokenAutomaton.compile([(b"ab", b"c"), (b"a", b"b")])
