"""Tests for byte-level BPE: IDs against tiktoken, offsets against Hugging Face, and round trips."""

import base64
import json
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm import byte_bpe, queries
from tests.llm.corpora import documents, sha256, table
from tests.support import collect_sorted_rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_vocabulary_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def ranks() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        get_vocabulary_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=mergeable_ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def hash_token_offsets(tokenizer: Tokenizer, text: str | None) -> str:
    offsets = tokenizer.encode(text or "").offsets
    return sha256(b"".join(struct.pack("<2I", *span) for span in offsets))


def make_edge_case_texts() -> dict:
    rng = random.Random(3)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [
        *whitespace,
        *"   \n\n'.\0éЖ字😀7",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    return dict(
        enumerate(
            [*texts, None, "", "a" * 5000, " " * 3000 + "x", "two words " * 200_000]
        )
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    texts = make_edge_case_texts()
    characters = (chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000)
    texts[-1] = "".join(f"{character}'s " for character in characters)
    decoded = collect_sorted_rows(
        byte_bpe.decode(byte_bpe.encode(documents(spark, texts)))
    )
    expected_texts = sorted((doc_id, text or "") for doc_id, text in texts.items())
    assert decoded == [
        (i, ranks.encode_ordinary(text), text.encode(), text)
        for i, text in expected_texts
    ]


def test_offsets_match_huggingface_tokenizer(spark, tokenizer):
    texts = {
        i: text for i, text in make_edge_case_texts().items() if len(text or "") < 1000
    }
    for doc_id, _, starts, ends in collect_sorted_rows(
        byte_bpe.encode(documents(spark, texts), offsets=True)
    ):
        assert (
            list(zip(starts, ends, strict=True))
            == tokenizer.encode(texts[doc_id] or "").offsets
        )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, ranks):
    token_ids = ranks.encode_ordinary("a😀")
    rows = [
        (1, token_ids),
        (2, token_ids[:-1]),
        (3, [token_ids[0], -1, 10**6, None]),
        (4, None),
    ]
    rows += [(None, token_ids), (1, token_ids)]
    decoded_df = byte_bpe.decode(table(spark, "doc_id long, ids array<int>", rows))
    texts = [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")]
    assert texts == ["a😀", "a😀", "a\ufffd", "a" + "\ufffd" * 3, "", "a😀"]
    assert collect_sorted_rows(decoded_df.filter("doc_id = 2"), "bytes") == [
        (ranks.decode_bytes(token_ids[:-1]),)
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: " "}])
def test_handles_empty_null_and_blank_input(spark, texts):
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), offsets=True))
    assert collect_sorted_rows(decoded_df, "text") == [
        (text or "",) for text in texts.values()
    ]


def test_encode_with_verify_preserves_requested_key_columns(spark, ranks):
    rows = [(1, 7, "a😀 b"), (1, 8, ""), (None, 9, None)]
    docs = table(spark, "doc_id long, turn int, text string", rows)
    expected = [
        (turn, ranks.encode_ordinary(text or ""), True) for _, turn, text in rows
    ]
    assert (
        collect_sorted_rows(byte_bpe.encode(docs, verify=True, keys=["turn"]))
        == expected
    )


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    tokenizer_config = json.loads(
        get_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    tokenizer_config["model"] |= {"vocab": {"a": 0, "b": 1}, "merges": []}
    (tmp_path / "two_letters.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="lacks a token"):
        byte_bpe.encode(
            documents(spark, {1: "abc"}), str(tmp_path / "two_letters.json")
        )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.encode(
            documents(spark, {}), str(get_vocabulary_path("word_bpe_49k.json"))
        )


def test_report_digests_match_tiktoken(
    spark, ranks, tokenizer, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = ranks.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = sha256(packed_ids), sha256(text), hash_token_offsets(tokenizer, text)
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected


def test_report_offset_digests_match_for_edge_case_texts(spark, tokenizer, tmp_path):
    texts = make_edge_case_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.token_digests(spark, str(tmp_path))
    expected = [
        (doc_id, hash_token_offsets(tokenizer, text)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(report_df, "doc_id", "offsets_sha256") == expected
