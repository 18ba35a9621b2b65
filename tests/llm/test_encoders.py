import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roadtoll.llm.encoders import load_byte_tokenizer, load_sentencepiece_tokenizer
from tests.llm.tokenizing import encode_byte_ids

FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\u2028",
    "a",
    "é",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=5))).map(
    "".join
)


@pytest.fixture(scope="module")
def plain(spark):
    return load_byte_tokenizer(spark).encoder()


@pytest.fixture(scope="module")
def prefixed(spark):
    return load_byte_tokenizer(spark, prefix=" ", special_tokens=False).encoder()


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_byte_level_ids_match_reference_tokenizer(plain, prefixed, text):
    assert plain.encode([text])[0].tolist() == encode_byte_ids(text)
    assert prefixed.encode([text])[0].tolist() == encode_byte_ids(
        " " + text, special_tokens=False
    )


def test_pre_tokenization_matches_reference_for_all_unicode_planes_with_letters(plain):
    # The apostrophe can only start a new pre-token after a letter or a number.
    text = "".join(
        f"{chr(codepoint)}'s" for codepoint in (*range(0xD800), *range(0xE000, 0x34000))
    )
    assert plain.encode([text])[0].tolist() == encode_byte_ids(text)


def test_encodes_very_long_runs_of_whitespace_or_letters(plain):
    for text in ("\n" * 1_200_001 + "x", "a" * 1_200_000):
        assert plain.encode([text])[0].tolist() == encode_byte_ids(text)


def test_supports_ids_out_of_merge_order_and_unreachable_tokens(spark, tmp_path):
    tokens = ["abc", "bc", "ab", *sorted(pre_tokenizers.ByteLevel.alphabet())]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    reference = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    path = tmp_path / "tokenizer.json"
    reference.save(str(path))
    texts = ["abc", "bcab abcabc"]
    encoded = load_byte_tokenizer(spark, str(path)).encoder().encode(texts)
    assert [ids.tolist() for ids in encoded] == [
        reference.encode(text).ids for text in texts
    ]


def test_sentencepiece_round_trips_text_with_leading_space(spark):
    encoder = load_sentencepiece_tokenizer(spark).encoder()
    text = "Two  words\n<s> 😀 \0"
    ids, empty_ids = encoder.encode([text, ""])
    assert b"".join(encoder.contents.take(ids).to_pylist()) == f" {text}".encode()
    assert (encoder.sizes[ids].sum(), len(empty_ids)) == (len(text.encode()) + 1, 0)
