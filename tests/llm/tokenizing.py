"""Reference tokenizers: the public models loaded with their upstream libraries."""

from functools import cache

import sentencepiece
from tokenizers import Tokenizer

from roadtoll.llm import bpe, encoders


@cache
def byte_library(special_tokens: bool = True) -> Tokenizer:
    tokenizer = Tokenizer.from_file(bpe.get_tokenizer_path(bpe.DEFAULT_VOCABULARY))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@cache
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        bpe.get_tokenizer_path(encoders.DEFAULT_SENTENCEPIECE_MODEL)
    )


def encode_byte_ids(text: str | None, special_tokens: bool = True) -> list[int]:
    return byte_library(special_tokens).encode(text or "", add_special_tokens=False).ids
