"""Native tokenizer backends for the operators that work on token ids.

Tokenizer files are read on the driver and broadcast, so executors need no local copy. Each worker
builds its encoder once and caches it in the broadcast value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from roadtoll.llm import bpe

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Match whitespace in chunks so that long runs stay within the regex engine's backtracking limit.
_PRETOKENIZE_PATTERN = bpe.PRETOKENIZE_PATTERN.replace(
    "[{S}]+(?!", "(?:[{S}]{{256}}(?=[{S}]{{2}}))*[{S}]+(?!"
)


@dataclass(frozen=True)
class Encoder:
    """``encode`` returns an array of token ids per text. ``contents`` maps each id to its bytes."""

    encode: Callable[[Sequence[str]], list[np.ndarray]]
    contents: pa.LargeBinaryArray

    @cached_property
    def sizes(self) -> np.ndarray:
        return pc.binary_length(self.contents).to_numpy()


@dataclass(frozen=True)
class Tokenizer:
    """A lightweight, serializable handle that lazily builds an ``Encoder`` on each worker."""

    shared: Broadcast
    build: Callable[..., Encoder]

    def encoder(self) -> Encoder:
        settings = self.shared.value
        if "encoder" not in settings:
            settings["encoder"] = self.build(**settings)
        return settings["encoder"]


def load_byte_tokenizer(
    spark: SparkSession,
    path: str | None = None,
    prefix: str = "",
    special_tokens: bool = True,
) -> Tokenizer:
    """A byte-level BPE ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    It gives the ids of the ``tokenizers`` library for ``prefix`` and the text, and adds none. A
    special token that is spelled out in a text gets its id, unless ``special_tokens`` is off.
    """
    vocabulary = bpe.read_vocabulary(
        path or bpe.get_tokenizer_path(bpe.DEFAULT_VOCABULARY)
    )
    codec = bpe.Codec(**vocabulary)
    tokens = vocabulary["tokens"].to_pylist()
    # Once unreachable tokens are excluded, merging by the rank of the merged token is equivalent
    # to merging by the rank of the pair.
    reachable_ids = (
        i for i, token in enumerate(tokens) if len(token) == 1 or codec.made_by[i] >= 0
    )
    settings = {
        "ranked_ids": np.array(sorted(reachable_ids, key=codec.made_by.__getitem__)),
        "contents": codec.contents.cast(pa.large_binary()),
        "special": vocabulary["special"] if special_tokens else {},
        "classes": vocabulary["classes"],
        "prefix": prefix,
    }
    return Tokenizer(spark.sparkContext.broadcast(settings), _build_byte_encoder)


def load_sentencepiece_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Tokenizer:
    """Load a SentencePiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Special tokens are neither added nor recognised. Most models prepend a space to the text.
    """
    model = Path(
        path or bpe.get_tokenizer_path(DEFAULT_SENTENCEPIECE_MODEL)
    ).read_bytes()
    return Tokenizer(
        spark.sparkContext.broadcast({"model": model}), _build_sentencepiece_encoder
    )


def _build_byte_encoder(
    ranked_ids: np.ndarray,
    contents: pa.Array,
    special: dict,
    classes: dict,
    prefix: str,
) -> Encoder:
    char_classes = {
        name: "".join(rf"\x{{{start:x}}}-\x{{{end - 1:x}}}" for start, end in ranges)
        for name, ranges in classes.items()
    }
    ranked_tokens = contents.take(ranked_ids).to_pylist()
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZE_PATTERN.format(**char_classes),
        mergeable_ranks={token: rank for rank, token in enumerate(ranked_tokens)},
        special_tokens={
            token: rank for rank, token in enumerate(special, len(ranked_tokens))
        },
    )
    rank_to_id = np.array([*ranked_ids, *special.values()], np.int32)

    def encode_to_ranks(text: str) -> np.ndarray:
        if special:
            return encoding.encode_to_numpy(text, allowed_special="all")
        ranks = encoding.encode_ordinary(text)
        return np.fromiter(ranks, np.int64, len(ranks))

    return Encoder(
        lambda texts: [rank_to_id.take(encode_to_ranks(prefix + t)) for t in texts],
        contents,
    )


def _build_sentencepiece_encoder(model: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SENTENCEPIECE_SPACE, " ").encode()

    def encode(texts: Sequence[str]) -> list[np.ndarray]:
        return processor.encode(list(texts), num_threads=1, return_type="numpy")

    return Encoder(
        encode, pa.array(map(piece_to_bytes, range(len(processor))), pa.large_binary())
    )
