"""Byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, NCMA 2023). Each prefix therefore has exactly
one valid last token: of the Aho-Corasick matches that end there, the one that is compatible with
the preceding token. Merges are never replayed.
"""

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from roadtoll.llm.arrays import bounded_slices, sizes_to_offsets
from roadtoll.llm.batches import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    map_texts_to_struct,
    with_struct_fields,
)
from roadtoll.llm.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenizer pattern, which splits text into pieces that are encoded independently.
# L, N and S are placeholders for letters, numbers and whitespace.
PRETOKENIZE_PATTERN = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
BASIC_PLANE_END, UNICODE_END = 0x10000, 0x110000
# Vocabulary files store these bytes unchanged and map the rest to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Per-worker cache limits for token ids of short pieces (45 MB) and pair compatibility results (8 MB).
MAX_CACHE_ENTRIES = 300_000
MAX_CACHE_KEY_LENGTH = 40
PAIR_SLOTS = 1_000_003
# Sentinel rank for a pair that is never merged.
NO_MERGE_RANK = 2**30 - 1


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a byte-level BPE ``tokenizer.json`` on this machine and send it to the executors.

    The default is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Truncation,
    padding and post-processing are ignored. Settings that would change the ids are refused.
    """
    return spark.sparkContext.broadcast(
        read_vocabulary(path or get_tokenizer_path(DEFAULT_VOCABULARY))
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(
    docs: DataFrame,
    vocabulary: Broadcast,
    text_col: str = "text",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens`` columns.

    No special tokens are inserted, but any that appear literally in a text are mapped to their ids.
    The ids are an array or, if ``packed``, a binary of little-endian 32-bit integers. Set
    ``decoded_col`` to also add the decoded text, avoiding the second Python worker that
    ``decode_tokens`` would need.

    Null and empty texts produce no tokens, and texts are never truncated. All rows are preserved,
    and input columns with the same names as the output columns are replaced.
    """
    ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"

    def encode(texts: Texts) -> dict:
        codec = _get_cached_codec(vocabulary)
        encoded = list(map(codec.encode, texts.decoded()))
        counts = [len(ids) for ids in encoded]
        id_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), np.concatenate(encoded)
        )
        token_ids = (
            [ids.astype("<u4").tobytes() for ids in encoded] if packed else id_lists
        )
        decoded = {decoded_col: codec.decode(id_lists)} if decoded_col else {}
        return {"token_ids": token_ids, "n_tokens": counts, **decoded}

    if decoded_col:
        ddl += f", `{decoded_col}` string"
    return with_struct_fields(docs, map_texts_to_struct(encode, text_col, ddl))


def decode_tokens(
    docs: DataFrame,
    vocabulary: Broadcast,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into a text column, including special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = bounded_slices(counts, CHUNK_BYTES, CHUNK_ROWS)
        return pa.concat_arrays(
            [
                _get_cached_codec(vocabulary).decode(id_lists[row_slice])
                for row_slice in chunks
            ]
        )

    return docs.withColumn(output_col, F.arrow_udf(decode, "string")(ids_col))


def read_vocabulary(path: str) -> dict:
    """Parse a tokenizer file into ``Codec`` arguments. Tokens are indexed by id, one character per byte."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_tokenizer_config(config)
    unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    unicode_to_byte = {
        0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
    }
    token_to_id = config["model"]["vocab"]
    merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
    id_to_token = {
        token_id: token.translate(unicode_to_byte)
        for token, token_id in token_to_id.items()
    }
    if not set(map(chr, range(256))) <= set(id_to_token.values()):
        raise ValueError("The vocabulary must have a token for every byte.")
    return {
        "tokens": pa.array(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
        ),
        "merges": np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        ),
        "special": {token["content"]: token["id"] for token in config["added_tokens"]},
        "classes": _get_class_ranges(),
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _get_class_ranges() -> dict[str, list[tuple[int, int]]]:
    """Return the half-open code point ranges of each character class."""
    code_points = np.arange(UNICODE_END, dtype="<u4").tobytes()
    all_chars = code_points.decode("utf-32-le", errors="surrogatepass")
    supported_chars = all_chars.translate(
        dict.fromkeys(map(ord, _find_unsupported_characters(all_chars)), "?")
    )
    return {
        name: [match.span() for match in regex.finditer(f"{pattern}+", supported_chars)]
        for name, pattern in CHARACTER_CLASSES.items()
    }


def _find_unsupported_characters(characters: str) -> str:
    """Return letters and numbers from Unicode versions that ``regex`` supports but ``tokenizers`` does not.

    They must be split like punctuation to produce the same ids as ``tokenizers``.
    """
    alphanumeric = "".join(regex.findall(r"[\p{L}\p{N}]+", characters))
    unassigned = "".join(
        char for char in alphanumeric if unicodedata.category(char) == "Cn"
    )
    splitter = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed")
    return "".join(piece for piece, _ in splitter.pre_tokenize_str(unassigned))


def _compile_pretokenizer(classes: dict, code_point_limit: int) -> re.Pattern:
    """Compile ``PRETOKENIZE_PATTERN`` for texts with all code points below ``code_point_limit``."""
    class_patterns = {
        name: "".join(
            rf"\U{start:08x}-\U{end - 1:08x}"
            for start, end in ranges
            if start < code_point_limit
        )
        for name, ranges in classes.items()
    }
    return re.compile(PRETOKENIZE_PATTERN.format(**class_patterns))


def _get_cached_codec(vocabulary: Broadcast) -> "Codec":
    """Return this worker's codec, cached in the broadcast value so it and its caches persist across tasks."""
    if "codec" not in vocabulary.value:
        vocabulary.value["codec"] = Codec(**vocabulary.value)
    return vocabulary.value["codec"]


class BoundedCache(dict):
    """A size-bounded cache that memoizes a function for short string keys.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, func: Callable):
        self.function = func

    def __missing__(self, key: str):
        result = self.function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            for _ in range(MAX_CACHE_ENTRIES // 2):
                self.popitem()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Codec:
    """A BPE encoder and decoder built from the output of ``read_vocabulary``."""

    def __init__(
        self, tokens: pa.StringArray, merges: np.ndarray, special: dict, classes: dict
    ):
        tokens, self.size = tokens.to_pylist(), len(tokens)
        left_ids, right_ids, merged_ids = merges.reshape(-1, 3).T.tolist()
        pair_keys = (
            left * self.size + right
            for left, right in zip(left_ids, right_ids, strict=True)
        )
        self.merge_ranks = {pair_key: rank for rank, pair_key in enumerate(pair_keys)}
        # Compatibility checks access these randomly, so use flat arrays that fit in the CPU cache:
        # each merge's two inputs, and the rank of the merge producing each token (-1 for a single byte).
        self.lefts = array("i", left_ids)
        self.rights = array("i", right_ids)
        self.made_by = array("i", [-1]) * self.size
        reachable = {
            token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        for rank, (left, right, merged) in enumerate(
            zip(left_ids, right_ids, merged_ids, strict=True)
        ):
            if reachable >= {left, right} and self.compatible(left, right, rank):
                self.made_by[merged] = rank
                reachable.add(merged)
        self.lengths = array("i", map(len, tokens))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id in reachable:
            self.automaton.add_word(tokens[token_id], token_id)
        self.automaton.make_automaton()

        # ``re`` uses a bitmap for the Basic Multilingual Plane, but scans higher ranges linearly.
        self.basic_pieces = _compile_pretokenizer(classes, BASIC_PLANE_END)
        self.any_pieces = _compile_pretokenizer(classes, UNICODE_END)
        self.special = special
        special_alternation = "|".join(
            map(regex.escape, sorted(special, key=len, reverse=True))
        )
        self.special_pattern = regex.compile(f"({special_alternation or '(?!)'})")
        self.packed_ids = BoundedCache(
            lambda piece: array("i", self.encode_piece(piece)).tobytes()
        )
        self.pair_tests = array("q", [-1]) * PAIR_SLOTS

        id_to_bytes = {
            token_id: content.encode() for content, token_id in special.items()
        }
        for token_id, token in enumerate(tokens):
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.encode("latin-1")
        self.contents = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def compatible(
        self, left: int, right: int, rank_limit: int = NO_MERGE_RANK
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The tokens' merges are undone in reverse order. On equal ranks, the left merge applies first.
        """
        get_rank = self.merge_ranks.get
        token_ranks = self.made_by
        vocab_size = self.size
        while get_rank(left * vocab_size + right, NO_MERGE_RANK) >= rank_limit:
            left_rank = token_ranks[left]
            right_rank = token_ranks[right]
            if left_rank > right_rank:
                left = self.rights[left_rank]
                rank_limit = left_rank
            elif right_rank >= 0:
                right = self.lefts[right_rank]
                rank_limit = right_rank + 1
            else:
                return True
        return False

    def may_follow(self, left: int, right: int) -> bool:
        """Return ``compatible(left, right)``, memoized in a direct-mapped cache."""
        pair_key = left * self.size + right
        slot = pair_key % PAIR_SLOTS
        entry = self.pair_tests[slot]
        if entry >> 1 != pair_key:
            entry = self.pair_tests[slot] = pair_key << 1 | self.compatible(left, right)
        return entry & 1 == 1

    def encode_piece(self, piece: str) -> list[int]:
        """Encode a piece by recording the last token of every prefix, then backtracking from the end.

        Matches arrive longest first and one must be valid, so a single-byte match needs no check.
        """
        last_tokens, starts, prefix_length = [], [], 0
        lengths = self.lengths
        may_follow = self.may_follow
        for end, token_id in self.automaton.iter(piece.encode().decode("latin-1")):
            if end == prefix_length:
                start = end + 1 - lengths[token_id]
                if (
                    start == 0
                    or start == end
                    or may_follow(last_tokens[start - 1], token_id)
                ):
                    last_tokens.append(token_id)
                    starts.append(start)
                    prefix_length += 1
        token_ids, end = [], prefix_length
        while end:
            token_ids.append(last_tokens[end - 1])
            end = starts[end - 1]
        return token_ids[::-1]

    def split(self, text: str) -> list[str]:
        in_basic_plane = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(
            text
        )
        return (self.basic_pieces if in_basic_plane else self.any_pieces).findall(text)

    def encode(self, text: str) -> np.ndarray:
        packed: list[bytes] = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
            else:
                packed += map(self.packed_ids.__getitem__, self.split(part))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        token_ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self.contents) - 1
        lookup_ids = np.where(
            (token_ids >= 0) & (token_ids < empty_token_id), token_ids, empty_token_id
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.contents.take(lookup_ids)), b""
        )
        return pa.array(
            [item.decode(errors="replace") for item in joined.to_pylist()], pa.string()
        )
