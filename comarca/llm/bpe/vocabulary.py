"""Byte-level BPE vocabulary loading and merge lookahead calculation."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from comarca.llm.bpe.words import WordSplitter

# This byte never occurs in valid UTF-8, so it can safely delimit texts in a stream.
END_OF_TEXT = b"\xff"

Merge = tuple[bytes, bytes]


class Vocabulary:
    """Tokens indexed by id and merges indexed by rank, stored for vectorized lookups."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[Merge],
        special_ids: Mapping[bytes, int],
    ):
        self.end_of_text = max([*ids.values(), *special_ids.values()]) + 1
        self.special_ids = {**special_ids, END_OF_TEXT: self.end_of_text}
        id_to_token = {
            index: token for token, index in [*ids.items(), *self.special_ids.items()]
        }
        tokens = [id_to_token.get(index, b"") for index in range(self.end_of_text + 1)]
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.pairs = pa.array(
            [ids[left] << 32 | ids[right] for left, right in merges], pa.int64()
        )
        self.merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )
        self.ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.lookahead = required_lookahead(merges)
        self.splitter = WordSplitter(self.special_ids)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a plain byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(key) for key in ("dropout", "end_of_word_suffix", "ignore_merges")
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file stores visible Latin-1 bytes as is and maps the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {token_to_bytes(token): index for token, index in model["vocab"].items()},
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        {token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]},
    )


def required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    New input can only merge with the token directly before it, which is the left operand. That can
    change how the preceding token merges, but only through a later merge whose right operand has
    the consumed token as a prefix. The lookahead is the maximum total length of the left operands
    in such a chain (based on Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """
    prefix_tokens = {bytes([byte]): () for byte in range(256)}
    chain_lengths: Counter[bytes] = Counter()
    for left, right in merges:
        if (
            left not in prefix_tokens
            or right not in prefix_tokens
            or left + right in prefix_tokens
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or repeated."
            )
        prev_length = max(
            chain_lengths[token] for token in (right, *prefix_tokens[right])
        )
        chain_lengths[left] = max(chain_lengths[left], prev_length + len(left))
        prefix_tokens[left + right] = (left, *prefix_tokens[left])
    return max(chain_lengths.values(), default=0)
