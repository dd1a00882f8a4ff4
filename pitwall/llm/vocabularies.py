"""Load public tokenizer files for fast text encoding. The files are read once and broadcast."""

from __future__ import annotations

import base64
import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitwall.llm.arrays import (
    counts_to_offsets,
    iter_batch_slices,
    to_string_array,
    utf8_of,
)
from pitwall.llm.word_cache import Ragged, WordCache

_SPACE, _NEWLINE = b" \n"
# Byte class flags: ASCII letter, other ASCII, and start of a non-whitespace character.
_LETTER, _OTHER_ASCII, _VISIBLE = 1, 2, 4
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_LOOKUP, _WORDS_PER_CALL = 1 << 16, 128
_BYTES_PER_BATCH = 1 << 17


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass its path"
        )
    return Path(folder, name)


def read_pieces(rank_file: Path | str) -> list[bytes]:
    """Read the subword pieces from a ``.tiktoken`` rank file, adding any missing single bytes."""
    lines = Path(rank_file).read_bytes().splitlines()
    pieces = {base64.b64decode(line.partition(b" ")[0]) for line in lines}
    return sorted((pieces | {bytes([byte]) for byte in range(256)}) - {b""})


class TextEncoder:
    """Encode text to token ids with a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries. For these tokenizers, texts are split
    into words and only cache misses are encoded, which is many times faster and produces the same
    ids. All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        config = json.loads(definition)
        self._by_word = _is_plain_byte_bpe(config)
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        # The parsed config is as large as the tokenizer, so free it first to limit peak memory.
        del config

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        flags = np.zeros(256, np.uint8)
        flags[_SPACE + 1 :] = _VISIBLE
        flags[
            [*_UNICODE_SPACE_LEAD_BYTES, *(content[0] for content in special_tokens)]
        ] = 0
        flags[:0x80] |= _OTHER_ASCII
        flags[list(string.ascii_letters.encode())] ^= _OTHER_ASCII | _LETTER
        # Never split inside a special token.
        flags[list(b"".join(special_tokens))] &= _LETTER | _VISIBLE
        self._byte_kinds = flags.tobytes()
        self._word_ids = WordCache()

    def __reduce__(self) -> tuple:
        """Pickle only the definition for broadcast; each Python worker builds its own cache."""
        return TextEncoder, (self._definition,)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null ``texts`` as a ragged array of token ids."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = utf8_of(texts)
        split_points = self._cuts(data, offsets)
        ids, counts = [], []
        for start in range(0, len(split_points), _WORDS_PER_LOOKUP):
            bounds = split_points[start : start + _WORDS_PER_LOOKUP + 1]
            words = data[bounds[0] : bounds[-1]], bounds - bounds[0]
            batch_ids, id_offsets = self._word_ids.get(*words, self._encode_words)
            ids.append(batch_ids)
            counts.append(np.diff(id_offsets))
        word_offsets = counts_to_offsets(np.concatenate(counts))
        return np.concatenate(ids), word_offsets[np.searchsorted(split_points, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return guaranteed token boundaries: at the end of a run of ASCII letters, before a space
        or newline that is followed by non-whitespace, and after such a newline."""
        flags = np.frombuffer(
            data.tobytes().translate(self._byte_kinds) + b"\0", np.uint8
        )
        is_visible = flags >= _VISIBLE
        is_visible[offsets] = False
        is_line_break = (data == _NEWLINE) & is_visible[1:]
        is_boundary = np.append((data == _SPACE) & is_visible[1:] | is_line_break, True)
        is_boundary[1:] |= (flags[:-1] & _LETTER > 0) & (
            flags[1:] & _OTHER_ASCII > 0
        ) | is_line_break
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode concatenated words, then recover per-word offsets from token byte lengths."""
        data, offsets = utf8_of(words)
        starts = offsets[:-1]
        next_flags = np.frombuffer(self._byte_kinds, np.uint8)[
            data.take(starts + 1, mode="clip")
        ]
        can_concat = (
            (data[starts] == _SPACE) & (next_flags >= _VISIBLE) & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_string_array(data, offsets[np.append(~can_concat, True)])
        )
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        ids, counts = [], []
        for part in iter_batch_slices(texts, _BYTES_PER_BATCH):
            batch = texts[part].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.int32)
            )
            counts += map(len, encodings)
        return np.concatenate(ids), counts_to_offsets(counts)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
