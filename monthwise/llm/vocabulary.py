"""Published tokenizers behind one interface. Their files travel to executors inside the tasks.

Each format's library is imported where it is used, so only that of the chosen file is needed.
"""

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from monthwise.llm.batches import (
    TextBuffer,
    byte_lookup_table,
    concat_ranges,
    to_string_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The split pattern of byte-level rank files, and the token that ends a document.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
# Between two ``word_starts`` the look-ahead decides nothing, and on a long run it would overflow.
FRAGMENT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
# No fragment can hold this string, as texts are cut at a space between two such signs.
SEPARATOR = "<| |>"
# The characters with Unicode's White_Space property, which is what the split pattern means by \s.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# How SentencePiece writes a space.
SPACE_MARK = "\u2581"

# From texts to the number of tokens in each, and all their ids in a row.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model``."""

    suffix: str
    content: bytes
    size: int
    end_id: int

    @classmethod
    def load(
        cls, path: str | os.PathLike | None = None, default: str = DEFAULT_FILE
    ) -> Self:
        """Read a file on the submitting machine; without a path, ``default`` in TOKENIZER_DIR."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}")
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default))
        content = file.read_bytes()
        if file.suffix == ".tiktoken":
            end_id = max(_load_bpe_ranks(content).values()) + 1
            size = end_id + 1
        elif file.suffix == ".json":
            tokenizer = _load_tokenizer(content)
            size = tokenizer.get_vocab_size()
            end_id = tokenizer.token_to_id(END_OF_TEXT)
        elif file.suffix == ".model":
            pieces = _load_sentencepiece(content)
            size = pieces.vocab_size()
            end_id = pieces.eos_id()
        else:
            raise ValueError(f"{file.name} is not a .tiktoken, .json or .model file")
        if end_id is None or end_id < 0:
            raise ValueError(f"{file.name} has no token that ends a document")
        return cls(file.suffix, content, size, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest type in which ids are stored."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    @property
    def adds_space(self) -> bool:
        """Whether the tokenizer itself puts a space before a text."""
        if self.suffix != ".model":
            return False
        return (
            _load_sentencepiece(self.content)
            .encode("a", out_type=str)[0]
            .startswith(SPACE_MARK)
        )

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for.

        Raises ``ValueError`` unless the tokenizer works on bytes or pieces, and starts a new token
        at every single space between two words.
        """
        if self.suffix == ".tiktoken":
            spelled = {
                rank: token for token, rank in _load_bpe_ranks(self.content).items()
            }
        elif self.suffix == ".json":
            spelled = _byte_level_tokens(self.content)
        else:
            spelled = _sentencepiece_tokens(self.content)
        return [spelled.get(number, b"") for number in range(self.size)]

    def encoder(self) -> Encoder:
        """A new encoder. The name of a special token inside a text is ordinary text."""
        if self.suffix == ".tiktoken":
            return _fragment_encoder(_load_bpe_ranks(self.content), self.end_id)
        if self.suffix == ".model":
            pieces = _load_sentencepiece(self.content)
            return _list_encoder(lambda texts: pieces.encode(texts, num_threads=1))
        # A task has one core, and the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = _load_tokenizer(self.content).encode_batch_fast
        return _list_encoder(
            lambda texts: [e.ids for e in encode(texts, add_special_tokens=False)]
        )


def word_starts(texts: TextBuffer) -> np.ndarray:
    """The byte offset of each white-space character that a visible one of its text follows.

    The split pattern always begins a piece there, so what lies between encodes independently.
    """
    spellings = [character.encode() for character in WHITE_SPACE]
    places = np.flatnonzero(
        byte_lookup_table(bytes(own[0] for own in spellings)).take(texts.data)
    )
    leads = texts.data[places]
    widths = np.where(leads < 0x80, 1, np.where(leads < 0xE0, 2, 3))
    wide = np.flatnonzero(widths > 1)
    three = texts.data.take(places[wide, None] + np.arange(3), mode="clip") @ [
        1 << 16,
        1 << 8,
        1,
    ]
    is_white = np.ones(len(places), bool)
    is_white[wide] = np.isin(
        three >> 8 * (3 - widths[wide]), list(map(int.from_bytes, spellings))
    )
    starts = places[is_white]
    ends = (places + widths)[is_white]
    no_word = np.zeros(len(texts.data) + 1, bool)
    no_word[starts] = no_word[texts.offsets] = True
    return starts[~no_word[ends]]


def _load_bpe_ranks(content: bytes) -> dict[bytes, int]:
    pairs = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _load_tokenizer(content: bytes):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_sentencepiece(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _byte_level_tokens(content: bytes) -> dict[int, bytes]:
    """Printable bytes are written as themselves, and the others as the code points from 256 on."""
    settings = json.loads(content)
    splitter = {"use_regex": True} | (settings["pre_tokenizer"] or {})
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if settings["normalizer"] or not expected.items() <= splitter.items():
        raise ValueError("the tokenizer is not plain byte-level BPE")
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    restored = dict(enumerate(hidden, 256))
    entries = _load_tokenizer(content).get_vocab(with_added_tokens=False)
    return {
        n: entry.translate(restored).encode("latin-1") for entry, n in entries.items()
    }


def _sentencepiece_tokens(content: bytes) -> dict[int, bytes]:
    pieces = _load_sentencepiece(content)

    def spell(number: int) -> bytes:
        piece = pieces.id_to_piece(number)
        if pieces.is_byte(number):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARK, " ").encode()

    spelled = {number: spell(number) for number in range(pieces.vocab_size())}
    if any(re.search(rb"[^ ] ", token) for token in spelled.values()):
        raise ValueError("the tokenizer has pieces that span words")
    return spelled


def _list_encoder(
    encode: Callable[[list[str]], list[list[int]]], at_once: int = 4096
) -> Encoder:
    def encode_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, ids = [], [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), at_once):
            encoded = encode(texts.slice(start, at_once).fill_null("").to_pylist())
            counts += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        return np.array(counts, np.int64), np.concatenate(ids)

    return encode_all


def _fragment_encoder(ranks: dict[bytes, int], separator_id: int) -> Encoder:
    """It gives the ids of whole texts, but merges each distinct word of a batch only once."""
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=FRAGMENT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={SEPARATOR: separator_id},
    )

    def encode_all(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(array)
        cuts = texts.cut_at(word_starts(texts))
        coded = to_string_array(texts.data, cuts).dictionary_encode()
        joined = SEPARATOR.join([*coded.dictionary.to_pylist(), ""])
        ids = encoding.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        )

        ends = np.flatnonzero(ids == separator_id)
        lengths = np.diff(ends, prepend=-1) - 1
        codes = coded.indices.to_numpy()
        before = np.append(0, np.cumsum(lengths[codes]))[
            np.searchsorted(cuts, texts.offsets)
        ]
        return (
            np.diff(before),
            ids[concat_ranges((ends - lengths)[codes], lengths[codes])],
        )

    return encode_all
