"""Split texts into pieces that a byte-level tokenizer encodes independently, so each distinct piece is encoded once."""

import os
import string
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagereel.llm.arrays import as_lists, concat_lists
from pagereel.llm.words import raw_bytes

# Pre-tokenization regex used by the public byte-level vocabularies. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _BREAK, _UNSURE, _LETTER, _PUNCTUATION, _OTHER = range(6)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def _classify_byte(byte: int) -> int:
    if chr(byte) in string.whitespace:
        return _SPACE if byte == 0x20 else _BREAK
    if byte < 0x20 or 0x7F <= byte < 0xC0 or byte in _WHITE_SPACE_LEADS:
        return _UNSURE
    return (
        _LETTER
        if chr(byte) in string.ascii_letters
        else _PUNCTUATION if chr(byte) in string.punctuation else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Layout(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` holds the unique parts and ``positions`` holds indices into it.

    Text ``i`` consists of the parts at ``positions[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    positions: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Layout":
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices, offsets)

    def assemble(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids from the token ids of the distinct parts."""
        return concat_lists(token_ids.take(self.positions), self.offsets)


def split_into_pieces(texts: pa.Array) -> Layout:
    """Split texts only at guaranteed ``SPLIT_PATTERN`` boundaries, so pre-tokenization is unaffected.

    Splits occur before the last whitespace preceding a visible character, also after it unless it is a space, and
    between a letter and a punctuation mark. Null texts are treated as empty.
    """
    data, text_offsets = raw_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    current = classes[:-1]
    next_visible = classes[1:] > _UNSURE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current <= _BREAK) & next_visible
    is_boundary[1:-1] |= ((current == _BREAK) & next_visible) | (
        (current == _LETTER) & (classes[1:] == _PUNCTUATION)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return Layout.of(pieces, np.searchsorted(boundaries, text_offsets))


def pack_ids(token_ids: list[int]) -> bytes:
    """Pack token ids into a compact int32 buffer that ``unpack_ids`` can read."""
    return array("i", token_ids).tobytes()


def unpack_ids(packed: list[bytes]) -> pa.ListArray:
    data, offsets = raw_bytes(pa.array(packed, pa.large_binary()))
    return as_lists(offsets // 4, data.view(np.int32))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(tokenizer_dir, name)
