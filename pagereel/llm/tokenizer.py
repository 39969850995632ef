"""Encoding batches of texts with a file of the ``tokenizers`` library, without encoding any piece twice."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagereel.llm.arrays import to_list
from pagereel.llm.pieces import split_into_pieces, unpack_ids, pack_ids

_MAX_CACHE_BYTES = 256 << 20
_BYTES_PER_ENTRY = 150
_TEXTS_PER_CALL = 4_096


class BatchTokenizer:
    """Gives the ids that the library gives for each whole text, without special tokens around them.

    The library takes microseconds for every word. So if the tokenizer splits by the usual byte-level pattern, it
    sees each distinct piece once and the ids are remembered, up to a fixed amount of memory. Any other tokenizer
    sees whole texts, and so does this one if a text spells out one of its added tokens.
    """

    def __init__(self, definition: str):
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        self._by_pieces = (
            (splitter.get("type"), splitter.get("add_prefix_space"))
            == ("ByteLevel", False)
            and splitter.get("use_regex", True)
            and not settings["normalizer"]
            and not settings["model"].get("dropout")
        )
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._known, self._known_bytes = {}, 0

    @property
    def largest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids for each text; null counts as empty."""
        texts = texts.fill_null("")
        if not self._by_pieces:
            return unpack_ids(self._ask_library(texts.to_pylist()))
        pieces = split_into_pieces(texts)
        ids = pieces.assemble(unpack_ids(self._recall(to_list(pieces.distinct))))
        if not self._added_tokens:
            return ids
        any_added = "|".join(rf"\Q{token}\E" for token in self._added_tokens)
        special = np.flatnonzero(
            pc.match_substring_regex(texts, any_added).to_numpy(zero_copy_only=False)
        )
        if not len(special):
            return ids
        chosen = np.arange(len(texts))
        chosen[special] = len(texts) + np.arange(len(special))
        return pa.concat_arrays(
            [ids, unpack_ids(self._ask_library(texts.take(special).to_pylist()))]
        ).take(chosen)

    def _recall(self, pieces: list[str]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = list(map(self._known.get, pieces))
        new = [place for place, known in enumerate(ids) if known is None]
        for place, encoded in zip(
            new, self._ask_library([pieces[place] for place in new])
        ):
            ids[place] = self._known[pieces[place]] = encoded
            self._known_bytes += _BYTES_PER_ENTRY + len(pieces[place]) + len(encoded)
        return ids

    def _ask_library(self, texts: list[str]) -> list[bytes]:
        # A task has one core, but the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        calls = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        answers = (
            self._library.encode_batch_fast(call, add_special_tokens=False)
            for call in calls
        )
        return [pack_ids(encoding.ids) for answer in answers for encoding in answer]
