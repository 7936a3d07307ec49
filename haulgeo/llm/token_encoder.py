"""Fast encoding of many texts with a byte-level tokenizer, by encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces of words whose ids a worker keeps between batches and tasks.
KNOWN_PIECES = 500_000
#: The splitting rule that the word-wise way relies on; texts for other tokenizers are encoded whole.
_SPLITS_WORDS = "ByteLevel(add_prefix_space=False, trim_offsets=True, use_regex=True)"
#: A word with white space or nothing after its leading space: a longer gap, which the tokenizer keeps together.
_GAP = r"^(?:$|[\p{Z}\s\v\x1c-\x1f\x85])"
#: A word of Latin letters with marks after it, or two of them parted by a line feed. The tokenizer splits letters, these marks and a single line feed.
_LETTERS, _MARKS = r"[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[.,;:!?|%$&#*]*"
_PLAIN = rf"^(?P<first>{_LETTERS})(?P<marks>{_MARKS})(?:(?P<feed>\n)(?P<second>{_LETTERS})(?P<more>{_MARKS}))?$"
#: Byte-level tokenizers write each byte as its Latin-1 character; those without a visible one as the characters from 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE = np.arange(256, dtype="<u2")
_VISIBLE[_HIDDEN] = 256 + np.arange(len(_HIDDEN))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _packed(ids: list[list[int]]) -> pa.Array:
    """Each list of ids as little-endian uint32 bytes."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) * 4
    data = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1] // 4)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _visible(pieces: list[str]) -> list[str]:
    """``pieces`` (without zero bytes) as the tokenizer's model writes them."""
    data = np.frombuffer("\0".join(pieces).encode(), np.uint8)
    return _VISIBLE[data].tobytes().decode("utf-16-le").split(chr(_VISIBLE[0])) if pieces else []


class TextEncoder:
    """Gives each text's ids as little-endian uint32 bytes, equal to ``encode(text, add_special_tokens=False)``.

    The tokenizer splits texts before every single space, so words with their leading space
    encode alike anywhere. Texts with longer gaps or added tokens are encoded whole.
    """

    def __init__(self, content: str):
        self._tokenizer = Tokenizer.from_str(content)
        self._model = self._tokenizer.model
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._by_word = self._tokenizer.normalizer is None and str(self._tokenizer.pre_tokenizer) == _SPLITS_WORDS
        self._known, self._known_ids = pa.array([], pa.string()), _packed([])

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return _packed([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each of ``texts`` (strings without nulls)."""
        if not self._by_word or not len(texts):
            return self._encode_each(texts.to_pylist())
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        starts = bounds[:-1] - bounds[0]
        gaps = pc.match_substring_regex(words.dictionary, _GAP).take(words.indices).to_numpy(zero_copy_only=False)
        gaps[starts] = False
        whole = np.add.reduceat(gaps, starts, dtype=np.int64) > 0
        for token in self._added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        # A text's first word has no space before it. It and texts encoded whole are put in place of words.
        table, at = self._words(words.dictionary), words.indices.to_numpy().astype(np.int64)
        alone = self._encode_each([text if all_of_it else text.split(" ", 1)[0] for text, all_of_it in zip(texts.to_pylist(), whole)])
        at[np.repeat(whole, np.diff(bounds))] = len(table) + len(alone)
        at[starts] = len(table) + np.arange(len(alone))
        ids = pa.concat_arrays([table, alone, _packed([[]])]).take(pa.array(at))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.append(starts, len(at))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), data])

    def counts(self, texts: list[str]) -> list[int]:
        """The number of ids of each of ``texts``."""
        return [size // 4 for size in pc.binary_length(self.encode(pa.array(texts, pa.string()))).to_pylist()]

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of each of ``words`` after a space. Letters and marks are encoded apart, as they recur far more often."""
        parts = pc.extract_regex(words, _PLAIN)
        plain = parts.is_valid()
        first, *others = parts.filter(plain).flatten()
        spaced = pc.binary_join_element_wise("", first, " ")
        pieces = pa.concat_arrays([spaced, *others]).dictionary_encode()
        columns = self._pieces(pieces.dictionary).take(pieces.indices)
        n = len(first)
        joined = pc.binary_join_element_wise(*[columns.slice(i * n, n) for i in range(1 + len(others))], pa.scalar(b"", pa.large_binary()))
        odd = self._encode_each([" " + w for w in words.filter(pc.invert(plain)).to_pylist()])
        is_plain = plain.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([joined, odd]).take(pa.array(np.where(is_plain, np.cumsum(is_plain) - 1, n + np.cumsum(~is_plain) - 1)))

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of ``pieces``, which the tokenizer never splits before it merges their bytes."""
        found = pc.index_in(pieces, self._known)
        new = pieces.filter(found.is_null())
        new_ids = _packed([[t.id for t in self._model.tokenize(x)] for x in _visible(new.to_pylist())])
        at = found.fill_null(0).to_numpy().astype(np.int64)
        at[found.is_null().to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, new_ids])
        room = KNOWN_PIECES - len(self._known)
        self._known = pa.concat_arrays([self._known, new.slice(0, room)])
        self._known_ids = ids.slice(0, len(self._known))
        return ids.take(pa.array(at))


@lru_cache(maxsize=1)
def text_encoder(content: str) -> TextEncoder:
    """The worker's encoder, with the pieces that earlier tasks have met."""
    return TextEncoder(content)
