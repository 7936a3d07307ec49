"""Token counts that follow edits: each document keeps a segment tree over pieces of its text.

Pieces are cut only where the tokenizer always splits: before a single space between two
characters that are not white space. An edit can only change the pieces that hold it or a
character next to it, so these are encoded again and the sums above them updated.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulgeo.llm.token_encoder import text_encoder, tokenizer_json
from haulgeo.llm.words import size_groups, split_groups
from haulgeo.runtime import ship_package

#: Characters after which a piece ends at the next safe place.
PIECE_CHARS = 256
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_pieces(text: str) -> list[str]:
    """``text`` in pieces that the tokenizer encodes alike alone and together."""
    pieces, start = [], 0
    while cut := _CUT.search(text, start + PIECE_CHARS):
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


class TokenTree:
    """Characters and tokens of each piece, and their sums over subtrees: node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.size = len(chars) // 2

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << (len(chars) - 1).bit_length()
        tree = cls(*([0] * size + x + [0] * (size - len(x)) for x in (chars, tokens)))
        for sums in (tree.chars, tree.tokens):
            for node in range(size - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def set(self, sums: list[int], piece: int, value: int) -> None:
        node, change = self.size + piece, value - sums[self.size + piece]
        while change and node:
            sums[node] += change
            node //= 2

    def piece_at(self, position: int) -> tuple[int, int]:
        """The piece that holds the character at ``position`` (the last one for positions past the end), and its start."""
        node, start = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while node < self.size:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.size, start


def edit_text(text: str, tree: TokenTree, edits: list[tuple[int, int, str]]) -> tuple[str, dict[int, int]]:
    """Applies ``edits`` to ``text`` and to the tree's characters; returns the text and the start of each piece to encode again.

    An edit puts its text in place of the characters from ``start`` up to ``stop``, both
    counted in the text as it was. Positions are drawn into the text and past earlier edits.
    """
    kept, last = [], 0
    for start, stop, new in sorted(edits, key=lambda e: e[:2]):
        start = min(max(start, last), len(text))
        last = min(max(stop, start), len(text))
        kept.append((start, last, new))
    stale: set[int] = set()
    for start, stop, new in reversed(kept):
        (first, begin), (end_piece, end_begin) = tree.piece_at(start - 2), tree.piece_at(stop + 1)
        end = end_begin + tree.chars[tree.size + end_piece]
        text = text[:start] + new + text[stop:]
        for piece in range(first + 1, end_piece + 1):
            tree.set(tree.chars, piece, 0)
            tree.set(tree.tokens, piece, 0)
            stale.discard(piece)
        tree.set(tree.chars, first, end - begin - (stop - start) + len(new))
        stale.add(first)
    starts, node_starts = {}, 0
    for piece in range(tree.size):
        if piece in stale:
            starts[piece] = node_starts
        node_starts += tree.chars[tree.size + piece]
    return text, starts


def _trees(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, chars array<int>, tokens array<int>"


_SUMS = pa.list_(pa.int32())


def build_token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, text, chars, tokens`` for every row of ``docs`` (``doc_id``, ``text``); ``tokens[1]`` is the token count.

    Null texts are empty and have no tokens. ``tokenizer`` is a path that the driver reads.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def build(batches):
        encoder = text_encoder(content.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in split_groups(texts, 8_000_000):
                pieces = [cut_pieces(t) for t in texts[start:end]]
                counts = iter(encoder.counts([p for own in pieces for p in own]))
                trees = [TokenTree.of([len(p) for p in own], [next(counts) for _ in own]) for own in pieces]
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.chars for t in trees], _SUMS), pa.array([t.tokens for t in trees], _SUMS)], names=["doc_id", "text", "chars", "tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(build, _trees(docs))


def edit_token_trees(trees: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``trees`` after their column ``edits`` (``array<struct<start int, stop int, text string>>``) is applied; see ``edit_text``.

    Adds ``encoded_chars``, the characters that were encoded again. Rows without edits come back unchanged.
    """
    ship_package(trees.sparkSession)
    content = trees.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def update(batches):
        encoder = text_encoder(content.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_pylist()
            for part in (batch.slice(a, b - a) for a, b in size_groups(sizes)):
                done, stale = [], []
                for row in part.to_pylist():
                    tree = TokenTree(row["chars"], row["tokens"])
                    edits = [(e["start"] or 0, e["stop"] or 0, e["text"] or "") for e in row["edits"] or () if e]
                    text, starts = edit_text(row["text"], tree, edits)
                    done.append((text, tree, len(stale)))
                    stale += [(tree, piece, text[at:at + tree.chars[tree.size + piece]]) for piece, at in starts.items()]
                for (tree, piece, _), count in zip(stale, encoder.counts([x[2] for x in stale])):
                    tree.set(tree.tokens, piece, count)
                bounds = [x[2] for x in done] + [len(stale)]
                encoded = [sum(len(x[2]) for x in stale[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([x[0] for x in done], pa.string()), pa.array([x[1].chars for x in done], _SUMS), pa.array([x[1].tokens for x in done], _SUMS), pa.array(encoded, pa.int64())],
                    names=["doc_id", "text", "chars", "tokens", "encoded_chars"],
                )

    return trees.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(update, _trees(trees) + ", encoded_chars long")
