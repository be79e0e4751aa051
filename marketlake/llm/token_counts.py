"""Count the word pieces of texts without building them.

Pieces are found greedily, the longest first. The vocabulary is a trie over
bytes. Each node knows where matching goes on when no child fits: its failure
link, and how many pieces are completed on the way. Reading a word is then one
pass over its bytes, however often a long match has to be given up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.frames import map_batches, with_fields, without

WORD_END = 256
HELD_WORDS = 1 << 19
_WORDS = re.compile(r"[^\W\d_]+|\d|[^\w\s]+|_+")


class PieceCounter(dict):
    """The number of pieces of words, which are computed once and then held."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        """``pieces`` are sequences of byte values; WORD_END may follow the last."""
        super().__init__()
        self.children: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for value in piece:
                if value not in self.children[node]:
                    self.children[node][value] = len(self.children)
                    self.children.append({})
                node = self.children[node][value]
            if node:
                whole.add(node)
        self.back, self.popped = [-1] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for value, node in self.children[parent].items():
                    below.append(node)
                    if node in whole:
                        self.back[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.back[parent], self.popped[parent]
                    while at >= 0 and value not in self.children[at]:
                        popped += self.popped[at]
                        at = self.back[at]
                    if at >= 0:
                        self.back[node], self.popped[node] = self.children[at][value], popped
            level = below

    def __missing__(self, word: str) -> int:
        node = count = 0
        for value in (*word.encode("utf-8", "replace"), WORD_END):
            while value not in self.children[node]:
                if self.back[node] < 0:
                    count = -1
                    break
                count += self.popped[node]
                node = self.back[node]
            if count < 0:
                break
            node = self.children[node][value]
        while node and count >= 0:
            count, node = (count + self.popped[node], self.back[node]) if self.back[node] >= 0 else (-1, 0)
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = count = count if count >= 0 else 1
        return count


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file whose vocabulary marks word ends by ``</w>``.

    Such files write each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes for 256 and up, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = []
    for text in vocabulary:
        body = text.removesuffix("</w>")
        if all(c in byte_of for c in body) and not text.startswith("<|"):
            pieces.append((*(byte_of[c] for c in body), *([WORD_END] if body != text else [])))
    return pieces


def count_tokens(docs: DataFrame, pieces: list[tuple[int, ...]]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens``, the pieces of the whole lower-cased text.

    Words are runs of letters, single digits and runs of signs. A word that the
    pieces cannot make up counts as one token. Null, empty and blank texts have
    none. Texts of any length are counted whole, and repeated rows alike. All
    columns stay; columns of these names are replaced.
    """
    docs = without(docs, "n_words", "n_tokens")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(at):
                found = _WORDS.findall((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            columns = [*batch.columns, pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_words", "n_tokens"])

    return map_batches(docs, count, with_fields(docs.schema, n_words="long", n_tokens="long"))
