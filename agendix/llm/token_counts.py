"""Token counts of texts under a greedy longest-match vocabulary, without building the tokens.

A word's pieces are found from left to right, each the longest vocabulary entry that matches there; entries
ending in ``</w>`` match only at the end of a word. The automaton is the vocabulary's trie with failure links:
where no longer match exists, a link leads to the trie node of what remains unmatched, and the number of pieces
that were completed on the way is stored with it. Each byte of a word is thus read once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendix.llm.text import Remembered

WORD_END, END = "</w>", 256
PARTS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def vocabulary_pieces(tokenizer_file: str) -> list[tuple[int, ...]]:
    """The entries of a tokenizer file with word ends, as byte tuples with END for ``</w>``; special tokens are left out."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {token["content"] for token in content["added_tokens"]}
    return [(*(letters[c] for c in entry.removesuffix(WORD_END)), *[END] * entry.endswith(WORD_END))
            for entry in content["model"]["vocab"] if entry not in special]


class PieceCounter:
    """Counts the greedy pieces of a word. Bytes that no entry covers count as one piece each."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        pieces = {*pieces, *((b,) for b in range(256)), (END,)}
        self.next, paths = {}, [()]
        for piece in pieces:
            node = 0
            for depth, byte in enumerate(piece):
                key = node << 9 | byte
                if key not in self.next:
                    self.next[key] = len(paths)
                    paths.append(piece[:depth + 1])
                node = self.next[key]
        parent = {child: (key >> 9, key & 511) for key, child in self.next.items()}
        self.link, self.popped = [0] * len(paths), [0] * len(paths)
        for node in sorted(range(1, len(paths)), key=lambda i: len(paths[i])):
            if paths[node] in pieces:
                self.popped[node] = int(paths[node] != (END,))  # a word end of its own is no token
                continue
            before, byte = parent[node]
            at, count = self.link[before], self.popped[before]
            while at << 9 | byte not in self.next:
                at, count = self.link[at], count + self.popped[at]
            self.link[node], self.popped[node] = self.next[at << 9 | byte], count

    def __call__(self, word: str) -> int:
        at, count, follow = 0, 0, self.next
        for byte in (*word.encode("utf-8", "surrogatepass"), END):
            while (key := at << 9 | byte) not in follow:
                count += self.popped[at]
                at = self.link[at]
            at = follow[key]
        while at:
            count += self.popped[at]
            at = self.link[at]
        return count


def with_token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id") -> DataFrame:
    """Rows (key, n_words, n_tokens); words are letter runs, single digits and runs of other signs, in lower case.

    NULL and blank texts have no words and no tokens.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary_pieces(tokenizer_file)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Remembered(counter.value)
        for batch in batches:
            words = [PARTS.findall((text or "").lower()) for text in batch["text"]]
            yield pd.DataFrame({key: batch[key], "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(pieces.__getitem__, w)) for w in words]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, f"`{key}` {kind}, n_words long, n_tokens long")
