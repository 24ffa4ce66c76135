"""Byte-pair encoding of whole texts by walking a trie of their words.

The last token of a word's encoding, together with the encoding of what comes
before it, is the whole encoding, and the same holds for every prefix.  So the
distinct words of a batch go into a trie, and a depth-first walk finds the
last token of each node from those of its ancestors.  Words that begin alike
share that work.

Works with vocabularies that split words from each other before merging and
mark the end of a word with a suffix, or with none.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 300_000
MAX_CACHED_PAIRS = 1 << 18  # of neighbouring tokens
TEXTS = 300  # whose words go into one trie


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TrieEncoder:
    """Encodes words, given as byte strings, with the merges of one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end_of_word: str) -> None:
        self.ids = vocabulary
        self.end = end_of_word
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {}
        for pair in pairs:
            self.parts.setdefault("".join(pair), pair)
        self.letters = byte_letters()
        self.longest = max((len(t.removesuffix(end_of_word)) for t in vocabulary), default=1)
        self.never = len(pairs)
        self.sides: dict[str, tuple[list, list] | None] = {}
        self.stays = lru_cache(MAX_CACHED_PAIRS)(self._stays)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a few symbols, lowest rank first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        """The single characters of a token; the end-of-word mark belongs to the last."""
        body = token.removesuffix(self.end) if self.end else token
        return [*body[:-1], body[-1] + token[len(body):]] if body else [token]

    def spines(self, token: str) -> tuple[list, list] | None:
        """The token's outer parts on its left and right side, each with the rank of the merge that uses it up.

        None for a token that merging its own characters does not give.
        """
        if token not in self.sides:
            sides = None
            if self.merge(self.symbols(token)) == [token]:
                sides = ([(token, self.never)], [(token, self.never)])
                for side, outer in enumerate(sides):
                    while pair := self.parts.get(outer[-1][0]):
                        outer.append((pair[side], self.ranks[pair]))
            self.sides[token] = sides
        return self.sides[token]

    def _stays(self, before: str, token: str) -> bool:
        """Whether merging the characters of both tokens together gives just these two tokens.

        It does not if parts on both sides of the border merge before either
        is used up within its own token; of equal pairs the left one merges first.
        """
        own = self.spines(token)
        if own is None or not before:
            return own is not None
        for left, left_until in self.spines(before)[1]:
            for right, right_until in own[0]:
                rank = self.ranks.get((left, right))
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def last_token(self, tail: str, size: int, ending: str, lasts: list[str]) -> str:
        """Last token of ``size`` letters, of which ``tail`` are the last, and ``ending``; their prefixes end in the tokens ``lasts``."""
        for start in range(len(tail)):
            token = tail[start:] + ending
            if token in self.ids and self.stays(lasts[size - len(tail) + start], token):
                return token
        raise ValueError(f"the vocabulary cannot encode {tail!r}")

    def encode(self, words: set[bytes]) -> dict[bytes, list[str]]:
        """Tokens of each word."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[None] = word
        found: dict[bytes, list[str]] = {}
        # All nodes on the way to the current one share a list of the last token of each prefix (none for the
        # empty one), which is cut back when the walk returns.
        lasts: list[str] = []
        pending = [(trie, "", 0, "")]  # node, its last letters, number of letters, and last token
        while pending:
            node, tail, size, last = pending.pop()
            del lasts[size:]
            lasts.append(last)
            for letter, child in node.items():
                if letter is None:
                    if size:
                        found[child] = self._tokens(tail, size, lasts)
                    continue
                longer = (tail + self.letters[letter])[-self.longest:]
                if len(child) == 1 and None in child and self.end:
                    found[child[None]] = self._tokens(longer, size + 1, lasts)
                else:
                    pending.append((child, longer, size + 1, self.last_token(longer, size + 1, "", lasts)))
        return found

    def _tokens(self, tail: str, size: int, lasts: list[str]) -> list[str]:
        """All tokens of a word, read backwards from its last one."""
        token = self.last_token(tail, size, self.end, lasts) if self.end else lasts[size]
        tokens, at = [token], size - len(token.removesuffix(self.end) if self.end else token)
        while at:
            tokens.append(lasts[at])
            at -= len(lasts[at])
        return tokens[::-1]


class TextEncoder:
    """Encodes and decodes whole texts like the tokenizer described by a JSON file's text.

    Made for tokenizers that normalize to NFC and lower case, drop white space
    and have no decoder, so that decoding joins the tokens with spaces.
    """

    def __init__(self, definition: str) -> None:
        described = json.loads(definition)
        model = described["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.encoder = TrieEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.id_bytes = {token: i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self.plain: dict[str, bool] = {}
        self.known: dict[str, tuple[int, bytes, str]] = {}

    def split(self, text: str) -> list[str]:
        """Normalized words of a text.

        The tokenizer's own components do this for texts with characters that
        Python may treat otherwise, such as combining marks or new letters.
        """
        if text.isascii() or all(map(self._is_plain, set(text))):
            return self.words.findall(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _is_plain(self, letter: str) -> bool:
        """Whether Python lower-cases and classifies this character like the library, whatever stands beside it."""
        if letter not in self.plain:
            lower = letter.lower()
            alike = letter.isspace() or self.tokenizer.normalizer.normalize_str(letter) == lower
            combines = regex.search(r"[\p{M}\u1100-\u11ffΣ]", letter + lower)
            beside = [len(self.tokenizer.pre_tokenizer.pre_tokenize_str(x + lower)) for x in "a!"]
            self.plain[letter] = alike and not combines and beside == [len(self.words.findall(x + lower)) for x in "a!"]
        return self.plain[letter]

    def text_words(self, text: str) -> list[str]:
        """Normalized words and special tokens of a text."""
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.split(part))]
        return self.split(text)

    def encode(self, texts: Sequence[str]) -> Iterator[list[tuple[int, bytes, str]]]:
        """For each text, per word: number of ids, the ids as little-endian 32-bit integers, and the tokens."""
        for at in range(0, len(texts), TEXTS):
            listed = [self.text_words(t) for t in texts[at:at + TEXTS]]
            self._learn(set().union(*listed))
            for words in listed:
                yield [self.known[w] for w in words]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        new = words.difference(self.known)
        for token in new.intersection(self.special):
            self.known[token] = (1, self.special[token].to_bytes(4, "little"), token)
        collects = gc.isenabled()
        gc.disable()  # a trie is many objects and no garbage
        try:
            for word, tokens in self.encoder.encode({w.encode() for w in new.difference(self.special)}).items():
                self.known[word.decode()] = (len(tokens), b"".join([self.id_bytes[t] for t in tokens]), " ".join(tokens))
        finally:
            if collects:
                gc.enable()


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, so that its known words serve all its tasks."""
    return TextEncoder(definition)


def encode_column(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each text, as little-endian 32-bit integers, and the text decoded from them.

    A struct of ``ids`` (binary) and ``decoded`` (string).  Null counts as
    empty: no ids and an empty decoded text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("ids binary, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        encoder = text_encoder(definition)
        ids, decoded = [], []
        for pieces in encoder.encode([t or "" for t in texts]):
            ids.append(b"".join([p[1] for p in pieces]))
            decoded.append(" ".join([p[2] for p in pieces]))
        return pd.DataFrame({"ids": ids, "decoded": decoded}, dtype="object")

    return encoded(text)
