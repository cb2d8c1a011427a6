"""Fast encoding with public tokenizers inside Spark tasks.

Their tokens never reach from a word over white space into the next word, so a text's tokens are those of its words.
Most words of a task come again and again: each different one is encoded once and then looked up.

Tokenizer files are read where the job starts and travel with the tasks; executors need no copy.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np

WORD_END = "</w>"
#: How the names of special tokens start.
SPECIAL = "<|"
#: How byte-level tokenizers divide a text before they merge bytes; a space belongs to the word after it.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Python counts these control characters as white space, tokenizers don't.
NOT_SPACE = re.compile("[\x1c-\x1f]")
#: A space and all up to the next single word start: white space at the end stays with the last word.
SPACED_WORD = re.compile(r" \s*\S+(?:[^\S ]\s*\S+|\s+$)*")


class Remembered:
    """``compute`` for lists of words, called once for each different word."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = REMEMBERED):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, texts: list[list[str]]) -> Iterator[list]:
        """The results of each text's words."""
        different = set().union(*texts)
        if len(self.known) + len(different) > self.limit:
            self.known = {word: self.known[word] for word in different & self.known.keys()}
        missing = list(different - self.known.keys())
        if missing:
            self.known.update(zip(missing, self.compute(missing), strict=True))
        return ([self.known[word] for word in text] for text in texts)


def words_of(text: str) -> list[str]:
    """Words without the white space between them, for tokenizers that drop it."""
    return [text] if NOT_SPACE.search(text) else text.split()


def spaced_words(text: str) -> list[str]:
    """Parts of a text that starts with a space, each with its leading space; together they are the text."""
    parts = [] if NOT_SPACE.search(text) else SPACED_WORD.findall(text)
    return parts if sum(map(len, parts)) == len(text) else [text]


def json_tokenizer(model: bytes):
    """A tokenizer of the library ``tokenizers``. The names of its special tokens in a text become these tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model.decode())


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as 32-bit integers."""
    return array("i", ids).tobytes()


def byte_of_character() -> dict[str, int]:
    """The bytes behind the characters of byte-level vocabularies: visible Latin-1 characters are their own byte, the
    other bytes follow from character 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_vocabulary(model: bytes) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level tokenizer file; the end of a word is a byte 0."""
    decoded = byte_of_character()
    found = {}
    for token, number in json.loads(model)["model"]["vocab"].items():
        text = token.removesuffix(WORD_END)
        if all(c in decoded for c in text):
            found[bytes(decoded[c] for c in text) + b"\0" * (text != token)] = number
    return found


def split_ending(word: str) -> tuple[str, str]:
    """A word in small letters and the stops at its end, where the tokenizer is sure to keep both apart.

    Names of special tokens, and letters whose small form depends on their place or is longer, stay as they are.
    """
    if SPECIAL in word:
        return word, ""
    stem = word.rstrip(".,;:!?")
    small = stem.lower()
    if not small[-1:].isalnum() or not (
        stem.isascii() or len(small) == len(stem) and "ς" not in small and is_normalized("NFC", stem)
    ):
        return word, ""
    return small, word[len(stem) :]


def word_encoder(model: bytes) -> Remembered:
    """Packed ids of words, for a tokenizer file that drops white space and capitals and marks the ends of words.

    Ranked merges give words of small letters the same ids as the tokenizer itself, many times as fast. All other words
    go through the tokenizer.
    """
    import tiktoken

    tokenizer, vocabulary = json_tokenizer(model), byte_vocabulary(model)
    ranked = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=vocabulary, special_tokens={})
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends_word[[number for token, number in vocabulary.items() if token[1:].endswith(b"\0")]] = True

    def encode(words: list[str]) -> list[bytes]:
        plain = [w for w in words if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        found = {}
        if plain:
            ids = np.array(ranked.encode_ordinary("\0".join(plain) + "\0"), dtype=np.int32)
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ((np.flatnonzero(ends_word[ids]) + 1) * 4).tolist(), strict=True):
                found[word] = data[start:end]
                start = end
        others = [w for w in words if w not in found]
        for word, text in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[word] = packed_ids(text.ids)
        return [found[w] for w in words]

    stems = Remembered(encode)

    def encode_parts(words: list[str]) -> list[bytes]:
        parts = [split_ending(word) for word in words]
        # All stems are one list and all endings another, which is faster than a list for each word.
        found, endings = stems([[stem for stem, _ in parts], [ending for _, ending in parts]])
        return [stem + ending for stem, ending in zip(found, endings, strict=True)]

    return Remembered(encode_parts)


class Tokens:
    """Ids of texts by ``encode`` and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], data: list[bytes]):
        self.encode, self.data = encode, data
        self.sizes = np.array([len(d) for d in data])

    def text(self, ids: list[int]) -> bytes:
        return b"".join([self.data[i] for i in ids])


def byte_level_tokens(model: bytes) -> Tokens:
    """Tokens of a byte-level tokenizer file; names of special tokens in a text are plain text."""
    import tiktoken

    vocabulary = byte_vocabulary(model)
    ranked = tiktoken.Encoding("texts", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=vocabulary, special_tokens={})
    data = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        data[number] = token
    return Tokens(lambda texts: [ranked.encode_ordinary(text) for text in texts], data)


def piece_tokens(model: bytes) -> Tokens:
    """Tokens of a piece model. Its tokenizer puts a space before each text; here the texts start with it."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    data = [
        bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    return Tokens(lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1), data)
