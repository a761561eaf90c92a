"""Byte-pair encoding and decoding of texts by a tokenizer file.

The encoding of a word's prefix ends in one certain token, and what comes before
that token is the encoding of a shorter prefix. So the last token of every prefix
describes all encodings of a trie of words. The distinct words of a block of
texts are visited in sorted order, which is the depth-first order of their trie:
a word goes on where it leaves the one before it, and no shared prefix is encoded
twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sensorlake.llm.memory import give_back_memory
from sensorlake.llm.words import small_batches

KEPT_WORDS = 150_000
KEPT_PAIRS = 300_000
TAIL = 4

#: How byte-level tokenizers split text into words: contractions, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a tokenizer file: printable ones for themselves, others from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}


class ByteTokenizer:
    """Encodes and decodes like the tokenizer that ``definition``, the text of its JSON file, describes."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        model, steps = found["model"], found["pre_tokenizer"]
        if model["type"] != "BPE" or steps["type"] != "ByteLevel" or steps["add_prefix_space"] or found["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        byte_of = byte_characters()
        self.ids = {bytes(map(byte_of.__getitem__, token)): k for token, k in model["vocab"].items()}
        self.packed = {k: np.int32(k).tobytes() for k in self.ids.values()}
        self.reach: dict[bytes, int] = {}  # length of the longest token that ends in these bytes
        for token in self.ids:
            self.reach[token[-TAIL:]] = max(len(token), self.reach.get(token[-TAIL:], 0))
        vocabulary = model["vocab"]
        self.merged, self.parts, self.turn = {}, {}, {}
        for turn, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merged[a, b] = turn
            self.parts.setdefault(whole, (a, b))
            self.turn.setdefault(whole, turn)
        added = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.added = {content: np.int32(k).tobytes() for content, k in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")").split if added else lambda text: [text]
        self.words = regex.compile(WORDS).findall
        self.bytes_of = {k: token for token, k in self.ids.items()} | {k: content.encode() for content, k in added.items()}
        self.separate: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words known before, kept while they are used again

    def _stay_separate(self, left: int, right: int) -> bool:
        """Does no merge across their border come before ``left`` and ``right`` are complete?

        Goes back in time: whichever of the two tokens was merged last is taken
        apart (the right one if both were merged in the same turn, which runs from
        left to right), and its part at the border is what met the other one until then.
        """
        until = len(self.merged)
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            a, b = self.turn.get(left, -1), self.turn.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                until, left = a, self.parts[left][1]
            else:
                until, right = b + 1, self.parts[right][0]

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """``(word, ids)`` for sorted distinct words; the ids are 32-bit numbers in a row."""
        ids, reach, separate, packed = self.ids, self.reach, self.separate, self.packed
        before, last, begins = b"", [0], [0]
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(max(0, end - reach.get(word[max(0, end - TAIL) : end], TAIL - 1)), end):
                    token = ids.get(word[begin:end])
                    if token is None:
                        continue
                    if begin:
                        pair = last[begin], token
                        fits = separate.get(pair)
                        if fits is None:
                            fits = separate[pair] = self._stay_separate(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    begins.append(begin)
                    break
            found, end = [], len(word)
            while end:
                found.append(packed[last[end]])
                end = begins[end]
            found.reverse()
            before = word
            yield word, b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers in a row."""
        split = [[(part, None) if part in self.added else (None, self.words(part)) for part in self.split_added(text) if part] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        if len(self.separate) > KEPT_PAIRS:
            self.separate.clear()
        known, older = self.known, self.older
        new = {word for parts in split for _, words in parts if words for word in words if word not in known}
        used = new & older.keys()
        known.update((word, older[word]) for word in used)
        new -= used
        known.update((word.decode(), ids) for word, ids in self.encode_words(sorted(word.encode() for word in new)))
        return [b"".join(self.added[part] if part else b"".join(map(known.__getitem__, words)) for part, words in parts) for parts in split]

    def rest(self) -> None:
        """Give back most memory at the end of a task: the worker may next do other work."""
        self.older = {}
        self.separate = {}

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def _with_fields(docs: DataFrame, added: dict) -> StructType:
    return StructType([*(f for f in docs.schema.fields if f.name not in added), *(StructField(n, kind) for n, kind in added.items())])


def _with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n not in added]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), *added.values()], [*names, *added])


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text", tokens_column: str = "tokens", decoded_column: str | None = None) -> DataFrame:
    """``docs`` with ``tokens_column``, the token ids of the whole text.

    Strings of special tokens in a text become those tokens. A null or empty text
    has no tokens. Every row stays; an existing column of that name is replaced.
    With ``decoded_column``, the tokens are also decoded again, in the same pass.
    The file is read here, once, and travels with the job.
    """
    definition = _definition(tokenizer_file)
    added = {tokens_column: ArrayType(IntegerType())} | ({decoded_column: StringType()} if decoded_column else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in small_batches(batches, text_column):
            encoded = tokenizer.encode([text or "" for text in batch[text_column].to_pylist()])
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            new = {tokens_column: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))}
            if decoded_column:
                new[decoded_column] = pa.array([tokenizer.decode(np.frombuffer(ids, np.int32)) for ids in encoded], pa.string())
            yield _with_columns(batch, new)
        tokenizer.rest()
        give_back_memory()

    return docs.mapInArrow(run, _with_fields(docs, added))


def decode_tokens(docs: DataFrame, tokenizer_file: str, tokens_column: str = "tokens", text_column: str = "decoded") -> DataFrame:
    """``docs`` with ``text_column``, the text that ``tokens_column`` stands for; null or no tokens give an empty text."""
    definition = _definition(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            texts = [tokenizer.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch[tokens_column]]
            yield _with_columns(batch, {text_column: pa.array(texts, pa.string())})

    return docs.mapInArrow(run, _with_fields(docs, {text_column: StringType()}))
