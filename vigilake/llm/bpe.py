"""Linear-time byte-pair encoding (BPE) using longest-match search with backtracking.

A token sequence equals the output of rank-ordered merging if and only if every adjacent pair is
*compatible*: encoding their concatenated text yields the same two tokens. The encoder therefore
picks the longest token compatible with the previous one and backtracks from dead ends, visiting
each at most once.

Supports ``tokenizers`` files for byte-level models that use an end-of-word suffix and discard
whitespace. That library is used only to normalize and pre-tokenize, not to encode or decode.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import tokenizers
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.errors import UnsupportedFormatError
from vigilake.llm import arrays
from vigilake.llm.frames import add_struct_fields, text_or_empty

# Added to the code point of a word's last symbol to form a distinct end-of-word symbol.
_END_OF_WORD_OFFSET = 0x1000
# Per-task cache limits for lazily computed pair-compatibility results and for encoded chunks
# up to a maximum length.
_PAIR_CACHE_SIZE = 1 << 18
_CHUNK_CACHE_SIZE = 1 << 19
_MAX_CACHED_CHUNK_LENGTH = 64
_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 19
# Characters whose normalization is context-independent.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PUNCTUATION = ".,;:!?"


class Vocabulary:
    """Lookup tables built from a tokenizer file. Their size depends only on that file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        vocab = model.get("vocab")
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec["decoder"]:
            raise UnsupportedFormatError(
                f"{path} is no BPE model with word ends and no decoder"
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in merges
        }
        self.parts = {token: pair for pair, token in self.merged.items()}
        self.size = len(vocab)
        self.first_merged = len(vocab) - len(merges)
        if list(self.parts) != list(range(self.first_merged, self.size)):
            raise UnsupportedFormatError(f"the ids of {path} do not follow its merges")

        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        full_vocab = vocab | self.special
        self.spellings = sorted(full_vocab, key=full_vocab.get)
        self.splitter = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}}
        )
        self._index_tokens(suffix)

    def compatible(self, left: int, right: int, id_limit: int) -> bool:
        """Return whether no merge with an id below ``id_limit`` crosses the token boundary.

        Undoes the merges along the boundary in reverse order, checking for a cross-boundary merge
        that would have applied first. Ties are broken in favor of the leftmost merge.
        """
        while self.merged.get((left, right), id_limit) >= id_limit:
            if max(left, right) < self.first_merged:
                return True
            if left > right:
                id_limit, left = left, self.parts[left][1]
            else:
                id_limit, right = right + 1, self.parts[right][0]
        return False

    def _index_tokens(self, suffix: str) -> None:
        """Index the tokens reachable by merging; the file may also list unreachable ones."""
        token_to_text = {
            token: (
                _mark_word_end(text.removesuffix(suffix))
                if text.endswith(suffix)
                else text
            )
            for token, text in enumerate(self.spellings[: self.first_merged])
        }
        for token, (left, right) in self.parts.items():
            if (
                left in token_to_text
                and right in token_to_text
                and self.compatible(left, right, token)
            ):
                token_to_text[token] = token_to_text[left] + token_to_text[right]

        text_to_token = {text: token for token, text in token_to_text.items()}
        self.lengths = [len(token_to_text.get(token, "")) for token in range(self.size)]
        self.next_shorter: list[int | None] = [None] * self.size
        # Scanning a reversed word with the automaton yields the tokens starting at each position.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in text_to_token.items():
            self.automaton.add_word(text[::-1], token)
            while (text := text[:-1]) and text not in text_to_token:
                pass
            self.next_shorter[token] = text_to_token.get(text)
        self.automaton.make_automaton()


class _Encoder(dict):
    """Maps whitespace-delimited chunks to token ids packed as bytes, caching short chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        tokenizer = tokenizers.Tokenizer.from_str(vocabulary.splitter)
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self.around_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: vocabulary.compatible(left, right, vocabulary.size)
        )
        # Fast path: most chunks are one word (any case, optional punctuation); skip pre-tokenizing.
        letters = self.word_letters()
        lowercase = "".join(letter for letter in letters if letter == letter.lower())
        self.symbols = {ord(letter): self.words(letter)[0] for letter in lowercase}
        self.is_plain = re.compile(f"[{lowercase}]+" if lowercase else "(?!)").fullmatch
        word_pattern = f"([{letters}]+)([{_PUNCTUATION}]?)"
        self.is_marked = re.compile(word_pattern if lowercase else "(?!)").fullmatch

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self.is_plain(text):
            encoded = self.backtrack(text.translate(self.symbols))
        elif word_match := self.is_marked(text):
            encoded = (
                self[word_match[1].lower().encode()] + self[word_match[2].encode()]
            )
        else:
            encoded = b"".join(self.pieces(text))
        if len(self) >= _CHUNK_CACHE_SIZE:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = encoded
        return encoded

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(text))]

    def word_letters(self) -> str:
        """Return the letters that are safe for the fast path.

        The tokenizer must only lowercase them, keep them in one word and split off punctuation.
        """
        letters = "".join(
            letter
            for letter in _LATIN_LETTERS
            if self.normalize(letter) == letter.lower()
            and len(self.words(f"x{letter}x")) == 1
        )
        word = "".join(symbols for letter in letters for symbols in self.words(letter))
        splits_punctuation = all(
            self.words(letters + punct) == [word, punct] for punct in _PUNCTUATION
        )
        no_special_conflicts = all(
            token.strip(letters + _PUNCTUATION) for token in self.vocabulary.special
        )
        return letters if splits_punctuation and no_special_conflicts else ""

    def pieces(self, text: str) -> Iterator[bytes]:
        for segment in self.around_special(text):
            if segment in self.vocabulary.special:
                yield array("i", [self.vocabulary.special[segment]]).tobytes()
                continue
            for word in self.words(segment):
                is_plain_ascii = word.isascii() and self.is_plain(word)
                yield self[word.encode()] if is_plain_ascii else self.backtrack(word)

    def backtrack(self, word: str) -> bytes:
        """Encode one word as packed token ids. Positions are indexed from the end of the word."""
        lengths = self.vocabulary.lengths
        next_shorter = self.vocabulary.next_shorter
        # The first match at each position is the longest.
        longest_matches = dict(
            reversed(list(self.vocabulary.automaton.iter(_mark_word_end(word)[::-1])))
        )

        tokens, dead_ends, pos = [], set(), len(word) - 1
        token = longest_matches[pos]
        while pos >= 0:
            if token is None:
                dead_ends.add(pos)
                pos += lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif pos - lengths[token] in dead_ends or (
                tokens and not self.compatible(tokens[-1], token)
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_matches.get(pos)
        return array("i", tokens).tobytes()


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids. Special tokens are recognized but never added."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_chunk = _Encoder(vocabulary).__getitem__
        record_batches = (pa.record_batch({"text": texts}) for texts in batches)
        for block in arrays.iter_text_blocks(record_batches, _BYTES_PER_BATCH):
            contents = (
                value.as_py() or b"" for value in block["text"].cast(pa.large_binary())
            )
            encoded = [
                b"".join(map(encode_chunk, content.split())) for content in contents
            ]
            data, offsets = arrays.flatten_bytes(pa.array(encoded, pa.large_binary()))
            yield arrays.list_array(data.view(np.int32), offsets // 4)

    return bpe_encode(text)


def make_batch_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build the executor-side function that :func:`decode` applies to each batch of id lists.

    Token strings are stored in one buffer with an offset table, and their bytes are copied by id.
    """
    token_strings = pa.array(
        [f" {token}" for token in vocabulary.spellings] + [""], pa.large_string()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        tokens, offsets = arrays.flatten_lists(id_lists)
        empty_index = len(token_strings) - 1
        tokens = np.where(
            (tokens >= 0) & (tokens < empty_index), tokens, empty_index
        ).astype(np.int32)
        data, byte_offsets = arrays.flatten_bytes(token_strings.take(tokens))
        space_prefixed = arrays.binary_array(data, byte_offsets[offsets])
        return compute.binary_replace_slice(space_prefixed, 0, 1, b"").cast(pa.string())

    return decode_batch


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to their raw token strings, joined by spaces. Null and unknown ids are skipped."""
    decode_batch = make_batch_decoder(vocabulary)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            slices = arrays.slice_by_weight(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            )
            yield from (decode_batch(id_lists[row_slice]) for row_slice in slices)

    return bpe_decode(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with each document's token ids, without truncation or padding.

    Null, empty or blank text yields no tokens. Rows are encoded independently, so null document
    ids, duplicate rows and empty input pass through. An existing ``ids`` column is replaced.
    """
    return add_struct_fields(
        docs, F.struct(encode(text_or_empty(), vocabulary).alias("ids"))
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text of each row's ``ids``; empty if there are none."""
    return add_struct_fields(
        encoded, F.struct(decode(F.col("ids"), vocabulary).alias("decoded"))
    )


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)
