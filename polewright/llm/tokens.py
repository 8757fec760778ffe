"""Tokenize text into token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from polewright.llm.batches import decode_texts, flatten_lists, to_list_array, slices

WORD_CHUNK_BYTES = 6 << 20
REMEMBERED_WORDS = 750_000
WORDS_PER_CALL = 100
_PROBE_TEXT = "It's  two\twords,\nand 12 more. "

# Most words are "plain": Latin-1 letters with an optional trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_MARKS}]?$"

Encoded = tuple[np.ndarray, np.ndarray]
WordTokenizer = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer and its end-of-document id. It is shipped to tasks, so they need no file access."""

    definition: str
    end_id: int
    by_word: bool = False
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls,
        path: str,
        end_id: int,
        *,
        by_word: bool = False,
        specials_as_text: bool = False,
    ) -> Encoding:
        """Load an encoding from a vocabulary file.

        ``by_word`` tokenizes each distinct word once per task, which is several times faster. It produces the same
        ids if the tokenizer treats whitespace only as a separator, and raises ``ValueError`` if a probe shows that
        whitespace is encoded. With ``specials_as_text``, special tokens in the input are encoded as ordinary text.
        """
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            text_ids, *word_ids = _encode(
                Tokenizer.from_str(definition), [_PROBE_TEXT, *_PROBE_TEXT.split()]
            )
            if text_ids != list(chain.from_iterable(word_ids)):
                raise ValueError(
                    f"{path} encodes white space, so its words cannot be tokenized apart"
                )
        return cls(definition, end_id, by_word, specials_as_text)

    def encoder(
        self,
    ) -> Callable[[pa.Array], Iterator[tuple[slice, np.ndarray, np.ndarray]]]:
        """Return a function that yields each chunk's row slice, flattened ids and per-row token counts.

        ``end_id`` is appended to every row, so a null or empty text encodes to that id alone.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        cache = _CachedWordTokenizer(tokenizer) if self.by_word else None

        def encode(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
            for rows in slices(texts, WORD_CHUNK_BYTES) if cache else slices(texts):
                ids, lengths = (
                    cache.encode(texts[rows])
                    if cache
                    else _flatten_ids(_encode(tokenizer, decode_texts(texts[rows])))
                )
                yield rows, np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1
            # The Python worker outlives this task, so release Arrow's unused memory for other work on the executor.
            pa.default_memory_pool().release_unused()

        return encode

    def token_bytes(self, text: Column | str, dtype: str = "<u4") -> Column:
        """Return the text's token ids, including ``end_id``, packed into one binary value as NumPy ``dtype``."""

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for texts in batches:
                for _, ids, lengths in encode(texts):
                    yield ids_to_bytes(ids, lengths, dtype)

        return F.arrow_udf(tokenize, "binary")(text)


def ids_to_bytes(ids: np.ndarray, lengths: np.ndarray, dtype: str = "<u4") -> pa.Array:
    """Split the flattened ``ids`` into binary values, where ``lengths`` gives the number of ids in each."""
    if ids.max(initial=0) > np.iinfo(dtype).max:
        raise OverflowError(f"The id {ids.max()} does not fit the type {dtype}")
    offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * np.dtype(dtype).itemsize, pa.int32()
    )
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(ids.astype(dtype).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Spark allocates one core per task, so a thread pool in each task would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _flatten_ids(id_lists: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.array(
        [len(ids) for ids in id_lists], np.int64
    )


class _CachedWordTokenizer:
    """Tokenizes texts word by word, using a bounded cache of token ids per word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenize_any = _make_word_tokenizer(tokenizer)
        self._tokenize_plain = _make_plain_word_tokenizer(tokenizer, self._tokenize_any)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Encoded:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().cast(pa.string()).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids, word_lengths = flatten_lists(
            self._ids.take(cache_indices).take(words.indices)
        )
        # Frequent words tend to appear early, so keep the oldest entries when trimming the cache.
        self._words, self._ids = (
            self._words[:REMEMBERED_WORDS],
            self._ids[:REMEMBERED_WORDS],
        )
        return ids, np.diff(
            np.append(0, np.cumsum(word_lengths))[word_lists.offsets.to_numpy()]
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and adding any cache misses."""
        # Build the hash table on these words and probe it with the cached ones, which keeps the table small.
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_plain = pc.match_substring_regex(
            distinct_words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for tokenize, mask in (
            (self._tokenize_plain, is_plain),
            (self._tokenize_any, ~is_plain),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, tokenize(distinct_words.take(misses))]
            )
        return cache_indices


def _make_word_tokenizer(
    tokenizer: Tokenizer, normalize: Callable[[str], str] = str
) -> WordTokenizer:
    """Build a batched word tokenizer. Words never contain a newline, so a newline token delimits them."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def tokenize(words: pa.Array) -> pa.ListArray:
        raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        chunks = (
            b"\n".join(raw[start : start + WORDS_PER_CALL])
            for start in range(0, len(raw), WORDS_PER_CALL)
        )
        id_lists = (
            _encode(tokenizer, [normalize(chunk.decode(errors="replace")) + "\n"])[0]
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        is_boundary = ids == tokenizer.token_to_id("\n")
        return to_list_array(
            ids[~is_boundary], np.diff(np.flatnonzero(is_boundary), prepend=-1) - 1
        )

    return tokenize


def _make_plain_word_tokenizer(
    tokenizer: Tokenizer, fallback: WordTokenizer
) -> WordTokenizer:
    """Build a fast path for plain words that skips the tokenizer's regexes, which take half of its run time.

    It assumes a byte-level tokenizer that lowercases and splits on punctuation. Returns ``fallback`` unless both
    produce the same ids for every letter and punctuation mark.
    """
    fast_tokenizer = Tokenizer(tokenizer.model)
    steps = [
        pre_tokenizers.Punctuation(),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ]
    fast_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    tokenize = _make_word_tokenizer(fast_tokenizer, str.lower)
    probe = pa.array(
        [f"{letter}Ab{letter}{mark}" for letter in _LETTERS for mark in ("", *_MARKS)]
    )
    return tokenize if tokenize(probe) == fallback(probe) else fallback
