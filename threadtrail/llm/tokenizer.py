"""Batch text tokenization with the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import chain, islice, pairwise, repeat
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadtrail.llm.arrays import (
    ArrowTransform,
    as_binary,
    as_lists,
    concat_bytes,
    concat_lists,
    apply_conditionally,
    lengths_of,
    offsets,
)
from threadtrail.llm.piece_cache import MAX_PIECES, PieceCache

# Matches a word of Latin or Cyrillic letters, which is a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_SYMBOLS = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether `config` defines a plain byte-level BPE, whose tokens never cross a `_words` boundary."""

    def fits_within_word(token: dict) -> bool:
        has_no_delimiter = all(
            "!" <= char <= "~" and char not in ",." for char in token["content"]
        )
        return has_no_delimiter and not (token["lstrip"] or token["rstrip"])

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(chr(symbol) in model["vocab"] for symbol in _BYTE_SYMBOLS)
        and all(map(fits_within_word, config["added_tokens"]))
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries and return the pieces and their count per text.

    Splits occur before a space or line feed that follows non-whitespace, after such a line feed
    unless whitespace follows it, and before a comma or period that follows a letter.
    """
    data = concat_bytes(texts)
    text_offsets = offsets(lengths_of(texts))
    ends_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    # All characters with the UTF-8 lead byte C3 are letters, except × and ÷.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    # Every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    ends_nonspace = (data > 0x20) & (data < 0x7F)
    ends_nonspace[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    ends_nonspace[2:] |= (data[:-2] == 0xE0) | ((data[:-2] > 0xE3) & (data[:-2] < 0xF0))

    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_nonspace[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= ends_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[2:-1] |= (
        ends_nonspace[:-2]
        & (data[1:-1] == ord("\n"))
        & (ends_nonspace[2:] | (data[2:] == 0xC3))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return as_binary(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _to_byte_symbols(words: pa.Array) -> Iterator[str]:
    """Convert each word to byte-level vocabulary symbols."""
    symbols = _BYTE_SYMBOLS[concat_bytes(words)].tobytes().decode("utf-16-le")
    return (
        symbols[start:end]
        for start, end in pairwise(offsets(lengths_of(words)).tolist())
    )


def _dispatch_by_word_type(
    words: pa.Array, plain_fn: ArrowTransform, fallback_fn: ArrowTransform
) -> pa.Array:
    words = words.view(pa.string())
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return apply_conditionally(words, is_plain, plain_fn, fallback_fn)


class TextTokenizer:
    """A tokenizer loaded from a ``tokenizer.json`` file on the driver and serialized with the tasks.

    By default, the library parses special token strings in a text as special tokens. With
    `specials_as_text`, they are encoded as ordinary text.
    """

    def __init__(self, path: str, specials_as_text: bool = False):
        self._specials_as_text = specials_as_text
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._is_wordwise = _is_plain_byte_level_bpe(json.loads(self._definition))
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(id_) or "") for id_ in range(self.n_ids)]
        )

    def _load(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def encoder(self) -> ArrowTransform:
        """Return a function that encodes texts to the library's token ids, without adding special tokens.

        Only distinct words are tokenized when doing so gives the same result.
        """
        tokenizer = self._load()

        def encode_full_pipeline(texts: pa.Array) -> pa.ListArray:
            encoded = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return pa.array(encoded, pa.list_(pa.int32()))

        def encode_bpe_only(words: pa.Array) -> pa.ListArray:
            word_offsets = offsets(lengths_of(words))
            tokens = chain.from_iterable(
                map(tokenizer.model.tokenize, _to_byte_symbols(words))
            )
            ids = np.fromiter(map(attrgetter("id"), tokens), np.int32)
            return as_lists(
                ids,
                np.diff(np.searchsorted(offsets(self._token_bytes[ids]), word_offsets)),
            )

        cache = PieceCache(
            lambda words: _dispatch_by_word_type(
                words, encode_bpe_only, encode_full_pipeline
            )
        )

        def encode_by_words(texts: pa.Array) -> pa.ListArray:
            words, n_words = _words(texts)
            return concat_lists(cache(words), n_words)

        return encode_by_words if self._is_wordwise else encode_full_pipeline

    def counter(self) -> ArrowTransform:
        """Return a function that counts the ids `encoder` produces per text, without materializing them."""
        tokenizer = self._load()
        cache: dict[bytes, int] = {}

        def count_full_pipeline(texts: pa.Array) -> pa.Array:
            singletons = texts.to_numpy(zero_copy_only=False)[:, None].tolist()
            encoded = (
                tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0]
                for batch in singletons
            )
            return pa.array(np.fromiter(map(len, encoded), np.int64))

        def count_bpe_only(words: pa.Array) -> pa.Array:
            return pa.array(
                np.fromiter(
                    map(len, map(tokenizer.model.tokenize, _to_byte_symbols(words))),
                    np.int64,
                )
            )

        def count_by_words(texts: pa.Array) -> pa.Array:
            words, n_words = _words(texts)
            dict_array = words.dictionary_encode()
            unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
            counts = np.fromiter(map(cache.get, unique_words, repeat(-1)), np.int64)
            is_miss = counts < 0
            counts[is_miss] = _dispatch_by_word_type(
                dict_array.dictionary.filter(is_miss),
                count_bpe_only,
                count_full_pipeline,
            ).to_numpy()
            cache.update(
                islice(
                    zip(unique_words[is_miss], counts[is_miss].tolist()),
                    MAX_PIECES - len(cache),
                )
            )
            return pa.array(
                np.diff(
                    offsets(counts[dict_array.indices.to_numpy()])[offsets(n_words)]
                )
            )

        return count_by_words if self._is_wordwise else count_full_pipeline
