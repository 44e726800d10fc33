"""Tokenizer loading and encoding. Tokenizer files must be available at the same path on every executor."""

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from depotwatch.llm.batches import to_binary_array, to_byte_buffers, lengths_to_offsets

# Pre-tokenization pattern for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 200

ID_TYPE = np.dtype("<u4")


def vocabulary_path(name: str) -> str:
    """Return the path to ``name`` in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a ``tiktoken`` ranks file."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """Encodes texts as token IDs using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer never merges across the word boundary before a leading space. For these tokenizers,
    each distinct word is encoded once and cached, which produces the same IDs several times faster.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as packed ``ID_TYPE`` values."""
        if not self._by_word:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        encoded = self._encode_by_word(texts)
        for token in self._added_tokens:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                encoded[row] = self._encode_whole(texts[row].as_py())
        return encoded

    def _encode_whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        data, offsets = to_byte_buffers(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. Cache misses are encoded and appended to the cache until it is full."""
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching space-prefixed ones per tokenizer call and splitting the IDs by word byte length."""
        data, offsets = to_byte_buffers(words)
        can_concat = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(data, offsets[np.append(~can_concat, True)]).cast(
            pa.large_string()
        )
        ids = b"".join(map(self._encode_whole, chunks.to_pylist()))
        token_offsets = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids, ID_TYPE)]
        )
        return to_binary_array(
            ids, np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that are definitely followed by non-whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    return is_word_start
