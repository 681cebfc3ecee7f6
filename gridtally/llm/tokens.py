"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from gridtally.llm.text import null_to_empty

_WORDS_PER_TEXT = 200
_TEXTS_PER_CALL = 64
# UTF-8 lead bytes of characters that may be whitespace: ASCII, and U+0085 to U+3000.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: len(data[1:])] = (data[:-1] == 0x20) & ~_MAY_START_SPACE[data[1:]]
    return mask


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each word; return the dictionary-encoded words and per-text offsets."""
    data, offsets = _to_bytes_and_offsets(texts)
    boundaries = _word_start_mask(data)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return _to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


class BatchEncoder:
    """Encode an Arrow string column with a ``tokenizers`` tokenizer.

    A plain byte-level tokenizer always starts a new token at the space before a word. For these
    tokenizers, texts are split at those spaces and each distinct word is encoded once, which
    produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(t.lstrip or t.rstrip or " " in t.content for t in added_tokens)
            and all(t.content.isascii() for t in added_tokens)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, np.uint32)

    def _word_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, text_offsets = _dictionary_encode_words(texts)
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids = self._of_words(words.dictionary)
        for start, end in zip(text_offsets, text_offsets[1:]):
            yield ids.take(words.indices[start:end]).values.to_numpy()

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return token ids per word by encoding concatenated words and splitting at byte offsets."""
        data, offsets = _to_bytes_and_offsets(words)
        is_boundary = ~_word_start_mask(data)[offsets]
        is_boundary[:-1] |= np.diff(offsets) == 1
        is_boundary[::_WORDS_PER_TEXT] = True
        encoded_runs = self._whole(_to_string_array(data, offsets[is_boundary]))
        ids = np.concatenate(list(chain([np.empty(0, np.uint32)], encoded_runs)))
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int64)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (packed
    little-endian uint32). Only documents exceeding ``max_length`` are split. The first chunk holds
    the remainder so that the end of the document has a full context window. Null or empty text
    yields only ``eos_id``. Rows are chunked independently, regardless of id. If
    ``specials_as_text`` is set, special token strings in the input are encoded as ordinary text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = BatchEncoder(broadcast_tokenizer.value, specials_as_text)
        for batch in batches:
            chunks = []
            for row_index, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(ids, eos_id).astype("<u4")
                chunk_ends = range(
                    (len(ids) - 1) % max_length + 1, len(ids) + 1, max_length
                )
                for chunk_index, end in enumerate(chunk_ends):
                    start = max(0, end - max_length)
                    chunks.append(
                        (
                            row_index,
                            chunk_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
                if len(chunks) >= 1024 or row_index == len(batch) - 1:
                    row_indices, chunk_indices, *other_cols = map(list, zip(*chunks))
                    values = [
                        batch["doc_id"].take(row_indices),
                        pa.array(chunk_indices, pa.int32()),
                        *other_cols,
                    ]
                    yield pa.record_batch(
                        values, ["doc_id", "piece", "start", "length", "ids"]
                    )
                    chunks = []

    doc_id_ddl = docs.select("doc_id").schema.toNullable().toDDL()
    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        tokenize_partition,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )
