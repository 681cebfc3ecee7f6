"""Token counting under a unigram model, with Viterbi scores memoized in a trie.

The best segmentation of a word's first n characters depends only on that prefix. Each task
therefore inserts its distinct pre-tokens into a trie, computes each node's forward score once on
creation, and reads a pre-token's count from its final node. This avoids both per-document
segmentation and a shuffle.
"""

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from gridtally.llm.text import null_to_empty

WORD_START = "▁"
MAX_TRIE_NODES = 500_000
UNKNOWN_PENALTY = 10.0

# Scores are fixed-point multiples of this unit, so ties do not depend on summation order.
_SCORE_UNIT = 2.0**-20


def read_vocabulary(path: str, by_rank: bool = False) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    BPE models store only ranks; set ``by_rank`` to derive probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    if not by_rank:
        return {model.id_to_piece(i): model.get_score(i) for i in ids}
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    return {
        model.id_to_piece(i): -math.log(rank * harmonic_sum)
        for rank, i in enumerate(ids, 1)
    }


class PrefixTrie:
    """Trie that caches the score and token count of each pre-token prefix's best segmentation."""

    def __init__(
        self, vocabulary: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        self._most_nodes = max_nodes
        self._byte_score = round(
            (min(vocabulary.values()) - UNKNOWN_PENALTY) / _SCORE_UNIT
        )
        # Index every suffix of every piece so the backward search can stop at the first miss.
        self._endings = {
            piece[i:]: None for piece in vocabulary for i in range(len(piece))
        }
        self._endings |= {
            piece: round(score / _SCORE_UNIT) for piece, score in vocabulary.items()
        }
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("q", [0]), array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: str) -> tuple[int, int]:
        """Insert a pre-token and return its token count and score. Resets an oversized trie first."""
        if len(self._children) > self._most_nodes:
            self._clear()
        children, path, node = self._children, [0], 0
        for character in pre_token:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(pre_token, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _extend(self, pre_token: str, path: list[int]) -> int:
        """Create the next node on ``path``, scored using the best piece ending at that position."""
        scores = self._scores
        counts = self._counts
        suffixes = self._endings
        end = len(path)
        n_bytes = len(pre_token[end - 1].encode())
        best_score = scores[path[-1]] + n_bytes * self._byte_score
        best_count = counts[path[-1]] + n_bytes
        for start in range(end - 1, -1, -1):
            piece_score = suffixes.get(pre_token[start:end], False)
            if piece_score is False:
                break
            if piece_score is not None:
                score = scores[path[start]] + piece_score
                count = counts[path[start]] + 1
                if score > best_score or (score == best_score and count < best_count):
                    best_score, best_count = score, count
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1


def _count_batch(trie: PrefixTrie, texts: pa.Array) -> list[np.ndarray]:
    """Return the pre-token count, token count and score of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    word_stats = np.zeros((len(words.dictionary), 3), np.int64)
    # Sorting keeps words with a shared prefix adjacent, so the prefix is reused before a trie reset.
    sorted_codes = pc.sort_indices(words.dictionary).to_numpy()
    for chunk in np.array_split(sorted_codes, len(sorted_codes) // 10_000 + 1):
        for code, word in zip(chunk.tolist(), words.dictionary.take(chunk).to_pylist()):
            if word:
                word_stats[code] = 1, *trie.insert(WORD_START + word)
    codes = words.indices.to_numpy()
    totals = [
        word_stats[codes[start:end]].sum(axis=0)
        for start, end in zip(offsets, offsets[1:])
    ]
    return list(np.reshape(totals, (-1, 3)).T)


def count_tokens(
    docs: DataFrame, vocabulary: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability`` for each full ``text``.

    A pre-token is a word prefixed with the word-start marker; whitespace itself adds no tokens.
    Each pre-token uses its most probable segmentation, with ties broken by fewest tokens.
    Out-of-vocabulary characters fall back to one token per UTF-8 byte. ``max_nodes`` limits each
    task's trie size and does not affect results. Null or empty text yields all zeros. Every row is
    counted regardless of its id, and empty input produces an empty result.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(broadcast_vocabulary.value, max_nodes)
        for batch in batches:
            n_words, n_tokens, score = _count_batch(trie, batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], n_words, n_tokens, score * _SCORE_UNIT],
                ["doc_id", "n_words", "n_tokens", "log_probability"],
            )

    doc_id_ddl = docs.select("doc_id").schema.toNullable().toDDL()
    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        count_partition,
        f"{doc_id_ddl}, n_words long, n_tokens long, log_probability double",
    )
