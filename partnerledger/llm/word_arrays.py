"""Array representations of tokenized texts, for operators that hash or count word n-grams within a task."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The arrays for a batch of texts use about 50 times the batch's size in memory.
BYTES_AT_ONCE = 2 * 2**20
CHUNK_BYTES = 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Item = TypeVar("Item")


class EncodedWords(NamedTuple):
    """The concatenated, dictionary-encoded words of a batch of texts.

    ``codes`` indexes into the ``spellings`` dictionary, and text ``i`` starts at offset ``bounds[i]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def runs(self, max_length: int) -> Iterator[np.ndarray]:
        """Return the ``word_ngram_hashes`` of these words, hashing each distinct word once."""
        vocabulary = self.spellings.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return word_ngram_hashes(hashes[self.codes], max_length)


def word_ngram_hashes(word_hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position, as one array for each n from 1 to ``max_length``."""
    yield (hashes := word_hashes)
    for length in range(1, max_length):
        yield (
            hashes := (hashes[:-1] ^ hashes[:-1] >> 32) * HASH_MULTIPLIER
            + word_hashes[length:]
        )


def split_words(texts: list[bytes] | pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    tokens = lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.append(0, np.cumsum(non_empty))[lists.offsets.to_numpy()],
    )


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Yield batches of items, flushing each as soon as its size reaches ``BYTES_AT_ONCE``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        if (total := total + size(item) + 1) >= BYTES_AT_ONCE:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def chunk_at_spaces(text: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield chunks of ``text`` that end at the first space after ``size`` bytes, so that no word is split."""
    start = 0
    while (end := text.find(b" ", start + size)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def group_by_bucket(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    """Return one row per distinct ``bucket``, with each column's values collected into a list.

    Spark shuffles a few large rows many times faster than millions of small ones.
    """
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values).take(order))
        for name, values in columns.items()
    }
    return {"bucket": pa.array(bucket_ids, pa.int64()), **lists}
