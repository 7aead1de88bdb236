"""A size-bounded cache of token IDs by word, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Enough for about 750,000 typical words.
CACHE_BYTES = 24 << 20
MAX_CACHED_WORD_LENGTH = 48

_ENTRY_SCHEMA = pa.schema([("word", pa.binary()), ("ids", pa.binary())])
_MAX_CHUNKS = 256


class WordCache:
    """Cache ``encode`` results by word in flat Arrow buffers, using a fifth of the memory of a Python dict.

    When full, the cache evicts the newest half of its entries, because frequent words tend to be seen early.
    """

    def __init__(
        self, encode: Callable[[bytes], bytes], max_bytes: int = CACHE_BYTES
    ) -> None:
        self.encode, self.max_bytes = encode, max_bytes
        self.entries = _ENTRY_SCHEMA.empty_table()

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word, encoding only distinct cache misses."""
        dict_encoded = words.view(pa.binary()).dictionary_encode()
        # Build the hash table on the input and probe it with the cached words, so no index is kept between calls.
        match_indices = pc.index_in(self.entries["word"], dict_encoded.dictionary)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
        new_words = dict_encoded.dictionary.take(miss_indices)
        new_ids = pa.array(
            map(self.encode, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays(
            [*self.entries["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table([new_words, new_ids], schema=_ENTRY_SCHEMA))
        return scatter_values(ids, np.concatenate([hit_indices, miss_indices])).take(
            dict_encoded.indices
        )

    def _remember(self, new_entries: pa.Table) -> None:
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(new_entries["word"]), MAX_CACHED_WORD_LENGTH)
        )
        self.entries = pa.concat_tables([self.entries, cacheable])
        while self.entries.num_rows and self.entries.nbytes > self.max_bytes:
            # Use filter because a slice would keep the full underlying buffers in memory.
            self.entries = self.entries.filter(
                np.arange(self.entries.num_rows) < self.entries.num_rows // 2
            )
        if self.entries["word"].num_chunks > _MAX_CHUNKS:
            self.entries = self.entries.combine_chunks()


def scatter_values(values: pa.Array, target_indices: np.ndarray) -> pa.Array:
    """Return an array with ``values[i]`` at position ``target_indices[i]``. The indices must be a permutation."""
    source_indices = np.empty(len(target_indices), np.intp)
    source_indices[target_indices] = np.arange(len(target_indices))
    return values.take(source_indices)
