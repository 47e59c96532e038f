"""Token ids by byte-level BPE."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache

# How this vocabulary family splits text before merging bytes: contractions, words, numbers, other signs, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# The one token with a meaning of its own; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=4)
def load_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from text to its token ids, as little-endian 32-bit numbers.

    `vocabulary` is a rank file: a base64 token and its id on each line.
    END_OF_TEXT inside a text becomes its own token, as in other readers of this
    vocabulary.
    """
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
