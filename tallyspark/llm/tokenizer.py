"""Token ids of many texts at once: each distinct word of a block is encoded only once."""

from __future__ import annotations

import json
from functools import lru_cache, partial

import numpy as np
import tiktoken

from .text import WHITESPACE, Block, SpanHasher

#: Where the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Non-ASCII white space in UTF-8 (next line, no-break, ogham, en quad to hair, separators, narrow
#: and mathematical, ideographic): a text holding any is encoded whole.
WIDE_SPACES = [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file; added tokens have their own ids.

    An added token that takes in white space or stands only as a whole word is an error.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    added = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
    for token in model.get("added_tokens", []):
        if token["lstrip"] or token["rstrip"] or token["single_word"] or any(c.isspace() for c in token["content"]):
            raise ValueError(f"{path}: added token {token['content']!r} is of a kind that is not supported")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in added.values()}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def encode_rows(encoding: tiktoken.Encoding, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows one after another, and where each row begins in them.

    A token never reaches over the start of white space, so a text splits there into parts that
    encode alike wherever they stand.
    """
    data, offsets = block.data, block.offsets
    space = WHITESPACE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    lead = np.flatnonzero(np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3]))
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    two = padded[lead] << 8 | padded[lead + 1]
    wide = lead[np.isin(np.where(padded[lead] == 0xC2, two, two << 8 | padded[lead + 2]), WIDE_SPACES)]
    for row in np.unique(np.searchsorted(offsets, wide, "right") - 1):
        starts[offsets[row]:offsets[row + 1]] = False
    starts[offsets] = True
    starts = np.flatnonzero(starts[:-1])
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, first, part = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    has_added = any(token.encode() in raw for token in encoding.special_tokens_set)
    encode = partial(encoding.encode, allowed_special="all") if has_added else encoding.encode_ordinary
    ids = [encode(raw[s:e].decode("utf-8", "replace")) for s, e in zip(starts[first].tolist(), ends[first].tolist())]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for part_ids in ids for i in part_ids), np.uint32, int(sizes.sum()))
    begin, counts = (np.cumsum(sizes) - sizes)[part], sizes[part]
    before = np.concatenate([[0], np.cumsum(counts)])
    tokens = flat[np.repeat(begin - before[:-1], counts) + np.arange(before[-1])]
    return tokens, before[np.searchsorted(starts, offsets)]
