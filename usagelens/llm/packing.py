"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised once. Their pieces are spread over groups, and each group is
packed by best-fit decreasing. Dual-feasible functions give a lower bound on the number
of sequences any packing of the group needs. A group that meets its bound is certified
and finished; the others release the sequences that still have room, their documents are
dealt into fewer groups, and those are packed again.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, table

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, settled boolean"


@lru_cache(maxsize=2)
def _encoder(folder: str, name: str):
    """Text to ids. The vocabulary's rank file gives the tokenizer's ids several times
    faster; texts that spell out the special token go through the tokenizer itself."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))

    def encode(text: str) -> list[int]:
        if END_OF_TEXT in text:
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full pieces after a
    first one that takes the remainder."""
    first = n_ids if n_ids <= capacity else n_ids % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str, tokenizer: str = "byte_bpe_50k", capacity: int = 2048
) -> DataFrame:
    """One row per piece of each document; a document is its ids followed by id 0."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer_dir, tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), 0], dtype="<u4")
                rows += [
                    (doc_id, k, start, length, zlib.crc32(ids[start : start + length].tobytes()))
                    for k, (start, length) in enumerate(cut(len(ids), capacity))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Fewest bins that any packing needs, by two families of dual-feasible functions.

    Each function maps sizes so that no full bin exceeds the capacity; the mapped sum over
    the capacity is then a bound. The first family rounds items above ``capacity - t`` up
    to a full bin and drops items below ``t``; the second rounds to multiples of 1/k.
    """
    if not len(sizes):
        return 0
    sizes = np.sort(sizes).astype(np.int64)
    sums = np.concatenate(([0], np.cumsum(sizes)))
    t = np.unique(np.concatenate(([0], sizes[sizes <= capacity // 2])))
    low, high = np.searchsorted(sizes, t, "left"), np.searchsorted(sizes, capacity - t, "right")
    most = int((sums[high] - sums[low] + (len(sizes) - high) * capacity).max())
    bound = -(-most // capacity)
    for k in range(1, 11):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        # in units of capacity * k: exact multiples keep their size, others round down
        units = np.where(exact, sizes * k, scaled // capacity * capacity)
        bound = max(bound, -(-int(units.sum()) // (capacity * k)))
    return bound


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins.

    Open bins are kept by free space; a bit mask of the spaces in use finds the tightest
    bin that an item fits in one step.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = n_bins = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := spaces >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[free].pop()
            if not by_space[free]:
                spaces &= ~(1 << free)
        else:
            free, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = chosen, capacity - free
        if left := free - size:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets, n_bins


def pack_group(group: pd.DataFrame, number: int, capacity: int) -> pd.DataFrame:
    """Pack one group's pieces; ``number`` makes its sequence ids unique.

    A packing from an earlier round stays where the new one needs no fewer sequences.
    Pieces are settled if the group meets its lower bound or their sequence is full.
    """
    sizes = group["length"].to_numpy()
    bins, offsets, n_bins = best_fit_decreasing(sizes, capacity)
    before = group["sequence_id"]
    if before.notna().all() and before.nunique() <= n_bins:
        ids, n_bins = before.to_numpy(np.int64), before.nunique()
        offsets = group["offset"].to_numpy(np.int64)
        bins = np.unique(ids, return_inverse=True)[1]
    else:
        ids = (number << 24) + bins
    room = capacity - np.bincount(bins, weights=sizes, minlength=n_bins)
    certified = n_bins == lower_bound(sizes, capacity)
    return group.assign(
        sequence_id=ids, offset=offsets, settled=certified | (room[bins] == 0)
    )


def _packer(turn: int, last: bool, capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one group in one round. Before the last round every group gives up its roomiest
    sequence, since two groups' last sequences often fit into one."""

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        out = pack_group(group.drop(columns="part"), (turn << 36) + int(key[0]), capacity)
        if last:
            return out.assign(settled=True)
        used = out.groupby("sequence_id")["length"].transform("sum")
        return out.assign(settled=(used == capacity) | out["settled"] & (used > used.min()))

    return packed


def pack(
    pieces: DataFrame, capacity: int = 2048, group_rows: int = 2048, rounds: int = 4
) -> DataFrame:
    """Give each piece a sequence and its place there.

    ``pieces`` has the columns that ``tokenized_pieces`` returns. Repeated rows are packed
    once each; no row is dropped; an empty table gives an empty result.
    """
    names = [c.split()[0] for c in PIECES.split(", ")]
    open_rows = pieces.select(*names).withColumns(
        {"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")}
    )
    done: list[DataFrame] = []
    left = pieces.count()
    for turn in range(rounds):
        n_groups = max(1, math.ceil(left / group_rows))
        last = turn == rounds - 1 or n_groups == 1

        # pieces of one open sequence stay together, so that it can be kept as it is
        deal = F.coalesce("sequence_id", F.xxhash64("doc_id", "piece", "ids_crc32"))
        part = F.pmod(F.xxhash64(deal, F.lit(turn)), F.lit(n_groups))
        placed = saved(
            open_rows.withColumn("part", part).groupBy("part").applyInPandas(_packer(turn, last, capacity), PLACED),
            f"packed-{turn}",
        )
        done.append(placed.where("settled"))
        if last:
            break
        open_rows = placed.where("not settled").drop("settled")
        left = open_rows.count()
        if not left:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("settled")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with the 2048-token training sequence that holds them."""
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack documents (doc_id, text); a null text counts as empty.

    ``tokenizer_dir`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(saved(tokenized_pieces(docs, folder, capacity=capacity), "pieces"), capacity)
