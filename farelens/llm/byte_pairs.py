"""Byte-level BPE encoding and decoding with segment trees.

Over the byte positions of a piece of text stands a segment tree whose root holds the lowest rank of
all adjacent pairs, the leftmost on ties.  A merge takes the root's pair and updates the leaves of the
live neighbours, each in logarithmic time.  Pieces of similar length are merged side by side: numpy
does one merge in each of many trees at a time.  A few long pieces are merged one by one.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from farelens.llm.shared import portions

#: How texts are split into pieces before merging; no merge crosses a piece's ends.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(1) << 62
TREES_AT_ONCE = 1 << 18  # leaves
FEW_TREES = 12  # so few trees are merged one by one
KNOWN_BYTES = 1 << 25  # of pieces seen lately and their ids
ENTRY_BYTES = 200  # what a known piece takes besides its text and ids
TEXT_AT_ONCE = 1 << 20  # characters


class BytePairs:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self.tokens) + 1
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {self.ranks[left] * self.size + self.ranks[right]: rank for token, rank in self.ranks.items()
                 for cut in range(1, len(token)) if (left := token[:cut]) in self.ranks and (right := token[cut:]) in self.ranks}
        # a hash table with open addressing: a pair lies at its slot or, after a collision, in the next free one
        bits = 3 + len(pairs).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs = np.full((1 << bits) + len(pairs), -1, np.int64)
        self.merged = np.full(len(self.pairs), NO_PAIR, np.int64)
        todo, ranks = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slot = self._slot(todo)
        while len(todo):
            free = self.pairs[slot] < 0
            self.pairs[slot[free]], self.merged[slot[free]] = todo[free], ranks[free]
            left = self.pairs[slot] != todo
            todo, ranks, slot = todo[left], ranks[left], slot[left] + 1
        self.known: dict[str, bytes] = {}  # pieces seen lately, with their ids
        self.known_bytes = 0

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; ``NO_PAIR`` for pairs that don't merge and for id -1."""
        pair = np.where((left | right) < 0, -2, left * self.size + right)
        slot = self._slot(pair)
        there = self.pairs[slot]
        ranks = np.where(there == pair, self.merged[slot], NO_PAIR)
        open_ = np.flatnonzero((there != pair) & (there >= 0))
        while len(open_):
            slot[open_] += 1
            there = self.pairs[slot[open_]]
            found = there == pair[open_]
            ranks[open_[found]] = self.merged[slot[open_[found]]]
            open_ = open_[~found & (there >= 0)]
        return ranks

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        width = 1 << max(map(len, pieces)).bit_length()  # the last leaf stays free: it stands for both ends
        lengths = np.array([len(piece) for piece in pieces])
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        places = np.arange(width)
        after = np.where(places + 1 < lengths[:, None], places + 1, width - 1)
        before = np.broadcast_to(np.where(places > 0, places - 1, width - 1), ids.shape).copy()
        tree = np.full((len(pieces), 2 * width), NO_PAIR, np.int64)
        ranks = self._pair_ranks(ids.ravel(), np.take_along_axis(ids, after, 1).ravel()).reshape(ids.shape)
        tree[:, width:] = np.where(ranks < NO_PAIR, ranks * width + places, NO_PAIR)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2

        flat_ids, flat_after, flat_before, flat_tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        row = np.arange(len(pieces))
        while True:
            best = tree[row, 1]
            going = best < NO_PAIR
            row, best = row[going], best[going]
            if not len(row):
                break
            base, place = row * width, best % width
            gone = flat_after[base + place]
            following, previous = flat_after[base + gone], flat_before[base + place]
            new = best // width
            flat_ids[base + place], flat_ids[base + gone] = new, -1
            flat_after[base + place], flat_before[base + following] = following, place
            right = self._pair_ranks(new, flat_ids[base + following])
            left = self._pair_ranks(flat_ids[base + previous], new)
            for at, rank in ((gone, None), (place, right), (previous, left)):
                node = 2 * base + width + at
                flat_tree[node] = NO_PAIR if rank is None else np.where(rank < NO_PAIR, rank * width + at, NO_PAIR)
            root = 2 * base
            for at in (gone, place, previous):
                node = at + width
                value = flat_tree[root + node]
                for _ in range(width.bit_length() - 1):
                    value = np.minimum(value, flat_tree[root + (node ^ 1)])
                    node >>= 1
                    flat_tree[root + node] = value
        ends = np.cumsum(4 * (ids >= 0).sum(axis=1)).tolist()
        data = ids[ids >= 0].astype("<u4").tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def merge_one(self, piece: bytes) -> bytes:
        """The ids of one piece, as ``merge`` gives them, with no numpy call per merge."""
        size, none = len(piece), int(NO_PAIR)
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = np.append(self._pair_ranks(ids[:-1], ids[1:]), NO_PAIR)
        leaves = np.where(ranks < NO_PAIR, ranks * size + np.arange(size), NO_PAIR)
        tree = np.concatenate([leaves, leaves])  # the leaves are the second half; node k stands over 2k and 2k + 1
        end = size
        while end > 1:
            start = (end + 1) // 2
            tree[start:end] = np.minimum(tree[2 * start : 2 * end : 2], tree[2 * start + 1 : 2 * end : 2])
            end = start
        tree, ids = array("q", tree.tobytes()), array("q", ids.tobytes())
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size))
        rank_of, tokens = self.ranks.get, self.tokens

        def put(place: int, other: int) -> None:
            """The pair at ``place`` now is that with ``other``, if there is one."""
            rank = rank_of(tokens[ids[place]] + tokens[ids[other]]) if 0 <= other < size else None
            value, node = none if rank is None else rank * size + place, place + size
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        while (best := tree[1]) < none:
            rank, place = divmod(best, size)
            gone = after[place]
            following = after[gone]
            put(gone, -1)
            ids[place], ids[gone] = rank, -1
            after[place], before[following] = following, place
            put(place, following)
            if before[place] >= 0:
                put(before[place], place)
        ids = np.frombuffer(ids, np.int64)
        return ids[ids >= 0].astype("<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode ``pieces`` and keep their ids."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (rank := self.ranks.get(data)) is not None:
                self.known[piece] = np.uint32(rank).tobytes()
            else:
                by_width.setdefault(len(data).bit_length(), []).append((piece, data))
        for width, group in by_width.items():
            step = TREES_AT_ONCE >> width
            for start in range(0, len(group), max(1, step)):
                names, data = zip(*group[start : start + max(1, step)], strict=True)
                found = self.merge(data) if len(data) > FEW_TREES else map(self.merge_one, data)
                self.known.update(zip(names, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = regex.compile(PATTERN).findall
        pieces = [split(text) for text in texts]
        new = {piece for text in pieces for piece in text if piece not in self.known}
        self.known_bytes += sum(ENTRY_BYTES + 5 * len(piece) for piece in new)
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, text)) for text in pieces]
        if self.known_bytes > KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def coder(ranks_file: bytes) -> BytePairs:
    """The encoder for a vocabulary file, built once per process."""
    return BytePairs(ranks_file)


def ranks_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``ids``, the text's token ids as little-endian 32-bit integers.

    Whole texts are encoded, without special tokens.  With ``decode``, the column ``decoded`` holds the bytes that
    the ids stand for, read back from them alone.  A null text is an empty one and has no ids.  Other columns
    are ignored; repeated rows give repeated results.  An empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in portions([text or "" for text in batch["text"].to_pylist()], TEXT_AT_ONCE):
                ids = coder(ranks).encode(texts)
                columns = [ids, list(map(coder(ranks).decode, ids))] if decode else [ids]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(texts)), *(pa.array(c, pa.binary()) for c in columns)],
                                                 ["doc_id", "ids", "decoded"][: 1 + len(columns)])
                done += len(texts)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary" + (", decoded binary" if decode else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    both = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_file(), decode=True)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
