"""Byte-level BPE encoding and decoding of whole texts.

Pre-tokenisation works on arrays, without a regular expression. Every character
gets a symbol from its class and the characters after it. A small automaton says
where a token piece begins. Its steps are functions from state to state, and
composing functions is associative, so the states at all characters come from a
blocked prefix scan over a composition table. The pieces' slices go to a cached
pair merge, once for each distinct piece of a block. Each token's end in the
text's bytes is kept. Decoding looks up each token's bytes and joins them.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.blocks import Block, hash_spans, list_array, ragged_take, text_blocks

# Character classes.
OTHER, LETTER, NUMBER, SPACE = range(4)
# Symbols: the first three classes, then contractions of one and two letters after an apostrophe,
# a space that joins the next piece, another last white space before a piece, and other white space.
SHORT, LONG, JOINS, LAST, INNER = range(3, 8)
# States after a character: what the current piece consists of, or how many letters of a contraction are to come.
DONE, IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_SPACE, JOINING, ONE_LEFT, TWO_LEFT = range(8)
SCAN_WIDTH = 64
#: Longer pieces, such as long runs without spaces, are merged with a heap.
SHORT_PIECE = 100
CACHED_PIECES = 200_000
#: Texts are encoded in blocks of about so many bytes, as the arrays on the way take some fifty times as much.
ENCODED_BYTES = 1 << 18
NO_RANK = 1 << 30


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at the symbol."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else DONE), False
    if symbol in (SHORT, LONG):
        if state not in (IN_OTHER, JOINING):
            return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
        symbol = OTHER
    if symbol in (OTHER, LETTER, NUMBER):
        own = {OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}[symbol]
        return own, state not in (own, JOINING)
    if symbol == INNER:
        return IN_SPACE, state != IN_SPACE
    return (JOINING if symbol == JOINS else DONE), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function that symbols compose to, as rows of next states; each symbol's function; compositions; begins.

    Symbols 8 to 15 are symbols 0 to 7 at the start of a text, which forget the state before.
    """
    steps = [tuple(_step(s, x)[0] for s in range(8)) for x in range(8)] + [(_step(DONE, x)[0],) * 8 for x in range(8)]
    begins = np.array([[_step(s, x)[1] for s in range(8)] for x in range(8)] + [[True] * 8] * 8)
    functions = list(dict.fromkeys([tuple(range(8)), *steps]))
    for f in functions:  # grows while it runs
        functions.extend(x for g in steps if (x := tuple(g[s] for s in f)) not in functions)
    place = {f: i for i, f in enumerate(functions)}
    composed = np.array([[place[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return np.array(functions, np.uint8), np.array([place[f] for f in steps], np.uint16), composed, begins


def _prefixes(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """For each place, the composition of all functions up to and including it."""
    n = len(functions)
    if n <= SCAN_WIDTH:
        out = functions.copy()
        for i in range(1, n):
            out[i] = composed[out[i - 1], out[i]]
        return out
    rows = -(-n // SCAN_WIDTH)
    table = np.zeros(rows * SCAN_WIDTH, functions.dtype)  # function 0 changes nothing
    table[:n] = functions
    table = np.ascontiguousarray(table.reshape(rows, SCAN_WIDTH).T)
    for i in range(1, SCAN_WIDTH):
        table[i] = composed[table[i - 1], table[i]]
    before = np.zeros(rows, functions.dtype)
    before[1:] = _prefixes(table[-1, :-1].copy(), composed)
    return composed[before, table].T.reshape(-1)[:n]


@cache
def character_classes() -> np.ndarray:
    """The class of each code point, asked of tiktoken so that both follow one version of Unicode."""
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    text, classes = points.tobytes().decode("utf-32-le"), np.zeros(0x110000, np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        found = bytes(tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text))
        classes[np.frombuffer(found.decode().encode("utf-32-le"), "<u4")] = kind
    return classes


def piece_starts(block: Block) -> np.ndarray:
    """The byte at which each piece begins."""
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte = np.flatnonzero((block.data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(byte, block.offsets)] = True
    kinds = character_classes()[points]
    symbols = kinds.copy()
    quotes = np.flatnonzero((points == ord("'")) & ~first[1:])
    one = points[quotes + 1].astype(np.uint64)
    two = np.where(first[quotes + 2], 0, points[np.minimum(quotes + 2, len(points) - 1)]).astype(np.uint64)
    symbols[quotes[np.isin(one, [ord(x) for x in "stmd"])]] = SHORT
    symbols[quotes[np.isin(one << np.uint64(32) | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    space = kinds == SPACE
    last = space & ~first[1:] & (np.append(kinds[1:], SPACE) != SPACE)
    symbols[space] = INNER
    symbols[last] = LAST
    symbols[last & (points == 32)] = JOINS
    symbols[first[:-1]] += 8

    functions, of_symbol, composed, begins = _automaton()
    states = functions[_prefixes(of_symbol[symbols], composed), DONE]
    before = np.concatenate([[DONE], states[:-1]])
    return byte[begins[symbols, before]]


class Vocabulary:
    """Token bytes by rank, and the cached pair merge of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.cache = ranks, {}
        tokens = dict(map(reversed, ranks.items()))
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)
        self.offsets = np.cumsum([0, *(len(tokens.get(i, b"")) for i in range(max(tokens) + 1))])
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs, self.pair_ranks = np.array([*sorted(pairs), (1 << 62, 0)], np.int64).T.copy()
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as 32-bit integers."""
        cache = self.cache
        new = [x for x in pieces if x not in cache]
        if len(cache) + len(new) > CACHED_PIECES:
            cache.clear()
            new = pieces
        short = []
        for piece in new:
            if piece in self.ranks:
                cache[piece] = array("i", [self.ranks[piece]]).tobytes()
            elif len(piece) > SHORT_PIECE:
                cache[piece] = self._merge_long(piece)
            else:
                short.append(piece)
        cache.update(zip(short, self._merge_short(short)))
        return [cache[x] for x in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.pair_ranks[place], NO_RANK)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge in all pieces at once: in each round, every piece's leftmost pair of the lowest rank."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(x) for x in pieces])
        joined = np.append(piece[1:] == piece[:-1], False)
        rank = np.where(joined, self._rank(ids, np.roll(ids, -1)), NO_RANK)
        done = []
        while len(ids):
            firsts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), firsts)
            merging = lowest >> 32 < NO_RANK
            at = lowest[merging] & 0xFFFFFFFF
            ids[at] = rank[at]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ended = np.repeat(~merging, np.diff(np.append(firsts, len(ids))))
            done.append((piece[ended], ids[ended]))
            stays &= ~ended
            at = (np.cumsum(stays) - 1)[at]
            ids, piece, rank = ids[stays], piece[stays], rank[stays]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                rank[left] = np.where((piece[left] == piece[right]) & (left < right), self._rank(ids[left], ids[right]), NO_RANK)
        if not done:
            return []
        piece, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        raw, ends = ids[order].astype(np.int32).tobytes(), np.cumsum(np.bincount(piece, minlength=len(pieces))) * 4
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece with a heap, which long runs without spaces need."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, i, end = heapq.heappop(waiting)
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:  # one of the two has been merged meanwhile
                continue
            after[i], after[middle] = end, 0
            before[end] = i
            for a, b in ((before[i], end), (i, after[end] if end < n else 0)):
                if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                    heapq.heappush(waiting, (rank, a, b))
        found, i = [], 0
        while i < n:
            found.append(ranks[piece[i : after[i]]])
            i = after[i]
        return array("i", found).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_block(block: Block, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids, each token's end within its row's bytes, and the number of tokens of each row."""
    if not len(block.data):
        return np.empty(0, np.int32), np.empty(0, np.int32), np.zeros(len(block), np.int64)
    starts = piece_starts(block)
    ends = np.append(starts[1:], len(block.data))
    _, example, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
    raw = block.data.tobytes()
    tokens = vocabulary.merged([raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())])
    bounds = np.cumsum([0, *map(len, tokens)]) // 4
    ids = ragged_take(np.frombuffer(b"".join(tokens), np.int32), bounds, which)
    token_ends = np.cumsum(vocabulary.offsets[ids + 1] - vocabulary.offsets[ids])
    rows = np.searchsorted(token_ends, block.offsets, "right")
    rows[0] = 0
    counts = np.diff(rows)
    return ids, (token_ends - np.repeat(block.offsets[:-1], counts)).astype(np.int32), counts


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text of ``docs``: adds ``tokens``, a struct of the arrays ids and ends.

    ends has the byte of the text's UTF-8 at which each token ends. The ids are
    those of the tiktoken library for the same ranks, without special tokens.
    Null and empty texts have no tokens. The ranks are broadcast; they are as
    large as the vocabulary. Other columns stay; one named tokens is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    others = docs.drop("tokens")
    schema = StructType(others.schema.fields + StructType.fromDDL("tokens struct<ids: array<int>, ends: array<int>>").fields)

    def tokens(batches):
        # One output batch a block: the ids of a whole input batch would be several times its size.
        for batch in batches:
            for block in text_blocks(batch.column("text"), ENCODED_BYTES):
                ids, ends, counts = encode_block(block, shared.value)
                found = pa.StructArray.from_arrays([list_array(ids, counts), list_array(ends, counts)], ["ids", "ends"])
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*rows.columns, found], [*rows.schema.names, "tokens"])

    return others.mapInArrow(tokens, schema)


def _by_id(values: Iterable[str]) -> Column:
    """A literal array with a text for each id; the optimiser splits it once."""
    return F.split(F.lit(",".join(values)), ",")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turn ``tokens`` back into the text's bytes, as the binary column ``decoded``; null tokens give null.

    Only DataFrame functions are used, so decoding needs no memory beside a row's own.
    """
    tokens = dict(map(reversed, ranks.items()))
    parts = _by_id(tokens.get(i, b"").hex() for i in range(max(tokens) + 1))
    return encoded.withColumn("decoded", F.unhex(F.array_join(F.transform("tokens.ids", lambda i: parts[i]), "")))


def id_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a list as little-endian 32-bit integers, one after the other."""
    parts = _by_id(i.to_bytes(4, "little").hex() for i in range(max(ranks.values()) + 1))
    return F.unhex(F.array_join(F.transform(ids, lambda i: parts[i]), ""))
