"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (contractions, words, numbers, punctuation,
white space), then each piece is merged on its own. The cuts are found without a
regular expression: every code point maps to a class, every class to a transition
function of a small automaton, and because such functions compose associatively,
blocks of text are scanned side by side and joined afterwards. Equal pieces of a
batch are merged once. Merging follows the vocabulary's ranks: the lowest-ranked
neighbouring pair first, the leftmost of equals.

Null and empty texts have no ids. Special-token strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, with_fields

# Classes of code points. r and v end a contraction together with e, l with another l.
LETTER, ENDING, NUMBER, OTHER, APOSTROPHE, SPACE, WHITE, R_OR_V, L, E, END = range(11)
WHITE_SPACE = "\t\n\v\f\r\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))

# What the automaton reads: a class, with the following class where that decides.
WORD, ONE_LETTER, TWO_LETTERS, DIGIT, MARK, QUOTE, LAST_SPACE, LAST_WHITE, INNER_WHITE = range(9)
# States: what the text read so far ends with.
FRESH, JOINS, IN_WORD, IN_NUMBER, IN_MARKS, QUOTED, HALF_ENDING, IN_WHITE = range(8)

LONG_PIECE = 128
NO_RANK = np.int64(1) << 62


def next_state(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece starts with it."""
    if state == HALF_ENDING:
        return FRESH, False
    if symbol in (WORD, ONE_LETTER, TWO_LETTERS):
        if state == QUOTED and symbol != WORD:
            return (FRESH if symbol == ONE_LETTER else HALF_ENDING), False
        return IN_WORD, state not in (JOINS, IN_WORD)
    if symbol == DIGIT:
        return IN_NUMBER, state not in (JOINS, IN_NUMBER)
    if symbol in (MARK, QUOTE):
        starts = state not in (JOINS, IN_MARKS, QUOTED)
        return (QUOTED if starts and symbol == QUOTE else IN_MARKS), starts
    if symbol == INNER_WHITE:
        return IN_WHITE, state != IN_WHITE
    return (JOINS if symbol == LAST_SPACE else FRESH), True


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    classes = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            classes[c] = LETTER if kind == "L" else NUMBER
    classes[[ord(c) for c in WHITE_SPACE]] = WHITE
    for letters, kind in (("stmd", ENDING), ("rv", R_OR_V), ("l", L), ("e", E), ("'", APOSTROPHE), (" ", SPACE)):
        classes[[ord(c) for c in letters]] = kind
    return classes


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of a class, by the class that follows it."""
    table = np.zeros((END + 1, END + 1), np.uint8)
    plain = {ENDING: ONE_LETTER, NUMBER: DIGIT, OTHER: MARK, APOSTROPHE: QUOTE}
    for kind in range(END):
        for after in range(END + 1):
            symbol = plain.get(kind, WORD)
            if (kind, after) in ((R_OR_V, E), (L, L)):
                symbol = TWO_LETTERS
            elif kind in (SPACE, WHITE):
                last = after not in (SPACE, WHITE, END)
                symbol = (LAST_SPACE if kind == SPACE else LAST_WHITE) if last else INNER_WHITE
            table[kind, after] = symbol
    return table


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols and their sequences apply to the state.

    Returns the function of each symbol (and, from 9 on, of each symbol that opens
    a text), the table that composes two functions, the functions themselves, and
    whether a piece starts, by state and symbol.
    """
    steps = [tuple(next_state(s, a)[0] for s in range(8)) for a in range(9)]
    steps += [(f[FRESH],) * 8 for f in steps]
    found = {tuple(range(8)): 0}
    for f in found.copy().keys() | set(steps):
        found.setdefault(f, len(found))
    todo = list(found)
    while todo:
        f = todo.pop()
        for g in steps:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                todo.append(h)
    functions = np.array(list(found), np.uint8)
    compose = np.array([[found[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    starts = np.array([[next_state(s, a)[1] for a in range(9)] for s in range(8)])
    return np.array([found[f] for f in steps], np.uint16), compose, functions, starts


def composed(steps: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Running composition of functions: blocks side by side, then their totals."""
    n, size = len(steps), len(compose)
    width = max(1, int(n**0.5))
    if n <= 64:
        out = steps.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], steps[i]]
        return out
    rows = -(-n // width)
    grid = np.zeros(rows * width, steps.dtype)
    grid[:n] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    flat = compose.ravel()
    for k in range(1, width):
        grid[k] = flat[grid[k - 1].astype(np.int32) * size + grid[k]]
    before = np.zeros(rows, steps.dtype)
    before[1:] = composed(grid[-1], compose)[:-1]
    grid = flat[before.astype(np.int32) * size + grid]
    return grid.T.ravel()[:n]


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points of joined texts) where pieces start.

    ``text_starts`` holds the first position of every text that isn't empty.
    """
    if len(points) == 0:
        return np.empty(0, np.int64)
    classes = code_point_classes()[points]
    after = np.empty_like(classes)
    after[:-1] = classes[1:]
    after[text_starts[1:] - 1] = END
    after[-1] = END
    symbols = symbol_table()[classes, after]
    of_symbol, compose, functions, starts = transition_functions()
    steps = of_symbol[symbols]
    steps[text_starts] = of_symbol[symbols[text_starts] + 9]
    states = functions[composed(steps, compose), FRESH]
    begins = np.empty(len(points), bool)
    begins[1:] = starts[states[:-1], symbols[1:]]
    begins[text_starts] = True
    return np.flatnonzero(begins)


class Vocabulary:
    """Ranked byte strings; a token's id is its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.array = pa.array(self.tokens, pa.binary())
        self.decimals = pa.array([b"%d " % i for i in range(len(self.tokens))], pa.binary())
        self.of_token = pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()), np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NO_RANK`` where the vocabulary has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self.pairs.get(ids[i] << 32 | ids[after[i]]) if after[i] < len(ids) else None
        heap = [(rank, i) for i in range(len(ids)) if (rank := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or pair(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (rank := pair(j)) is not None:
                    heapq.heappush(heap, (rank, j))
        return [i for i in ids if i >= 0]

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different pieces: one row of ids after another, and their lengths."""
        known, ids = self.of_token
        whole = pc.index_in(pieces, value_set=known)
        found = np.asarray(whole.is_valid())
        out_ids = [ids[np.asarray(whole.drop_null())]]
        out_of = [np.flatnonzero(found)]
        offsets, data = offsets_and_bytes(pieces)
        sizes = np.diff(offsets)
        for i in np.flatnonzero(~found & (sizes > LONG_PIECE)):
            merged = self.merge_long(data[offsets[i] : offsets[i + 1]].tobytes())
            out_ids.append(np.array(merged, np.int64))
            out_of.append(np.full(len(merged), i))
        of = np.flatnonzero(~found & (sizes <= LONG_PIECE) & (sizes > 0))
        inside = np.repeat(~found & (sizes <= LONG_PIECE), sizes)
        token, size = self.single[data[inside]], sizes[of]
        last = np.cumsum(size) - 1
        rank = np.full(len(token), NO_RANK)
        rank[:-1] = self.rank(token[:-1], token[1:])
        rank[last] = NO_RANK
        while len(of):
            # The lowest rank of each piece, leftmost first, by one minimum of (rank, position).
            start = last - size + 1
            position = np.arange(len(token))
            best = np.minimum.reduceat(np.where(rank == NO_RANK, NO_RANK, rank << 32 | position), start)
            open_ = best != NO_RANK
            if not open_.all():
                done = np.repeat(~open_, size)
                out_ids.append(token[done])
                out_of.append(np.repeat(of[~open_], size[~open_]))
                shift = np.cumsum(done)
                at = (best & 0xFFFFFFFF)[open_]
                at -= shift[at]
                best, of, size = best[open_], of[open_], size[open_]
                token, rank = token[~done], rank[~done]
                if not len(of):
                    break
            else:
                at = best & 0xFFFFFFFF
            token[at] = best >> 32
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            token, rank = token[keep], rank[keep]
            size = size - 1
            last = np.cumsum(size) - 1
            at = at - np.arange(len(at))  # one token left each earlier piece
            for i in (at[at > 0] - 1, at):
                rank[i] = self.rank(token[i], token[np.minimum(i + 1, len(token) - 1)])
            rank[last] = NO_RANK
        every, all_ids = np.concatenate(out_of), np.concatenate(out_ids)
        order = np.argsort(every, kind="stable")
        return all_ids[order], np.bincount(every, minlength=len(pieces))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a binary column, and each text's number of ids."""
        offsets, data = offsets_and_bytes(column)
        if offsets[-1] == 0:
            return np.empty(0, np.int32), np.zeros(len(column), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        at_byte = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.unique(offsets[:-1][np.diff(offsets) > 0])
        starts = at_byte[piece_starts(points, np.searchsorted(at_byte, first))]
        ends = np.append(starts, offsets[-1]).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        ids, sizes = self.merge(coded.dictionary)
        rows = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(ids, pa.int32()))
        taken = rows.take(coded.indices)
        in_text = np.searchsorted(starts, offsets)
        return np.asarray(taken.flatten()), np.diff(np.asarray(taken.offsets)[in_text].astype(np.int64))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int): each whole text's token ids.

    ``ranks`` is the path of a rank file (one ``base64 rank`` per line) that every
    executor can read. A column already named ``ids`` is replaced.
    """
    kept = docs.drop(ids)
    schema = with_fields(kept, f"`{ids}` array<int>")
    at, names = kept.columns.index(text), schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            column = as_binary(batch.column(at))
            for first, last in chunks(offsets_and_bytes(column)[0]):
                coded, sizes = words.encode(column[first:last])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(coded, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, lists], names=names)

    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded", digits: str = "digits") -> DataFrame:
    """Replace the column ``ids`` by the bytes it stands for and by its decimal text.

    ``decoded`` (binary) joins the tokens' bytes; ``digits`` (string) is the ids in
    decimal, joined by one space. Null ids give empty values.
    """
    kept = encoded.drop(decoded, digits)
    schema = with_fields(kept.drop(ids), f"`{decoded}` binary, `{digits}` string")
    at_ids, names = kept.columns.index(ids), schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            lists = batch.column(at_ids)
            sizes = pc.fill_null(pc.list_value_length(lists), 0)
            ends = np.append(0, np.cumsum(np.asarray(sizes), dtype=np.int64))
            flat = lists.flatten()
            for first, last in chunks(ends * 4):
                values = flat[ends[first] : ends[last]]
                rows = ends[first : last + 1] - ends[first]
                columns = []
                for table in (words.array, words.decimals):
                    offsets, data = offsets_and_bytes(table.take(values))
                    columns.append((offsets[rows], data))
                (at, data), (places, text) = columns
                blob = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
                spaced = [text[a : max(a, b - 1)].tobytes().decode() for a, b in pairwise(places.tolist())]
                own = [c for i, c in enumerate(batch.slice(first, last - first).columns) if i != at_ids]
                yield pa.RecordBatch.from_arrays([*own, blob, pa.array(spaced, pa.string())], names=names)

    return kept.mapInArrow(decode, schema)
