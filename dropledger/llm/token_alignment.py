"""Which tokens of two tokenizers stand for the same bytes of a text.

The first tokenizer encodes a space followed by the text, the second the text, to which it
adds that space itself. Wherever a token of each ends at the same byte, the text is cut;
the tokens between two cuts form a group, and the two tokens that end at a cut are linked.

All documents of a batch are walked in lockstep: one state vector holds, for every
document, a position among the first tokenizer's tokens and one among the second's. Each
step moves the position that is behind, notes the documents where both stand at the same
byte, and drops the finished ones. A long document enters as several stretches, cut
before words, so that no step works for one document alone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, ragged, with_fields

# How byte-level tokenizers split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Latin letters and common marks, whose classes are the same in every version of Unicode.
LATIN = re.compile("[\0-\u024f\u2010-\u2027]*")

CHUNK = 1 << 20
CHUNK_TOKENS = 1 << 18
CACHED_WORDS = 80_000
STRETCH = 256
JOINED_WORDS = 2000
SPACE = 32
# Bytes that no white space begins with. A space before one of them, but not after
# another space, starts a word; neither tokenizer merges across such a place.
WORD_BYTES = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


class Vocabulary:
    """A tokenizer: the bytes of each of its tokens, and its ids of many words at once."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = np.array([len(t) for t in tokens], np.int32)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def sizes(self, words: list[bytes], ids: np.ndarray) -> np.ndarray | None:
        """How many of ``ids`` belong to each word; None if they don't spell the words one by one."""
        ends = np.cumsum(self.lengths[ids])
        wanted = np.cumsum([len(w) for w in words])
        at = np.searchsorted(ends, wanted)
        spelled = offsets_and_bytes(self.tokens.take(pa.array(ids)))[1]
        if spelled.tobytes() != b"".join(words) or (ends[at] != wanted).any():
            return None
        return np.diff(at + 1, prepend=0)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and each word's number of ids: 0 if its ids don't spell it.

        Words seen before are looked up.
        """
        new = [w for w in words if w not in self.known]
        ids, sizes = self.encode_new(new)
        ends, data = np.cumsum(sizes).tolist(), ids.tobytes()
        found = dict(zip(new, (data[4 * a : 4 * b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        all_ids = [found.get(w) or self.known.get(w, b"") for w in words]
        if len(self.known) < CACHED_WORDS:
            self.known |= found
        return np.frombuffer(b"".join(all_ids), np.int32), np.array([len(x) // 4 for x in all_ids], np.int64)

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        parts = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        for part, found in zip(parts, self.encode([b"".join(p).decode() for p in parts]), strict=True):
            own = self.sizes(part, found)
            if own is None:
                singles = self.encode([w.decode() for w in part])
                own = np.array([0 if self.sizes([w], x) is None else len(x) for w, x in zip(part, singles, strict=True)])
                found = np.concatenate([x[:n] for x, n in zip(singles, own, strict=True)])
            ids.append(found)
            sizes.append(own)
        return np.concatenate(ids), np.concatenate(sizes)


class ByteVocabulary(Vocabulary):
    """A byte-level ``tokenizers`` file; special tokens in texts are plain text.

    ``tiktoken`` merges by the id of the joined bytes, which is several times faster. It
    gives the same ids if ids follow the order of the merges and the merges turn the bytes
    of every token into that token. Where that holds, Latin texts are encoded with it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(shown))
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        super().__init__([bytes(byte[c] for c in name) for name in names])
        special = self.tokenizer.get_added_tokens_decoder()
        merged = [self.tokenizer.token_to_id("".join(pair)) for pair in json.loads(self.tokenizer.to_str())["model"]["merges"]]
        same = merged == sorted(merged) and all([t.id for t in self.tokenizer.model.tokenize(name)] == [i] for i, name in enumerate(names) if i not in special)
        ranks = {t: i for i, t in enumerate(self.tokens.to_pylist()) if i not in special}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) if same else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encode_one(t) for t in texts]

    def encode_one(self, text: str) -> np.ndarray:
        if self.by_rank and LATIN.fullmatch(text):
            return np.array(self.by_rank.encode_ordinary(text), np.int32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


class PieceVocabulary(Vocabulary):
    """A ``sentencepiece`` model that writes spaces as U+2581 and puts one before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in size]
        super().__init__([bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(size, pieces, strict=True)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode([t[1:] for t in texts], num_threads=1)]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return PieceVocabulary(path) if path.endswith(".model") else ByteVocabulary(path)


def word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where words start in the joined texts; every text that isn't empty starts one."""
    starts = data == SPACE
    starts[1:] &= data[:-1] != SPACE
    starts[:-1] &= WORD_BYTES[data[1:]]
    starts[-1:] = False
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end at the same byte, found in lockstep.

    ``ends_*`` hold the byte at which each token ends; ``a`` and ``b`` the first tokens of
    every stretch, ``stop`` the end of its tokens on the first side. Both sides of a
    stretch end at the same byte.
    """
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(a):
        at_a, at_b = ends_a[a], ends_b[b]
        cut = at_a == at_b
        found_a.append(a[cut])
        found_b.append(b[cut])
        a = a + (at_a <= at_b)
        b = b + (at_b <= at_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def aligned(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> list[pa.Array]:
    """``a_ids``, ``b_ids``, ``a_ends`` and ``b_ends`` of texts that start with a space."""
    offsets, data = offsets_and_bytes(texts)
    starts = word_starts(offsets, data)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
    different = words.dictionary.to_pylist()
    coded = [v.encode_words(different) for v in (first, second)]

    word = np.asarray(words.indices)
    words_before = np.searchsorted(starts, offsets)
    spelled = ((coded[0][1] > 0) & (coded[1][1] > 0))[word]
    if not spelled.all():
        own = np.diff(words_before)
        lost = np.diff(np.append(0, np.cumsum(~spelled))[words_before]) > 0
        word = word[np.repeat(~lost, own)]
        words_before = np.append(0, np.cumsum(np.where(lost, 0, own)))
    own = np.diff(words_before)
    parts = -(-own // STRETCH)
    stretches = ragged(np.zeros_like(parts), parts) * STRETCH + np.repeat(words_before[:-1], parts)

    ids, ends, before = [], [], []
    for vocab, (known, sizes) in zip((first, second), coded, strict=True):
        rows = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(known))
        ids.append(np.asarray(rows.take(pa.array(word)).flatten()))
        ends.append(np.cumsum(vocab.lengths[ids[-1]], dtype=np.int32))
        before.append(np.append(0, np.cumsum(sizes[word])))
    a, b = (tokens[stretches] for tokens in before)
    cuts = common_ends(*ends, a, b, np.append(a[1:], len(ids[0]))[: len(a)])

    tokens_before = [tokens[words_before] for tokens in before]
    cuts_before = np.searchsorted(cuts[0], tokens_before[0])
    own = np.diff(cuts_before)
    local = [cut + 1 - np.repeat(tokens[:-1], own) for cut, tokens in zip(cuts, tokens_before, strict=True)]
    as_lists = lambda before, values: pa.ListArray.from_arrays(before.astype(np.int32), pa.array(values.astype(np.int32)))
    return [as_lists(n, x) for n, x in zip(tokens_before, ids, strict=True)] + [as_lists(cuts_before, x) for x in local]


def aligned_batches(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    """Keys and aligned tokens of batches of keys and texts that start with a space."""
    vocabularies = vocabulary(first), vocabulary(second)
    for batch in batches:
        texts = as_binary(batch.column(1))
        for start, end in chunks(offsets_and_bytes(texts)[0], CHUNK):
            lists = aligned(texts[start:end], *vocabularies)
            yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *lists], names=["key", "a_ids", "b_ids", "a_ends", "b_ends"])
            pa.default_memory_pool().release_unused()


def spaced(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keys and texts after a space; null and empty texts are null."""
    return docs.select(F.col(key), F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).alias("spaced"))


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with two tokenizers and align their tokens.

    ``first`` and ``second`` name tokenizer files that every executor can read: ``.model``
    for sentencepiece, else a byte-level tokenizers file. Returns one row per document, in
    any order: ``key``, the ids ``a_ids`` and ``b_ids``, and for every cut the number of
    tokens before it on each side, ``a_ends`` and ``b_ends``. Texts that are null or empty,
    or that one of the tokenizers doesn't keep byte by byte, have empty lists. Rows with
    null or repeated keys are documents like all others; other columns are left out.
    """
    texts = spaced(docs, key, text)
    kind = texts.schema[key].dataType.simpleString()
    align = lambda batches: aligned_batches(batches, first, second)
    return texts.mapInArrow(align, f"`{key}` {kind}, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in a row, and how many each row has."""
    lengths = column.value_lengths().fill_null(0)
    return np.asarray(column.flatten()), np.asarray(lengths).astype(np.int64)


def pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in pieces of about CHUNK_TOKENS values of a list column."""
    for batch in batches:
        lengths = np.asarray(batch.column(column).value_lengths().fill_null(0)).astype(np.int64)
        for start, end in chunks(np.append(0, np.cumsum(lengths)), CHUNK_TOKENS):
            yield batch.slice(start, end - start)


def spelled_groups(ids: list[np.ndarray], ends: list[np.ndarray], first_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``a1,a2|b1;a3|b2`` for all groups in a row, and how many each group has.

    ``ends`` count all tokens up to each cut on both sides, ``first_cut`` marks cuts that
    start a document. Each id fills a cell of fixed width: a separator and its digits.
    """
    top = max([int(x.max()) for x in ids if len(x)], default=0) + 1
    digits = np.arange(top).astype(f"S{len(str(top))}")
    cells = np.stack([np.char.add(mark, digits) for mark in (b",", b";", b"|")])
    width, filled = cells.dtype.itemsize, np.char.str_len(cells[0])
    before = [np.append(0, x[:-1])[: len(x)] for x in ends]
    own = [x - y for x, y in zip(ends, before, strict=True)]
    out = np.zeros(len(ids[0]) + len(ids[1]), cells.dtype)
    starts = before[0] + before[1]
    for side, (tokens, shift) in enumerate(zip(ids, (before[1], ends[0]), strict=True)):
        mark = np.zeros(len(tokens), np.int64)
        mark[before[side]] = side + 1
        out[np.arange(len(tokens)) + np.repeat(shift, own[side])] = cells[mark, tokens]
    shown = out.view(np.uint8).reshape(-1, width)
    shown[starts[first_cut], 0] = 0
    lengths = sum(np.diff(np.append(0, np.cumsum(filled[tokens]))[np.append(0, x)]) for tokens, x in zip(ids, ends, strict=True))
    lengths[first_cut] -= 1
    return shown[shown != 0], lengths


def grouped_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, groups and links of batches of aligned tokens."""
    for batch in pieces(batches, 1):
        (a, n_a), (b, n_b), (ends_a, cuts), (ends_b, _) = (flat(batch.column(i)) for i in range(1, 5))
        ends = [x + np.repeat(np.cumsum(n) - n, cuts) for x, n in ((ends_a, n_a), (ends_b, n_b))]
        before = np.append(0, np.cumsum(cuts))
        data, lengths = spelled_groups([a, b], ends, before[:-1][cuts > 0])
        at = np.append(0, np.cumsum(lengths))[before].astype(np.int32)
        groups = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(at), pa.py_buffer(data)])
        links = pa.ListArray.from_arrays(before.astype(np.int32), pa.array((a[ends[0] - 1].astype(np.int64) << 32) | b[ends[1] - 1]))
        columns = [batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(cuts), groups, links]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "n_a", "n_b", "n_groups", "groups", "links"])


def token_groups(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text as ``align_tokens`` does and describe its groups and links.

    Returns per document ``key``; ``n_a`` and ``n_b`` tokens; ``n_groups``; the ``groups``
    spelled ``a1,a2|b1;a3|b2`` with decimal ids; and ``links``, the id pairs of the tokens
    that end at each cut, as the first id times 2^32 plus the second.
    """
    texts = spaced(docs, key, text)
    kind = texts.schema[key].dataType.simpleString()
    group = lambda batches: grouped_batches(aligned_batches(batches, first, second))
    return texts.mapInArrow(group, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups binary, links array<long>")


def link_counts(groups: DataFrame) -> DataFrame:
    """How often each id pair is linked in all documents: ``link`` and ``n``."""
    return groups.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def link_support(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add how well the corpus supports each document's links, and drop the links.

    ``count_sum`` sums the counts of a document's links; ``n_best`` counts the links that
    no other link of the same second id exceeds. The counts are sent to every executor:
    of two linked tokens one ends with the other, so there are at most as many pairs as
    the tokens of both vocabularies have bytes, however large the corpus is.
    """
    table = counts.orderBy("link").toArrow()
    link, n = (np.asarray(table.column(c)).astype(np.int64) for c in ("link", "n"))
    second = link & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, n)
    best = n == highest[second]
    at = groups.columns.index("links")
    schema = with_fields(groups.drop("links"), "n_best long, count_sum long")
    names = schema.names

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            links, sizes = flat(batch.column(at))
            found = np.searchsorted(link, links)
            ends = np.append(0, np.cumsum(sizes))
            sums = [np.diff(np.append(0, np.cumsum(x[found]))[ends]) for x in (best.astype(np.int64), n)]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums)], names=names)

    return groups.mapInArrow(support, schema)
