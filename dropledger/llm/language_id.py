"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to four bytes holds how often each
next byte followed. The code length of a byte is taken from the longest context that
has seen it; every longer context that hasn't costs an escape, and a byte no context
has seen costs eight bits more (escape method C, without exclusion). Statistics are
frozen after training, so a text's code length under a language is an exact sum over
its bytes, and the language with the shortest code wins.

The trees of all languages share one set of nodes, so a batch of texts walks them
once, a few array look-ups per byte, and then reads each node's costs for all
languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, with_fields
from dropledger.llm.samples import per_class

UNKNOWN = "und"
ORDER = 4
DEAD = 1  # the node of byte sequences that training didn't keep; 0 is the root


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII capitals made small and digits made 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[48:58] = 48
    return table[data]


@dataclass
class LanguageModel:
    """``children[node, symbol]`` is the longer node; costs are in bits, by node and language."""

    languages: list[str]
    symbols: np.ndarray
    children: np.ndarray
    code: np.ndarray
    escapes: np.ndarray

    def nodes(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per byte, the longest known node that ends there, and the longest one usable as a context."""
        symbols, width = self.symbols[fold(data)], self.children.shape[1]
        flat = self.children.ravel()
        level = longest = context = flat[symbols]
        for depth in range(2, ORDER + 2):
            before = np.empty_like(level)
            before[1:] = level[:-1]
            before[starts] = DEAD
            level = flat[before * width + symbols]
            longest = np.where(level == DEAD, longest, level)
            if depth <= ORDER:
                context = longest
        return longest, context

    def bits(self, column: pa.Array) -> np.ndarray:
        """Code length of every text under every language."""
        offsets, data = offsets_and_bytes(column)
        filled = np.flatnonzero(np.diff(offsets))
        out = np.zeros((len(column), len(self.languages)))
        if len(filled):
            starts = offsets[filled]
            longest, context = self.nodes(data, starts)
            before = np.empty_like(context)
            before[1:] = context[:-1]
            before[starts] = 0
            for i in range(len(self.languages)):
                out[filled, i] = np.add.reduceat(self.code[i][longest] + self.escapes[i][before], starts, dtype=np.float64)
        return out


def train(texts: dict[str, list[bytes]], least: int = 3, most_nodes: int = 60_000) -> LanguageModel:
    """Count the context trees of all languages.

    A byte sequence is kept if it occurs ``least`` times in all languages together;
    if more than ``most_nodes`` of one length do, the most frequent are kept.
    """
    languages = sorted(name for name in texts if any(texts[name]))
    if not languages:
        none = np.empty((0, 2), np.float32)
        return LanguageModel([], np.zeros(256, np.int32), np.full((2, 1), DEAD, np.int32), none, none)
    parts = [(i, t) for i, name in enumerate(languages) for t in texts[name] if t]
    data = fold(np.frombuffer(b"".join(t for _, t in parts), np.uint8))
    sizes = np.array([len(t) for _, t in parts], np.int64)
    starts, of = (np.cumsum(sizes) - sizes), np.repeat(np.array([i for i, _ in parts], np.int64), sizes)
    used = np.unique(data)
    symbols = np.zeros(256, np.int32)
    symbols[used] = np.arange(1, len(used) + 1)
    coded, width, count = symbols[data].astype(np.int64), len(used) + 1, len(languages)
    prefix, suffix, depth = [0, 0], [0, 0], [0, 0]
    counts = [np.zeros((2, count), np.int64)]
    children = np.full((2, width), DEAD, np.int32)
    level = np.zeros(len(coded), np.int64)  # node of the previous length that ends at each byte
    for length in range(1, ORDER + 2):
        before = np.zeros_like(level)
        before[1:] = level[:-1]
        if length > 1:
            before[starts] = DEAD
        key = before * width + coded
        key[before == DEAD] = -1
        found, index, total = np.unique(key, return_inverse=True, return_counts=True)
        good = (total >= (1 if length == 1 else least)) & (found >= 0)
        if good.sum() > most_nodes:
            good &= total >= np.sort(total[good])[-most_nodes]
            good[np.flatnonzero(good)[most_nodes:]] = False
        # The suffix of a kept node must be a node: it is the previous level's at the same byte.
        shorter = np.zeros(len(found), np.int64)
        shorter[index] = level
        good &= (length == 1) | (shorter > DEAD)
        first = len(children)
        node = np.full(len(found), DEAD, np.int64)
        node[good] = first + np.arange(good.sum())
        children = np.vstack([children, np.full((good.sum(), width), DEAD, np.int32)])
        children[found[good] // width, found[good] % width] = node[good]
        prefix.extend(found[good] // width)
        suffix.extend(shorter[good] if length > 1 else np.zeros(good.sum(), np.int64))
        depth.extend([length] * good.sum())
        level = node[index]
        table = np.bincount((level - first).clip(-1) * count + of + count, minlength=(good.sum() + 1) * count)
        counts.append(table.reshape(-1, count)[1:])
    return frozen(languages, symbols, children, np.array(prefix), np.array(suffix), np.array(depth), np.vstack(counts))


def frozen(languages, symbols, children, prefix, suffix, depth, seen) -> LanguageModel:
    """Turn counts into costs: one code length per node, and the escapes on the way to it."""
    nodes, count = seen.shape
    total, kinds = np.zeros((nodes, count)), np.zeros((nodes, count))
    np.add.at(total, prefix[2:], seen[2:])
    np.add.at(kinds, prefix[2:], seen[2:] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
        direct = -np.log2(seen / (total + kinds)[prefix])
    code, escapes = np.zeros((nodes, count)), np.zeros((nodes, count))
    code[DEAD] = escape[0] + 8
    for length in range(1, ORDER + 2):
        at = np.flatnonzero(depth == length)
        shorter = code[suffix[at]] if length > 1 else np.full((len(at), count), 8.0)
        code[at] = np.where(seen[at] > 0, direct[at], escape[prefix[at]] + shorter)
        escapes[at] = escape[at] + (escapes[suffix[at]] if length > 1 else 0)
    # A byte pays the escapes of all its contexts but those up to the one that knows it.
    code[2:] -= escapes[prefix[2:]]
    as_rows = lambda x: np.ascontiguousarray(x.T.astype(np.float32))
    return LanguageModel(languages, symbols, children, as_rows(code), as_rows(escapes))


def fit_languages(
    labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = 300, characters: int = 3000
) -> LanguageModel:
    """Train on at most ``characters`` of each of ``per_language`` texts of every label."""
    rows = per_class(labelled.where(F.col(text).isNotNull()), key, label, per_language, F.substring(text, 1, characters)).collect()
    texts: dict[str, list[bytes]] = {}
    for name, sample in sorted(rows):
        texts.setdefault(name, []).append(sample.encode())
    return train(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of probability, 0 to 1).

    Whole texts are scored. Null texts, texts without a letter, and all texts under a
    model without languages get ``und`` and 0. Columns already named so are replaced;
    of languages with equal codes the first in alphabetical order is taken.
    """
    kept = docs.drop("lang_pred", "score", "has_letter")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = with_fields(kept, "lang_pred string, score double")
    at, names_out = kept.columns.index(text), schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            column, letters = as_binary(batch.column(at)), np.asarray(batch.columns[-1])
            best, share = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for first, last in chunks(offsets_and_bytes(column)[0]) if len(names) > 1 else ():
                bits = shared.value.bits(column[first:last])
                best[first:last] = bits.argmin(1)
                share[first:last] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            best[~letters], share[~letters] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(share)], names=names_out)

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return kept.select("*", letters).mapInArrow(score, schema)
