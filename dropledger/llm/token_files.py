"""Token ids in flat binary files that training jobs can memory-map.

Documents are written in ascending id order, one pair of files per partition:

* ``tokens-*.bin``: the ids of all its documents one after another, each document
  closed by the end id, as little-endian unsigned integers (16 bits wide if the
  vocabulary allows it, else 32);
* ``documents-*.bin``: two little-endian 64-bit integers per document, its id and the
  position of its first token in the partition.

A small Parquet table, the manifest, names the files that count and their sizes. The
position of a partition in the whole sequence is the sum of the sizes before it, so no
task needs to know another's output while writing. Each attempt of a task writes files
of its own, and only those of the attempt that succeeded enter the manifest.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes

# Latin letters, then ASCII punctuation but the apostrophe: for such words the
# tokenizer's normalisation is lower case alone, and letters and marks are separate.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CACHED_WORDS = 400_000
BETWEEN = 4000


class WordTokenizer:
    """A ``tokenizers`` file applied word by word; equal words are encoded once.

    For tokenizers that lower the case and drop white space, so that a text's ids are
    those of its white-space separated words in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next((i, t.content) for i, t in sorted(added.items()))
        self.known: dict[str, bytes] = {"": b""}
        byte_letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(byte_letters)]
        shown = {b: chr(b) for b in byte_letters} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.shown = str.maketrans({chr(b): c for b, c in shown.items()})

    def part(self, text: str) -> bytes:
        """Ids of a lower-case word or a run of marks, as 32-bit integers."""
        if (ids := self.known.get(text)) is None:
            shown = text if text.isascii() else text.encode().decode("latin-1").translate(self.shown)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()
            if len(self.known) < CACHED_WORDS:
                self.known[text] = ids
        return ids

    def whole(self, words: list[str]) -> list[bytes]:
        """Ids of any words: the whole tokenizer, with a special token between words."""
        out = []
        for first in range(0, len(words), BETWEEN):
            part = words[first : first + BETWEEN]
            ids = np.array(self.tokenizer.encode(self.mark.join(part) + self.mark, add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(ids == self.mark_id)
            if len(ends) == len(part):
                out += [x[:-1].tobytes() for x in np.split(ids, ends + 1)[:-1]]
            else:  # a word holds the special token itself
                out += [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in part]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's number of ids."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        ids: list[bytes | None] = []
        for word in different:
            plain = PLAIN.fullmatch(word)
            ids.append(self.part(plain[1].lower()) + self.part(plain[2]) if plain else None)
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self.whole([different[i] for i in rest]), strict=True):
            ids[i] = x
        ends = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
        rows = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<u4")))
        taken = rows.take(coded.indices)
        at = np.asarray(taken.offsets).astype(np.int64)[np.asarray(words.offsets)]
        return np.asarray(taken.flatten()), np.diff(at)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow spells it: Hadoop has other names for some stores, and mounts others."""
    folder = re.sub(r"^file:/+", "/", folder)
    folder = re.sub(r"^dbfs:/+", "/dbfs/", folder)
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return re.sub(r"^wasbs?://([^/]+?)\.blob\.", r"abfss://\1.dfs.", folder)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    address = arrow_address(folder)
    return (fs.LocalFileSystem(), address) if address.startswith("/") else fs.FileSystem.from_uri(address)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into token files below ``folder`` and return the manifest.

    ``folder`` must be reachable from every executor, ``tokenizer`` names a
    ``tokenizers`` file there. Null and empty texts are the end id alone. Documents
    with equal ids follow each other in the order of their texts; null ids come first
    and are stored as the smallest 64-bit integer. The manifest holds ``partition``,
    ``name``, ``documents``, ``tokens``, ``width`` (bytes per id) and ``base``, the
    number of tokens in all earlier partitions.
    """
    slim = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = slim.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        width = 2 if max(words.size, end_id + 1) <= 1 << 16 else 4
        store, path = file_system(folder)
        partition, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        tokens = documents = 0
        out = index = None
        for batch in batches:
            column = as_binary(batch.column(1))
            for first, last in chunks(offsets_and_bytes(column)[0], 16 << 20):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out, index = (store.open_output_stream(f"{path}/{kind}-{name}.bin") for kind in ("tokens", "documents"))
                ids, sizes = words.encode(column[first:last].cast(pa.string()))
                ends = np.cumsum(sizes)
                out.write(np.insert(ids, ends, end_id).astype(f"<u{width}").tobytes())
                starts = tokens + ends - sizes + np.arange(len(sizes))
                index.write(np.column_stack([np.asarray(batch.column(0)[first:last]), starts]).astype("<i8").tobytes())
                tokens, documents = tokens + len(ids) + len(sizes), documents + len(sizes)
        if out is not None:
            out.close()
            index.close()
            row = {"partition": partition, "name": name, "documents": documents, "tokens": tokens, "width": width}
            yield pa.RecordBatch.from_pylist([row])

    written = ordered.mapInArrow(write, "partition long, name string, documents long, tokens long, width long")
    manifest = f"{folder}/manifest-{uuid.uuid4().hex}"
    written.write.parquet(manifest)
    before = W.orderBy("partition").rowsBetween(W.unboundedPreceding, -1)
    base = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")
    return docs.sparkSession.read.parquet(manifest).select("*", base)


def mapped(folder: str, name: str, kind: str, dtype: str) -> np.ndarray:
    """A file's numbers: memory-mapped if the folder is mounted, else read."""
    store, path = file_system(f"{folder}/{kind}-{name}.bin")
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_documents(manifest: dict, folder: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Id, position in the whole sequence and token ids of each document of one manifest row."""
    tokens = mapped(folder, manifest["name"], "tokens", f"<u{manifest['width']}")
    index = mapped(folder, manifest["name"], "documents", "<i8").reshape(-1, 2)
    ends = np.append(index[1:, 1], len(tokens))
    for (key, start), end in zip(index.tolist(), ends.tolist(), strict=True):
        yield key, manifest["base"] + start, tokens[start:end]


def token_file_digests(manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read all token files back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` per document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = [(k if k != -(2**63) else None, at, len(x), zlib.crc32(x.astype("<u4").tobytes())) for k, at, x in read_documents(row, folder)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=[key, "start", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    spread = manifest.repartition(files)
    return spread.mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
