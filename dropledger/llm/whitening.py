"""Whitening of embeddings: uncorrelated components of unit variance, from exact integers.

Vectors are scaled to whole numbers, so their scatter matrix is an exact integer matrix.
Its characteristic polynomial is computed modulo many primes, each by Hessenberg reduction,
and put together by Chinese remaindering. All its roots are real, so the number of roots
above a point is the number of sign changes after moving that point to zero; halving
intervals by that count isolates the largest roots to any precision. Inverse iteration
on the matrix less a root gives the vector that it nearly maps to zero: the component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.batches import with_fields

BLOCK = 4096
PRIMES_PER_TASK = 16
ROOT_BITS = 160
DIGITS = 120


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with per-dimension ``sums``.

    ``components`` has one unit vector per row, ``scatter`` n² times the variance along
    each, ``explained`` its share of the total variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    scatter: np.ndarray
    explained: np.ndarray


def scaled_vectors(table: DataFrame, vector: str = "embedding", scale: int = 256, name: str = "x") -> DataFrame:
    """``table`` with its vectors as whole numbers, floor(scale * entry), in column ``name``.

    Rows whose vector is null or empty, holds a null or a number that isn't finite, or
    isn't as long as most of the others, are dropped. A column called ``name`` is replaced.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = table.where(finite & (F.size(vector) > 0))
    length = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.where(F.size(vector) == (length["size"] if length else 0)).withColumn(name, whole)


def whole_numbers(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten())
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding: as doubles while they hold every sum, else as Python integers."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def scatter_matrix(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and n² times the covariance of a column of whole-number vectors, exactly.

    Every task sums products over its rows; only the entries of the matrix are shuffled
    and collected, whose number depends on the vectors' length alone.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = whole_numbers(batch.column(0))
            for first in range(0, len(x), BLOCK):
                block = np.insert(x[first : first + BLOCK], 0, 1, axis=1)
                own = exact_product(block.T, block)
                total = own if total is None else total + own
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], names=["i", "j", "total"])

    parts = vectors.mapInArrow(add, "i long, j long, total decimal(38,0)")
    entries = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r.j for r in entries), default=0) + 1
    total = np.zeros((size, size), object)
    for r in entries:
        total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    n, sums = total[0, 0], total[0, 1:]
    return n, list(sums), n * total[1:, 1:] - np.outer(sums, sums)


def is_prime(n: int) -> bool:
    """Exact for odd n below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    passes = lambda base: (x := pow(base, odd, n)) == 1 or any(pow(x, 1 << i, n) == n - 1 for i in range(twos))
    return all(passes(base) for base in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31, as many as it takes for their product to exceed ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def powers(base: np.ndarray, exponent: np.ndarray, modulus: np.ndarray) -> np.ndarray:
    """base ** exponent modulo numbers below 2^31, element by element."""
    result = np.ones_like(base)
    for bit in range(31):
        result = np.where((exponent >> bit) & 1, result * base % modulus, result)
        base = base * base % modulus
    return result


def modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, lowest power first.

    Similarity steps clear each column below the subdiagonal; the polynomials of the
    leading blocks of what is left follow from one another. All primes go side by side.
    """
    size, every, p = len(matrix), np.arange(len(primes)), primes[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k]
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k]
        inverse = powers(h[:, k, k - 1], primes - 2, primes)
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k : k + 1] % p[:, :, None]) % p[:, :, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % p[:, :, None]).sum(2)) % p
    leading = np.zeros((size + 1, len(primes), size + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(size):
        new = np.roll(leading[k], 1, axis=1) - h[:, k, k, None] * leading[k] % p
        below = np.ones_like(primes)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new -= (h[:, i, k] * below % primes)[:, None] * leading[i] % p
        leading[k + 1] = new % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest power first, of a symmetric integer matrix without negative roots.

    The primes are spread over Spark tasks. No coefficient exceeds (1 + trace / size) ^ size.
    """
    size = len(matrix)
    primes = primes_beyond(2 * (2 + int(np.trace(matrix)) // size) ** size)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([p for i in batch.column(0).to_pylist() for p in primes[i :: -(-len(primes) // PRIMES_PER_TASK)]], np.int64)
            rows = pa.array(modular_polynomials(matrix, own).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(own), rows], names=["prime", "residues"])

    groups = -(-len(primes) // PRIMES_PER_TASK)
    parts = spark.range(0, groups, 1, groups).mapInArrow(reduce, "prime long, residues array<long>").collect()
    product = 1
    for p in primes:
        product *= p
    total = np.zeros(size + 1, object)
    for r in parts:
        rest = product // r.prime
        total += np.array(r.residues, object) * (rest * pow(rest, -1, r.prime))
    return [c - product if c > product // 2 else c for c in (total % product).tolist()]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``, repeated ones counted."""
    falling, moved = polynomial[::-1], []
    while falling:
        *falling, rest = accumulate(falling, lambda total, c: total * point + c)
        moved.append(rest)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int, top: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, repeated ones repeated, as (numerator, bits): numerator / 2^bits.

    ``top`` is a whole number that no root exceeds. Roots are exact to 2^-ROOT_BITS of it.
    """
    degree, bits = len(polynomial) - 1, max(1, ROOT_BITS - top.bit_length())
    fine = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    found = []
    positive = roots_above(fine, 0)
    for wanted in range(1, min(count, positive) + 1):
        low, high, many, few = 0, top << bits, positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if many - few > 1:
                above = roots_above(fine, middle)
            else:  # one root left: the polynomial's sign tells its side
                *_, value = accumulate(fine[::-1], lambda total, c: total * middle + c)
                above = few if value == 0 or (value > 0) == (few % 2 == 0) else many
            if above >= wanted:
                low, many = middle, above
            else:
                high, few = middle, above
        found.append((2 * low + 1, bits + 1))
    return found


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchange on decimals of the context's precision."""
    rows = np.column_stack([matrix, right])
    size = len(rows)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k:] /= rows[k, k]
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k], rows[k, k:])
    for k in range(size - 1, 0, -1):
        rows[:k, size] -= rows[:k, k] * rows[k, size]
    return rows[:, size]


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """One unit vector per root that ``matrix`` less the root nearly maps to zero, all at right angles."""
    found: list[np.ndarray] = []
    exact = np.array([[Decimal(v) for v in row] for row in matrix.tolist()], object).reshape(matrix.shape)
    for number, root in enumerate(roots):
        vector = np.array([Decimal((7919 * i + 104729 * number) % 1009 + 1) for i in range(len(matrix))], object)
        for _ in range(3):
            vector = solve(exact - root * np.eye(len(matrix), dtype=int).astype(object), vector)
            for other in found:
                vector = vector - other * (vector @ other)
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return np.array(found, object).reshape(len(found), len(matrix))


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening:
    """Fit on a table whose only column holds whole-number vectors of one length.

    Returns up to ``count`` components by falling variance; directions without variance
    are left out, so one vector or none gives no components.
    """
    n, sums, scatter = scatter_matrix(vectors)
    total = int(np.trace(scatter)) if len(scatter) else 0
    if total == 0:
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    with localcontext(prec=DIGITS):
        roots = [Decimal(root) / (1 << bits) for root, bits in largest_roots(polynomial, count, total)]
        components = null_vectors(scatter, roots).astype(np.float64)
        explained = np.array([float(root / total) for root in roots])
    return Whitening(n, sums, components, np.array([float(root) for root in roots]), explained)


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "x") -> DataFrame:
    """Replace a column of whole-number vectors by ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared distance to the mean times n²; ``whitened`` has one
    coordinate per component, with mean 0 and variance 1 over the fitted vectors. Columns
    of these names are replaced.
    """
    kept = rows.drop("deviation", "whitened")
    others = [F.col(f"`{c}`") for c in kept.columns if c != vector]
    ordered = kept.select(F.col(vector), *others)
    sums = np.array(fitted.sums, object)
    limit = max([abs(s) for s in fitted.sums], default=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(0))
            fits = fitted.n * int(np.abs(x).max(initial=0)) + limit < 1 << 62
            away = x * fitted.n - sums.astype(np.int64) if fits else x.astype(object) * fitted.n - sums
            largest = int(np.abs(away).max(initial=0))
            squares = (away if largest**2 * away.shape[1] < 1 << 63 else away.astype(object)) ** 2
            deviation = pa.array([Decimal(int(v)) for v in squares.sum(1)], pa.decimal128(38, 0))
            whitened = (away.astype(np.float64) @ fitted.components.T) / np.sqrt(fitted.scatter)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], deviation, pa.array(whitened.tolist(), pa.list_(pa.float64()))], names=names)

    schema = with_fields(ordered.drop(vector), "deviation decimal(38,0), whitened array<double>")
    names = schema.names
    return ordered.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` less the identity; 0 without components."""
    pairs = list(combinations_with_replacement(range(count), 2))
    if not pairs:
        return 0.0
    entry = lambda i, j: F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)
    return whitened.agg(F.greatest(F.lit(0.0), *[F.abs(entry(i, j)) for i, j in pairs]).alias("error")).first()["error"]
