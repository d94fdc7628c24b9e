"""Whitening of embeddings with exact statistics.

Vector entries become integers, so sums and products over all rows are exact. From
them follows the scatter matrix, an integer multiple of the covariance. Its
characteristic polynomial is found modulo many primes, each by reduction to
Hessenberg form in a task of its own, and put together by the Chinese remainder
theorem. All its roots are real, so the number of roots above a point is the number
of sign changes in the polynomial moved there (Descartes' rule is exact for such
polynomials), which gives each eigenvalue to any precision. The components follow by
inverse iteration in long integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storing import stored

#: Steps per unit of an entry, and what is added to the whole number of steps.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16

#: Bits of an eigenvalue relative to the largest, and bits after the binary point in inverse iteration.
ROOT_BITS, PRECISION = 96, 200

#: Entries of up to so many steps take part; sums of squares then fit in 64 bits for any vector.
MOST_STEPS = 1 << 27


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code`` (little-endian 32-bit steps of every entry) of all usable vectors.

    Vectors that are null, hold null or non-finite entries or entries beyond
    ``MOST_STEPS``, or are of another length than most are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            rows = rows.filter(rows["embedding"].is_valid())
            column = rows["embedding"]
            values = column.flatten()
            steps = np.floor(STEPS * values.fill_null(math.nan).to_numpy(zero_copy_only=False).astype(np.float64))
            sizes = column.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            wrong = np.append(0, np.cumsum(~(np.abs(steps) <= MOST_STEPS)))
            usable = (sizes > 0) & (wrong[ends] == wrong[ends - sizes])
            data = np.where(np.abs(steps) <= MOST_STEPS, steps, 0).astype("<i4")
            codes = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((4 * np.append(0, ends)).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([rows["vec_id"], codes], ["vec_id", "code"]).filter(pa.array(usable))

    codes = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(encode, vectors.select("vec_id").schema.add("code", "binary")),
                   "vector-codes")
    common = codes.groupBy(F.length("code").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return codes.where(F.length("code") == (common["size"] if common else 0))


def _steps(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), "<i4").reshape(len(codes), -1).astype(np.int64)


def exact_sums(codes: DataFrame, dims: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of codes, sum of every entry, and sum of the products of every two entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for rows in batches:
            for start in range(0, len(rows), 4096):
                x = _steps(rows["code"].slice(start, 4096))
                x = np.concatenate([x, np.ones((len(x), 1), np.int64)], 1)
                # Products of doubles are exact as long as no sum passes 2 ** 53; longer entries are multiplied as integers of any size.
                exact = len(x) * int(np.abs(x).max(initial=0)) ** 2 < 1 << 53
                total += (x.T.astype(float) @ x.astype(float)).astype(np.int64) if exact else x.T.astype(object) @ x.astype(object)
        row, column = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays([pa.array(row * (dims + 1) + column), pa.array([str(v) for v in total[row, column]])], ["cell", "value"])

    sums = codes.mapInArrow(add, "cell long, value string").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    full = [[0] * (dims + 1) for _ in range(dims + 1)]
    for cell, value in sums:
        i, j = divmod(cell, dims + 1)
        full[i][j] = full[j][i] = int(value)
    return full[dims][dims], full[dims][:dims], [row[:dims] for row in full[:dims]]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2 ** 31, the constant first."""
    a, size = matrix.copy(), len(matrix)
    for j in range(size - 2):
        below = np.flatnonzero(a[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        a[[j + 1, pivot]] = a[[pivot, j + 1]]
        a[:, [j + 1, pivot]] = a[:, [pivot, j + 1]]
        factor = a[j + 2:, j] * pow(int(a[j + 1, j]), -1, prime) % prime
        a[j + 2:] = (a[j + 2:] - factor[:, None] * a[j + 1] % prime) % prime
        a[:, j + 1] = (a[:, j + 1] + (a[:, j + 2:] * factor % prime).sum(1)) % prime
    # The polynomial of each leading part follows from those of the smaller ones.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        factor, factors = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            factors[i] = int(a[i, k]) * factor % prime
            factor = factor * int(a[i, i - 1]) % prime if i else 0
        found[k + 1] = (found[k + 1] - (factors[:, None] * found[:k + 1] % prime).sum(0)) % prime
    return found[size].tolist()


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest odd primes below ``limit`` (at most 2 ** 31) whose product has more than ``bits`` bits."""
    found, n = [], limit - 1 | 1
    while sum(p.bit_length() - 1 for p in found) <= bits:
        n -= 2
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide for all numbers below 3 * 10 ** 9.
        if all((x := pow(base, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for base in (2, 3, 5, 7)):
            found.append(n)
    return found


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients for a symmetric matrix without negative eigenvalues, the constant first."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient is larger than if all eigenvalues were equal.
    largest = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, largest.bit_length() + 1)

    def reduce_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(matrix, object)
        for rows in batches:
            for prime in rows["prime"].to_pylist():
                yield pa.RecordBatch.from_pydict({"prime": [prime], "coefficients": [polynomial_modulo((whole % prime).astype(np.int64), prime)]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(
        reduce_all, "prime long, coefficients array<long>").collect()
    product = math.prod(primes)
    shares = [(product // r.prime) * pow(product // r.prime, -1, r.prime) for r in rows]
    whole = [sum(s * r.coefficients[k] for s, r in zip(shares, rows)) % product for k in range(size + 1)]
    return [c - product if 2 * c > product else c for c in whole]


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots lie above ``point / 2 ** bits``, counted as often as they occur; all roots must be real."""
    size = len(polynomial) - 1
    moved = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    for i in range(size):
        for k in range(size - 1, i - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], point: int, bits: int) -> int:
    value = 0
    for k, c in enumerate(reversed(polynomial)):
        value = value * point + (c << bits * k)
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest roots, each as often as it occurs, as (``low``, ``bits``).

    The root lies above ``low / 2 ** bits`` by at most one unit of the last bit; a root of 0 is (-1, 0).
    """
    top = 0
    while roots_above(polynomial, 1 << top, 0):
        top += 1
    found = []
    for nth in range(1, count + 1):
        if found and roots_above(polynomial, found[-1][0] - 1, found[-1][1]) >= nth:
            found.append(found[-1])
            continue
        low, high, bits = -1, 1 << top, 0
        above_low, above_high = len(polynomial) - 1, 0
        while high - low > 1 or (low >= 0 and bits < ROOT_BITS - top):
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            if above_low == nth == above_high + 1:  # alone in its interval, so the sign tells on which side it lies
                above = nth if _sign(polynomial, middle, bits) == (-1) ** nth else nth - 1
            else:
                above = roots_above(polynomial, middle, bits)
            if above >= nth:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append((low, bits))
    return found


def null_vectors(matrix: list[list[int]], low: int, bits: int, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors, as columns, that ``matrix`` stretches by about ``low / 2 ** bits``."""
    size = len(matrix)
    a = np.array(matrix, object) * (1 << PRECISION)
    a[np.diag_indices(size)] -= (low << PRECISION) >> bits
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1:, k] = (a[k + 1:, k] << PRECISION) // a[k, k]
        a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:] >> PRECISION
    found = []
    for start in np.random.default_rng(size).integers(-1 << 30, 1 << 30, (count, size)):
        x = start.astype(object) << (PRECISION - 30)
        for _ in range(4):
            x = x[order]
            for k in range(size):
                x[k + 1:] -= a[k + 1:, k] * x[k] >> PRECISION
            for k in range(size - 1, -1, -1):
                x[k] = (x[k] << PRECISION) // a[k, k]
                x[:k] -= a[:k, k] * x[k] >> PRECISION
            for other in found:
                x = x - (other * (int((x * other).sum()) >> PRECISION) >> PRECISION)
            x = (x << PRECISION) // max(1, math.isqrt(int((x * x).sum())))
        found.append(x)
    return np.array([[float(v) / 2.0 ** PRECISION for v in x] for x in found]).T


def principal_axes(spark: SparkSession, scatter: list[list[int]], count: int) -> tuple[np.ndarray, list[float]]:
    """Unit eigenvectors as columns, by falling eigenvalue, and the eigenvalues; those of 0 are left out."""
    roots = [r for r in largest_roots(characteristic_polynomial(spark, scatter), count) if r[0] >= 0]
    distinct = sorted(set(roots), key=roots.index)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for n in rows["nth"].to_pylist():
                axes = null_vectors(scatter, *distinct[n], roots.count(distinct[n]))
                yield pa.RecordBatch.from_pydict({"nth": [n], "axes": [axes.T.ravel().tolist()]})

    found = spark.createDataFrame([(n,) for n in range(len(distinct))], "nth long").repartition(max(1, len(distinct))).mapInArrow(
        solve, "nth long, axes array<double>").collect()
    axes = [v for r in sorted(found) for v in r.axes]
    return np.array(axes).reshape(-1, len(scatter)).T, [low / (1 << bits) for low, bits in roots]


def identity_error(codes: DataFrame, whiten) -> float | None:
    """Largest absolute entry of the covariance of whitened ``codes`` minus the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows in batches:
            white = whiten(_steps(rows["code"]))
            white = np.concatenate([white, np.ones((len(white), 1))], 1)
            total = total + white.T @ white
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = codes.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
    total = np.array([v for _, v in cells]).reshape(math.isqrt(len(cells)), -1)
    if len(total) < 2:
        return None
    mean = total[-1, :-1] / total[-1, -1]
    return float(np.abs(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened values of ``embedding`` for every row and each of the first ``components`` principal components.

    The statistics count equal vectors once. Returns ``vec_id``, ``component`` (from 1),
    ``n`` (different vectors), ``deviation`` (squared distance from the mean, times the
    squares of ``n`` and ``STEPS``; null beyond 64 bits), ``whitened``, ``explained``
    (share of the whole variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity). Components without variance have null in
    ``whitened``. See ``coded_vectors`` for rows that are left out; repeated rows stay.
    """
    spark = vectors.sparkSession
    codes = coded_vectors(vectors)
    fit = stored(codes.select("code").distinct(), "distinct-vector-codes")
    first = fit.first()
    dims = len(first.code) // 4 if first else 0
    n, sums, products = exact_sums(fit, dims) if first else (0, [], [])
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    trace, count = sum(scatter[i][i] for i in range(dims)), min(components, dims)
    axes, roots = principal_axes(spark, scatter, count) if trace else (np.zeros((dims, 0)), [])
    scaled = axes / np.sqrt(np.array(roots)) if roots else axes
    mean = np.array(sums, object)

    def whiten(x: np.ndarray) -> np.ndarray:
        return _from_mean(x).astype(float) @ scaled

    def _from_mean(x: np.ndarray) -> np.ndarray:
        small = n * MOST_STEPS < 1 << 62
        return n * x - mean.astype(np.int64) if small else n * x.astype(object) - mean

    error = identity_error(fit, whiten) if roots else None
    explained = [r / trace for r in roots] + [0.0 if trace else None] * (count - len(roots))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x = _steps(rows["code"])
            apart = _from_mean(x)
            if int(np.abs(apart).max(initial=0)) ** 2 * dims >= 1 << 63:
                apart = apart.astype(object)
            far = [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(1).tolist()]
            white = np.concatenate([whiten(x), np.full((len(x), count - len(roots)), np.nan)], 1)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                rows["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                pa.array(far, pa.int64()).take(pa.array(each)), pa.array(white.ravel(), from_pandas=True),
                pa.array(explained * len(x), pa.float64()), pa.array([error] * len(each), pa.float64()),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    schema = codes.select("vec_id").schema
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")):
        schema = schema.add(name, kind)
    return codes.mapInArrow(apply, schema)
