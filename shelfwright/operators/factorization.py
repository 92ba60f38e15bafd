"""A half-step of alternating least squares: one small ridge regression per user or product.

An id's normal equations are a sum over its entries, so hot ids are salted across tasks that compute
partial sums. Each id is still solved once from all its entries, so salting does not affect results.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, coalesce, col, count, lit, pmod, xxhash64

from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

# Ids with more entries than this are salted and aggregated across multiple tasks.
ENTRIES_PER_TASK = 100_000

Batches = Iterator[pa.RecordBatch]


class MatrixSide:
    """The stored `entries` of a sparse matrix, keyed by the ids in `id_col`."""

    def __init__(self, entries: DataFrame, id_col: str, other_col: str):
        self._entries = entries.withColumnsRenamed({id_col: "id", other_col: "other"})
        sizes = self._entries.groupBy("id").agg(count("*").alias("n_entries"))
        self.sizes = materialize(sizes, "sizes")

    @cached_property
    def _hot_ids(self) -> DataFrame | None:
        hot_ids = self.sizes.filter(col("n_entries") > ENTRIES_PER_TASK)
        return None if hot_ids.isEmpty() else materialize(hot_ids, "hot-ids")

    def random_factors(self, rank: int, seed: int) -> DataFrame:
        """Return (`id`, `vector`) rows with reproducible random values between -0.5 and 0.5."""
        values = (xxhash64("id", lit(seed), lit(n)) / float(2**64) for n in range(rank))
        return self.sizes.select("id", array(*values).alias("vector"))

    def solve(
        self,
        fixed_factors: DataFrame,
        inputs: Column,
        weight: Column,
        target: Column,
        prior: np.ndarray,
    ) -> DataFrame:
        """Solve (prior + sum(weight x x')) v = sum(target x) for the `vector` v of each `id`.

        `inputs` (x), `weight` and `target` may reference an entry's columns and the `vector` joined
        from `fixed_factors` (`id`, `vector`) on the entry's other id.
        """
        entries, salt_cols = self._entries, []
        if self._hot_ids is not None:
            n_salts = coalesce(ceil(col("n_entries") / ENTRIES_PER_TASK), lit(1))
            entries = lookup(entries, self._hot_ids, "id")
            entries = entries.withColumn("share", pmod(xxhash64("other"), n_salts))
            salt_cols = ["share"]
        df = lookup(
            entries, fixed_factors.toDF("other", "vector"), "other", "inner"
        ).select(
            "id",
            inputs.alias("x"),
            weight.alias("weight"),
            target.alias("target"),
            *salt_cols,
        )
        df = df.repartition("id", *salt_cols).sortWithinPartitions("id")
        sum_terms, solve = _build_solver_kernels(prior)
        schema = "id long, vector array<double>"
        if not salt_cols:
            return materialize(
                df.mapInArrow(lambda batches: solve(sum_terms(batches)), schema),
                "factors",
            )
        partial_sums = (
            df.mapInArrow(sum_terms, schema)
            .repartition("id")
            .sortWithinPartitions("id")
        )
        return materialize(partial_sums.mapInArrow(solve, schema), "factors")


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix, the sum of v v' over every `vector`."""

    def sum_outer_products(batches: Batches) -> Batches:
        total = np.zeros((rank, rank))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, rank)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(total.size), "sum": total.ravel()})

    cells = (
        factors.select("vector")
        .mapInArrow(sum_outer_products, "cell long, sum double")
        .groupBy("cell")
    )
    return np.array([total for _, total in sorted(cells.sum("sum").collect())]).reshape(
        rank, rank
    )


def _build_solver_kernels(
    prior: np.ndarray,
) -> tuple[Callable[[Batches], Batches], ...]:
    """Build kernels that accumulate and solve the normal equations over batches sorted by id."""
    rank = len(prior)

    def to_batch(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * matrix.shape[1]
        vectors = pa.ListArray.from_arrays(offsets, matrix.ravel())
        return pa.record_batch({"id": ids, "vector": vectors})

    def sum_by_id(ids: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_ids, starts = np.unique(ids, return_index=True)
        return unique_ids, np.add.reduceat(terms, starts)

    def sum_terms(batches: Batches) -> Batches:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, rank)
            scaled = np.column_stack(
                [x * batch["weight"].to_numpy()[:, None], batch["target"]]
            )
            terms = (x[:, :, None] * scaled[:, None, :]).reshape(len(x), -1)
            yield to_batch(*sum_by_id(batch["id"].to_numpy(), terms))

    def solve_systems(ids: np.ndarray, terms: np.ndarray) -> pa.RecordBatch:
        systems = terms.reshape(-1, rank, rank + 1)
        vectors = np.linalg.solve(systems[..., :rank] + prior, systems[..., rank:])
        return to_batch(ids, vectors[..., 0])

    def solve(batches: Batches) -> Batches:
        # Carry over each batch's last id, since its rows may continue in the next batch.
        ids = np.zeros(0, np.int64)
        terms = np.zeros((0, rank * (rank + 1)))
        for batch in batches:
            new_terms = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            ids, terms = sum_by_id(
                np.append(ids[-1:], batch["id"]), np.vstack([terms[-1:], new_terms])
            )
            yield solve_systems(ids[:-1], terms[:-1])
        yield solve_systems(ids[-1:], terms[-1:])

    return sum_terms, solve
