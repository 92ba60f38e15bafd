"""Price prediction with a regression forest stored as a table of nodes."""

import math
from collections.abc import Callable
from functools import cached_property, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, pmod

from shelfwright.operators.projection import conform_schema
from shelfwright.schemas import FOREST_SCHEMA, LISTING_SCHEMA, PRICE_FEATURES

# The forest is sent to tasks in groups of whole trees: about 40 MB per group, up to 2 GB in total.
NODES_PER_GROUP = 1_000_000
MAX_NODES = 50 * NODES_PER_GROUP


def price_features() -> list[Column]:
    """Return the default feature columns with nulls filled with 0, preserving names and types."""
    zeros = {
        name: lit(0).cast(LISTING_SCHEMA[name].dataType) for name in PRICE_FEATURES
    }
    return [coalesce(name, zero).alias(name) for name, zero in zeros.items()]


class PriceForest:
    """Binary trees averaged to predict a price. Splits go left when feature <= threshold."""

    def __init__(self, nodes: DataFrame):
        # Leaves point to themselves, so traversal stays on a leaf however deep other branches are.
        leaf_overrides = {
            "left_node": "node_id",
            "right_node": "node_id",
            "feature_no": "0",
        }
        self.nodes = conform_schema(nodes, FOREST_SCHEMA).withColumns(
            {
                name: expr(f"if(is_leaf, {value}, {name})")
                for name, value in leaf_overrides.items()
            }
        )

    @cached_property
    def _groups(self) -> list[pa.Table]:
        """The nodes, collected to the driver in groups of whole trees."""
        nodes = self.nodes.limit(NODES_PER_GROUP + 1).toArrow()
        if nodes.num_rows == 0:
            raise ValueError("the price model has no trees")
        if nodes.num_rows <= NODES_PER_GROUP:
            return [nodes]
        n_nodes = self.nodes.count()
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"a forest of {n_nodes} nodes does not fit into a task's memory"
            )
        n_groups = math.ceil(n_nodes / NODES_PER_GROUP)
        groups = (
            self.nodes.filter(pmod("tree_no", n_groups) == n) for n in range(n_groups)
        )
        return [nodes for group in groups if (nodes := group.toArrow()).num_rows]

    @cached_property
    def features(self) -> tuple[str, ...]:
        """The columns indexed by `feature_no`: those saved with the model, or the defaults."""
        return tuple(self._groups[0]["feature_order"][0].as_py() or PRICE_FEATURES)

    def score(self, df: DataFrame) -> DataFrame:
        """Add or replace `optimized_price` with the prediction cast to float."""
        predicted = self.predict(df, "optimized_price")
        return predicted.withColumn(
            "optimized_price", col("optimized_price").cast("float")
        )

    def predict(
        self, df: DataFrame, output_col: str, max_depth: int | None = None
    ) -> DataFrame:
        """Add the prediction as a double `output_col`, truncating trees at `max_depth` if set."""
        inputs = [coalesce(col(c).cast("double"), lit(0.0)) for c in self.features]
        n_trees = sum(pc.sum(group["is_root"]).as_py() for group in self._groups)
        group_sums = (
            _make_tree_sum_udf(group, max_depth)(*inputs) for group in self._groups
        )
        return df.withColumn(output_col, reduce(add, group_sums) / n_trees)


def _make_tree_sum_udf(nodes: pa.Table, max_depth: int | None) -> Callable[..., Column]:
    """Build a UDF that sums tree predictions, traversing level by level for a whole Arrow batch.

    Only the feature columns leave the JVM. The equivalent nested CASE expressions exceed the JVM
    method size limit and take seconds to plan for every query and micro-batch.
    """
    nodes = nodes.drop_columns("feature_order").sort_by("node_id")
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    child_ids = np.column_stack([columns["right_node"], columns["left_node"]])
    children = np.searchsorted(columns["node_id"], child_ids)
    feature = columns["feature_no"].astype(np.int64)
    threshold = columns["threshold"]
    price = columns["node_price"]

    trees = []
    for root in np.flatnonzero(columns["is_root"]):
        level, depth = np.array([root]), 0
        while depth != max_depth and len(level := level[~columns["is_leaf"][level]]):
            level, depth = np.unique(children[level]), depth + 1
            if depth > nodes.num_rows:
                raise ValueError("the price model's nodes form a cycle")
        trees.append((root, depth))

    @arrow_udf("double")
    def forest_price(*inputs: pa.Array) -> pa.Array:
        values = np.column_stack([array.to_numpy() for array in inputs])
        row_offsets = np.arange(0, values.size, len(inputs))
        total = np.zeros(len(values))
        for root, depth in trees:
            node = np.full(len(values), root)
            for _ in range(depth):
                goes_left = values.take(
                    row_offsets + feature.take(node)
                ) <= threshold.take(node)
                node = children.take(2 * node + goes_left)
            total += price.take(node)
        return pa.array(total)

    return forest_price
