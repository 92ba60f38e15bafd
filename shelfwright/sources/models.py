"""Versioned storage for price models."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from shelfwright.operators.forest import PriceForest
from shelfwright.schemas import FOREST_SCHEMA
from shelfwright.sources.tables import Table


class ModelStore:
    """Store for the active price model. Saving a new model replaces it atomically.

    A plain Parquet table of forest nodes can also be opened, as a read-only model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = Table(spark, path, FOREST_SCHEMA)
        self._loaded: tuple[int, PriceForest] | None = None

    def exists(self) -> bool:
        return self._table.exists()

    def save(self, forest: PriceForest) -> None:
        self._table.replace(forest.nodes)

    def load(self) -> PriceForest:
        return self.current()[1]

    def current(self) -> tuple[int, PriceForest]:
        """Return the latest version (zero-based) and its model, reloading only if it has changed."""
        version = self._table.version() or 0
        if self._loaded is None or self._loaded[0] != version:
            if not self.exists():
                raise ValueError(f"there is no price model at {self._path}")
            nodes_df = self._table.read()
            if (self._table.version() or 0) != version:
                return self.current()
            self._loaded = version, PriceForest(nodes_df)
        return self._loaded


def get_or_pin_model(
    spark: SparkSession,
    checkpoint: str,
    model_factory: Callable[[], PriceForest | None],
) -> ModelStore:
    """Return the model store in a stream's checkpoint, which pins the model across restarts.

    `model_factory` loads or trains the model, and is called only if the checkpoint has none.
    """
    model_store = ModelStore(spark, f"{checkpoint}/model")
    if not model_store.exists() and (forest := model_factory()) is not None:
        model_store.save(forest)
    return model_store
