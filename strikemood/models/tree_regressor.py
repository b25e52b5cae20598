"""A tree learner as an estimator of one table, which gives the model that the jobs fit to a group of those rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from strikemood.models import trees


class TreeRegressor(Estimator):
    """Fits ``features`` and ``label`` by ``grow`` if a task can hold them, and else by ``distributed``."""

    def __init__(
        self,
        grow: Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]],
        distributed: Estimator,
    ):
        super().__init__()
        self._grow, self._distributed = grow, distributed

    def _fit(self, dataset: DataFrame) -> Model:
        if not 0 < dataset.count() <= trees.MAX_TASK_ROWS:
            return self._distributed.fit(dataset)
        grow = self._grow

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            x, y = (
                column.combine_chunks()
                for column in pa.Table.from_batches(batches).columns
            )
            for tree in grow(x.flatten().to_numpy().reshape(len(y), -1), y.to_numpy()):
                yield pa.record_batch({"nodes": [tree.tobytes()]})

        rows = dataset.select(
            vector_to_array(col("features"), "float32"), col("label").cast("double")
        ).coalesce(1)
        fitted = rows.mapInArrow(fit, "nodes binary").collect()
        return TreeModel(
            [np.frombuffer(tree.nodes, trees.NODE_DTYPE) for tree in fitted]
        )


class TreeModel(Model):
    """Adds the sum of its trees as ``prediction``."""

    def __init__(self, fitted: Sequence[np.ndarray]):
        super().__init__()
        self.trees = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self.trees

        @pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            x = np.stack(features)
            return pd.Series(sum(trees.predict(tree, x) for tree in fitted))

        return dataset.withColumn(
            "prediction", predict(vector_to_array(col("features"), "float32"))
        )
