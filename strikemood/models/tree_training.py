"""Train and apply tree models for many cases at once.

Distributed training runs a Spark job for every level of every tree, even on small data. To avoid that overhead,
cases, training rows and trees are DataFrames, and one cogroup fits all cases whose group is within
``trees.MAX_TASK_ROWS``. Each task batches several small groups or folds, as growing a level for all of them costs
little more than for one. Larger groups are handled by ``estimators``. Prediction input is sharded, so it has no size limit.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemood.models import trees
from strikemood.models.learners import Boosting, Forest
from strikemood.models.preparation import N_FOLDS, feature_names
from strikemood.models.shards import Shard, with_default_fold
from strikemood.operators.sizing import (
    broadcast_or_salt_join,
    get_shuffle_partitions,
    get_source_bytes,
)
from strikemood.session import Materializer
from strikemood.study import FEATURES, LABEL

# Approximate maximum number of a group's rows that a task predicts at a time.
PREDICTION_SHARD_ROWS = 50_000
# Training rows are serialized into binary packets of at most this many rows.
_PACKET_ROWS = 4096
_ROW_DTYPE = np.dtype(
    [
        ("sample_id", "<i8"),
        ("fold_no", "<i4"),
        (LABEL, "<f8"),
        *((name, "<f4") for name in FEATURES),
    ]
)
# Row limit for a batch of fits, and the target number of training rows per task.
_BATCH_ROWS = 32_768
_TASKS_PER_CORE = 3
# Target size of a prediction task, in stored bytes of rows and trees.
_PREDICTION_BYTES = 2**20
# Predictions are clipped to [min_price, max_price]. Only boosting sets train_rmse, the error of the trees so far.
_TREE_SCHEMA = "signals string, trial_no int, tree_no int, nodes binary, train_rmse double, min_price double, max_price double"

Trials = Sequence[Forest | Boosting]


class PackedTrainData(NamedTuple):
    """Serialized training rows, group sizes, and the total row count of the groups small enough for one task."""

    keys: Sequence[str]
    packets: DataFrame
    sizes: DataFrame
    n_rows: int
    has_large_groups: bool


class TrainingGroups(NamedTuple):
    """Packed training data, the ``cases`` whose group fits in one task, and any remaining ``large_cases``."""

    keys: Sequence[str]
    packets: DataFrame
    sizes: DataFrame
    n_rows: int
    n_tasks: int
    cases: DataFrame
    large_cases: DataFrame | None


class _FitData(NamedTuple):
    """Training data and optional validation data for one group's cases."""

    group: dict
    x: np.ndarray
    y: np.ndarray
    held_x: np.ndarray | None = None
    held_y: np.ndarray | None = None


def split_cases_by_size(
    train: DataFrame, cases: DataFrame, keys: Sequence[str], materialize: Materializer
) -> TrainingGroups:
    """Split cases by group size, dropping those whose group has no training rows."""
    return split_packed_cases(
        pack_train_data(train, keys, materialize), cases, materialize
    )


def pack_train_data(
    train: DataFrame, keys: Sequence[str], materialize: Materializer
) -> PackedTrainData:
    """Serialize and materialize the training rows for reuse across fits."""
    packets = materialize(_serialize_packets(train, keys))
    sizes = materialize(packets.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")))
    n_rows, n_large = sizes.agg(
        F.sum(when(~_is_large_group(), col("n_rows"))), count_if(_is_large_group())
    ).first()
    return PackedTrainData(keys, packets, sizes, n_rows or 0, n_large > 0)


def split_packed_cases(
    packed: PackedTrainData, cases: DataFrame, materialize: Materializer
) -> TrainingGroups:
    """Like ``split_cases_by_size``, but for training data that is already packed."""
    keys, packets, sizes, n_rows, has_large_groups = packed
    cases_with_size = materialize(
        broadcast_or_salt_join(cases.select(*keys, "signals").distinct(), sizes, keys)
    )
    small, large = (
        cases_with_size.filter(condition).drop("n_rows")
        for condition in (~_is_large_group(), _is_large_group())
    )
    n_tasks = max(
        n_rows // _BATCH_ROWS,
        _TASKS_PER_CORE * cases.sparkSession.sparkContext.defaultParallelism,
    )
    large_cases = large if has_large_groups and not large.isEmpty() else None
    return TrainingGroups(keys, packets, sizes, n_rows, n_tasks, small, large_cases)


def _is_large_group() -> Column:
    return col("n_rows") > trees.MAX_TASK_ROWS


def _serialize_packets(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each group into packets with ``n_rows`` and binary ``rows``. Runs per partition, without a shuffle."""
    packet_rows = _PACKET_ROWS
    schema = _extend_schema(train.select(*keys), "n_rows long, rows binary")
    arrow_schema = to_arrow_schema(schema)

    def serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.rec.fromarrays(
            [batch[name].to_numpy(False) for name in _ROW_DTYPE.names], _ROW_DTYPE
        )
        is_packet_start = np.arange(len(rows)) % packet_rows == 0
        for key in keys:
            is_packet_start[1:] |= (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                .fill_null(True)
                .to_numpy(False)
            )
        packets = np.split(rows, is_packet_start.nonzero()[0])[1:]
        group_keys = batch.select(list(keys)).filter(is_packet_start)
        packet_columns = [len(packet) for packet in packets], [
            packet.tobytes() for packet in packets
        ]
        return pa.record_batch(
            [*group_keys.columns, *packet_columns], schema=arrow_schema
        )

    # Rows with a null id sort last.
    sample_id = coalesce("sample_id", lit(np.iinfo(np.int64).max)).alias("sample_id")
    columns = (
        sample_id,
        "fold_no",
        LABEL,
        *(col(name).cast("float") for name in FEATURES),
    )
    sorted_rows = (
        with_default_fold(train)
        .select(*keys, *columns)
        .sortWithinPartitions(xxhash64(*keys))
    )
    return sorted_rows.mapInArrow(lambda batches: map(serialize_batch, batches), schema)


def fit_cases(
    groups: TrainingGroups, cases: DataFrame, trials: Trials, seed: int
) -> DataFrame:
    """Fit each case with the hyperparameters of its ``trial_no`` and return one row per tree."""

    def fit_groups(
        case_specs: Sequence[dict], group_shards: Iterable[tuple[dict, Shard]]
    ) -> Iterator[dict]:
        for batch in _batch_fits(
            _FitData(group, rows.x, rows.labels) for group, rows in group_shards
        ):
            for case, learner, binned in _iter_binned_cases(batch, case_specs, trials):
                model_keys = [fit.group | case for fit in batch]
                steps = learner.steps(binned, seed)
                if isinstance(learner, Forest):
                    yield from _iter_forest_rows(model_keys, batch, steps)
                else:
                    yield from _iter_boosting_rows(
                        model_keys, binned, steps, learner.patience
                    )

    return _apply_to_groups(groups, cases, fit_groups, _TREE_SCHEMA)


def _iter_forest_rows(
    model_keys: list[dict], batch: list[_FitData], steps: Iterator[trees.TrainingStep]
) -> Iterator[dict]:
    models = [
        model_key | {"min_price": fit.y.min(), "max_price": fit.y.max()}
        for model_key, fit in zip(model_keys, batch)
    ]
    for tree_no, step in enumerate(steps, start=1):
        yield from (
            model | {"tree_no": tree_no, "nodes": tree.tobytes()}
            for model, tree in zip(models, step.by_fit())
        )


def _iter_boosting_rows(
    model_keys: list[dict],
    rows: trees.Binned,
    steps: Iterator[trees.TrainingStep],
    patience: int,
) -> Iterator[dict]:
    """Yield one row per tree, stopping each fit early after ``patience`` rounds without a lower training RMSE."""
    slices = _sizes_to_slices(rows.sizes)
    predictions = 0.0
    bounds = {"min_price": -math.inf, "max_price": math.inf}
    best = dict.fromkeys(range(len(model_keys)), (math.inf, 0))
    for tree_no, step in enumerate(steps, start=1):
        predictions += step.added
        squared_errors = (predictions - rows.y) ** 2
        trees_by_fit = step.by_fit()
        for fit_idx in list(best):
            rmse = math.sqrt(
                squared_errors[slices[fit_idx]].sum() / rows.sizes[fit_idx]
            )
            yield model_keys[fit_idx] | bounds | {
                "tree_no": tree_no,
                "nodes": trees_by_fit[fit_idx].tobytes(),
                "train_rmse": rmse,
            }
            best[fit_idx] = min(best[fit_idx], (rmse, tree_no))
            if tree_no - best[fit_idx][1] == patience:
                del best[fit_idx]
        if not best:
            return


def cross_validate_cases(
    groups: TrainingGroups, cases: DataFrame, trials: Trials, seed: int
) -> DataFrame:
    """Return the validation ``fold_mses`` and their mean, ``objective``, for each case and its ``trial_no``."""

    def iter_folds(group: dict, rows: Shard) -> Iterator[_FitData]:
        for fold_no in range(1, N_FOLDS + 1):
            is_held_out = rows.folds == fold_no
            yield _FitData(
                group,
                rows.x[~is_held_out],
                rows.labels[~is_held_out],
                rows.x[is_held_out],
                rows.labels[is_held_out],
            )

    def score_groups(
        case_specs: Sequence[dict], group_shards: Iterable[tuple[dict, Shard]]
    ) -> Iterator[dict]:
        fold_mses = defaultdict(list)
        for batch in _batch_fits(
            fold for group_shard in group_shards for fold in iter_folds(*group_shard)
        ):
            x = np.concatenate([fit.held_x for fit in batch])
            y = np.concatenate([fit.held_y for fit in batch])
            held_out_sizes = [len(fit.held_y) for fit in batch]
            roots = np.arange(len(batch)).repeat(held_out_sizes)
            for case, learner, binned in _iter_binned_cases(batch, case_specs, trials):
                inputs = x.take(_get_feature_indices(case), axis=1)
                predictions = sum(
                    trees.predict(step.tree, inputs, roots)
                    for step in learner.steps(binned, seed)
                )
                squared_errors = (predictions - _to_labels(y)) ** 2
                for fit, fold_slice in zip(batch, _sizes_to_slices(held_out_sizes)):
                    # Round to float32 so that equal errors tie exactly, regardless of summation order.
                    fold_mses[tuple((fit.group | case).items())].append(
                        float(np.float32(np.mean(squared_errors[fold_slice])))
                    )
        return (
            dict(model_key) | {"fold_mses": mses, "objective": np.mean(mses)}
            for model_key, mses in fold_mses.items()
        )

    return _apply_to_groups(
        groups,
        cases,
        score_groups,
        "signals string, trial_no int, fold_mses array<double>, objective double",
    )


def _batch_fits(fits: Iterable[_FitData]) -> Iterator[list[_FitData]]:
    batch, n_rows = [], 0
    for fit in fits:
        if batch and n_rows + len(fit.y) > _BATCH_ROWS:
            yield batch
            batch, n_rows = [], 0
        batch.append(fit)
        n_rows += len(fit.y)
    if batch:
        yield batch


def _iter_binned_cases(
    batch: list[_FitData], case_specs: Sequence[dict], trials: Trials
) -> Iterator[tuple[dict, Forest | Boosting, trees.Binned]]:
    """Yield each case with its learner and binned features. Binning of the batch is cached across cases."""
    used_features = sorted(
        {column for case in case_specs for column in _get_feature_indices(case)}
    )
    get_binned = cache(
        partial(
            trees.binned,
            [(fit.x[:, used_features], _to_labels(fit.y)) for fit in batch],
        )
    )
    for case in case_specs:
        learner = trials[case["trial_no"] - 1]
        yield case, learner, get_binned(learner.max_bins).of_features(
            [used_features.index(column) for column in _get_feature_indices(case)]
        )


def _get_feature_indices(case: dict) -> list[int]:
    return [FEATURES.index(name) for name in feature_names(case["signals"])]


def _to_labels(prices: np.ndarray) -> np.ndarray:
    return prices.astype(np.float32).astype(float)


def _sizes_to_slices(sizes: Sequence[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise([0, *np.cumsum(sizes).tolist()])]


def predict_cases(
    models: DataFrame, rows: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return each row once per model of its group, with ``signals`` and ``predicted_price`` added."""
    input_columns = rows.columns

    def predict_shard(
        model: pa.Table, shard: pa.Table, tree_predictions: Iterator[np.ndarray]
    ) -> list:
        return [
            *shard.select(input_columns).columns,
            pa.repeat(model["signals"][0], shard.num_rows),
            _sum_and_clip_predictions(model, tree_predictions),
        ]

    return _apply_models_to_shards(
        models,
        rows,
        keys,
        predict_shard,
        _extend_schema(rows, "signals string, predicted_price double"),
        materialize,
    )


def compute_errors_by_case(
    models: DataFrame, rows: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Compute each model's ``mae``, ``rmse`` and ``nrmse`` on labelled rows. Tasks emit only partial sums."""
    group_columns = [*keys, "signals"]

    def sum_errors(
        model: pa.Table, shard: pa.Table, tree_predictions: Iterator[np.ndarray]
    ) -> list:
        prices = shard[LABEL].to_numpy()
        errors = _sum_and_clip_predictions(model, tree_predictions) - prices
        sums = np.abs(errors).sum(), errors @ errors, prices.sum(), len(prices)
        return [
            *model.select(group_columns).slice(0, 1).columns,
            *([value] for value in sums),
        ]

    schema = _extend_schema(
        models.select(group_columns),
        "errors double, squares double, prices double, n_rows long",
    )
    mae, mse, mean_price = (
        F.sum(name) / F.sum("n_rows") for name in ("errors", "squares", "prices")
    )
    metrics = (
        mae.alias("mae"),
        sqrt(mse).alias("rmse"),
        try_divide(sqrt(mse), mean_price).alias("nrmse"),
    )
    return (
        _apply_models_to_shards(models, rows, keys, sum_errors, schema, materialize)
        .groupBy(group_columns)
        .agg(*metrics)
    )


def compute_errors_by_round(
    models: DataFrame, rows: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return each model's ``train_rmse``, and its ``test_rmse`` on ``rows``, using the trees up to each ``tree_no``."""
    group_columns = [*keys, "signals", "tree_no", "train_rmse"]

    def sum_errors_by_round(
        model: pa.Table, shard: pa.Table, tree_predictions: Iterator[np.ndarray]
    ) -> list:
        residuals = shard[LABEL].to_numpy()
        sse_by_round = []
        for predictions in tree_predictions:
            residuals = residuals - predictions
            sse_by_round.append(residuals @ residuals)
        return [
            *model.select(group_columns).columns,
            np.array(sse_by_round),
            np.full(len(sse_by_round), shard.num_rows),
        ]

    partial_sums = _apply_models_to_shards(
        models,
        rows,
        keys,
        sum_errors_by_round,
        _extend_schema(models.select(group_columns), "squares double, n_rows long"),
        materialize,
    )
    return partial_sums.groupBy(group_columns).agg(
        sqrt(F.sum("squares") / F.sum("n_rows")).alias("test_rmse")
    )


def compute_permutation_errors(
    models: DataFrame, rows: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Compute the RMSE (``error``) per model, ``permutation`` and ``feature_name``, taking that feature from ``donor``.

    A null ``feature_name`` is the unpermuted baseline. Permuted copies of a row exist only inside the prediction task.
    """
    group_columns = [*keys, "signals"]

    def build_permuted_inputs(shard: pa.Table, features: list[str]) -> np.ndarray:
        copies = np.tile(_to_feature_matrix(shard, features), (len(features) + 1, 1, 1))
        for feature_idx, donor_values in enumerate(
            _to_feature_matrix(pa.Table.from_struct_array(shard["donor"]), features).T
        ):
            copies[feature_idx, :, feature_idx] = donor_values
        return copies.reshape(-1, len(features))

    def sum_errors(
        model: pa.Table, shard: pa.Table, tree_predictions: Iterator[np.ndarray]
    ) -> list:
        squared_errors = (
            _sum_and_clip_predictions(model, tree_predictions).reshape(
                -1, shard.num_rows
            )
            - shard[LABEL].to_numpy()
        ) ** 2
        permutation_ids = shard["permutation"].to_numpy()
        features = [*feature_names(model["signals"][0].as_py()), None]
        sums = [
            (
                permutation_id,
                name,
                errors[permutation_ids == permutation_id].sum(),
                n_rows,
            )
            for permutation_id, n_rows in zip(
                *np.unique(permutation_ids, return_counts=True)
            )
            for name, errors in zip(features, squared_errors)
        ]
        return [
            *(pa.repeat(model[name][0], len(sums)) for name in group_columns),
            *map(list, zip(*sums)),
        ]

    schema = _extend_schema(
        models.select(group_columns),
        "permutation int, feature_name string, squares double, n_rows long",
    )
    partial_sums = _apply_models_to_shards(
        models,
        rows,
        keys,
        sum_errors,
        schema,
        materialize,
        build_permuted_inputs,
        len(FEATURES) + 1,
    )
    rmse = sqrt(F.sum("squares") / F.sum("n_rows")).alias("error")
    return partial_sums.groupBy(*group_columns, "permutation", "feature_name").agg(rmse)


def _sum_and_clip_predictions(
    model: pa.Table, tree_predictions: Iterator[np.ndarray]
) -> np.ndarray:
    return np.clip(
        sum(tree_predictions),
        model["min_price"][0].as_py(),
        model["max_price"][0].as_py(),
    )


def _to_feature_matrix(rows: pa.Table, features: list[str]) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in features]).astype(
        np.float32
    )


def _apply_to_groups(
    groups: TrainingGroups,
    cases: DataFrame,
    func: Callable[[Sequence[dict], Iterable[tuple[dict, Shard]]], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Call ``func`` with each set of cases and the groups that share it, with each group's rows sorted by id.

    Every task that receives a group has to bin its rows, so a group's cases are assigned to a single task unless
    the group has more than half the average number of rows per task.
    """
    keys = groups.keys
    schema = _extend_schema(cases.select(*groups.keys), columns)
    arrow_schema = to_arrow_schema(schema)

    def process_task(task_cases: pa.Table, packets: pa.Table) -> pa.Table:
        cases_by_group = defaultdict(set)
        packet_indices = defaultdict(list)
        groups_by_cases = defaultdict(list)
        results = []
        for case in task_cases.to_pylist():
            cases_by_group[tuple(case[key] for key in keys)].add(
                (case["signals"], case["trial_no"])
            )
        for packet_idx, group in enumerate(packets.select(list(keys)).to_pylist()):
            packet_indices[tuple(group.values())].append(packet_idx)
        for group in sorted(packet_indices):
            groups_by_cases[tuple(sorted(cases_by_group[group]))].append(group)
        for shared_cases, group_keys in groups_by_cases.items():
            group_shards = (
                (
                    dict(zip(keys, group)),
                    _deserialize_packets(packets, packet_indices[group]),
                )
                for group in group_keys
            )
            results += func(
                [
                    {"signals": signals, "trial_no": trial_no}
                    for signals, trial_no in shared_cases
                ],
                group_shards,
            )
        return pa.Table.from_pylist(results, arrow_schema)

    n_salts = ceil(col("n_rows") * (2 * groups.n_tasks / max(groups.n_rows, 1)))
    salt = (
        row_number().over(Window.partitionBy(*keys).orderBy("trial_no", "signals"))
        % n_salts
    )
    task = pmod(F.hash(*keys) + salt, lit(groups.n_tasks)).cast("int").alias("task")
    assigned_cases = broadcast_or_salt_join(cases, groups.sizes, keys).select(
        *keys, "signals", "trial_no", task
    )
    replicated_packets = broadcast_or_salt_join(
        groups.packets, assigned_cases.select(*keys, "task").distinct(), keys
    )
    return _apply_cogrouped(
        assigned_cases,
        replicated_packets,
        ["task"],
        process_task,
        schema,
        lambda df: df.repartitionById(groups.n_tasks, "task"),
    )


def _deserialize_packets(packets: pa.Table, indices: list[int]) -> Shard:
    rows = np.frombuffer(
        b"".join(packets["rows"][idx].as_buffer() for idx in indices), _ROW_DTYPE
    )
    rows = rows.take(rows["sample_id"].argsort(kind="stable"))
    if (rows["sample_id"][1:] == rows["sample_id"][:-1]).any():
        # Packet order is nondeterministic, so break ties between duplicate ids by row values.
        rows = rows.take(
            np.lexsort([rows[name] for name in reversed(_ROW_DTYPE.names)])
        )
    return Shard(
        rows["sample_id"],
        rows["fold_no"],
        rows[LABEL],
        np.column_stack([rows[name] for name in FEATURES]),
    )


def _apply_models_to_shards(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table, Iterator[np.ndarray]], list],
    schema: StructType,
    materialize: Materializer,
    build_inputs: Callable[[pa.Table, list[str]], np.ndarray] = _to_feature_matrix,
    n_copies: int = 1,
) -> DataFrame:
    """Call ``func`` with each model, each shard of its group's rows, and the per-tree predictions for that shard.

    ``build_inputs`` returns the feature matrix, with ``n_copies`` rows per input row.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_shard(group_models: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        for signals in group_models["signals"].unique().to_pylist():
            model = group_models.filter(
                pc.equal(group_models["signals"], signals)
            ).sort_by("tree_no")
            x = build_inputs(shard, feature_names(signals))
            tree_predictions = (
                trees.predict(np.frombuffer(nodes.as_py(), trees.NODE_DTYPE), x)
                for nodes in model["nodes"]
            )
            results.append(
                pa.table(func(model, shard, tree_predictions), schema=arrow_schema)
            )
        return pa.concat_tables(results)

    rows = materialize(rows)
    shard_counts = materialize(
        rows.groupBy(*keys).agg(
            ceil(count("*") * n_copies / PREDICTION_SHARD_ROWS).alias("n_shards")
        )
    )
    sharded_rows = broadcast_or_salt_join(rows, shard_counts, keys).withColumn(
        "shard_no", pmod(xxhash64(*rows.columns), col("n_shards"))
    )
    replicated_models = broadcast_or_salt_join(models, shard_counts, keys).withColumn(
        "shard_no", explode(sequence(lit(0), col("n_shards") - 1))
    )
    # This stage is compute-heavy for its input size, so Spark must not coalesce the partitions.
    target_tasks = min(
        (get_source_bytes(models) + n_copies * get_source_bytes(rows))
        // _PREDICTION_BYTES,
        get_shuffle_partitions(rows),
    )
    n_tasks = max(
        target_tasks,
        _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
    )
    shard_keys = [*keys, "shard_no"]
    return _apply_cogrouped(
        replicated_models,
        sharded_rows,
        shard_keys,
        process_shard,
        schema,
        lambda df: df.repartition(n_tasks, *shard_keys),
    )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    empty_table = to_arrow_schema(schema).empty_table()

    def apply_if_nonempty(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            func(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else empty_table
        )

    # Alias every column to avoid ambiguous references between the two sides.
    aliased = (
        df.select(*(col(name).alias(name) for name in df.columns))
        for df in (left, right)
    )
    left_grouped, right_grouped = (repartition(df).groupBy(*on) for df in aliased)
    return left_grouped.cogroup(right_grouped).applyInArrow(apply_if_nonempty, schema)


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema.toNullable(), *StructType.fromDDL(columns)])
