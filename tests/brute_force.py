"""Brute-force Python and NumPy reference implementations of the shared rules, independent of the library's logic."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from profilekit.layout import COLUMN_NAMES, INPUT_NAMES, INPUT_PROFILES, TARGET_NAMES
from tests.handmade import VARIABLES, snapshot_path

GROUP_BY_POSITION = np.repeat(np.arange(17), [60] * 6 + [16] + [60] * 9 + [8])
MONTHLY_SHARDS = [100 * year + n for year in range(3, 9) for n in range(1, 25)] + [
    901,
    902,
]
TRAIN_SHARDS = {
    "table": range(8, 100),
    "12files": range(8, 20),
    "additional": [*range(8, 28), *MONTHLY_SHARDS],
}

ignore_float_errors = np.errstate(all="ignore")


def to_float_array(values) -> np.ndarray:
    """Convert to a float64 array, mapping None to NaN."""
    return np.array(values, dtype=np.float64)


def is_finite_vector(values, length: int) -> bool:
    return (
        values is not None
        and len(values) == length
        and bool(np.isfinite(to_float_array(values)).all())
    )


def group_by_key(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


@ignore_float_errors
def finite_moments(column: np.ndarray) -> tuple:
    """Return the count, mean and sample standard deviation of the finite values (two-pass, double precision)."""
    values = column[np.isfinite(column)]
    if len(set(values)) > 1:
        return len(values), math.fsum(values) / len(values), values.std(ddof=1)
    return (
        len(values),
        values[0] if len(values) else None,
        0.0 if len(values) > 1 else None,
    )


@ignore_float_errors
def standardise(values: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return (values - mean[: values.shape[-1]]) / std[: values.shape[-1]]


@ignore_float_errors
def clean(scaled: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(scaled), 0, scaled).astype(np.float32)


@ignore_float_errors
def replaced(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return a mask over a sample's 368 predictions that is true where the constraints override them."""
    mask = (p != 0) & (x[:368] / p > -1200) & (x[:368] / p < 0)
    mask[:60], mask[132:148], mask[240:] = False, True, False
    return mask


def constrained(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.where(replaced(x, p), -x[:368] / 1200, p)


def profile(x: np.ndarray) -> np.ndarray:
    """Convert one record's inputs to a [level, channel] array."""
    return np.array(
        [[*x[level:360:60], *x[376 + level :: 60], *x[360:376]] for level in range(60)]
    )


def shift_levels(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[level + offset]`` for every level, zero-padded at the boundaries."""
    return np.pad(values, ((2, 2), (0, 0)))[2 + offset : 62 + offset]


def embed_inputs(model: dict, x: np.ndarray) -> np.ndarray:
    return (
        profile(x) @ to_float_array(model["embed_w"]).reshape(25, 64) + model["embed_b"]
    )


def normalised_conv_block(model: dict, x: np.ndarray) -> np.ndarray:
    embedded = embed_inputs(model, x)
    kernels = to_float_array(model["conv_w"]).reshape(4, 64, 64)
    conv = (
        sum(shift_levels(embedded, k - 1) @ kernels[k] for k in range(4))
        + model["conv_b"]
    )
    hidden = conv + embedded + conv.mean(axis=0)
    normalised = (hidden - hidden.mean(axis=1, keepdims=True)) / np.sqrt(
        hidden.var(axis=1, keepdims=True) + 1e-6
    )
    return normalised * model["norm_gain"] + model["norm_shift"]


def model_outputs(model: dict, x: np.ndarray) -> np.ndarray:
    if not np.isfinite(x).all():
        return np.full(368, np.nan)
    hidden = normalised_conv_block(model, x)
    gelu = hidden * (1 + np.vectorize(math.erf)(hidden / math.sqrt(2))) / 2
    outputs = gelu @ to_float_array(model["head_w"]).reshape(64, 14) + model["head_b"]
    return np.concatenate([*outputs.T[:6], outputs[:, 6:].mean(axis=0)])


def model_mse(model: dict, x: np.ndarray, targets: np.ndarray) -> float:
    return float(
        np.mean(
            [
                (model_outputs(model, row) - target) ** 2
                for row, target in zip(x, targets, strict=True)
            ]
        )
    )


def ridge(
    x: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge regression coefficients and intercepts, computed from the SVD of the centred inputs."""
    u, singular, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    coefficients = (
        vt.T
        * (singular / (singular**2 + penalty * len(x)))
        @ (u.T @ (targets - targets.mean(axis=0)))
    )
    return coefficients, targets.mean(axis=0) - x.mean(axis=0) @ coefficients


def linear_mse(
    model: tuple[np.ndarray, np.ndarray], x: np.ndarray, targets: np.ndarray, axis=None
):
    return (
        ((x @ model[0] + model[1] - targets) ** 2).mean(axis=axis) if len(x) else None
    )


@cache
def catalogue() -> dict[str, tuple[str, str]]:
    """Map every catalogue path to its hour and side."""
    days = (
        date(3, 1, 1) + timedelta(n)
        for n in range((date(9, 2, 1) - date(3, 1, 1)).days)
    )
    hours = [
        f"{day}-{hour * 3600:05d}"
        for day in days
        if (day.month, day.day) != (2, 29)
        for hour in range(24)
    ]
    return {
        snapshot_path(hour, side): (hour, side) for hour in hours for side in VARIABLES
    }


class Tables:
    """A directory of input tables and the expected results derived from them."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = cache(self._read)

    def _read(self, name: str) -> list[dict]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    def _matrix(self, name: str, columns) -> np.ndarray:
        return to_float_array(
            [[row[column] for column in columns] for row in self.rows(name)]
        ).reshape(-1, len(columns))

    @cached_property
    def train(self) -> np.ndarray:
        return self._matrix("train_rows", COLUMN_NAMES)

    @cached_property
    def test(self) -> np.ndarray:
        return self._matrix("test_rows", INPUT_NAMES)

    @property
    def test_inputs(self) -> list[tuple[int, str | None, np.ndarray]]:
        return [
            (row["row_id"], row["sample_id"], x)
            for row, x in zip(self.rows("test_rows"), self.test, strict=True)
        ]

    @cached_property
    def first_test_inputs(self) -> dict[str, np.ndarray]:
        return {
            sample_id: x
            for _, sample_id, x in reversed(self.test_inputs)
            if sample_id is not None
        }

    @cached_property
    def weights(self) -> np.ndarray:
        template = self._matrix("submission_template", TARGET_NAMES)
        return np.concatenate(
            [np.ones(556), template[0] if len(template) else np.full(368, np.nan)]
        )

    @ignore_float_errors
    def weighted(self, samples: np.ndarray) -> np.ndarray:
        return samples * self.weights

    @cached_property
    def saved(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(self._matrix("saved_stats", ("mean", "std")).T)

    def restored(self, pred, stats=None) -> np.ndarray:
        mean, std = stats or self.saved
        return ignore_float_errors(
            lambda: to_float_array(pred) * std[556:] + mean[556:]
        )()

    @property
    def newest_model(self) -> dict:
        return self.rows("saved_models")[-1]

    def network_targets(self, x: np.ndarray) -> np.ndarray:
        return constrained(
            x,
            self.restored(
                model_outputs(self.newest_model, standardise(x, *self.saved))
            ),
        )

    @property
    def chunk_rows(self) -> int:
        return max(1, len(self.train) // 10)

    @cached_property
    @ignore_float_errors
    def fit(self) -> list[tuple]:
        """The count, mean, raw standard deviation and adjusted standard deviation of every column."""
        stats = []
        for pos, column in enumerate(self.weighted(self.train)[self.chunk_rows :].T):
            values = column[~np.isnan(column)]
            mean, raw_std = to_float_array(
                finite_moments(values)[1:]
                if np.isfinite(values).all()
                else (values.mean(), None)
            )
            min_std = 1e-6 if pos < 360 else 1e-7 if 376 <= pos < 556 else 0
            stats.append(
                (
                    len(values),
                    mean,
                    raw_std,
                    (
                        1e-10
                        if 676 + 12 <= pos <= 676 + 28
                        else np.maximum(raw_std, min_std)
                    ),
                )
            )
        return stats

    @property
    def fitted(self) -> tuple[np.ndarray, np.ndarray]:
        return to_float_array(self.fit)[:, 1], to_float_array(self.fit)[:, 3]

    @cached_property
    def table_records(self) -> list[tuple]:
        """The row ID, shard, position within the shard and 924 values of every retained train row."""
        scaled = clean(standardise(self.weighted(self.train), *self.fitted))
        records = []
        for row_index, row in enumerate(
            self.rows("train_rows")[: 10 * self.chunk_rows]
        ):
            chunk, offset = divmod(row_index, self.chunk_rows)
            records.append(
                (
                    row["row_id"],
                    10 * chunk + offset % 10,
                    offset // 10,
                    scaled[row_index],
                )
            )
        return records

    @cached_property
    def well_formed_slabs(self) -> list[dict]:
        slabs = []
        for row in self.rows("snapshot_slabs"):
            hour, side = catalogue().get(
                f"{row['folder']}/{row['file_name']}", (None, None)
            )
            first_col = row["first_col"]
            n_cols = row["n_cols"]
            n_levels = 60 if row["var_name"] in INPUT_PROFILES else 1
            if row["var_name"] in VARIABLES.get(side, ()) and None not in (
                first_col,
                n_cols,
                row["vals"],
            ):
                if (
                    first_col >= 0
                    and n_cols >= 1
                    and first_col + n_cols <= 384
                    and len(row["vals"]) == n_levels * n_cols
                ):
                    slabs.append({**row, "hour": hour, "side": side})
        return slabs

    def profiles(self, before=None) -> dict[tuple, tuple[dict, list]]:
        """Return the latest slab and values, keyed by hour, side, variable and grid column."""
        slabs = [
            slab
            for slab in self.well_formed_slabs
            if before is None or slab["written_at"] < before
        ]
        latest = {}
        for slab in sorted(
            slabs, key=lambda slab: (slab["written_at"], slab["slab_id"])
        ):
            for offset in range(slab["n_cols"]):
                key = (
                    slab["hour"],
                    slab["side"],
                    slab["var_name"],
                    slab["first_col"] + offset,
                )
                latest[key] = slab, slab["vals"][offset :: slab["n_cols"]]
        return latest

    @ignore_float_errors
    def samples(self, before=None) -> dict[tuple[str, int], tuple]:
        """Return the 924 raw values and latest write timestamp of every complete sample, in key order."""
        profiles, samples = self.profiles(before), {}
        for hour, col_id in sorted({(key[0], key[3]) for key in profiles}):
            parts = [
                profiles.get((hour, side, name, col_id))
                for side, names in VARIABLES.items()
                for name in names
            ]
            if all(parts):
                values = to_float_array([value for _, vals in parts for value in vals])
                values[556:916] = (values[556:916] - values[:360]) / 1200
                samples[hour, col_id] = values, max(
                    slab["written_at"] for slab, _ in parts
                )
        return samples

    def grid_records(self, stats) -> list[tuple]:
        """Return the hour, grid column, shard, position within the shard and 924 values of every complete sample."""
        samples, records = self.samples(), []
        for month, keys in group_by_key(samples, lambda key: key[0][:7]).items():
            for offset, key in enumerate(keys):
                shard = 100 * int(month[:4]) + 2 * int(month[5:]) - 1 + offset % 2
                records.append(
                    (
                        *key,
                        shard,
                        offset // 2,
                        clean(standardise(self.weighted(samples[key][0]), *stats)),
                    )
                )
        return records

    @cached_property
    def sound(self) -> list[dict]:
        """The records whose vectors are finite and of the expected length, sorted by shard and ID."""
        records = [
            row
            | {"x": to_float_array(row["x"]), "targets": to_float_array(row["targets"])}
            for row in self.rows("shard_records")
            if is_finite_vector(row["x"], 556) and is_finite_vector(row["targets"], 368)
        ]
        return sorted(records, key=lambda record: record["shard"])

    def cases(self, shards=TRAIN_SHARDS["table"]) -> tuple[np.ndarray, np.ndarray]:
        """Return the input and target matrices of the valid records in the given shards."""
        records = [record for record in self.sound if record["shard"] in shards]
        x, targets = (
            to_float_array([record[name] for record in records])
            for name in ("x", "targets")
        )
        return x.reshape(-1, 556), targets.reshape(-1, 368)

    def current_outputs(self, name: str, *keys: str) -> dict[tuple, dict]:
        sorted_rows = sorted(
            self.rows(name), key=lambda row: (row["written_at"], row["output_id"])
        )
        latest = {
            tuple(row[key] for key in keys): row
            for row in sorted_rows
            if is_finite_vector(row["pred"], 368)
        }
        return {key: row for key, row in latest.items() if None not in key}

    @cached_property
    def pairs(self) -> dict[tuple[str, int], list[dict]]:
        """The latest outputs joined to their validation records, with errors, grouped by trial and epoch."""
        records_by_id = {
            record["record_id"]: record
            for record in self.sound
            if record["shard"] in range(8)
        }
        outputs = self.current_outputs(
            "valid_outputs", "trial", "epoch", "record_id"
        ).values()
        pairs = [
            output | records_by_id[output["record_id"]]
            for output in outputs
            if output["record_id"] in records_by_id
        ]
        with_errors = [
            pair | {"error": to_float_array(pair["pred"]) - pair["targets"]}
            for pair in pairs
        ]
        return group_by_key(with_errors, lambda pair: (pair["trial"], pair["epoch"]))
