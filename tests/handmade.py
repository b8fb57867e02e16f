"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

import math
import random
import struct
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from profilekit import layout
from profilekit.sources.tables import COLUMN_TYPES

NAN, INF = math.nan, math.inf
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}
VARIABLES = {
    "mli": layout.STATE_PROFILES + layout.INPUT_SCALARS + layout.GAS_PROFILES,
    "mlo": layout.STATE_PROFILES + layout.TARGET_SCALARS,
}
WEIGHT_SIZES = {
    "embed_w": 25 * 64,
    "embed_b": 64,
    "conv_w": 4 * 64 * 64,
    "conv_b": 64,
    "norm_gain": 64,
    "norm_shift": 64,
    "head_w": 64 * 14,
    "head_b": 14,
}


def write(folder: Path, name: str, rows: list[dict], n_files: int = 1) -> None:
    """Append the rows to a table in shuffled order, as one or more new Parquet files."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in COLUMN_TYPES[name].items()
        }
    )
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = random.Random(0).sample(rows, len(rows))
    for part in range(n_files):
        path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[part::n_files], schema), path)


def write_tables(folder: Path, *names: str, **overrides: list[dict]) -> str:
    """Write the named default tables and any tables given as overrides, then return the folder."""
    for name, rows in (
        {name: all_tables()[name] for name in names} | overrides
    ).items():
        write(folder, name, rows)
    return str(folder)


def may_timestamp(day: int, minutes: float = 0) -> datetime:
    return datetime(2024, 5, day, tzinfo=UTC) + timedelta(minutes=minutes)


def make_sparse_id(index: int) -> int:
    """Map an index to an increasing ID. IDs start negative and are dense at first, then sparse."""
    return 3 * index - 20 + (index // 7) ** 9


def make_wide_rows(column_names, sample_ids, values) -> list[dict]:
    return [
        {
            "row_id": make_sparse_id(index),
            "sample_id": sample_id,
            **dict(zip(column_names, row, strict=True)),
        }
        for index, (sample_id, row) in enumerate(
            zip(sample_ids, values.tolist(), strict=True)
        )
    ]


def _make_column_stats() -> tuple[np.ndarray, np.ndarray]:
    """Return means and standard deviations that make about half of the negative moisture tendencies overshoot."""
    rng = np.random.default_rng(1)
    mean = rng.normal(size=924)
    std = rng.uniform(0.5, 2, 924)
    mean[60:240], std[60:240] = 1e-3, 6e-4
    mean[616:796], std[616:796] = 0, 1e-6
    return mean, std


def train_rows() -> list[dict]:
    mean, std = _make_column_stats()
    values = (np.random.default_rng(2).normal(size=(123, 924)) * std + mean).astype(
        object
    )
    values[:, [0, 361, 400, 560]] = 0.1
    values[:, 1] = 1e6 + values[:, 1] * 1e-2
    values[:, 2], values[:, 3], values[50, 3] = None, NAN, 7.0
    values[:, 4] = [0.0, -0.0, 1.0] * 41
    values[:, 5] *= 1e-18
    values[12:, 362] = 0.3
    values[:, 688:700] = values[:, 132:144] / -1200
    values[:, 620] = 0.0
    values[30, 6], values[31, 7], values[32, 7], values[33, 600], values[2, 8] = (
        INF,
        INF,
        -INF,
        INF,
        1e60,
    )
    values[40], values[41, ::5], values[60] = None, NAN, values[59]
    sample_ids = [
        None if index % 40 == 3 else f"train_{index % 110}"
        for index in range(len(values))
    ]
    return make_wide_rows(layout.COLUMN_NAMES, sample_ids, values)


def make_prediction_input_rows() -> list[dict]:
    mean, std = _make_column_stats()
    sample_ids = [
        *(f"test_{index}" for index in range(12)),
        "test_3",
        None,
        "TEST_4",
        "test_5 ",
        "",
        'a,"b"\nc',
    ]
    values = (
        np.random.default_rng(3).normal(0.3, 1.2, (len(sample_ids), 556)) * std[:556]
        + mean[:556]
    ).astype(object)
    values[1, 60:240:2], values[6, 135], values[7, 70], values[8, 200], values[9] = (
        0.0,
        None,
        NAN,
        INF,
        None,
    )
    return make_wide_rows(layout.INPUT_NAMES, sample_ids, values)


def submission_template() -> list[dict]:
    order = [0, 1, 3, 2, 4, 5, 6, 7, 8, 9, 10, 5, 99]
    sample_ids = [
        *(f"test_{index}" for index in order),
        None,
        "test_5 ",
        "",
        'a,"b"\nc',
    ]
    values = np.tile(
        np.random.default_rng(4).uniform(0.5, 2, 368), (len(sample_ids), 1)
    ).astype(object)
    values[:, [44, 300]], values[:, 301], values[:, 302] = 0.0, None, NAN
    values[3], values[4], values[5, 300], values[6, 301] = 0.0, None, -0.0, NAN
    return make_wide_rows(layout.TARGET_NAMES, sample_ids, values)


def saved_stats() -> list[dict]:
    mean, std = _make_column_stats()
    std[[600, 620, 856, *range(736, 796)]] = 0
    mean[856] = 0
    return [{"pos": pos, "mean": mean[pos], "std": std[pos]} for pos in range(924)]


def saved_models() -> list[dict]:
    def make_weights(seed: int) -> dict:
        rng = np.random.default_rng(seed)
        return {
            name: rng.normal(name == "norm_gain", 0.1, size).tolist()
            for name, size in WEIGHT_SIZES.items()
        }

    model_specs = [(2, "a", 50, 5), (5, "b", 3, 5), (9, "a", 44, 6)]
    return [
        {
            "model_id": model_id,
            "trial": trial,
            "trained_epochs": epochs,
            **make_weights(seed),
        }
        for model_id, trial, epochs, seed in model_specs
    ]


def make_learnable_records(shards: list[int], seed: int = 7) -> list[dict]:
    """Build one valid record per entry in `shards`, with inputs and targets driven by the same few latent factors."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(len(shards), 6)) @ rng.normal(0, 0.4, (6, 556)) + rng.normal(
        0, 0.2, (len(shards), 556)
    )
    x[:, 10], x[:, 370] = 0.0, 0.7
    targets = 0.8 * x[:, :368] + rng.normal(0.1, 0.2, (len(shards), 368))
    targets[:, 100] = 0.25
    return [
        {
            "record_id": 5 * index + index**3,
            "shard": shard,
            "x": x[index].tolist(),
            "targets": targets[index].tolist(),
        }
        for index, shard in enumerate(shards)
    ]


def shard_records() -> list[dict]:
    shards = (
        [7, 0, 3] * 10
        + [99, 8, 19, 20, 27, 28, 50] * 6
        + [301, 324, 902] * 2
        + [-1, 100, 300, 325, 903]
    )
    records = make_learnable_records(shards)
    for index, (column, invalid_value) in zip(
        (1, 30, 31, 32, 73), [("x", None), ("x", INF), ("targets", NAN)] * 2
    ):
        records[index][column][-1] = invalid_value
    records[2]["targets"][0], records[33]["x"], records[34]["targets"] = -INF, None, []
    records[35]["x"].append(NAN)
    records[37] |= {"x": records[36]["x"], "targets": records[36]["targets"]}
    return records


def _make_logged_outputs(seed: int, keys: list[dict], mean_fn) -> list[dict]:
    """Build one output per key, plus newer, tied, stale and invalid retries and some duplicate rows."""
    rng = np.random.default_rng(seed)

    def make_output(key: dict, minutes: int) -> dict:
        return {
            **key,
            "pred": (mean_fn(key) + rng.normal(0, 0.6, 368)).tolist(),
            "written_at": may_timestamp(20, minutes),
        }

    rows = [make_output(key, 0) for key in keys]
    rows += [make_output(keys[0], 5), make_output(keys[3], 0), make_output(keys[4], -5)]
    invalid_preds = [
        None,
        [],
        [0.0] * 369,
        [NAN] * 368,
        [0.0] * 367 + [None],
        [-INF] + [0.0] * 367,
    ]
    rows += [
        make_output(key, 9) | {"pred": pred}
        for key, pred in zip(keys[5:], invalid_preds)
    ]
    rows = [{"output_id": 2 * index, **row} for index, row in enumerate(rows)]
    return rows + rows[::9]


def valid_outputs() -> list[dict]:
    targets = {
        record["record_id"]: record["targets"] for record in shard_records()[:30]
    }
    runs = [
        ("a", 1, 30),
        ("a", 2, 24),
        ("a", 5, 12),
        ("A", 1, 6),
        ("a ", 3, 4),
        ("", -1, 1),
    ]
    keys = [
        {"trial": trial, "epoch": epoch, "record_id": record_id}
        for trial, epoch, count in runs
        for record_id in [
            *list(targets)[:count],
            shard_records()[40]["record_id"],
            -5,
            None,
        ]
    ]
    keys.append({"trial": "only strays", "epoch": 1, "record_id": -5})
    rows = _make_logged_outputs(
        8, keys, lambda key: np.nan_to_num(targets.get(key["record_id"], 0), neginf=0)
    )
    perfect_output = {
        "trial": "a",
        "record_id": 0,
        "pred": targets[0],
        "written_at": may_timestamp(21),
    }
    return rows + [
        {"output_id": 1000 + epoch, "epoch": epoch, **perfect_output}
        for epoch in (7, 8)
    ]


def make_logged_predictions() -> list[dict]:
    sample_ids = [
        *(f"test_{index}" for index in range(10)),
        "TEST_4",
        "",
        "unknown",
        None,
    ]
    rows = _make_logged_outputs(
        9, [{"sample_id": sample_id} for sample_id in sample_ids], lambda _: -0.5
    )
    return [
        *rows,
        {
            "output_id": 999,
            "sample_id": "test_10",
            "pred": [NAN] * 368,
            "written_at": may_timestamp(20),
        },
    ]


def make_csv_files() -> dict[str, list[str]]:
    rng = np.random.default_rng(10)
    train_header, test_header, template_header = (
        ",".join(("sample_id", *names)) for names in layout.NAMES_BY_KIND.values()
    )

    def make_line(
        sample_id: str, width: int, *first_cells: str, last: str = "1"
    ) -> str:
        numbers = (
            repr(number)
            for number in rng.normal(size=width - len(first_cells) - 1).tolist()
        )
        return ",".join((sample_id, *first_cells, *numbers, last))

    valid_cells = (
        "",
        "7.",
        ".5",
        "+1e3",
        "-2.5E-03",
        "nan",
        "-NaN",
        "+nAn",
        "INF",
        "-infinity",
        "+Inf",
        "1e999",
        "-0",
        "007",
    )
    invalid_cells = (
        "n/a",
        "2.5f",
        "1.0D-03",
        " 1",
        "1 ",
        ".",
        "-",
        "1e",
        "e5",
        "0x1p3",
        "infinit",
        "١",
        "1\n",
        "1_0",
        '"1"',
    )
    return {
        "train/b.csv": [
            train_header,
            make_line("s1", 924, *valid_cells),
            "",
            make_line("", 924, last=""),
            make_line("s2", 923),
            train_header,
        ],
        "train/B.csv": [
            "\N{BYTE ORDER MARK}" + train_header + "\r",
            make_line("s3", 924) + "\r",
            "\r",
            make_line("s4", 924, *invalid_cells),
        ],
        "train/\N{FULLWIDTH LATIN SMALL LETTER A}.csv": [
            train_header,
            make_line(" s5 ", 924),
            make_line("s6", 924) + "\r\r",
        ],
        "train/\N{CLOUD WITH RAIN}.csv": [
            train_header,
            *[make_line("s7", 924)] * 2,
            make_line("s8", 924, last="1\n"),
            make_line("s9", 925),
        ],
        "train/only_header.csv": [train_header],
        "train/swapped.csv": [
            train_header.replace("state_t_1,state_t_2", "state_t_2,state_t_1"),
            make_line("s10", 924),
        ],
        "train/header_too_late.csv": ["", train_header, make_line("s11", 924)],
        "train/two_marks.csv": [
            "\N{BYTE ORDER MARK}" * 2 + train_header,
            make_line("s12", 924),
        ],
        "test/good.csv": [
            test_header,
            make_line("t1", 556, *valid_cells),
            "",
            "\r",
            make_line("t1", 556) + "\r",
            make_line("", 556),
        ],
        "test/also_good.csv": [test_header + "\r", make_line("t2", 556)],
        "test/bad_cell.csv": [
            test_header,
            make_line("t3", 556),
            make_line("t4", 556, last="x"),
            make_line("t5", 555),
        ],
        "test/wrong_kind.csv": [train_header, make_line("t6", 556)],
        "test/repeats.csv": [
            test_header.replace("state_t_5,", "state_t_4,") + ",,",
            make_line("t7", 556),
        ],
        "template/good.csv": [
            template_header,
            make_line("t1", 368),
            make_line("t2", 368),
        ],
        "template/bad.csv": [template_header, "", make_line("t1", 368, "?"), "t2"],
        "template/cut.csv": [template_header[:100]],
        "Train/other.csv": [train_header, make_line("s13", 924)],
        "train": [train_header],
    }


def csv_lines() -> list[dict]:
    lines = [
        (line_number, name, text)
        for name, texts in make_csv_files().items()
        for line_number, text in enumerate(texts)
    ]
    return [
        {"line_id": make_sparse_id(index), "file_name": name, "line_text": text}
        for index, (_, name, text) in enumerate(sorted(lines))
    ]


def snapshot_path(hour: str, file_type: str) -> str:
    return f"train/{hour[:7]}/sim.{file_type}.{hour}.nc"


INVALID_PATHS = [
    *(
        snapshot_path(hour, "mli")
        for hour in (
            "0004-02-29-00000",
            "0003-01-01-01200",
            "0003-01-01-86400",
            "0002-12-31-82800",
            "0009-02-01-00000",
            "0003-13-01-00000",
            "0004-00-10-00000",
            "0003-04-31-00000",
            "0003-04-00-00000",
            "9999-99-99-99999",
            "0003-01-0١-00000",
        )
    ),
    "train/0003-02/sim.mli.0003-01-01-00000.nc",
    "train/0003-01/sim.MLI.0003-01-01-00000.nc",
    "train/0003-01/sim.mli.0003-01-01-00000.nc\n",
    " train/0003-01/sim.mli.0003-01-01-00000.nc",
    "train/0003-01/simxmli.0003-01-01-00000.nc",
    "/",
]


def archive_files() -> list[dict]:
    paired_hours = [
        "0003-01-01-03600",
        "0004-02-28-79200",
        "0004-03-01-03600",
        "0006-12-31-82800",
        "0009-01-31-82800",
    ]
    rows = [
        (
            snapshot_path(hour, file_type),
            10,
            may_timestamp(1, 50 * n + 25 * (file_type == "mlo")),
        )
        for n, hour in enumerate(paired_hours)
        for file_type in VARIABLES
    ]
    rows += [(path, 10, may_timestamp(2)) for path in INVALID_PATHS]
    rows += [
        (snapshot_path("0003-01-01-03600", "mli"), 0, may_timestamp(1, -600)),
        (snapshot_path("0004-03-01-03600", "mlo"), 10, may_timestamp(1, -0.001)),
        (snapshot_path("0005-07-01-00000", "mli"), 10, None),
        (snapshot_path("0005-07-01-00000", "mlo"), None, may_timestamp(3)),
        (snapshot_path("0005-07-02-00000", "mli"), -1, may_timestamp(3)),
        (snapshot_path("0005-07-02-00000", "mlo"), 10, may_timestamp(3)),
    ]
    hours = (
        f"0008-02-{day:02d}-{hour * 3600:05d}"
        for day in range(1, 29)
        for hour in range(24)
    )
    rows += [
        (snapshot_path(hour, file_type), 10, may_timestamp(4, n))
        for n, hour in enumerate(hours)
        for file_type in VARIABLES
    ]
    return [
        dict(zip(COLUMN_TYPES["archive_files"], row, strict=True))
        for row in rows + rows[:4]
    ]


def make_slab(
    hour: str, file_type: str, var_name: str, first_col: int, n_cols: int, day: int
) -> dict:
    """Build a valid slab without an ID, with values derived deterministically from the arguments."""
    folder, _, file_name = snapshot_path(hour, file_type).rpartition("/")
    rng = random.Random(f"{hour}{file_type}{var_name}{first_col}{day}")
    n_levels = 60 if var_name in layout.INPUT_PROFILES else 1
    vals = [rng.gauss(0, 1) for _ in range(n_levels * n_cols)]
    location = {
        "folder": folder,
        "file_name": file_name,
        "var_name": var_name,
        "first_col": first_col,
        "n_cols": n_cols,
    }
    return {**location, "vals": vals, "written_at": may_timestamp(day)}


def make_sample_slabs(hour: str, first_col: int, n_cols: int, day: int) -> list[dict]:
    """Build all 39 slabs for a range of grid columns in one hour."""
    return [
        make_slab(hour, file_type, name, first_col, n_cols, day)
        for file_type, names in VARIABLES.items()
        for name in names
    ]


def with_slab_ids(slabs: list[dict], first_id: int = 0) -> list[dict]:
    return [{"slab_id": first_id + 3 * index, **row} for index, row in enumerate(slabs)]


def snapshot_slabs() -> list[dict]:
    first_hour = "0003-01-01-00000"
    leap_hour = "0004-03-01-03600"
    last_hour = "0009-01-31-82800"
    rows = make_sample_slabs(first_hour, 0, 3, 2)
    rows[0]["vals"][4], rows[1]["vals"][0], rows[6]["vals"][1], rows[26]["vals"][5] = (
        None,
        NAN,
        INF,
        None,
    )
    rows[2]["vals"][0], rows[27]["vals"][0], rows[38]["vals"][2], rows[7]["vals"][0] = (
        INF,
        INF,
        None,
        1e300,
    )
    rows += make_sample_slabs("0003-01-02-07200", 381, 3, 3) + make_sample_slabs(
        "0003-01-01-82800", 9, 1, 20
    )
    rows += (
        make_sample_slabs(last_hour, 5, 2, 4)
        + make_sample_slabs("0005-07-07-00000", 7, 1, 4)[:25]
    )
    # A late-arriving slab completes one sample; the others in that hour still lack their inputs or one output.
    rows += (
        make_sample_slabs(leap_hour, 10, 2, 5)[:-1]
        + make_sample_slabs(leap_hour, 11, 1, 16)[-1:]
        + make_sample_slabs(leap_hour, 20, 1, 5)[25:]
    )
    corrections = [
        make_slab(first_hour, "mli", "state_u", 1, 4, 17),
        make_slab(first_hour, "mlo", "state_v", 0, 1, 2),
    ]
    stale_slabs = [
        make_slab(first_hour, "mli", "state_t", 0, 2, 1),
        make_slab(last_hour, "mlo", "state_t", 0, 384, 3),
    ]
    base_slab = make_slab(first_hour, "mli", "state_t", 0, 1, 28)
    invalid_overrides = [
        *(
            dict(zip(("folder", "file_name"), path.rsplit("/", 1), strict=True))
            for path in INVALID_PATHS
        ),
        *({"var_name": name} for name in (None, "STATE_T", "cam_out_SOLS", "ptend_t")),
        *({"first_col": first_col} for first_col in (None, -1, 384, 2**31 - 1)),
        *({"n_cols": n_cols} for n_cols in (None, 0, -3, 2**31 - 1, 2)),
        *({"vals": vals} for vals in (None, [], [1.0], [1.0] * 61)),
    ]
    # The full path is folder + "/" + file_name, regardless of which slash it was split at.
    resplit_slab = make_slab(last_hour, "mli", "state_ps", 5, 1, 9)
    resplit_slab |= {
        "folder": "train",
        "file_name": f"{last_hour[:7]}/{resplit_slab['file_name']}",
    }
    rows = with_slab_ids(
        [
            *rows,
            *corrections,
            *stale_slabs,
            resplit_slab,
            *(base_slab | override for override in invalid_overrides),
        ]
    )
    return rows + rows[::13]


def encode_snapshot(
    first_col: int, n_cols: int, entries: list[tuple[bytes, list]]
) -> bytes:
    content = struct.pack("<4s3H", b"SNAP", first_col, n_cols, len(entries))
    for name, vals in entries:
        values = (2.0**120 if value is None else value for value in vals)
        content += struct.pack(
            f"<16sH{len(vals)}d", name, len(vals) // max(n_cols, 1), *values
        )
    return content


def make_sample_files(hour: str, first_col: int, n_cols: int, day: int) -> list[dict]:
    """Build the input and output files, without IDs, for a range of grid columns in one hour."""

    def make_content(file_type: str) -> bytes:
        entries = [
            (
                name.encode(),
                make_slab(hour, file_type, name, first_col, n_cols, day)["vals"],
            )
            for name in VARIABLES[file_type]
        ]
        return encode_snapshot(first_col, n_cols, entries[::-1])

    return [
        {
            "file_path": snapshot_path(hour, file_type),
            "content": make_content(file_type),
            "written_at": may_timestamp(day),
        }
        for file_type in VARIABLES
    ]


def snapshot_files() -> list[dict]:
    files = make_sample_files("0003-01-01-00000", 0, 3, 2) + make_sample_files(
        "0005-07-07-03600", 383, 1, 2
    )
    files += (
        make_sample_files("0003-01-01-00000", 1, 1, 9)[:1]
        + make_sample_files("0009-01-31-82800", 5, 1, 4)[1:]
    )
    payload = files[0]["content"]
    path = files[0]["file_path"]
    edge_case_entries = [
        (b"\xff\0x", [1.0]),
        (b"state_ps", [None]),
        (b"state_ps", [INF]),
        (b"STATE_T", [2.0] * 60),
    ]
    edge_case_entries += [
        (b"state_u", [NAN] * 59),
        (b"cam_out_SOLS", [3.0]),
        (b"state_v ", [4.0] * 60),
        (b"state_v", []),
    ]
    contents = [
        encode_snapshot(2, 1, edge_case_entries),
        encode_snapshot(0, 1, []),
        encode_snapshot(999, 0, [(b"state_t", [])]),
    ]
    contents += [
        None,
        b"",
        payload[:9],
        payload[:-1],
        payload + b"\0",
        b"PANS" + payload[4:],
        payload[:8] + b"\xff\xff",
    ]
    files += [
        {"file_path": path, "content": content, "written_at": may_timestamp(10)}
        for content in contents
    ]
    files += [
        {"file_path": invalid_path, "content": payload, "written_at": may_timestamp(10)}
        for invalid_path in INVALID_PATHS[::3]
    ]
    return [
        {"file_id": make_sparse_id(index), **file} for index, file in enumerate(files)
    ]


@cache
def all_tables() -> dict[str, list[dict]]:
    return {
        "train_rows": train_rows(),
        "test_rows": make_prediction_input_rows(),
        "submission_template": submission_template(),
        "csv_lines": csv_lines(),
        "archive_files": archive_files(),
        "snapshot_files": snapshot_files(),
        "snapshot_slabs": snapshot_slabs(),
        "shard_records": shard_records(),
        "saved_stats": saved_stats(),
        "saved_models": saved_models(),
        "valid_outputs": valid_outputs(),
        "test_outputs": make_logged_predictions(),
    }
