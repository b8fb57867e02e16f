"""Settings and output paths shared across jobs.

Statistics and shards are written as the ``saved_stats`` and ``shard_records`` tables, so the output directory
of the preparation jobs can serve as the data directory of the training and scoring jobs.
"""

import re
import zlib

from profilekit.sources.tables import table_path

DEFAULT_TRIAL = "001"
DEFAULT_MODE = "table"
TRIAL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,199}")


def validate_trial_name(trial: str) -> str:
    """Return the trial name if it is safe to use in a directory name, otherwise raise ``ValueError``."""
    if not TRIAL_PATTERN.fullmatch(trial):
        raise ValueError(
            f"trial {trial!r} must be letters and digits, with '_', '.' or '-' after the first"
        )
    return trial


def trial_folder(trial: str) -> str:
    """Return a trial's directory name. Trial names in loaded checkpoints are free text, so unsafe ones are hashed."""
    return (
        trial
        if TRIAL_PATTERN.fullmatch(trial)
        else f"trial-{zlib.crc32(trial.encode()):08x}"
    )


def stats_path(out_dir: str) -> str:
    """Return the path to the fitted statistics."""
    return table_path(out_dir, "saved_stats")


def blocks_path(out_dir: str) -> str:
    """Return the path to the standardised blocks."""
    return f"{out_dir}/blocks"


def shards_path(out_dir: str, source: str) -> str:
    """Return the partition path for the shards from one source, ``table`` or ``grid``."""
    return f"{table_path(out_dir, 'shard_records')}/source={source}"


def model_path(out_dir: str, architecture: str, trial: str) -> str:
    """Return the path to a trial's best checkpoints for the given architecture."""
    return f"{out_dir}/models/{architecture}/{trial_folder(trial)}"


def ridge_path(out_dir: str, trial: str) -> str:
    """Return the path to a trial's ridge coefficients."""
    return f"{out_dir}/ridge/{validate_trial_name(trial)}"


def predictions_path(out_dir: str, trial: str) -> str:
    """Return the path to the table holding a trial's submission rows."""
    return f"{out_dir}/predictions/{validate_trial_name(trial)}"


def submission_path(out_dir: str, trial: str) -> str:
    """Return the output path for a trial's submission."""
    return f"{out_dir}/submission_{validate_trial_name(trial)}"
