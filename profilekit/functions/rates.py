"""The learning-rate schedule as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, when

from profilekit.models.optimiser import Schedule


def learning_rate(schedule: Schedule, epochs_done: Column) -> Column:
    """Compute ``schedule.rate`` (linear warmup, then cosine decay) for a column of possibly fractional epochs."""
    angle = (
        math.pi
        * (epochs_done - schedule.warmup_epochs)
        / (schedule.epochs - schedule.warmup_epochs)
    )
    decayed_lr = schedule.peak_rate * (
        schedule.final_share + (1 - schedule.final_share) * (1 + cos(angle)) / 2
    )
    if not schedule.warmup_epochs:
        return decayed_lr
    warmup_lr = (
        schedule.start_rate
        + (schedule.peak_rate - schedule.start_rate)
        * epochs_done
        / schedule.warmup_epochs
    )
    return when(epochs_done < schedule.warmup_epochs, warmup_lr).otherwise(decayed_lr)
