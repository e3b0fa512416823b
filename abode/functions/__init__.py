"""Column expressions shared by the operators: labels, split, time, arithmetic, flags."""

from abode.functions.labels import CLASSES, interest_code, is_labelled, one_hot
from abode.functions.split import holdout_flag, split_digest
from abode.functions.timeparse import epoch_micros, parse_timestamp

__all__ = [
    "CLASSES", "interest_code", "is_labelled", "one_hot", "holdout_flag",
    "split_digest", "epoch_micros", "parse_timestamp",
    
]
