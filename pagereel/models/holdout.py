"""Deterministic split of movies into training, test and unlabelled sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
_TEST_ONE_IN = 5


def role(has_label: Column, unlabelled_role: str) -> Column:
    """Assign a labelled movie to the test set if its id is divisible by five, otherwise to the training set.

    The split depends only on the id, so it is stable across runs.
    """
    split = F.when(F.col("id") % _TEST_ONE_IN == 0, TEST).otherwise(TRAIN)
    return F.when(has_label, split).otherwise(unlabelled_role)
