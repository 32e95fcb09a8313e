"""Reproducible train, validation and test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand

from linktime.columns import WINDOW_KEY
from linktime.functions.draws import hash_uniform, hash_randint
from linktime.sources.scratch import materialize

# Default seeds for the window models and the hourly model, and the default training fraction.
SEED = 41
HOURLY_SEED = 11
TRAIN_SHARE = 0.8


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    keys: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Add ``is_test``. Each row's assignment depends only on the seed and its key."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the training share must lie between 0 and 1: {train_fraction}"
        )
    return df.withColumn("is_test", hash_uniform(seed, *keys) >= train_fraction)


def split_keyless_rows(
    df: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` using a seeded random number per row, for tables that may contain duplicates.

    Assignment ignores column values, so the fractions hold even if a third of the rows are equal.
    It does depend on row order within partitions, so the result is materialized to keep later
    steps consistent.
    """
    return materialize(df.withColumn("is_test", rand(seed) >= train_fraction), "split")


def three_way_split(
    df: DataFrame,
    validation_fraction: float = 0.2,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` via ``train_test_split`` and flag some non-test rows as ``is_validation``."""
    is_held_out = (
        hash_uniform(seed, *WINDOW_KEY) >= train_fraction - validation_fraction
    )
    split_df = train_test_split(df, train_fraction, seed)
    return split_df.withColumn("is_validation", is_held_out & ~col("is_test"))


def link_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold``, assigning all rows of a link to the same fold."""
    return df.withColumn("fold", hash_randint(num_folds, seed, "link_id").cast("int"))


def is_training(split_df: DataFrame) -> Column:
    """Return a predicate for rows that are in neither the test set nor the validation set."""
    not_test = ~col("is_test")
    return (
        not_test & ~col("is_validation")
        if "is_validation" in split_df.columns
        else not_test
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows that are in neither the test set nor the validation set."""
    return split_df.filter(is_training(split_df))


def held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return split_df.filter(col("is_test"))
