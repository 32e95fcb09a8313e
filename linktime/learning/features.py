"""Feature vector assembly and normalization for MLlib."""

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from linktime.schemas import require_columns

FEATURES = "features"
NORMALIZED_FEATURES = "normFeatures"


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build a stage that assembles columns into ``features`` and raises on null or NaN values."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES)


def build_normalizer(p: float = 2.0) -> Normalizer:
    """Build a stage that scales ``features`` to unit norm. Zero vectors are left unchanged."""
    return Normalizer(p=p, inputCol=FEATURES, outputCol=NORMALIZED_FEATURES)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column containing ``columns`` in the given order."""
    require_columns(df, columns, "the rows to assemble")
    return build_assembler(columns).transform(df)


def normalize_features(df: DataFrame, p: float = 2.0) -> DataFrame:
    """Add a ``normFeatures`` vector column containing ``features`` divided by its ``p``-norm."""
    return build_normalizer(p).transform(ensure_feature_vectors(df))


def ensure_feature_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` to a vector if it is an array column, as it is in samples."""
    is_array = FEATURES in df.columns and isinstance(
        df.schema[FEATURES].dataType, ArrayType
    )
    return df.withColumn(FEATURES, array_to_vector(FEATURES)) if is_array else df
