"""Feature selection that removes constant and highly correlated features."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linktime.learning.features import FEATURES
from linktime.learning.moments import Moments, compute_moments
from linktime.sources.tables import create_local_dataframe

# Minimum absolute correlation at which one of two features is considered redundant.
CORRELATION_THRESHOLD = 0.95


def prune_redundant_features(
    samples: DataFrame,
    feature_names: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return each ``feature`` in order, with ``status`` ``kept``, ``constant`` or ``redundant``.

    A redundant feature is ``replaced_by`` the first kept feature whose absolute ``correlation``
    with it reaches the threshold. Scans the samples once. Empty input returns no rows.
    """
    moments = compute_moments(samples, col(FEATURES))
    return create_local_dataframe(
        samples.sparkSession,
        _classify_features(moments, feature_names, threshold) if moments else [],
        "feature string, status string, replaced_by string, correlation double",
    )


def kept_features(feature_statuses: DataFrame) -> DataFrame:
    """Return the names of the selected features, in feature vector order."""
    return feature_statuses.filter(col("status") == "kept").select("feature")


def _classify_features(
    moments: Moments, feature_names: Sequence[str], threshold: float
) -> Iterator[tuple]:
    selected: list[int] = []
    for index, correlations in enumerate(moments.correlations.clip(-1, 1).tolist()):
        correlated_index = next(
            (other for other in selected if abs(correlations[other]) >= threshold), None
        )
        if not moments.varies[index]:
            yield feature_names[index], "constant", None, None
        elif correlated_index is not None:
            yield feature_names[index], "redundant", feature_names[
                correlated_index
            ], correlations[correlated_index]
        else:
            selected.append(index)
            yield feature_names[index], "kept", None, None
