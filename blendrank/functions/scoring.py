"""Fantasy point scoring."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from blendrank.functions.quoting import literal, quoted


def score(weights: Mapping[str, float | str], suffix: str = "") -> Column:
    """Return the weighted sum of the ``<stat><suffix>`` columns, or null if any stat is null.

    Each weight is a number or a column name. Terms are added in the order of ``weights``, so scores are
    bit-for-bit reproducible.
    """
    terms = (
        f"{quoted(stat + suffix)} * {quoted(weight) if isinstance(weight, str) else literal(float(weight))}"
        for stat, weight in weights.items()
    )
    return expr(" + ".join(terms))
