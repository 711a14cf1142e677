"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression exactly once per row, at the point in the plan where it is added.

    The optimizer inlines an ordinary column into every filter that references it and pushes those
    filters down to the scan, even below an aggregation that would have left few rows. It does neither
    with generator output, so the expression is wrapped in a single-row generator.
    """
    return explode(array(expression))
