"""Names for helper columns."""

from pyspark.sql import DataFrame


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened where a column of ``docs`` has them already."""
    taken = {c.lower() for c in docs.columns}
    longest = max(map(len, taken), default=0)
    return [n if n not in taken else n + "_" * longest for n in names]
