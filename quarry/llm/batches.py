"""Python functions over batches of rows whose id may be null."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_batches(
    rows: DataFrame, build: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, key: str
) -> DataFrame:
    """``rows.mapInPandas(build, schema)`` where ``build`` sees and returns the long ``key`` as a string.

    Beside a null, pandas would turn longs into floats, which are not exact and make every null
    differ from the next.
    """
    named = rows.withColumn(key, F.col(key).cast("string"))
    found = named.mapInPandas(build, schema.replace(f"{key} long", f"{key} string"))
    return found.withColumn(key, F.col(key).cast("long"))
