"""Column statistics for verifying the integrity of a copied table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and total string length in code points, in one scan."""
    profiles = []
    for name, dtype in df.dtypes:
        total_length = (
            F.zeroifnull(F.sum(F.length(name)))
            if dtype == "string"
            else F.lit(None).cast("bigint")
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype.removesuffix("_ntz")).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_count"),
                total_length.alias("total_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
