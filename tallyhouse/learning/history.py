"""Record ages for time-based train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import get_max_date
from tallyhouse.storage.scratch import materialise


def add_age_in_days(df: DataFrame, date_column: Column | str = "date_id") -> DataFrame:
    """Materialise `df` for reuse and add `age`: the days from each row's date to the latest one."""
    materialised_df = materialise(df)
    return materialised_df.withColumn(
        "age", F.datediff(get_max_date(materialised_df, date_column), date_column)
    )
