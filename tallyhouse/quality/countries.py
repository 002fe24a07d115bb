"""Audit of country spelling variants.

Country names are reported without normalisation, so a difference in case or whitespace splits a
country's totals and breaks its exchange rate lookup.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_total, total
from tallyhouse.functions.text import normalise
from tallyhouse.layers.gold import load_fact
from tallyhouse.sources.tables import read_table


def standardise_countries(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Map each country spelling to its canonical form, with its line counts and revenue.

    Among variants that differ only in case and padding, prefer one with exchange rates, then the
    most frequent. A line is unrated if its spelling has no positive rate on or before its date.
    Lines with a null country form a separate group.
    """
    first_rate_dates = (
        rates.filter("rate > 0")
        .groupBy("country")
        .agg(F.min("rate_date").alias("rated_from"))
    )
    is_unrated = F.isnull("rated_from") | (F.col("date_id") < F.col("rated_from"))
    spellings = (
        fact.groupBy("country", "date_id")
        .agg(F.count("*").alias("lines"), F.sum("gross_revenue").alias("revenue"))
        .join(first_rate_dates, "country", "left")
        .groupBy("country", F.isnotnull("rated_from").alias("has_rate"))
        .agg(
            F.sum("lines").alias("line_count"),
            money_total("revenue").alias("net_revenue"),
            total("lines", is_unrated).alias("unrated_lines"),
            money_total("revenue", is_unrated).alias("unrated_revenue"),
        )
    )
    # The window input is already aggregated to one row per spelling.
    preference_window = Window.partitionBy(normalise("country")).orderBy(
        F.desc("has_rate"), F.desc("line_count"), "country"
    )
    standard_country = (
        F.first("country").over(preference_window).alias("standard_country")
    )
    return spellings.select("country", standard_country, *spellings.columns[1:])


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country spelling, its canonical form and the revenue with no exchange rate."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return standardise_countries(load_fact(spark, data_dir), rates)
