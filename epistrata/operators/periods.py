"""Observation periods as disjoint spans of observed days.

Raw periods overlap, repeat and end on placeholder dates. The steps here set unusable rows aside with a
reason and join the others, so that each observed day of a person lies in exactly one span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import days_between

START, END = "observation_period_start_date", "observation_period_end_date"


def flaw(last_day: dt.date) -> Column:
    """Why an observation period can't be used in data that ends on ``last_day``; NULL if it can."""
    return (
        F.when(F.col(START).isNull(), "no start date")
        .when(F.col(END).isNull(), "no end date")
        .when(F.col(END) < F.col(START), "ends before it starts")
        .when(F.col(START) > F.lit(last_day), "starts after the data ends")
    )


def set_aside_periods(periods: DataFrame, last_day: dt.date) -> DataFrame:
    """The rows that :func:`repaired_periods` leaves out, each with its ``reason``."""
    return periods.withColumn("reason", flaw(last_day)).where(F.col("reason").isNotNull())


def disjoint_spans(periods: DataFrame) -> DataFrame:
    """Periods of a person that share a day, or follow each other without a day between, as one span.

    Columns ``observation_period_id`` (the smallest id joined), ``person_id``, first and last day under
    the names of a period's dates, ``source_periods`` (rows joined) and ``previous_end`` (last day
    of the person's span before, NULL for the first). Both dates of every row must be set, in order.

    Periods that start on one day are joined before they are sorted. A person therefore has at most
    one row for each calendar day in the window, however many periods there are.
    """
    by_start = periods.groupBy("person_id", START).agg(
        F.max(END).alias(END),
        F.min("observation_period_id").alias("observation_period_id"),
        F.count(F.lit(1)).alias("source_periods"),
    )
    order = Window.partitionBy("person_id").orderBy(START)
    reached = by_start.withColumn("reached", F.max(END).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.coalesce(days_between("reached", START) > 1, F.lit(True))
    return (
        reached.withColumn("opens", opens)
        .withColumn("span", F.count_if("opens").over(order))
        .groupBy("person_id", "span")
        .agg(
            F.min("observation_period_id").alias("observation_period_id"),
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum("source_periods").alias("source_periods"),
            F.min(F.when(F.col("opens"), F.col("reached"))).alias("previous_end"),
        )
        .select("observation_period_id", "person_id", START, END, "source_periods", "previous_end")
    )


def repaired_periods(periods: DataFrame, last_day: dt.date) -> DataFrame:
    """The disjoint spans of all usable periods, none reaching beyond ``last_day``.

    Between two spans of a person lies at least one unobserved day, and repairing the result again
    changes nothing. The columns fit the ``observation_period`` table; ``source_periods`` adds up to
    the rows not set aside.
    """
    usable = periods.where(flaw(last_day).isNull()).withColumn(END, F.least(F.col(END), F.lit(last_day)))
    return disjoint_spans(usable).drop("previous_end")
