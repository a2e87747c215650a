"""Route-leg jobs over ``route_edges`` (departure, arrival): ordering, arrival counts and histogram."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.records import positions
from tessera.plans.common import table
from tessera.session import run_path
from tessera.sources.sinks import write_table

ROUTE_ARRIVAL_COUNTS_SQL = """
SELECT arrival, count(*) AS n_legs FROM route_edges WHERE arrival IS NOT NULL AND arrival <> '' GROUP BY arrival
"""

ROUTE_DEGREE_HISTOGRAM_SQL = f"""
SELECT n_legs, count(*) AS n_codes FROM ({ROUTE_ARRIVAL_COUNTS_SQL}) GROUP BY n_legs
"""

ROUTE_EDGES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY departure COLLATE "binary", arrival COLLATE "binary" NULLS FIRST) AS position,
       departure, arrival FROM route_edges
"""


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "route_edges")


def route_edges_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg with its 1-based position in (departure, arrival) order, by code point, null
    arrivals first; written in that order as a table and read back."""
    edges = route_edges(spark, data_dir)
    placed = positions(edges, [F.col("departure").asc_nulls_first(), F.col("arrival").asc_nulls_first()])
    path = run_path(spark, "route_edges_sorted")
    # Numbering reads stored files, which Spark packs into tasks by size, so the order is made anew on writing.
    write_table(placed.select("position", "departure", "arrival").orderBy("position"), path)
    return spark.read.parquet(path)


def arrival_counts(edges: DataFrame) -> DataFrame:
    legs = edges.where(F.col("arrival").isNotNull() & (F.col("arrival") != ""))
    return graph.in_degree(legs, "arrival", "n_legs")


def route_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs arriving at each stop code as written."""
    return arrival_counts(route_edges(spark, data_dir))


def route_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stop codes have each number of arriving legs."""
    return graph.degree_histogram(arrival_counts(route_edges(spark, data_dir)), "n_legs", "n_codes")


def route_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from any stop to any other that it reaches. Codes are compared without the spaces at their
    ends and with A-Z for a-z; legs without a code at one end are ignored."""
    code = lambda c: F.translate(F.trim(c), string.ascii_lowercase, string.ascii_uppercase).alias(c)
    legs = route_edges(spark, data_dir).select(code("departure"), code("arrival")).where("departure <> '' and arrival <> ''")
    return graph.fewest_steps(legs, "departure", "arrival").toDF("departure", "arrival", "n_legs")


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "route_arrival_counts",
    "route_degree_histogram",
    "route_edges_sorted",
    "route_fewest_legs",
)
