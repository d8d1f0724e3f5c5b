"""Entity resolution for airline codes and tax numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from airledger.columns import CODE_PAIR
from airledger.functions.text import extract_digits, empty_to_null, split_part
from airledger.operators.graph.components import connected_components
from airledger.operators.keys import distinct_keys
from airledger.sources.tables import read_table
from airledger.workspace import checkpoint


def resolve_airline_identities(registry: DataFrame) -> DataFrame:
    """Group airline codes and tax numbers into connected components, with listings as edges.

    Companies change codes and codes are reassigned, so neither value is a stable airline
    identifier. Each group's ID is its smallest member ID.
    """
    edges = checkpoint(
        registry.select(
            concat(lit("icao:"), split_part(CODE_PAIR, 0)).alias("src"),
            concat(lit("cnpj:"), empty_to_null(extract_digits("cnpj"))).alias("dst"),
        ).distinct()
    )
    nodes = distinct_keys(edges, ["src", "dst"], "node")
    return connected_components(nodes, edges.dropna()).toDF(
        "member_id", "group_id", "group_size"
    )


def airline_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airline codes and tax numbers across code changes and takeovers."""
    return resolve_airline_identities(read_table(spark, data_dir, "airlines_raw"))
