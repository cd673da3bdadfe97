"""Graph queries with accounts as vertices and payments as edges."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.plans import network
from remitlens.queries import sql_parts as sql
from remitlens.sources.datasets import read_payments


def laundering_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by payments labelled as laundering."""
    return network.laundering_networks(read_payments(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components: account groups where funds can return to the sender."""
    return network.circular_flow_groups(read_payments(spark, data_dir))


def fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by funds labelled as laundering, and the earliest arrival at each."""
    return network.trace_funds(read_payments(spark, data_dir))


def account_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank over the payment graph."""
    return network.compute_account_pagerank(read_payments(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, with their laundering rates."""
    return network.detect_account_communities(read_payments(spark, data_dir))


def payment_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed payment cycles of three accounts."""
    return network.find_payment_triangles(read_payments(spark, data_dir))


PAYMENT_TRIANGLES_SQL = f"""
WITH links AS (
    SELECT [from_bank, from_account] AS payer, [to_bank, to_account] AS payee, count(*) AS n,
           count(*) FILTER (is_laundering = 1) AS labelled
    FROM bank_transactions WHERE {sql.IS_TRANSFER} GROUP BY 1, 2)
SELECT a.payer[1] AS a_bank, a.payer[2] AS a_account, b.payer[1] AS b_bank, b.payer[2] AS b_account,
       c.payer[1] AS c_bank, c.payer[2] AS c_account, a.n + b.n + c.n AS transaction_count,
       a.labelled + b.labelled + c.labelled AS labelled_count
FROM links a
JOIN links b ON a.payee = b.payer
JOIN links c ON b.payee = c.payer AND c.payee = a.payer
WHERE a.payer < a.payee AND c.payee < c.payer"""
