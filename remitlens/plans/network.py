"""Payment graph analysis: connected components, cycles, fund tracing, PageRank and communities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from remitlens.functions.arithmetic import coalesce_zero, rate_pct
from remitlens.functions.fields import is_laundering, is_self_payment
from remitlens.operators import reachability
from remitlens.operators.centrality import page_rank
from remitlens.operators.communities import detect_communities
from remitlens.operators.frames import explode_variants, sum_columns
from remitlens.operators.graphs import (
    join_vertex_attributes,
    hashed_id,
    with_vertex_ids,
)
from remitlens.operators.joins import materialize_lookup
from remitlens.operators.triangles import find_directed_triangles
from remitlens.schema import ACCOUNT_KEY, PAYEE_KEY, PAYER_KEY
from remitlens.sources.scratch import materialize, save


class PaymentGraph:
    """A directed graph with non-null accounts as vertices and aggregated payments as edges.

    `accounts` maps each bank and account to its `vertex` ID. `links` has one edge per `src`, `dst`
    and combination of `by` values, with its `transaction_count` and `labelled_count`.
    """

    def __init__(self, payments: DataFrame, by: Sequence[str] = ()):
        valid_payments = payments.dropna(subset=[*PAYER_KEY, *PAYEE_KEY, *by])
        endpoints = explode_variants(
            dict(zip(ACCOUNT_KEY, PAYER_KEY)), dict(zip(ACCOUNT_KEY, PAYEE_KEY))
        )
        has_collision = col("vertex") != hashed_id(*ACCOUNT_KEY)
        accounts = save(
            with_vertex_ids(valid_payments.select(endpoints).distinct()),
            odd=count_if(has_collision),
        )
        self.accounts = accounts.rows
        # Compute vertex IDs map-side by hashing; only hash collisions need a lookup join.
        for endpoint, key_columns in (("src", PAYER_KEY), ("dst", PAYEE_KEY)):
            vertex_id = hashed_id(*key_columns)
            if accounts.figures["odd"]:
                collision_ids = materialize_lookup(
                    self.accounts.filter(has_collision).toDF(
                        *key_columns, f"_{endpoint}"
                    )
                )
                valid_payments = valid_payments.join(
                    collision_ids, list(key_columns), "left"
                )
                vertex_id = coalesce(f"_{endpoint}", vertex_id)
            valid_payments = valid_payments.withColumn(endpoint, vertex_id)
        self.links = materialize(
            valid_payments.groupBy("src", "dst", *by).agg(
                count("*").alias("transaction_count"),
                count_if(is_laundering()).alias("labelled_count"),
            )
        )

    def weighted_links(self) -> DataFrame:
        """Return the edges with their payment count as `weight`."""
        return self.links.select("src", "dst", col("transaction_count").alias("weight"))

    def name_groups(self, members: DataFrame, kind: str) -> DataFrame:
        """Map `(vertex, group ID)` rows to accounts with their group's minimum key and size."""
        member_accounts = materialize(
            members.toDF("vertex", "group_id").join(self.accounts, "vertex")
        )
        groups = member_accounts.groupBy("group_id").agg(
            *(
                F.min(struct(*ACCOUNT_KEY))[field].alias(f"{kind}_{field}")
                for field in ACCOUNT_KEY
            ),
            count("*").alias(f"{kind}_size"),
        )
        return member_accounts.join(materialize_lookup(groups), "group_id").drop(
            "vertex"
        )


def laundering_networks(payments: DataFrame) -> DataFrame:
    """Group accounts into the weakly connected components of the laundering payment graph."""
    graph = PaymentGraph(payments.filter(is_laundering()))
    networks = graph.name_groups(
        reachability.connected_components(graph.links), "network"
    )
    return networks.drop("group_id")


def circular_flow_groups(payments: DataFrame) -> DataFrame:
    """Find strongly connected components with at least two accounts."""
    graph = PaymentGraph(payments.filter(~is_self_payment()))
    groups = graph.name_groups(
        reachability.strongly_connected_components(graph.links), "group"
    )
    return groups.filter(col("group_size") > 1).drop("group_id")


def trace_funds(payments: DataFrame) -> DataFrame:
    """Find accounts reachable from laundering payments, with their earliest arrival times.

    Each payment along a path must be later than the previous one.
    """
    graph = PaymentGraph(payments.filter(~is_self_payment()), by=["transaction_time"])
    transfers = graph.links.withColumnRenamed("transaction_time", "time")
    seeds = transfers.filter(col("labelled_count") > 0).withColumnRenamed(
        "dst", "vertex"
    )
    direct_recipients = seeds.select("vertex", lit(True).alias("is_direct")).distinct()
    return (
        reachability.compute_earliest_arrivals(transfers, seeds)
        .join(direct_recipients, "vertex", "left")
        .join(graph.accounts, "vertex")
        .select(*ACCOUNT_KEY, "reached_at", isnotnull("is_direct").alias("is_direct"))
    )


def compute_account_pagerank(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank `score`, with edges weighted by payment count."""
    graph = PaymentGraph(payments.filter(~is_self_payment()))
    scores = page_rank(graph.accounts, graph.weighted_links(), iterations, damping)
    return scores.join(graph.accounts, "vertex").select(*ACCOUNT_KEY, "score")


def find_payment_triangles(payments: DataFrame) -> DataFrame:
    """Find payment cycles a -> b -> c -> a, where a has the minimum account key."""
    graph = PaymentGraph(payments.filter(~is_self_payment()))
    vertex_columns = ("first", "second", "third")
    edge_variants = (
        {"side": lit(index), "src": vertex, "dst": vertex_columns[(index + 1) % 3]}
        for index, vertex in enumerate(vertex_columns)
    )
    triangles = (
        find_directed_triangles(graph.links)
        .select(*vertex_columns, explode_variants(*edge_variants))
        .join(graph.links, ["src", "dst"])
        .join(graph.accounts.toDF(*ACCOUNT_KEY, "src"), "src")
        .groupBy(*vertex_columns)
        .agg(
            sort_array(collect_list(struct("side", *ACCOUNT_KEY))).alias("payers"),
            min_by("side", struct(*ACCOUNT_KEY)).alias("lowest"),
            *sum_columns("transaction_count", "labelled_count"),
        )
    )
    account_columns = (
        get("payers", (col("lowest") + offset) % 3)[field].alias(f"{prefix}_{field}")
        for offset, prefix in enumerate("abc")
        for field in ACCOUNT_KEY
    )
    return triangles.select(*account_columns, "transaction_count", "labelled_count")


def detect_account_communities(
    payments: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each account that has a counterparty to a community and add community metrics.

    The metrics cover payments that members send to other accounts: the total count, the
    intra-community count, and the laundering count and rate.
    """
    graph = PaymentGraph(payments.filter(~is_self_payment()))
    members = detect_communities(graph.weighted_links(), tolerance)
    is_internal = col("src_community") == col("dst_community")
    count_columns = ("transaction_count", "internal_count", "labelled_count")
    community_counts = (
        join_vertex_attributes(graph.links, members, ["community"])
        .withColumn("internal_count", when(is_internal, col("transaction_count")))
        .groupBy(col("src_community").alias("group_id"))
        .agg(*sum_columns(*count_columns))
    )
    return (
        graph.name_groups(members, "community")
        .join(materialize_lookup(community_counts), "group_id", "left")
        .withColumns({name: coalesce_zero(name) for name in count_columns})
        .withColumn(
            "labelled_rate_pct",
            rate_pct(col("labelled_count"), col("transaction_count")),
        )
        .drop("group_id")
    )
