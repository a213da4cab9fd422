"""Link accounts through shared devices and IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.events import is_success
from eventloom.functions.text import empty_to_null, is_non_empty
from eventloom.operators.graph import find_membership_components, find_nearest_origins
from eventloom.operators.lookup import join_lookup_table
from eventloom.operators.signins import find_attacked_users
from eventloom.workspace import materialize


def cluster_accounts_by_device(events: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared device. The cluster id is the minimum ``user_id``."""
    device_edges = events.filter(is_non_empty("user_id")).select(
        F.col("user_id").alias("member"),
        empty_to_null("device_fingerprint").alias("link"),
    )
    device_edges = materialize(device_edges.distinct(), "used-devices")
    labelled_edges = join_lookup_table(
        device_edges,
        find_membership_components(device_edges.filter(F.isnotnull("link"))),
        ["member"],
        "left",
    ).select(
        F.col("member").alias("user_id"),
        "link",
        F.coalesce("component", "member").alias("component"),
    )
    labelled_edges = materialize(labelled_edges, "labelled-devices")
    clusters = labelled_edges.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        F.count_distinct("user_id").alias("cluster_users"),
        F.count_distinct("link").alias("cluster_devices"),
    )
    return join_lookup_table(
        labelled_edges.drop("link").distinct(), clusters, ["component"]
    ).drop("component")


def compute_attack_exposure(events: DataFrame) -> DataFrame:
    """Return the nearest attacked account and its distance in hops for each reachable account.

    Accounts are linked by successful sign-ins from the same device, or from the same IP address
    without a VPN.
    """
    links = F.array(
        F.concat(F.lit("device:"), empty_to_null("device_fingerprint")),
        F.when(
            ~F.col("uses_vpn"), F.concat(F.lit("address:"), empty_to_null("ip_address"))
        ),
    )
    memberships = (
        events.filter(is_success() & is_non_empty("user_id"))
        .select(F.col("user_id").alias("member"), F.explode(links).alias("link"))
        .filter(F.isnotnull("link"))
        .distinct()
    )
    nearest_origins = find_nearest_origins(
        materialize(memberships, "signin-links"),
        find_attacked_users(events).toDF("member"),
    )
    return nearest_origins.selectExpr(
        "member AS user_id", "hops", "origin AS nearest_attacked"
    )
