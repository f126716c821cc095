"""Estate agent rankings and market share by borough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.ranking import top_n_per_group
from rooftree.plans.staging import get_latest_matched
from rooftree.workspace import materialize


def rank_agents(listings: DataFrame, lookup: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each borough's top estate agents by property count, with market share and mean price.

    Agent names are trimmed and lowercased before grouping. Properties without an agent count
    towards the borough's total.
    """
    agent_stats = materialize(
        get_latest_matched(listings, lookup, "price", "estate_agent", "borough")
        .groupBy("borough", F.lower(F.trim("estate_agent")).alias("agent"))
        .agg(F.count("*").alias("n_properties"), F.avg("price").alias("avg_price"))
    )
    borough_totals = agent_stats.groupBy("borough").agg(
        F.sum("n_properties").alias("n_borough")
    )
    named_agents = agent_stats.where(F.col("agent") != "")
    top_agents = top_n_per_group(
        named_agents, ["borough"], [F.desc("n_properties"), F.col("agent")], top_n
    )
    share = F.col("n_properties") / F.col("n_borough")
    return top_agents.join(borough_totals, "borough").select(
        "borough", "rank_no", "agent", "n_properties", share.alias("share"), "avg_price"
    )
