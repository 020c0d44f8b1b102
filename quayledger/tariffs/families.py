"""Group commodities into families that are transitively linked by shared surcharges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from quayledger.functions.codes import commodity_of
from quayledger.operators.components import connected_components
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_by_size, join_lookup
from quayledger.tariffs.schedule import is_surcharge, prepare_crosswalk

# Both node types have string IDs, so surcharge nodes get a prefix that no commodity code starts with.
SURCHARGE_NODE_PREFIX = "s"


def find_families(schedule_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Return each linked ``hts6`` with its ``family`` (smallest member code) and its commodity and surcharge counts.

    Families are the connected components of the bipartite graph of commodities and surcharges. Commodities are
    never paired with each other, so a surcharge that covers a million lines produces only a million edges.
    """
    surcharge_codes_df = (
        schedule_df.filter(is_surcharge())
        .select(col("hts8").alias("mapped_99_code"))
        .distinct()
    )
    entries_df = prepare_crosswalk(crosswalk_df).filter(
        col("hts8").rlike(r"\A[0-9]{8}\z")
    )
    edges_df = join_by_size(entries_df, surcharge_codes_df, ["mapped_99_code"]).select(
        commodity_of("hts8").alias("source"),
        concat(lit(SURCHARGE_NODE_PREFIX), "mapped_99_code").alias("target"),
    )
    hts6 = when(~col("node").startswith(SURCHARGE_NODE_PREFIX), col("node"))
    members_df = materialize(
        connected_components(edges_df).select(hts6.alias("hts6"), "component")
    )
    families_df = members_df.groupBy("component").agg(
        F.min("hts6").alias("family"),
        count("hts6").alias("commodities"),
        count_if(col("hts6").isNull()).alias("surcharges"),
    )
    return join_lookup(
        members_df.filter(col("hts6").isNotNull()), families_df, ["component"]
    ).drop("component")
