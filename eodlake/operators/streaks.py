"""Runs of days on which an investor group kept buying or kept selling a security."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.bars import by_date, one_row_per_key

INVESTOR_NETS = {"foreign": "foreign_net", "investment_trust": "investment_trust_net", "dealer": "dealer_net"}
# Among differing rows of a key the greatest by these wins.
FLOW_TIE_COLUMNS = ["source_file", "total_net", "foreign_net", "investment_trust_net", "dealer_net"]


def institutional_streaks(inst_flows: DataFrame) -> DataFrame:
    """One row per longest unbroken run of days with net buying or net selling.

    A net of zero or NULL ends a run, a day without a row does not. ``current`` marks runs that
    reach their market's latest day. The runs are numbered on the series partitioning before
    investors become rows, so the grouping that follows needs no exchange of its own.
    """
    flows = one_row_per_key(inst_flows, FLOW_TIE_COLUMNS)
    signs = {f"{who}_sign": F.coalesce(F.signum(net), F.lit(0.0)) for who, net in INVESTOR_NETS.items()}
    flows = flows.select("date", "market", "symbol", *INVESTOR_NETS.values()).withColumns(signs)
    turns = {
        f"{who}_turn": (F.col(f"{who}_sign") != F.lag(f"{who}_sign").over(by_date())).cast("int")
        for who in INVESTOR_NETS
    }
    so_far = by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = {f"{who}_run": F.coalesce(F.sum(f"{who}_turn").over(so_far), F.lit(0)) for who in INVESTOR_NETS}
    flows = flows.withColumns(turns).withColumns(runs)
    investors = F.inline(F.array(*[
        F.struct(F.lit(who).alias("investor"), F.col(f"{who}_sign").alias("sign"), F.col(f"{who}_run").alias("run"),
                 F.col(net).alias("net"))
        for who, net in INVESTOR_NETS.items()
    ]))
    streaks = flows.select("date", "market", "symbol", investors).filter(F.col("sign") != 0)
    streaks = streaks.groupBy("market", "symbol", "investor", "run").agg(
        F.when(F.max("sign") > 0, "buy").otherwise("sell").alias("side"),
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.sum("net").alias("net"),
    )
    latest = inst_flows.groupBy("market").agg(F.max("date").alias("latest"))
    return streaks.join(latest, "market").select(
        "market", "symbol", "investor", "side", "start_date", "end_date", "days", "net",
        (F.col("end_date") == F.col("latest")).alias("current"),
    )
