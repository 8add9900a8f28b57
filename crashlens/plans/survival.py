"""How soon vehicles crash again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.reports import current_reports, micros

DAY = 86_400_000_000


def vehicle_recrash_survival(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per body style, that a vehicle hasn't crashed again after so many days.

    Every crash of a vehicle starts a spell that ends with its next one, or is cut off at the last
    crash known. A vehicle's next crash is looked for on the same day first, then on its next
    day with crashes, so one that crashes very often (a placeholder VIN) is spread over its days.
    """
    current = current_reports(crashes, ["CRASH_TS"]).where("CRASH_TS IS NOT NULL").select("CRASH_ID", micros("CRASH_TS").alias("at"))
    vin = F.upper(F.trim("VIN"))
    styles = F.collect_set(F.struct("VEH_BODY_STYL_ID")).alias("styles")  # a null style is a style too
    used = units.where(vin != "").groupBy(vin.alias("vin"), "CRASH_ID").agg(styles)
    events = used.join(current, "CRASH_ID").withColumn("day", F.floor(F.col("at") / DAY))

    next_day = F.lead("first").over(Window.partitionBy("vin").orderBy("day"))
    days = events.groupBy("vin", "day").agg(F.min("at").alias("first")).select("vin", "day", next_day.alias("later"))
    same_day = F.lead("at").over(Window.partitionBy("vin", "day").orderBy("at", "CRASH_ID"))
    spells = events.withColumn("next", same_day).join(days, ["vin", "day"]).withColumn("next", F.coalesce("next", "later"))

    last = current.agg(F.max("at").alias("last"))  # one row
    length = F.floor((F.coalesce("next", "last") - F.col("at")) / DAY).cast("int")
    counts = spells.crossJoin(F.broadcast(last)).select(F.inline("styles"), length.alias("DAYS"), "next").groupBy(
        "VEH_BODY_STYL_ID", "DAYS").agg(F.count("next").alias("RECRASHES"), F.count(F.lit(1)).alias("_ended"))
    # From here on there is a row for each style and number of days.
    style = Window.partitionBy("VEH_BODY_STYL_ID")
    at_risk = counts.withColumn("AT_RISK", F.sum("_ended").over(style.orderBy(F.desc("DAYS")))).where("RECRASHES > 0")
    return at_risk.select("VEH_BODY_STYL_ID", "DAYS", "RECRASHES", "AT_RISK", F.product(
        1 - F.col("RECRASHES") / F.col("AT_RISK")).over(style.orderBy("DAYS")).alias("SURVIVAL"))
