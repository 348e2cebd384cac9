"""Radio cells: handovers between neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.columns import finite_number, shift_seconds, utc_date
from netpulse.operators.util import small_side

CELLS_PER_STATION = 256


def handover_report(counters: DataFrame, cells: DataFrame) -> DataFrame:
    """Per day, cell and neighbour the handovers tried and made, and whether the neighbour also hands over to the cell.

    A neighbour is given as station times 256 plus cell. Only rows in which both counters are numbers are summed.
    """
    part = lambda pattern: F.regexp_extract("meas_obj", pattern, 1)
    target = part(r"HANDOVER_ADJACENT_CELL=[^,]*ECI-([^,]*)")
    rows = counters.where(F.col("category") == "LTE_Neighb_Cell_HO").dropDuplicates(["category", "meas_obj", "end_time"])
    rows = rows.select(
        part(r"(?:^|/)LNBTS-([^/,]+)").alias("station"), part(r"(?:^|/)LNCEL-([^/,]+)").alias("own"),
        F.when(target.rlike(r"^[0-9]+$"), target).try_cast("bigint").alias("n"),
        utc_date(shift_seconds("end_time", -3600)).alias("day"),
        finite_number(F.col("counters")["HoAttempts"]).alias("tried"), finite_number(F.col("counters")["HoSuccesses"]).alias("made"))
    both = F.col("tried").isNotNull() & F.col("made").isNotNull()
    pairs = rows.where("station <> '' and own <> '' and n is not null").groupBy(
        F.concat_ws("_", "station", "own").alias("cell"),
        F.concat_ws("_", F.expr(f"n div {CELLS_PER_STATION}"), F.col("n") % CELLS_PER_STATION).alias("neighbour"), "day").agg(
        F.sum(F.when(both, F.col("tried"))).alias("attempts"), F.sum(F.when(both, F.col("made"))).alias("successes"))
    names = cells.groupBy("pmemsid").agg(F.min_by(F.trim("cell_name"), "cell_id").alias("name"))
    named = lambda df, key, name: df.join(small_side(names.select(F.col("pmemsid").alias(key), F.col("name").alias(name))), key, "left")
    back = pairs.select(F.col("neighbour").alias("cell"), F.col("cell").alias("neighbour"), "day", F.lit(True).alias("back"))
    found = named(named(pairs.join(back, ["cell", "neighbour", "day"], "left"), "cell", "cell_name"), "neighbour", "neighbour_name")
    return found.select("cell", "neighbour", "day", "cell_name", "neighbour_name", "attempts", "successes",
                        F.try_divide(F.col("successes") * 100.0, F.col("attempts")).alias("success_pct"),
                        F.coalesce("back", F.lit(False)).alias("mutual"))
