"""Which figures of a day's published summary turned out wrong once late responses had landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import python_float_text
from meteospark.operators import observations, parsing, summary
from meteospark.session import cut_lineage

_MEANS = ["avg_temp", "avg_humidity"]


def summary_corrections(raw: DataFrame) -> DataFrame:
    """``(run_date, item, published, corrected)`` for each figure that differs between the summary of the
    responses landed by midnight (UTC) after the run date and that of all. A missing summary
    counts as one without values. Payloads are judged once, and only dates with late rows are compared."""
    midnight = (F.unix_date("run_date") + 1).cast("bigint") * 86_400_000_000
    late = F.unix_micros("landed_at") >= midnight
    revised = raw.join(raw.where(late & F.col("payload").isNotNull()).select("run_date").distinct(), "run_date", "left_semi")
    judged = cut_lineage(parsing.judge_landed(revised, "landed_at"), "judged-landings")

    def figures(landed_rows: DataFrame, raw_rows: DataFrame, name: str) -> DataFrame:
        parsed = parsing.parse_payloads(parsing.choose_latest(landed_rows, raw_rows))
        daily = summary.daily_summary(observations.numeric_observations(observations.flatten_observations(parsed)))
        items = [F.struct(F.lit(c).alias("item"), (python_float_text(c) if c in _MEANS else F.col(c)).alias(name))
                 for c in summary.SUMMARY_COLUMNS if c != "run_date"]
        return daily.select("run_date", F.inline(F.array(*items)))

    first = figures(judged.where(~late), revised.where(~late), "published")
    final = figures(judged, revised, "corrected")
    return first.join(final, ["run_date", "item"], "full").where("not published <=> corrected").select(
        "run_date", "item", "published", "corrected")
