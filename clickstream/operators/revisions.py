"""Every ranking a window emits under allowed lateness, not just the last one.

A window fires once the watermark passes its end, ranking its on-time
rows (revision 0).  Each later row that the lateness still accepts fires
it again (revision 1, 2, ... in arrival order) with that key's count
raised by one.  Counts only grow, so the top N after a revision is the top
N of the previous top N plus the revised key: the fold per window needs N
rows of state, and only windows that receive late rows are folded at all
(an ``applyInPandas`` over those windows, whose input is N rows plus the
window's accepted late rows).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.operators.lateness import first_kept_window
from clickstream.operators.ranking import BOUND_WINDOWS, sliding_window_topn
from clickstream.operators.windows import expanded_runs, runs_by_block, sliding_window_runs


def ranking_revisions(
    rows: DataFrame,
    key: str,
    key_type: str,
    top_n: int,
    size_ms: int,
    slide_ms: int,
    lateness_ms: int,
) -> DataFrame:
    """``window_end, revision, rank, key, cnt`` for every ranking a window emits.

    ``rows`` carries ``seq``, ``key``, ``event_ms`` and ``wm`` (the watermark
    just before the row arrived).
    """
    wm = F.col("wm")
    on_time_from = first_kept_window(wm, 0, slide_ms)
    rows = rows.withColumn("_on_time_from", on_time_from).withColumn(
        "_late_from", first_kept_window(wm, lateness_ms, slide_ms)
    )
    first_b = F.floor(F.col("event_ms") / slide_ms) + 1
    last_b = F.least(F.floor((F.col("event_ms") + size_ms) / slide_ms), F.col("_on_time_from") - 1)
    late = (
        rows.where(wm.isNotNull())
        .withColumn("_lo", F.greatest(first_b, F.col("_late_from")))
        .where(F.col("_lo") <= last_b)
        .select("seq", key, F.explode(F.sequence(F.col("_lo"), last_b)).alias("_b"))
        .withColumn("window_end", F.col("_b") * F.lit(slide_ms))
    )
    # on-time counts are spelled out only near the windows where the same key comes late
    runs = sliding_window_runs(rows, [key], "event_ms", size_ms, slide_ms, first_index="_on_time_from")
    touched = late.select(key, F.floor(F.col("_b") / BOUND_WINDOWS).alias("_block")).distinct()
    near = runs_by_block(runs, [key], BOUND_WINDOWS).join(touched, [key, "_block"], "left_semi")
    on_time = expanded_runs(near, [key], slide_ms)
    late = late.join(on_time.withColumnRenamed("cnt", "_base"), ["window_end", key], "left")
    w_key = Window.partitionBy("window_end", key).orderBy("seq")
    late = late.select(
        "window_end",
        F.lit(1).alias("kind"),
        "seq",
        key,
        (F.coalesce(F.col("_base"), F.lit(0)) + F.row_number().over(w_key)).alias("cnt"),
    )
    first = sliding_window_topn(rows, key, top_n, "event_ms", size_ms, slide_ms, first_index="_on_time_from")
    revised = late.select("window_end").distinct()
    seeds = first.join(revised, "window_end", "left_semi").select(
        "window_end", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("seq"), key, "cnt"
    )
    schema = f"window_end bigint, revision bigint, rank int, {key} {key_type}, cnt bigint"

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        window_end = int(pdf["window_end"].iloc[0])
        seeded = pdf[pdf["kind"] == 0]
        top = dict(zip(seeded[key], seeded["cnt"].tolist()))
        out = []
        late_rows = pdf[pdf["kind"] == 1].sort_values("seq")
        for revision, (k, cnt) in enumerate(zip(late_rows[key], late_rows["cnt"].tolist()), start=1):
            top[k] = cnt
            ranked = sorted(top.items(), key=lambda kv: (-kv[1], kv[0]))[:top_n]
            top = dict(ranked)
            out += [(window_end, revision, rank, k, c) for rank, (k, c) in enumerate(ranked, start=1)]
        return pd.DataFrame(out, columns=["window_end", "revision", "rank", key, "cnt"])

    folded = seeds.unionByName(late).groupBy("window_end").applyInPandas(fold, schema)
    initial = first.select("window_end", F.lit(0).cast("bigint").alias("revision"), "rank", key, "cnt")
    return initial.unionByName(folded)
