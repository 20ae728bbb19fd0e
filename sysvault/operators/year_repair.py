"""New Year repair of timestamps that relays stamped with the wrong year.

Per file, in line order, each row is compared with an anchor, the last row
accepted unchanged, on the year and month as written:

* no anchor yet: unchanged, becomes the anchor;
* anchor's month, later year ("ahead"): year set to the anchor's;
* anchor in December, row in January of the anchor's year ("behind"): year + 1;
* otherwise unchanged, becomes the anchor.

Repaired rows keep their offset, lose fractional seconds and never become the
anchor; a repaired date that does not exist is "rejected" (NULL local_ts).

The anchor makes this a fold over the file's lines, which no window function
expresses. Rows are dealt by file and sorted by line. An Arrow function then
walks each file once and carries the anchor from batch to batch. It sees only a
hash of the file name and the month of every row; all other columns stay in the
JVM. Consecutive rows of one month share a decision, so the Python loop runs once
per change of month, and the work is linear in the file's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import wall_time


def anchors(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The anchor month that each row meets, for rows in file and line order.

    Batches hold (file, month); a month is year * 12 + month - 1, and a negative
    month takes no part. The result is -1 where a file has no anchor yet.
    """
    current, anchor = None, -1
    for file, month in batches:
        files, months = file.to_numpy(), month.to_numpy()
        change = np.ones(len(files), bool)
        change[1:] = (files[1:] != files[:-1]) | (months[1:] != months[:-1])
        starts = np.flatnonzero(change)
        met = np.empty(len(starts), np.int32)
        for i, (f, m) in enumerate(zip(files[starts].tolist(), months[starts].tolist())):
            if f != current:
                current, anchor = f, -1
            met[i] = anchor
            if m < 0:
                continue
            ahead = anchor >= 0 and m > anchor and m % 12 == anchor % 12
            behind = anchor >= 0 and anchor % 12 == 11 and m == anchor - 11
            if not ahead and not behind:
                anchor = m
        yield pd.Series(np.repeat(met, np.diff(np.append(starts, len(files)))))


def repair_year(rows: DataFrame, file_col: str = "file_path", order_col: str = "line_no") -> DataFrame:
    """Add written_ts (as written), rule and the repaired local_ts to timed rows.

    rule is unchanged, ahead, behind or rejected; rejected rows have NULL local_ts.
    """
    ts = F.col("local_ts")
    y, m = F.year(ts), F.month(ts)
    month = F.coalesce((y * 12 + m - 1).cast("int"), F.lit(-1))
    # The result depends on the order of rows, so Spark must neither drop the sort nor move the call. The file's hash
    # comes from a window, which brings each file's rows together in line order.
    anchor_of = F.pandas_udf(anchors, "int").asNondeterministic()
    w = Window.partitionBy(file_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = rows.withColumn("_file", F.first(F.xxhash64(file_col)).over(w))
    a, at = F.col("_anchor"), y * 12 + m - 1
    ahead = (a >= 0) & (at > a) & (at % 12 == a % 12)
    behind = (a >= 0) & (a % 12 == 11) & (at == a - 11)
    new_year = F.when(ahead, F.floor(a / 12).cast("int")).when(behind, y + 1)
    fixed = wall_time(new_year, m, F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))
    return (
        ordered.withColumn("_anchor", anchor_of("_file", month))
        .withColumn("_rule", F.when(ahead, "ahead").when(behind, "behind").otherwise("unchanged"))
        .withColumn("_new", F.when(ahead | behind, fixed).otherwise(ts))
        .withColumn("written_ts", ts)
        .withColumn("local_ts", F.col("_new"))
        .withColumn(
            "rule",
            F.when(F.col("_rule").isin("ahead", "behind") & F.col("_new").isNull(), "rejected")
            .otherwise(F.col("_rule")),
        )
        .drop("_file", "_anchor", "_rule", "_new")
    )
