"""Bounded labelled samples for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int, seed: int = 17
) -> pd.DataFrame:
    """At most ``per_class`` whole texts of each label value, chosen by a seeded hash of the id.

    Only ids and labels are ranked; the texts of the chosen rows are then
    fetched by a join with the (bounded) list of chosen ids.  Rows whose id,
    text or label is null are left out.  Returns columns id, text and label in
    a fixed order.
    """
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    sizes = {row["label"]: row["count"] for row in ids.groupBy("label").count().collect()}
    if not sizes:
        return pd.DataFrame({"id": [], "text": [], "label": []})
    # A share slightly above what is needed reaches the ranking, whatever the table's size.
    rank = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 40))
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, 1.2 * per_class / n + 50 / n))])
    near = ids.withColumn("rank", rank).where(F.col("rank") < share[F.col("label")] * F.lit(float(1 << 40)))
    chosen = near.distinct().toPandas().sort_values(["label", "rank", "id"]).groupby("label").head(per_class)
    spark = docs.sparkSession
    picked = spark.createDataFrame(chosen[["id", "label"]], schema=ids.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    found = texts.join(F.broadcast(picked), "id").select("id", "text", "label").toPandas()
    return found.sort_values(["id", "text"]).drop_duplicates("id").reset_index(drop=True)
