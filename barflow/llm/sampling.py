"""Size-bounded sampling for fitting small models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, octet_length, xxhash64

from barflow.sources.tables import create_summary_df


def sample_texts(
    docs: DataFrame, max_docs: int, max_bytes: int, per: str | None = None
) -> DataFrame:
    """Sample up to `max_docs` distinct rows with non-empty, untruncated `text` totalling at most `max_bytes`.

    Rows are selected in order of a hash of all columns, which is added as `draw`. The sample is therefore independent
    of partitioning, and duplicate rows count once. If `per` is set, the sample is stratified by that column: rare and
    common values get about the same number of rows, until a stratum is exhausted.
    """
    strata_cols = [per] if per else []
    hashed_docs = docs.withColumn("draw", xxhash64(*docs.columns))
    candidates = (
        hashed_docs.select("draw", octet_length("text").alias("size"), *strata_cols)
        .where("size > 0")
        .distinct()
    )
    sort_cols = ["draw"]
    if per:
        candidates = _with_stratum_rank(candidates, per, max_docs)
        sort_cols = ["turn", "draw"]

    selected, remaining_bytes = [], max_bytes
    for candidate in candidates.orderBy(*sort_cols).limit(max_docs).collect():
        if candidate.size <= remaining_bytes:
            selected.append((candidate.draw,))
            remaining_bytes -= candidate.size
    sample_keys = create_summary_df(docs.sparkSession, selected, "draw long")
    return hashed_docs.join(broadcast(sample_keys), "draw", "left_semi").dropDuplicates(
        ["draw"]
    )


def _with_stratum_rank(candidates: DataFrame, per: str, max_docs: int) -> DataFrame:
    """Add `turn`, each row's expected rank within its stratum. Hashes are uniform, so this needs no sort.

    A sample of `max_docs` rows can cover at most that many strata, so only the largest are kept.
    """
    stratum_sizes = (
        candidates.groupBy(per).count().orderBy(desc("count"), per).limit(max_docs)
    )
    return candidates.join(broadcast(stratum_sizes), per).withColumn(
        "turn", (col("draw") / 2.0**64 + 0.5) * col("count")
    )
