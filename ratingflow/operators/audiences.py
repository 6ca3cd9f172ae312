"""Find businesses rated by nearly the same users, using MinHash LSH (Broder 1997)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.scaling.joins import skew_join, join_common_neighbors
from ratingflow.scaling.pairs import build_tiled_pairs
from ratingflow.scaling.scratch import materialize

# A pair matches in at least one band with probability 1 - (1 - overlap^3)^30: 98% at 0.5, over 99.99% at 0.65.
N_BANDS = 30
HASHES_PER_BAND = 3


def find_overlapping_audiences(
    ratings: DataFrame, min_users: int = 20, min_overlap: float = 0.5
) -> DataFrame:
    """Return business pairs whose user sets have a Jaccard similarity (``overlap``) of at least ``min_overlap``.

    Only pairs that match in an LSH band are compared, so a few may be missed. The reported similarity is exact.
    """
    audiences = materialize(ratings.select("business_id", "user_id").distinct())

    def build_band_hash(band_index: int) -> str:
        minhashes = (
            f"min(xxhash64(user, {band_index * HASHES_PER_BAND + i}))"
            for i in range(HASHES_PER_BAND)
        )
        return f"xxhash64({', '.join(minhashes)})"

    signatures = (
        audiences.selectExpr("business_id AS node", "xxhash64(user_id) AS user")
        .groupBy("node")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"array({', '.join(map(build_band_hash, range(N_BANDS)))}) AS bands"
            ),
        )
        .filter(F.col("n") >= min_users)
    )
    candidates = materialize(
        build_tiled_pairs(
            materialize(signatures).selectExpr("explode(bands) AS via", "node", "n")
        )
        .filter(f"least(a.n, b.n) >= {min_overlap} * greatest(a.n, b.n)")
        .selectExpr(
            "a.node AS business_a",
            "b.node AS business_b",
            "a.n AS n_users_a",
            "b.n AS n_users_b",
        )
        .distinct()
    )
    candidate_ids = candidates.selectExpr(
        "explode(array(business_a, business_b)) AS business_id"
    ).distinct()
    candidate_audiences = materialize(
        skew_join(audiences, candidate_ids, "business_id", "left_semi")
    )
    join_sides = [
        candidate_audiences.withColumnRenamed("business_id", name)
        for name in ("business_a", "business_b")
    ]
    return (
        join_common_neighbors(
            candidates, *join_sides, "business_a", "business_b", "user_id"
        )
        .groupBy(*candidates.columns)
        .agg(F.expr("count(*) / (n_users_a + n_users_b - count(*)) AS overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )
