"""Top-k similarity search on group memberships, without self-joining large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from tillcast.operators.skew import salted_join, hash_repartition
from tillcast.storage.workspace import as_table

LARGEST_PAIRED_GROUP = 200


def top_k_by_jaccard(memberships_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` partners per `member` by Jaccard similarity of their groups.

    Takes rows of `member` and `group`. Returns `member`, `rank`, `partner`, the number of `shared`
    groups and the `similarity`. Ties are broken by ascending `partner`.

    All pairs are generated only for small groups. Members with identical sets of large groups form
    an equivalence class. For anyone sharing no small group with them, the most similar members of
    a class are those with the fewest groups, so large groups only contribute the top few of each
    class as candidates.
    """
    memberships_df = as_table(memberships_df.select("member", "group").distinct())
    large_groups_df = (
        memberships_df.groupBy("group")
        .count()
        .filter(col("count") > LARGEST_PAIRED_GROUP)
    )
    memberships_df = as_table(
        salted_join(
            memberships_df, as_table(large_groups_df), ["group"], "left", size="count"
        )
    )
    is_large = col("count").isNotNull()
    members = as_table(
        memberships_df.groupBy("member").agg(
            F.count("*").alias("groups"),
            sort_array(collect_list(when(is_large, col("group")))).alias("large"),
        )
    )
    small_group_pairs_df = (
        hash_repartition(memberships_df.filter(~is_large), "group")
        .groupBy("group")
        .agg(collect_list("member").alias("members"))
        .select(explode("members").alias("member"), "members")
        .select("member", explode("members").alias("partner"), lit(1).alias("small"))
    )
    candidates_df = as_table(
        small_group_pairs_df.unionByName(
            _class_candidates(members, count).withColumn("small", lit(0))
        )
        .filter("member != partner")
        .groupBy("member", "partner")
        .agg(F.sum("small").alias("small"))
    )
    partners_df = members.toDF("partner", "partner_groups", "partner_large")
    shared_count = col("small") + size(array_intersect("large", "partner_large"))
    similarity = shared_count / (col("groups") + col("partner_groups") - shared_count)
    rank_window = Window.partitionBy("member").orderBy(desc("similarity"), "partner")
    with_partner_df = salted_join(
        candidates_df, partners_df, ["partner"], size="partner_groups"
    )
    return (
        salted_join(with_partner_df, members, ["member"], size="groups")
        .select(
            "member",
            "partner",
            shared_count.alias("shared"),
            similarity.alias("similarity"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
    )


def _class_candidates(members: DataFrame, count: int) -> DataFrame:
    """Pair each member with the top-ranked members of every class it shares a large group with."""
    class_members_df = members.filter(size("large") > 0)
    class_window = Window.partitionBy("large").orderBy("groups", "member")
    # Keep one extra row, since a member can rank among the top of its own class.
    top_members_df = as_table(
        class_members_df.withColumn("place", row_number().over(class_window))
        .filter(col("place") <= count + 1)
        .withColumn("group", explode("large"))
    )
    classes_df = top_members_df.filter("place = 1").select("large", "group")
    candidates_df = classes_df.join(
        top_members_df.selectExpr("member AS partner", "group"), "group"
    ).drop("group")
    return class_members_df.join(as_table(candidates_df.distinct()), "large").select(
        "member", "partner"
    )
