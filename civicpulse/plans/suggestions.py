"""Categories suggested for complaint types that the curated lookup doesn't list.

A type is described by the words of its name and by how its complaints spread over
agencies and descriptors. Each of these signs votes for the categories of
the listed types that show it, in proportion, and the category with most votes wins.
A listed type is judged by the other listed types only, so the share of listed types
whose suggestion is right tells how far the others can be trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.models import UNKNOWN_MEMBER
from civicpulse.session import written_once

SIGNS = ("agency_code", "complaint_descriptor")
COMMON_SHARE = 0.001  # of a sign that all types have; it only decides where no other one votes


def bare_name(name: Column) -> Column:
    """A name without white space of any kind at its ends."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def type_signs(spread: DataFrame, names: DataFrame) -> DataFrame:
    """Signs of complaint types, with the share of a type's complaints that show them.

    Words of a name have share 1. The empty word stands for being a complaint type at all.
    """
    seen = spread.select("complaint_type", "complaints", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("value")) for c in SIGNS])).alias("sign"))
    total = Window.partitionBy("complaint_type", "sign.kind")
    shares = (seen.where(F.col("sign.value") != "").groupBy("complaint_type", "sign").agg(F.sum("complaints").alias("complaints"))
              .select("complaint_type", "sign", (F.col("complaints") / F.sum("complaints").over(total)).alias("share")))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("complaint_type"), r"[^\p{L}\p{N}]+")))
    named = names.distinct().select("complaint_type", F.explode(words).alias("word")).select(
        "complaint_type", F.struct(F.lit("word").alias("kind"), F.col("word").alias("value")).alias("sign"),
        F.when(F.col("word") == "", COMMON_SHARE).otherwise(1.0).alias("share"))
    return shares.unionByName(named)


def category_votes(signs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Votes of each type's signs for categories; a listed type has no part in its own votes."""
    listed = signs.join(lookup, "complaint_type")
    held = listed.groupBy("sign", "category").agg(F.sum("share").alias("held"))
    own = signs.join(lookup.select("complaint_type", F.col("category").alias("own_category")), "complaint_type", "left")
    others = F.col("held") - F.when(F.col("category") == F.col("own_category"), F.col("share")).otherwise(0.0)
    voting = own.join(held, "sign").withColumn("others", others).where("others > 1e-9")  # what rounding leaves of the own share is none
    all_others = F.sum("others").over(Window.partitionBy("complaint_type", "sign"))
    return (voting.withColumn("vote", F.col("share") * F.col("others") / all_others)
            .groupBy("complaint_type", "category").agg(F.sum("vote").alias("votes")))


def suggest_categories(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row for each known complaint type: its complaints, its listed category if any, and a suggested one.

    An unlisted name that differs from a listed one only by white space at its ends
    gets that type's category. A type without any sign of its own in common with other listed types gets
    the category that most of them have. Where the lookup has one row, its category is the only one to
    suggest; an empty lookup suggests nothing (null).
    """
    lookup = lookup.select("complaint_type", "category")
    spread = written_once(staged.where(F.col("complaint_type") != UNKNOWN_MEMBER).groupBy("complaint_type", *SIGNS)
                          .agg(F.count("*").alias("complaints")), "type-signs")
    names = spread.select("complaint_type").union(lookup.select("complaint_type"))
    votes = category_votes(type_signs(spread, names), lookup)
    best = votes.groupBy("complaint_type").agg(F.max_by("category", F.struct(F.round("votes", 9), "category")).alias("voted"))
    same = lookup.groupBy(bare_name(F.col("complaint_type")).alias("bare")).agg(F.min_by("category", "complaint_type").alias("same_name"))
    only = lookup.agg(F.max("category"))
    types = spread.groupBy("complaint_type").agg(F.sum("complaints").alias("complaints")).withColumn("bare", bare_name(F.col("complaint_type")))
    spelled = F.when(F.col("category").isNull(), F.col("same_name"))
    return (types.join(lookup, "complaint_type", "left").join(same, "bare", "left").join(best, "complaint_type", "left")
            .select("complaint_type", "complaints", F.col("category").isNotNull().alias("is_listed"), "category",
                    F.coalesce(spelled, "voted", only.scalar()).alias("suggested_category")))


def lookup_category_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested categories of all complaint types seen, the most useful first for whoever maintains the lookup."""
    tables = complaint_tables(spark, base_dir)
    return suggest_categories(tables.staged, tables.complaint_types)
