"""Patterns across channels and posts: reposted texts, shares of terms, terms that go together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import qualifying_terms
from postlens.operators.components import connected_components
from postlens.sources.store import write_table

MIN_SHARED_TEXT = 40


def text_links(stg: DataFrame, min_length: int = MIN_SHARED_TEXT) -> DataFrame:
    """Undirected links between channels sharing a post text of ``min_length``+ code points.

    Each text links its channels to the text's smallest channel only (a star,
    not every pair), which keeps the same connected components while the
    number of links stays linear in the channels per text.  Texts are compared by
    their SHA-256, so none of them is moved.
    """
    shared = (stg.filter(F.length(F.trim(F.col("message_text"))) >= min_length)
                 .select(F.sha2("message_text", 256).alias("t"), "channel_name").distinct())
    hubs = shared.groupBy("t").agg(F.min("channel_name").alias("hub"))
    star = (shared.join(hubs, "t").filter(F.col("channel_name") != F.col("hub"))
                  .select(F.col("channel_name").alias("a"), F.col("hub").alias("b")).distinct())
    return star


def copied_post_groups(stg: DataFrame, min_length: int = MIN_SHARED_TEXT) -> DataFrame:
    """Channels in groups of two or more linked by shared post texts."""
    labels = connected_components(text_links(stg, min_length))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return (labels.join(sizes, "label").filter(F.col("group_size") >= 2)
                  .select(F.col("v").alias("channel_name"), F.col("label").alias("group_id"), "group_size"))


def channel_term_share(facts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Share of each channel's posts that mention each of a few ``terms``; one row per channel and term.

    One aggregate per channel counts all terms at once, so no text leaves its task.
    """
    if not terms:
        return facts.sparkSession.createDataFrame([], "channel_name string, term string, posts bigint, mentioning_posts bigint, share double")
    found = facts.select("channel_name", F.array_intersect(qualifying_terms(F.col("message_text")), F.array(*map(F.lit, terms))).alias("found"))
    counts = [F.struct(F.lit(t).alias("term"), F.count_if(F.array_contains("found", t)).alias("n")) for t in terms]
    return (found.groupBy("channel_name").agg(F.count(F.lit(1)).alias("posts"), F.array(*counts).alias("counts"))
            .select("channel_name", "posts", F.explode("counts").alias("c"))
            .select("channel_name", F.col("c.term").alias("term"), "posts", F.col("c.n").alias("mentioning_posts"),
                    (F.col("c.n") / F.col("posts")).alias("share")))


def frequent_term_pairs(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of terms that occur together in at least ``min_share`` of all posts, with their lift.

    Both terms of such a pair are that frequent themselves, and only few terms can be (the mean number of terms in a post
    divided by ``min_share`` at most): each post is first reduced to them within its row, so its pairs do not grow with its length.
    """
    posts = write_table(facts.select(F.array_distinct(qualifying_terms(F.col("message_text"))).alias("terms")), "post_terms")
    total = posts.count()
    counts = posts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    frequent = write_table(counts.filter(F.col("n") / F.lit(total) >= min_share), "frequent_terms")
    known = F.lit([r.term for r in frequent.select("term").collect()]).cast("array<string>")
    left = posts.select(F.sort_array(F.array_intersect("terms", known)).alias("t")).select("t", F.posexplode("t").alias("i", "term_a"))
    pairs = (left.select("term_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("term_b"))
             .groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("posts_together"))
             .filter(F.col("posts_together") / F.lit(total) >= min_share))
    return (pairs.join(frequent.select(F.col("term").alias("term_a"), F.col("n").alias("n_a")), "term_a")
            .join(frequent.select(F.col("term").alias("term_b"), F.col("n").alias("n_b")), "term_b")
            .select("term_a", "term_b", "posts_together",
                    (F.col("posts_together").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
