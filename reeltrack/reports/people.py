"""Reports on people and the credit graph that connects them to titles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.dates import exact_date
from reeltrack.functions.text import concat_ordered
from reeltrack.model import measures
from reeltrack.model.columns import ACTING_ROLES, NAMES_ON_CARD
from reeltrack.operators import centrality, graph, overlap, similarity
from reeltrack.operators.joins import block_join, skew_join
from reeltrack.operators.ranking import top_per_group
from reeltrack.sources.scratch import Scratch, checkpoint
from reeltrack.sources.tables import read_table
from reeltrack.warehouse.star import open_star

CREDITS = "bridge_content_person"


def _role_group() -> Column:
    role = F.lower("role_type")
    return F.when(role.isin(*ACTING_ROLES), "cast").when(
        role.isin("director", "creator"), role
    )


def people_leaderboard(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Return the top cast members, directors and creators by the total popularity of their titles today."""
    star = open_star(spark, folder)
    listings = star.listings(star.today).join(star.titles(), "content_id")
    listings = listings.select(
        "content_id", F.zeroifnull("popularity").alias("popularity")
    )
    person_totals = (
        skew_join(star.links(CREDITS), listings, "content_id")
        .select(
            _role_group().alias("role_group"), "person_id", "content_id", "popularity"
        )
        .filter(F.isnotnull("role_group"))
        .distinct()
        .groupBy("role_group", "person_id")
        .agg(
            F.count("*").alias("title_count"),
            measures.total_popularity().alias("popularity_today"),
        )
    )
    top_people = top_per_group(
        person_totals,
        ["role_group"],
        [F.desc("popularity_today"), "person_id"],
        top,
        "position",
    )
    # There are at most 3 * ``top`` rows, so broadcast them and look up only those names.
    top_people = F.broadcast(checkpoint(top_people))
    names = star.dimension("dim_person", "person_name").join(
        top_people, "person_id", "semi"
    )
    return names.join(top_people, "person_id").select(
        "role_group",
        "position",
        "person_id",
        "person_name",
        "title_count",
        "popularity_today",
    )


def person_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's title count, average rating, release year range and three most-voted titles."""
    star = open_star(spark, folder)
    titles = star.titles(
        "primary_title", "release_date", "average_rating", "vote_count"
    )
    titles = titles.withColumn("year", F.year(exact_date(F.col("release_date")))).drop(
        "release_date"
    )
    credits = star.links(CREDITS).select("content_id", "person_id").distinct()
    person_titles = checkpoint(skew_join(credits, titles, "content_id"))
    career_stats = person_titles.groupBy("person_id").agg(
        F.count("*").alias("title_count"),
        F.avg("average_rating").alias("avg_rating"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    vote_order = [F.desc("vote_count"), "content_id"]
    top_titles = top_per_group(
        person_titles.dropna(subset="primary_title"),
        ["person_id"],
        vote_order,
        NAMES_ON_CARD,
        "place",
    )
    title_names = concat_ordered(F.col("primary_title"), F.col("place"))
    known_for = top_titles.groupBy("person_id").agg(title_names.alias("known_for"))
    return (
        star.dimension("dim_person", "person_name")
        .join(career_stats, "person_id")
        .join(known_for, "person_id", "left")
    )


def frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Return director-actor pairs with at least two shared titles, and the average rating of those titles."""
    star = open_star(spark, folder)
    role = F.lower("role_type")
    credits = star.links(CREDITS).filter(role.isin("director", *ACTING_ROLES))
    members = (
        credits.select("content_id", "person_id", role == "director")
        .toDF("group", "member", "is_lead")
        .distinct()
    )
    pairs = overlap.find_cooccurring_pairs(
        members, star.titles("average_rating").toDF("group", "value")
    )
    return pairs.toDF("director_id", "actor_id", "shared_titles", "avg_rating")


def related_titles(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Return all title pairs (e.g. sequels) whose sets of people have a Jaccard similarity of at least ``threshold``."""
    credits = open_star(spark, folder).bridge(CREDITS, "person_id")
    pairs = similarity.find_similar_sets(credits.toDF("set", "element"), threshold)
    return pairs.toDF("content_id_a", "content_id_b", "shared_people", "similarity")


def credit_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of titles linked by shared people. The component ID is its smallest title ID.

    Linking each of a person's titles to a single anchor title gives the same components as linking every pair.
    """
    star = open_star(spark, folder)
    with Scratch(spark) as scratch:
        titles = scratch.store(
            star.titles().withColumn("node", F.monotonically_increasing_id())
        )
        credits = scratch.store(
            skew_join(star.links(CREDITS), titles, "content_id").select(
                "person_id", "node"
            )
        )
        anchors = scratch.store(
            credits.groupBy("person_id").agg(F.min("node").alias("node"))
        )
        edges = skew_join(
            credits.toDF("person_id", "a"), anchors.toDF("person_id", "b"), "person_id"
        ).select("a", "b")
        components = graph.connected_components(
            edges.filter(F.col("a") != F.col("b")).distinct()
        )
        title_components = checkpoint(
            titles.join(components, "node", "left")
            .join(
                anchors.groupBy("node").agg(F.count("*").alias("people")),
                "node",
                "left",
            )
            .select(
                "content_id",
                F.coalesce("component", "node").alias("component"),
                "people",
            )
        )
    component_stats = title_components.groupBy("component").agg(
        F.min("content_id").alias("component_id"),
        F.count("*").alias("component_titles"),
        F.zeroifnull(F.sum("people")).alias("component_people"),
    )
    return skew_join(
        title_components.drop("people"), component_stats, "component"
    ).drop("component")


def credit_centrality(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every person and title in the credit graph. Scores sum to 1."""
    edges = (
        open_star(spark, folder).bridge(CREDITS, "person_id").toDF("title", "person")
    )
    return centrality.page_rank(edges, iterations, damping).toDF(
        "kind", "node_id", "degree", "score"
    )


def credit_distance(
    spark: SparkSession, folder: str, person_id: str | None = None
) -> DataFrame:
    """Return each person's degrees of separation from ``person_id`` (default: most credited); null if unreachable."""
    with Scratch(spark) as scratch:
        edges = scratch.store(open_star(spark, folder).bridge(CREDITS, "person_id"))
        people = checkpoint(
            edges.groupBy("person_id").agg(F.count("*").alias("title_count"))
        )
        if person_id is None:
            source_node = people.orderBy(F.desc("title_count"), "person_id").limit(1)
        else:
            source_node = people.filter(F.col("person_id") == person_id)
        distances = graph.compute_shortest_distances(
            edges, "content_id", "person_id", source_node
        )
    return people.join(distances, "person_id", "left").select(
        "person_id", "distance", "title_count"
    )


def link_people_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate people by mapping creator IDs from the second source to person IDs from the first.

    ``namesakes`` counts the first-source people whose name matches the creator's (case-insensitive), and
    ``candidates`` counts those who also share a title. A creator is remapped only if there is exactly one candidate.
    ``title_count`` covers the resolved ``person_id`` and all creators mapped to it. This avoids a pairwise join of
    people with the same name.
    """
    with Scratch(spark) as scratch:
        staged_credits = read_table(spark, folder, "content_person").filter(
            F.isnotnull("person_id")
        )
        normalised_names = staged_credits.select(
            "person_id", F.lower(F.trim("person_name")).alias("group")
        )
        names = scratch.store(normalised_names.filter(F.col("group") != "").distinct())
        person_titles = scratch.store(
            staged_credits.select("person_id", "content_id").distinct()
        )
        is_creator = F.col("person_id").rlike(r"^[0-9]+\z")

        def split_by_source(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
            owners = groups.filter(is_creator).select(
                "group", F.col("person_id").alias("owner")
            )
            return owners, groups.filter(~is_creator).select(
                "group", F.col("person_id").alias("member")
            )

        name_overlap = names.groupBy("group").agg(
            (F.bool_or(is_creator) & F.bool_or(~is_creator)).alias("in_both")
        )
        names = scratch.store(
            skew_join(names, name_overlap.filter("in_both"), "group", "semi")
        )
        match_key = F.struct("group", "content_id").alias("group")
        keyed_credits = block_join(person_titles, names, "person_id").select(
            "person_id", match_key
        )
        owners, members = split_by_source(scratch.store(keyed_credits))
        first_candidates = skew_join(
            owners,
            members.groupBy("group").agg(F.min("member").alias("first")),
            "group",
        )
        creators = (
            person_titles.filter(is_creator)
            .select(F.col("person_id").alias("owner"))
            .distinct()
        )
        for match_stats in (
            overlap.compute_union_sizes(*split_by_source(names)).toDF(
                "owner", "namesakes"
            ),
            overlap.compute_union_sizes(owners, members).toDF("owner", "candidates"),
            first_candidates.groupBy("owner").agg(F.min("first").alias("first")),
        ):
            creators = creators.join(match_stats, "owner", "left")
        resolved_id = (
            F.when(F.col("candidates") == 1, F.col("first"))
            .otherwise(F.col("owner"))
            .alias("person_id")
        )
        id_mapping = creators.select(
            F.col("owner").alias("creator_id"), resolved_id, "namesakes", "candidates"
        )
        id_mapping = scratch.store(id_mapping.fillna(0))

        id_aliases = id_mapping.select(
            "person_id", F.explode(F.array("creator_id", "person_id")).alias("credited")
        ).distinct()
        resolved_credits = skew_join(
            person_titles.toDF("credited", "content_id"), id_aliases, "credited"
        )
        title_counts = resolved_credits.groupBy("person_id").agg(
            F.count_distinct("content_id").alias("title_count")
        )
        return checkpoint(
            skew_join(id_mapping, title_counts, "person_id").select(
                *id_mapping.columns, "title_count"
            )
        )
