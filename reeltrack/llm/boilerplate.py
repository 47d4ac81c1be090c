"""Remove boilerplate lines repeated across a site's pages, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.llm.corpus import with_row_key, workspace
from reeltrack.operators.joins import salted_join, skew_join
from reeltrack.sources.scratch import checkpoint

_BLANKS = " \t\r\v\f"


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate_lines(
    docs: DataFrame, host: str = "source", max_ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Remove from each ``text`` the lines that appear on more than ``max_ratio`` of the pages of its ``host``.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its text. Lines are split
    on line feeds and trimmed for comparison. Blank lines and lines at exactly the ratio are kept. Pages with the
    same host and text count once, so that duplicates of an article don't turn it into boilerplate.

    Returns one row per input row, including duplicates and null ids, with the cleaned ``text``, ``n_lines``,
    ``n_dropped_lines`` and the input ``row`` as a struct, which avoids column name collisions. Null hosts are treated
    as one host. Null text stays null and has no lines, empty text has one line, and long texts are never truncated.
    A page containing only boilerplate becomes empty. Empty input produces empty output.
    """
    pages = with_row_key(docs).withColumn("site", F.xxhash64(F.col("row")[host]))
    with workspace(docs.sparkSession) as scratch:
        lines = scratch.store(_hash_lines(pages))
        boilerplate = scratch.store(
            _find_boilerplate_lines(lines, max_ratio, min_pages)
        )
        matched_lines = salted_join(
            lines, boilerplate, ["site", "line"], weight="pages", spread="key"
        )
        dropped_lines = checkpoint(
            matched_lines.groupBy("key", "site").agg(
                F.collect_set("number").alias("dropped")
            )
        )

    annotated_pages = skew_join(
        pages, dropped_lines, ["key", "site"], "left"
    ).withColumn("lines", F.split("row.text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return annotated_pages.select(
        "row",
        F.when(F.isnull("dropped"), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0))
        .cast("long")
        .alias("n_dropped_lines"),
    )


def _hash_lines(pages: DataFrame) -> DataFrame:
    """Explode pages into one narrow, hashed row per line, with at least one per page. Blank lines get a null hash."""
    numbered_lines = F.posexplode(
        F.split(F.coalesce("row.text", F.lit("")), "\n")
    ).alias("number", "line")
    trimmed = F.btrim("line", F.lit(_BLANKS))
    return pages.select("key", "site", numbered_lines).withColumn(
        "line", F.when(trimmed != "", F.xxhash64(trimmed))
    )


def _find_boilerplate_lines(
    lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Find each site's boilerplate lines.

    Distinct counts are shuffled by page first and then summed, which avoids skew from large sites or common lines.
    """
    page_count = F.count_distinct("key.text_hash")
    site_counts = (
        lines.filter(F.col("number") == 0)
        .groupBy("site")
        .agg(page_count.alias("site_pages"))
    )
    line_counts = (
        lines.filter(F.isnotnull("line"))
        .groupBy("site", "line")
        .agg(page_count.alias("pages"))
    )
    candidates = line_counts.filter(F.col("pages") >= min_pages)
    with_site_counts = salted_join(
        candidates, site_counts, "site", weight="site_pages", spread="line"
    )
    return with_site_counts.filter(
        F.col("pages") / F.col("site_pages") > max_ratio
    ).select("site", "line", "pages")
