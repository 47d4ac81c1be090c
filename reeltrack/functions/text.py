"""String expressions for building keys and URLs and normalising names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def build_image_url(prefix: str, path: Column) -> Column:
    """Build an image URL; null if the path is null or empty. The prefix selects the image size."""
    return F.when(has_text(path), F.concat(F.lit(prefix), path))


def _zero_pad(number: Column) -> Column:
    """Zero-pad to two digits without truncating, so the keys of episodes 100 and 10 don't collide."""
    digits = number.cast("string")
    return F.when(number.between(0, 9), F.concat(F.lit("0"), digits)).otherwise(digits)


def season_key(content_id: Column, season_number: Column) -> Column:
    """Build a season key, e.g. 'ct1_S07'; null if the season number is null."""
    return F.concat(content_id, F.lit("_S"), _zero_pad(season_number))


def episode_key(
    content_id: Column, season_number: Column, episode_number: Column
) -> Column:
    """Build an episode key, e.g. 'ct1_S07_E100'; null if either number is null."""
    return F.concat(
        season_key(content_id, season_number), F.lit("_E"), _zero_pad(episode_number)
    )


def capitalise_words(text: Column) -> Column:
    """Title-case each sequence of letters, e.g. 'co-producer' becomes 'Co-Producer'."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def concat_ordered(text: Column, *order_by: Column) -> Column:
    """Aggregate values into a comma-separated string, sorted by ``order_by`` and then by value."""
    if not order_by:
        return F.array_join(F.sort_array(F.collect_list(text)), ", ")
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))["text"],
        ", ",
    )
