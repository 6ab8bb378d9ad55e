"""Metrics and labels derived from a single reading of a video's counters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

# Maps category IDs to the display names used in reports.
CATEGORY_NAMES = {
    1: "Film & Animation",
    2: "Autos & Vehicles",
    10: "Music",
    15: "Pets & Animals",
    17: "Sports",
    19: "Travel & Events",
    20: "Gaming",
    22: "People & Blogs",
    23: "Comedy",
    24: "Entertainment",
    25: "News & Politics",
    26: "Howto & Style",
    27: "Education",
    28: "Science & Technology",
    29: "Nonprofits & Activism",
    43: "Shows",
}
OTHER_CATEGORY = "Other"


def engagement(likes: Column, comments: Column) -> Column:
    """Return likes plus comments. Dislikes do not count as engagement."""
    return likes + comments


def engagement_rate(engagement_count: Column, views: Column) -> Column:
    """Return engagement per view, or 0 if there are no views. The rate is not capped at 1."""
    return when(views > 0, engagement_count / views).otherwise(0.0)


def category_name(
    category_id: Column,
    names: Mapping[int, str] = CATEGORY_NAMES,
    default: str = OTHER_CATEGORY,
) -> Column:
    """Look up a category's name in ``names``, which is embedded in the plan as a map literal to avoid a join."""
    if not names:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(names)), lit(list(names.values())))
    return coalesce(try_element_at(lookup_map, category_id), lit(default))
