"""Parsing of the free-text platform field of a play."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def platform_os(platform: Column | str = "platform") -> Column:
    """Extract the operating system as the lowercased first word, or null if the text is blank.

    Any Unicode whitespace ends the word. `webplayer` is normalized to `web_player`.
    """
    first_word = F.lower(F.regexp_substr(platform, F.lit(r"(?U)\S+")))
    return F.replace(first_word, F.lit("webplayer"), F.lit("web_player"))
