"""Extract a URL's host and path. Both are empty if the URL is null or has no `://`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.llm.corpus import ascii_lower, text_or_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url_col: str = "url") -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return ascii_lower(
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2)
