"""Remove lines repeated across many pages of a site, using only built-in Spark functions.

Frequency is computed per site, so a line that is a footer on one host is kept on another host that
quotes it once. Only line hashes are shuffled for counting.
"""

import json
from html.entities import entitydefs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import packed, text_or_empty, unpack_rows
from earshot.llm.urls import url_host
from earshot.operators.lookup import Lookup, attach

# Each site's boilerplate is split into this many hash buckets to keep membership checks fast.
_NUM_HASH_BUCKETS = 256

# Non-rendered markup, inline tags that do not break a line, and all other tags.
_INVISIBLE_MARKUP_PATTERN = r"!--.*?(?:-->|\z)|(script|style|title)\b.*?(?:</\1\s*>|\z)"
_INLINE_TAG_PATTERN = r"/?(?:a|abbr|b|cite|code|em|font|i|mark|q|s|small|span|strong|su[bp]|time|u)\b[^<>]*+>"
_BLOCK_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
_HTML_ENTITY_PATTERN = (
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z][a-zA-Z0-9]{1,7});"
)


def drop_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.1,
    min_pages: int = 3,
    site: Column | None = None,
) -> DataFrame:
    """Remove per-site boilerplate lines from `text`, and add `n_lines` and `n_dropped`.

    A line is boilerplate if it occurs on more than `max_ratio` of the site's pages and on at least
    `min_pages` pages, which protects small sites. `site` defaults to the host of `url`. Lines are
    split on line feeds and trimmed for comparison. Blank lines are kept, and retained lines are not
    modified.

    Null text counts as a page with no lines and is returned as an empty string. Pages with a null or
    empty site keep all their lines. All input rows are counted and returned, including duplicates,
    and input columns are preserved unless overwritten. Texts are never truncated, and empty input
    gives an empty result.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, not {max_ratio}")
    site = F.nullif((url_host() if site is None else site).cast("string"), F.lit(""))
    lines = F.when(text_or_empty() != "", F.split("text", "\n")).otherwise(F.array())
    packed_df = packed(pages, site=site, lines=lines)

    def should_keep(line: Column) -> Column:
        bucket = F.try_element_at(
            "boilerplate", F.pmod(_line_hash(line), _NUM_HASH_BUCKETS)
        )
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    boilerplate_lookup = _find_boilerplate_lines(
        packed_df.filter(F.isnotnull("site")), max_ratio, min_pages
    )
    packed_df = attach(packed_df, boilerplate_lookup, spread_by=["lines"])
    return unpack_rows(
        packed_df.withColumn("kept", F.filter("lines", should_keep)),
        text=F.array_join("kept", "\n"),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=(F.size("lines") - F.size("kept")).cast("bigint"),
    )


def extract_visible_lines(html: Column) -> Column:
    """Return all visible text of a page, including menus and footers, with one line per block."""
    stripped_html = F.regexp_replace(
        html, f"(?is)<(?:{_INVISIBLE_MARKUP_PATTERN}|{_INLINE_TAG_PATTERN})", ""
    )
    blocks = F.transform(F.split(stripped_html, _BLOCK_TAG_PATTERN), _trim_line)
    return _decode_html_entities(F.array_join(F.array_remove(blocks, ""), "\n"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> Lookup:
    """Return a lookup from each site to its bucketed boilerplate line hashes.

    A site has at most 1 / `max_ratio` times as many of these as its average page has lines.
    """
    page_counts = Lookup.of(
        pages_df.groupBy("site").agg(F.count("*").alias("pages")), "site"
    )
    line_hashes = F.array_distinct(F.transform("lines", _line_hash))
    repeated_lines_df = (
        pages_df.select("site", F.explode(line_hashes).alias("line"))
        .filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("site", "line")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    buckets_df = (
        attach(repeated_lines_df, page_counts, spread_by=["line"], source=pages_df)
        .filter(F.col("count") / F.col("pages") > max_ratio)
        .groupBy("site", F.pmod("line", _NUM_HASH_BUCKETS).alias("shelf"))
        .agg(F.collect_list("line").alias("lines"))
    )
    hashes_by_bucket = F.map_from_entries(F.collect_list(F.struct("shelf", "lines")))
    return Lookup.of(
        buckets_df.groupBy("site").agg(hashes_by_bucket.alias("boilerplate")), "site"
    )


def _decode_html_entities(text: Column) -> Column:
    """Decode numeric character references and HTML 4 named entities, leaving others unchanged."""
    entity_map = F.from_json(
        F.lit(json.dumps(entitydefs | {"apos": "'"})), "map<string, string>"
    )

    def decode_leading_entity(segment: Column) -> Column:
        name = F.btrim(
            F.regexp_substr(segment, F.lit(f"^{_HTML_ENTITY_PATTERN}")), F.lit("&;")
        )
        code_point = (
            F.when(
                F.lower(name).startswith("#x"), F.conv(F.substring(name, 3, 6), 16, 10)
            )
            .when(name.startswith("#"), F.substring(name, 2, 7))
            .cast("int")
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        numeric_char = F.when(
            is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        decoded_char = F.coalesce(numeric_char, F.try_element_at(entity_map, name))
        return F.coalesce(
            F.concat(decoded_char, F.substr(segment, F.length(name) + 3)), segment
        )

    return F.array_join(
        F.transform(
            F.split(text, f"(?={_HTML_ENTITY_PATTERN})"), decode_leading_entity
        ),
        "",
    )
