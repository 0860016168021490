"""Extract main text from web pages by per-host template inference (Arasu and Garcia-Molina 2003).

A token is an element or text block identified by its role, i.e. its DOM path. Tokens generated by
the same part of a template occur equally often on every page of the host: they share an occurrence
vector and form an equivalence class. Valid classes are nested to build the template. The remaining
gaps are slots, and the slot with the most body text across the host is taken as the article.

Templates are inferred with Spark aggregates that support partial aggregation, so hosts of any size
are handled. Python code processes only one page at a time.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import valid_utf8_text, packed, make_text_udf, unpack_rows
from earshot.llm.markup import ROOT_ROLE, parse_html
from earshot.llm.slots import (
    TOKEN_FIELDS,
    Token,
    extract_main_text,
    build_template_tree,
    extract_page_tokens,
)
from earshot.llm.urls import url_host
from earshot.operators.lookup import Lookup, attach
from earshot.storage.workspace import stage


def extract_text(pages: DataFrame, templates: Lookup | None = None) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, one per line.

    HTML entities are decoded and whitespace within a block is collapsed. The output excludes static
    template text, all slots except the main one, and anything marked up as a menu, header, footer,
    sidebar, notice, advert, form or comment.

    `templates` are inferred from `pages` by default. Pages with no host, or no template for their
    host, fall back to their own structure. Null or empty `html` gives empty text. All input rows are
    returned, including duplicates, and input columns are preserved except an existing `text`. Empty
    input gives an empty result. Pages are never truncated, and ties on slot weight go to the first
    slot.
    """
    packed_df = packed(pages, host=url_host())
    packed_df = attach(
        packed_df,
        templates or infer_templates(pages),
        spread_by=["row.url", "row.html"],
    )
    extract_udf = F.arrow_udf(_extract_main_texts, "string")
    return unpack_rows(
        packed_df, text=extract_udf(valid_utf8_text("row.html"), "template")
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> Lookup:
    """Return a lookup from `host` to `template`, a JSON array of the tokens in its valid classes.

    A class must occur on at least `min_pages` pages and at least `min_share` of the host's pages.
    This bounds a template to 1 / `min_share` times the token count of an average page.
    """
    tokenize_udf = make_text_udf(
        lambda html: extract_page_tokens(parse_html(html)),
        f"array<struct<{TOKEN_FIELDS}>>",
    )
    occurrences_df = stage(
        pages.filter(url_host() != "")
        .select(
            url_host().alias("host"),
            F.xxhash64("url", "html").alias("page"),
            F.posexplode(tokenize_udf(valid_utf8_text("html"))).alias("place", "found"),
        )
        .select("host", "page", "place", "found.*")
    )
    tokens_df = _find_frequent_tokens(occurrences_df, min_pages, min_share)
    valid_df = tokens_df.join(
        _filter_ordered_classes(occurrences_df, tokens_df),
        ["host", "vector"],
        "left_semi",
    )
    valid_df = valid_df.join(
        _filter_nested_classes(tokens_df), ["host", "vector"], "left_semi"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct(*Token._fields)))
    template_json = F.to_json(sorted_tokens, {"ignoreNullFields": "false"})
    return Lookup.of(
        valid_df.groupBy("host").agg(template_json.alias("template")), "host"
    )


def _find_frequent_tokens(
    occurrences_df: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return frequent tokens with their mean statistics and a hash-sum fingerprint, `vector`."""
    token_stats_df = stage(
        occurrences_df.groupBy("host", "token", "parent", "tag")
        .agg(
            F.sum(F.xxhash64("page", "occurrences").cast("decimal(20)")).alias(
                "vector"
            ),
            F.count("*").alias("support"),
            *[
                F.avg(name).alias(name)
                for name in ("occurrences", "chars", "link_chars")
            ],
        )
        .filter(F.col("support") >= min_pages)
    )
    page_counts_df = token_stats_df.filter(F.col("token") == ROOT_ROLE).selectExpr(
        "host", "support AS pages"
    )
    page_share = F.col("support") / F.col("pages")
    return stage(
        attach(token_stats_df, Lookup.of(page_counts_df, "host"), spread_by=["token"])
        .filter(page_share >= min_share)
        .withColumns(
            {name: F.col(name) * page_share for name in ("chars", "link_chars")}
        )
    )


def _filter_ordered_classes(
    occurrences_df: DataFrame, tokens_df: DataFrame
) -> DataFrame:
    """Return the classes whose tokens appear in the same order on a majority of their pages."""
    class_lookup = Lookup.of(
        tokens_df.select("host", "token", "vector"), "host", "token"
    )
    ordered_tokens = F.sort_array(F.collect_set(F.struct("place", "token")))["token"]
    return (
        attach(
            occurrences_df.select("host", "token", "page", "place"),
            class_lookup,
            spread_by=["page"],
        )
        .filter(F.isnotnull("vector"))
        .groupBy("host", "vector", "page")
        .agg(F.xxhash64(ordered_tokens).alias("order"))
        .groupBy("host", "vector", "order")
        .count()
        .groupBy("host", "vector")
        .agg((2 * F.max("count") > F.sum("count")).alias("is_ordered"))
        .filter("is_ordered")
    )


def _filter_nested_classes(tokens_df: DataFrame) -> DataFrame:
    """Return the root class and the classes that contain markup and have exactly one parent class.

    This excludes paragraphs shared by duplicates of an article.
    """
    parents_df = tokens_df.selectExpr("host", "token AS parent", "vector AS around")
    parent_class = F.when(F.col("around") != F.col("vector"), F.col("around"))
    is_root = F.bool_or(F.col("token") == ROOT_ROLE)
    is_nested = (F.count("tag") > 0) & (F.min(parent_class) == F.max(parent_class))
    return (
        tokens_df.join(parents_df, ["host", "parent"], "left")
        .groupBy("host", "vector")
        .agg((is_root | is_nested).alias("is_valid"))
        .filter("is_valid")
    )


def _extract_main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    encoded_templates = templates.fill_null("[]").dictionary_encode()
    template_trees = [
        build_template_tree(Token(**fields) for fields in json.loads(template))
        for template in encoded_templates.dictionary.to_pylist()
    ]
    texts = [
        extract_main_text(parse_html(html.as_py()), template_trees[index])
        for html, index in zip(pages, encoded_templates.indices.to_pylist())
    ]
    return pa.array(texts, pa.string())
