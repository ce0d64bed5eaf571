"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Every page contributes to its host's wrapper. Aggregation runs in three stages so that no single
task processes all of a very large host: pages with the same structure are combined map-side,
structures are aligned within salted groups, and the partial wrappers are aligned last. Structures
and groups are processed in sorted order, so the result does not depend on input partitioning.

Labels that occur on few of a host's pages, such as heading ids, would grow its wrapper with every
page. To avoid this, labels are counted first and rare ones are generalised to forms like ``h2.*``.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.articles import extract_article_text
from tallyard.llm.frames import (
    nest_columns,
    flat_map_texts,
    make_text_udf,
    rows_of,
    unnest_columns,
    to_utf8_bytes,
)
from tallyard.llm.markup import extract_labels, parse_page
from tallyard.llm.wrappers import expression_of, from_json, generalise
from tallyard.operators.skew import Lookup
from tallyard.workspace import checkpoint_df

# A label is rare if it occurs on less than this fraction of its host's pages and the host has more
# than this many labels that are at least as frequent. This lets small site sections keep their labels.
_COMMON_SHARE, _COMMON_LABELS = 0.02, 500
# Sentinel label emitted once per page, so its count is the host's total page count.
_ALL_PAGES_LABEL = ""
NUM_SALTS = 256


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``host``, with its ``wrapper`` as JSON and as a readable ``expression``."""
    host_pages_df = pages.select(
        to_utf8_bytes(html_col).alias("html"), _extract_host(url_col)
    ).filter(F.col("host") != "")
    with_labels_df = (
        Lookup(_find_common_labels(host_pages_df), ["host"])
        .attach(host_pages_df)
        .select("html", "host", "common")
    )
    structures_df = flat_map_texts(
        with_labels_df,
        _combine_by_structure,
        "host string, shape bigint, wrapper string",
    )
    salted_df = structures_df.withColumn("salt", F.col("shape") % NUM_SALTS)
    partial_wrappers_df = _align_by_key(salted_df, ["host", "salt"], "shape")
    return _align_by_key(partial_wrappers_df, ["host"], "salt")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's article as ``text``, inferring ``wrappers`` from the pages if not provided.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. The headline is part of the article, and ``<br>`` ends a block.

    Null or empty HTML, or a page without an article, produces empty text. A page with a null URL or
    an unknown host is processed without a wrapper. Duplicate rows each get a result, and an existing
    ``text`` column is replaced. Pages are never truncated, and empty input returns no rows.
    """
    wrappers = (
        infer_wrappers(pages, url_col, html_col) if wrappers is None else wrappers
    )
    nested_df = nest_columns(pages, html_col, _extract_host(url_col))
    joined_df = Lookup(wrappers.select("host", "wrapper"), ["host"]).attach(
        nested_df, "left"
    )
    return unnest_columns(
        joined_df, make_text_udf(_extract_batch, "text string")("text", "wrapper")
    )


def _extract_host(url_col: str) -> Column:
    host = F.regexp_extract(url_col, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(host, F.lit(""))).alias("host")


def _parse_root(html):
    return parse_page(html.decode(errors="replace")).root


def _find_common_labels(host_pages_df):
    """Return one row per ``host``, with its ``common`` labels as a space-separated string."""
    partial_counts_df = flat_map_texts(
        host_pages_df, _count_labels, "host string, label string, pages bigint"
    )
    counts_df = checkpoint_df(
        partial_counts_df.groupBy("host", "label").agg(F.sum("pages").alias("pages"))
    )
    frequency_window = Window.partitionBy("host").orderBy(F.desc("pages"))
    is_frequent = F.col("pages") >= _COMMON_SHARE * F.max("pages").over(
        frequency_window
    )
    is_top_ranked = F.sum("count").over(frequency_window) <= _COMMON_LABELS
    histogram_df = (
        counts_df.groupBy("host", "pages")
        .count()
        .withColumn("kept", is_frequent | is_top_ranked)
    )
    thresholds_df = (
        histogram_df.filter("kept").groupBy("host").agg(F.min("pages").alias("least"))
    )
    common_df = (
        Lookup(thresholds_df, ["host"]).attach(counts_df).filter("pages >= least")
    )
    return common_df.groupBy("host").agg(
        F.array_join(F.collect_list("label"), " ").alias("common")
    )


def _count_labels(htmls, hosts):
    counts = Counter(
        (host, label)
        for html, host in zip(htmls, hosts)
        for label in (_ALL_PAGES_LABEL, *extract_labels(html.decode(errors="replace")))
    )
    return {
        "host": [host for host, _ in counts],
        "label": [label for _, label in counts],
        "pages": list(counts.values()),
    }


def _combine_by_structure(htmls, hosts, commons):
    combined = {}
    label_sets = {common: set(common.split(" ")) for common in set(commons)}
    for html, host, common in zip(htmls, hosts, commons):
        root = _parse_root(html)
        known_labels = label_sets[common]
        for element in root.descendants():
            if element.label not in known_labels:
                element.label = element.general_label
        expression = expression_of(root)
        if expression.parts:
            key = host, xxhash.xxh3_64_intdigest(str(expression).encode()) >> 1
            combined[key] = (
                generalise(combined[key], expression) if key in combined else expression
            )
    return {
        "host": [host for host, _ in combined],
        "shape": [structure_hash for _, structure_hash in combined],
        "wrapper": [expression.to_json() for expression in combined.values()],
    }


def _align_by_key(expressions_df, key_cols, order_col):
    """Align each key's expressions incrementally, keeping only the running result in memory."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(rows_of(batches), lambda row: row[:-2]):
            groups = groupby(rows, lambda row: row[-2])
            group_wrappers = (
                reduce(generalise, (from_json(row[-1]) for row in group))
                for _, group in groups
            )
            wrapper = reduce(generalise, group_wrappers)
            row = dict(
                zip(key_cols, key), wrapper=wrapper.to_json(), expression=str(wrapper)
            )
            yield pa.RecordBatch.from_pylist([row])

    schema = f"{expressions_df.select(*key_cols).schema.toDDL()}, wrapper string, expression string"
    return (
        expressions_df.select(*key_cols, order_col, "wrapper")
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, order_col)
        .mapInArrow(align_partition, schema)
    )


def _extract_batch(htmls, wrappers):
    parsed = {
        wrapper_json: wrapper_json and from_json(wrapper_json)
        for wrapper_json in set(wrappers)
    }
    return {
        "text": [
            _extract_article(_parse_root(html), parsed[w])
            for html, w in zip(htmls, wrappers)
        ]
    }


def _extract_article(root, wrapper):
    """Generalise the page's rare labels, then extract its article text.

    A wrapper contains all of its host's common labels and no rare ones, so any label missing from
    its vocabulary is rare.
    """
    known_labels = wrapper.vocabulary if wrapper else ()
    for element in root.descendants():
        if element.label not in known_labels and element.general_label in known_labels:
            element.label = element.general_label
    return extract_article_text(root, wrapper)
