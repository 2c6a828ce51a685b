"""Detect site templates by counting DOM subtrees per host, and extract page text without that boilerplate."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from starcast.llm.html_text.article import main_text
from starcast.llm.html_text.subtrees import (
    SubtreeFingerprint,
    Template,
    fingerprint_subtrees,
    find_template_elements,
)
from starcast.llm.html_text.tree import parse, extract_text
from starcast.llm.staging import broadcast_if_small, stage, stage_with_metrics
from starcast.llm.texts import per_text, slices
from starcast.workspace import BROADCAST_ROWS

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,255})"

_SUBTREE = pa.struct(dict.fromkeys(SubtreeFingerprint._fields, pa.int64()))
_OUTLINE = pa.struct({"story": pa.int64(), "subtrees": pa.list_(_SUBTREE)})
_EXTRACT = pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})

# When the template join needs a shuffle, each host's pages are salted into buckets of about this size.
_PAGES_PER_LOT = 2_000


@dataclass(frozen=True)
class Recurrence:
    """Thresholds for including a subtree in a host's template. Pages with the same main text count once.

    Attributes:
        min_pages: minimum number of the host's pages that must contain the subtree.
        min_share: minimum fraction of the host's pages that must contain the subtree.
        min_pages_in_article: ``min_pages`` inside an ``<article>``, where several pages may quote the same sentence.
        min_share_in_article: ``min_share`` inside an ``<article>``.
        content_share: a DOM path with at least this fraction of the host's non-recurring text is treated as content
            and never removed.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    content_share: float = 0.1


def count_subtrees(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count pages and subtrees per ``host``, deduplicating pages by main text. Only hashes are shuffled.

    Returns three DataFrames with an ``n_pages`` count: per host (with ``n_rows``), per structure hash ``shape``, and
    per content hash ``wording`` (with ``place`` and ``n_chars``).
    """
    outline = per_text(_build_outlines, _OUTLINE, make_valid_utf8("html"))
    outlines = (
        pages.select(_host_hash(), outline.alias("outline"))
        .where("host IS NOT NULL")
        .select("host", "outline.*")
    )
    unique_pages = outlines.groupBy("host", "story").agg(
        expr("min(subtrees) AS subtrees"), expr("count(*) AS n_rows")
    )
    unique_pages = stage(unique_pages, "page-outlines")
    n_pages = count("*").alias("n_pages")
    shapes = unique_pages.selectExpr(
        "host", "explode(array_distinct(subtrees.shape)) AS shape"
    )
    return (
        unique_pages.groupBy("host").agg(n_pages, F.sum("n_rows").alias("n_rows")),
        shapes.groupBy("host", "shape").agg(n_pages),
        unique_pages.select("host", "story", inline("subtrees"))
        .groupBy("host", "wording")
        .agg(
            expr("count(DISTINCT story) AS n_pages"),
            expr("min(place) AS place"),
            expr("max(n_chars) n_chars"),
        ),
    )


def find_templates(
    pages: DataFrame, recurrence: Recurrence = Recurrence()
) -> DataFrame:
    """Return the ``host`` hash, ``n_rows`` and ``template`` of each host with enough pages.

    Template size is bounded: the subtrees found on half of a host's pages total at most twice its average page size.
    """
    hosts, shapes, wordings = count_subtrees(pages)
    hosts = hosts.where(f"n_pages >= {recurrence.min_pages}").withColumnRenamed(
        "n_pages", "n_host_pages"
    )
    hosts, host_metrics = stage_with_metrics(hosts, "hosts")

    def join_host_stats(df: DataFrame, host_stats: DataFrame = hosts) -> DataFrame:
        return df.join(broadcast_if_small(host_stats, 3 * host_metrics["n"]), "host")

    def meets_threshold(min_pages: int, min_share: float) -> Column:
        return col("n_pages") >= greatest(
            lit(min_pages), min_share * col("n_host_pages")
        )

    is_recurring = meets_threshold(recurrence.min_pages, recurrence.min_share)
    is_constant = meets_threshold(
        recurrence.min_pages_in_article, recurrence.min_share_in_article
    )
    # Keep one row per recurring content hash and aggregate the rest by DOM path.
    wordings = join_host_stats(wordings).withColumns(
        {name: when(is_recurring, col(name)) for name in ("wording", "n_pages")}
    )
    wordings = wordings.groupBy(
        "host", "place", "wording", "n_pages", "n_host_pages"
    ).agg(expr("sum(n_chars) size"))
    wordings = stage(wordings, "wordings")
    path_sizes = wordings.where("wording IS NULL AND size > 0")
    path_sizes = join_host_stats(
        path_sizes,
        stage(path_sizes.groupBy("host").agg(expr("sum(size) AS total")), "host-sizes"),
    )

    template_dfs = Template(
        wordings=wordings.where(is_recurring).select("host", "wording"),
        constant_wordings=wordings.where(is_constant).select("host", "wording"),
        shapes=join_host_stats(shapes).where(is_recurring).select("host", "shape"),
        places=path_sizes.where(
            col("size") >= recurrence.content_share * col("total")
        ).select("host", "place"),
    )
    hash_dfs = [
        df.toDF("host", "hash").withColumn("part", lit(field))
        for field, df in template_dfs._asdict().items()
    ]
    agg_exprs = [
        expr(f"collect_list(hash) FILTER (WHERE part = '{field}') AS {field}")
        for field in Template._fields
    ]
    templates = (
        reduce(DataFrame.union, hash_dfs)
        .groupBy("host")
        .agg(struct(*agg_exprs).alias("template"))
    )
    return join_host_stats(templates).select("host", "n_rows", "template")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, markup_rules: bool = True
) -> DataFrame:
    """Add the main ``text`` and the number of removed blocks, ``n_template_blocks``, to each page (``url``, ``html``).

    ``templates`` defaults to the result of ``find_templates`` on these pages. Templates alone are not enough: hosts
    with few pages have none, and reader comments look like content. ``markup_rules`` therefore also removes elements
    whose tags and names identify them as menus, headers, footers, sidebars, notices, adverts, forms or comments.
    Everything else is kept. The text has one line per block, with character references decoded and whitespace collapsed.

    Every row is returned. Null or empty HTML yields empty text, and HTML of any length or depth is parsed in full.
    Pages without a host have no template. Duplicate rows count once and get the same result. Existing columns with the
    two output names are replaced, and all others are preserved. Empty input yields empty output.
    """

    def extract_page(html: str | None, template: pa.StructScalar) -> tuple[str, int]:
        elements, removed = parse(html or ""), set()
        if template.is_valid:
            removed = find_template_elements(
                elements,
                Template(*(set(field.values.tolist()) for field in template.values())),
            )
        text = (
            main_text(elements, removed)
            if markup_rules
            else extract_text(elements[:1], removed)
        )
        return text, sum(element.parent not in removed for element in removed)

    @arrow_udf(from_arrow_type(_EXTRACT))
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, template_batch in batches:
            template_iter = iter(template_batch)
            for html_slice in slices(html_batch):
                yield pa.array(
                    list(map(extract_page, html_slice.to_pylist(), template_iter)),
                    _EXTRACT,
                )

    templates = find_templates(pages) if templates is None else templates
    joined = _join_templates(
        pages.select(
            struct("*").dropFields(*_EXTRACT.names).alias("row"), _host_hash()
        ),
        templates,
    )
    extracted = joined.select(
        "row", extract(make_valid_utf8("row.html"), "template").alias("extract")
    )
    return extracted.select("row.*", "extract.*")


def _join_templates(rows: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to its ``template``, using a broadcast join if the templates fit and a salted join otherwise."""
    size_expr = " + ".join(f"size(template.{field})" for field in Template._fields)
    templates = templates.withColumn("n_lots", ceil(col("n_rows") / _PAGES_PER_LOT))
    templates, metrics = stage_with_metrics(
        templates,
        "templates",
        n_values=f"nvl(sum({size_expr} + 8), 0)",
        n_large="count_if(n_lots > 1)",
    )
    if metrics["n_values"] <= BROADCAST_ROWS:
        return rows.join(broadcast(templates), "host", "left")
    large_hosts = broadcast_if_small(
        templates.where("n_lots > 1").select("host", "n_lots"), 2 * metrics["n_large"]
    )
    # Pages with a null host never match a template, so they can take any salt.
    salt = expr(
        "if(host IS NULL, hash(row.html), pmod(hash(row.url, row.html), nvl(n_lots, 1))) AS lot"
    )
    salted_templates = templates.selectExpr(
        "host", "explode(sequence(0, n_lots - 1)) AS lot", "template"
    )
    return (
        rows.join(large_hosts, "host", "left")
        .select("row", "host", salt)
        .join(salted_templates, ["host", "lot"], "left")
    )


def _host_hash() -> Column:
    hostname = lower(regexp_extract("url", _HOST, 1))
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _build_outlines(pages: pa.Array) -> pa.Array:
    outlines = []
    for elements in map(parse, pages.to_pylist()):
        main_text_hash = xxh3_64_intdigest(main_text(elements).encode()) >> 1
        outlines.append(
            (main_text_hash, list(map(tuple, fingerprint_subtrees(elements).values())))
        )
    return pa.array(outlines, _OUTLINE)
