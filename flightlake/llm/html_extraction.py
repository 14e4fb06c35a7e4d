"""Extract the main text of web pages using wrapper induction over pages from the same host."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from flightlake.llm.documents import wrap_with_key, or_empty, settled
from flightlake.llm.wrappers import extract_main_texts
from flightlake.operators.joins import lookup

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_CONTAINER_PATTERN = r"(?i)<(?:article|div|main|section|table|td)(?=[\s/>])[^<>]*"
_CONTAINER_TAG_PATTERN = "<([a-z]+)"
_CONTAINER_NAME_PATTERN = r"""\s(?:class|id|role)\s*=\s*["']?\s*([a-z][a-z_-]*)"""
# Maximum size of a layout split as a fraction of a cohort, since several splits may share a cohort.
_PART = 0.5


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, cohort_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments. Character references are decoded, and blocks are joined by one space.

    Each host's pages are partitioned into cohorts averaging at most ``cohort_pages`` pages and
    ``cohort_bytes`` bytes. Pages with the same layout stay together regardless of host size, unless
    they exceed half a cohort. Each cohort induces a wrapper from all of its pages, so large hosts
    are spread across tasks and each page is parsed once.

    Null, empty and boilerplate-only pages produce an empty string. Pages whose URL has no host are
    processed individually. Null ids and duplicate rows are preserved. Other columns are dropped.
    """
    keyed_pages = wrap_with_key(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        "key",
        col("row.page_id").cast("long").alias("page_id"),
        col("row.url").cast("string").alias("url"),
        make_valid_utf8(or_empty("row.html")).alias("html"),
        host_of("row.url").alias("host"),
    )
    keyed_pages = keyed_pages.withColumn(
        "layout", xxhash64("host", _layout_signature("html"))
    )
    required_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    layouts = settled(
        keyed_pages.groupBy("host", "layout").agg(required_cohorts.alias("needed"))
    )
    cohorts_per_host = layouts.groupBy("host").agg(
        ceil(F.sum("needed")).alias("cohorts")
    )
    splits_per_layout = layouts.select(
        "layout", ceil(col("needed") / _PART).alias("parts")
    )
    num_cohorts = coalesce("cohorts", lit(1))
    salt = pmod(xxhash64("key"), least(coalesce("parts", lit(1)), num_cohorts))
    # Layouts share the host's cohorts, so rare variants are still grouped with the common layout.
    cohort_id = (pmod("layout", num_cohorts) + salt) % num_cohorts
    return (
        lookup(keyed_pages, settled(cohorts_per_host.filter("cohorts > 1")), "host")
        .transform(lookup, splits_per_layout.filter("parts > 1"), "layout")
        .withColumn("cohort", when(col("host") == "", col("key")).otherwise(cohort_id))
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort_text, "page_id long, url string, text string")
    )


def host_of(url: Column | str) -> Column:
    """Extract the lowercase host without user info or port, or an empty string if there is none."""
    return lower(regexp_extract(or_empty(url), _HOST_PATTERN, 1))


def _layout_signature(html_column: str) -> Column:
    """Return a page's sorted, distinct container signatures (tag and first class, id or role)."""

    def get_container_signature(container: Column) -> Column:
        tag, name = (
            regexp_extract(lower(container), pattern, 1)
            for pattern in (_CONTAINER_TAG_PATTERN, _CONTAINER_NAME_PATTERN)
        )
        return concat_ws(".", tag, name)

    containers = array_distinct(
        regexp_extract_all(html_column, lit(_CONTAINER_PATTERN), 0)
    )
    return sort_array(array_distinct(transform(containers, get_container_signature)))


def _extract_cohort_text(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by("key")
    texts = pa.array(extract_main_texts(cohort["html"].to_pylist()), pa.string())
    return cohort.select(["page_id", "url"]).append_column("text", texts)
