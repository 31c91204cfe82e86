"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed, the hashes are counted per host, and subtrees that recur on many
of a host's pages are removed. This detects menus, notices and footers regardless of their names.
Boilerplate that varies between pages, such as reader comments, is identified by its markup.
"""

from collections.abc import Iterator, Mapping, Set
from enum import IntEnum
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
)
from xxhash import xxh64_intdigest

from railspark.llm.html_tree import Element, Page, parse
from railspark.llm.page_parts import BlockLabels
from railspark.llm.workers import map_rows
from railspark.plans.checkpoints import pin
from railspark.plans.joins import look_up

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


class SubtreeKind(IntEnum):
    """How likely a subtree is to be content, which determines its removal threshold."""

    LAYOUT = 0
    PROSE = 1
    ARTICLE = 2


# Per kind, the minimum number and fraction of a host's pages that a subtree must appear on.
Thresholds = Mapping[SubtreeKind, tuple[int, float]]
THRESHOLDS: Thresholds = {
    SubtreeKind.LAYOUT: (3, 0.1),
    SubtreeKind.PROSE: (3, 0.6),
    SubtreeKind.ARTICLE: (10, 0.9),
}
KIND_BITS = 2


def extract_main_text(
    pages: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML produces empty text. Pages whose URL is null
    or has no host have no template. Pages are never truncated. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    pages_with_host = _with_hosts(pages)
    templates = pin(find_templates(pages, thresholds))

    def extract(
        page_id: int, url: str, html: str, template: list[int] | None
    ) -> list[tuple]:
        return [
            (page_id, url, extract_page_text(parse(html), frozenset(template or ())))
        ]

    pages_with_template = look_up(
        pages_with_host, templates, ["host"], spread_by=["page_id", "url"]
    )
    return map_rows(
        pages_with_template.select("page_id", "url", "html", "template"),
        extract,
        "page_id long, url string, text string",
    )


def find_templates(pages: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return each `host` with its `template`: the hashes of the subtrees that recur on its pages.

    Pages are deduplicated by article, so a widely copied article is not mistaken for a template.
    A subtree must appear on a fixed fraction of the pages, so regardless of host size, a template
    is bounded by the average number of subtrees per page divided by that fraction.
    """

    def fingerprint_page(host: str, html: str) -> list[tuple]:
        page = parse(html)
        labels = BlockLabels(page)
        article_hash = xxh64_intdigest(_join_block_text(page, labels.content)) >> 1
        return [
            (
                host,
                article_hash,
                sorted({key for key, _ in _iter_keyed_subtrees(page, labels)}),
            )
        ]

    pages_with_host = (
        _with_hosts(pages).filter(isnotnull("host")).select("host", "html")
    )
    fingerprints = map_rows(
        pages_with_host,
        fingerprint_page,
        "host string, article long, subtrees array<long>",
    )
    distinct_pages = pin(
        fingerprints.groupBy("host", "article").agg(F.min("subtrees").alias("subtrees"))
    )
    host_page_counts = pin(
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )

    kind = col("subtree") % (1 << KIND_BITS)
    min_pages, min_fraction = (
        lit(list(values))[kind] for values in zip(*map(thresholds.get, SubtreeKind))
    )
    recurring_subtrees = pin(
        distinct_pages.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        look_up(recurring_subtrees, host_page_counts, ["host"], spread_by=["subtree"])
        .filter(col("pages") >= min_fraction * col("host_pages"))
        .groupBy("host")
        .agg(collect_list("subtree").alias("template"))
    )


def extract_page_text(page: Page, template: Set[int] = frozenset()) -> str:
    """Return a page's article text after removing the subtrees in its host's template."""
    labels = BlockLabels(page)
    template_mask = labels.covered_by(
        e for key, e in _iter_keyed_subtrees(page, labels) if key in template
    )
    keep_mask = [
        is_content and not is_template
        for is_content, is_template in zip(labels.content, template_mask)
    ]
    return _join_block_text(page, keep_mask)


def _join_block_text(page: Page, keep_mask: list[bool]) -> str:
    return "\n".join(block.text for block in compress(page.blocks, keep_mask))


def _iter_keyed_subtrees(
    page: Page, labels: BlockLabels
) -> Iterator[tuple[int, Element]]:
    """Yield (key, element) for each element that contains text.

    The 63-bit key packs the subtree hash into the high bits and its `SubtreeKind` into the low bits.
    """
    for element in page.elements[1:]:
        if element.first == element.last:
            continue
        in_article = labels.in_article[element.first]
        if in_article or (
            labels.holds_title(element) and labels.holds_most_text(element)
        ):
            kind = SubtreeKind.ARTICLE
        elif labels.holds_title(element) or labels.holds_most_text(element):
            kind = SubtreeKind.PROSE
        else:
            kind = SubtreeKind.LAYOUT if element.has_children else SubtreeKind.PROSE
        yield element.digest >> (KIND_BITS + 1) << KIND_BITS | kind, element


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long"),
        url,
        _extract_host(url).alias("host"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
    )


def _extract_host(url: Column) -> Column:
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))
