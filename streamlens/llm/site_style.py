"""Main text of web pages, cleaned with a style tree of each site."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.html_pages import page_blocks
from streamlens.operators.joins import join_checked

MIN_PAGES = 8
MIN_IMPORTANCE = 0.2
# Containers that the style tree may remove; elements that hold running text stay.
CONTAINERS = {"div", "section", "table", "ul", "ol", "dl", "fieldset", "details", "figure", "center", "address"}


def host(url_col: str):
    """The lower-case host of a URL; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_nodes(batches):
    """For pages (host, html): each container's path with hashes of its layout, its content and the page's content."""
    for batch in batches:
        rows = []
        for site, html in zip(batch["host"], batch["html"]):
            layout: dict[str, list] = {}
            content: dict[str, list] = {}
            page = []
            for stack, text in page_blocks(html):
                if any(e.furniture for e in stack):
                    continue
                page.append(text)
                for depth, element in enumerate(stack):
                    if element.tag in CONTAINERS and not element.holds_article:
                        child = stack[depth + 1].path if depth + 1 < len(stack) else "#text"
                        inner = layout.setdefault(element.path, [])
                        if not inner or inner[-1] != child:
                            inner.append(child)
                        content.setdefault(element.path, []).append(text)
            whole = "\n".join(page)
            rows += [(site, path, "|".join(layout[path]), "\n".join(content[path]), whole) for path in layout]
        frame = pd.DataFrame(rows, columns=["host", "path", "layout", "content", "page"], dtype=object)
        for column in ("layout", "content", "page"):
            frame[column] = pd.util.hash_array(frame[column].to_numpy(), categorize=False).astype("int64")
        yield frame


def unimportant_paths(pages: DataFrame, min_pages: int = MIN_PAGES,
                      min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """One row per host with the paths of its unimportant containers.

    The pages of a host are merged into one tree. A node that occurs on m pages
    is as important as the larger of two entropies, each over log(m): that of
    its layouts (which children follow one another) and that of its contents.
    Both are near 0 for a branch that looks and reads the same everywhere. With
    fewer than ``min_pages`` pages there is no evidence and the node stays.
    Copies of a page count once, since they say nothing about what pages share.
    """
    nodes = pages.mapInPandas(style_nodes, "host string, path string, layout long, content long, page long")
    counts = nodes.distinct().groupBy("host", "path", "layout", "content").count()

    def entropy(by: str) -> DataFrame:
        share = counts.groupBy("host", "path", by).agg(F.sum("count").alias("n"))
        return share.groupBy("host", "path").agg(
            F.sum("n").alias("pages"),
            (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias(f"{by}_entropy"))

    tree = entropy("layout").join(entropy("content").drop("pages"), ["host", "path"])
    importance = F.greatest("layout_entropy", "content_entropy") / F.log("pages")
    return (tree.where((F.col("pages") >= min_pages) & (importance < min_importance))
            .groupBy("host").agg(F.collect_set("path").alias("removed")))


def main_text(html: str | None, removed=()) -> str:
    """The blocks of the page's articles, or of the whole page without one, less furniture and removed paths."""
    kept, articles = [], []
    for stack, text in page_blocks(html):
        if not any(e.furniture or (e.path in removed and not e.holds_article) for e in stack):
            kept.append(text)
            if any(e.main for e in stack):
                articles.append(text)
    return "\n".join(articles or kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """One row per page: id, url and the main text, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments go by their element or name; unnamed containers go when the
    site's style tree shows them to be the same on its pages, unless they hold an
    article. Null or empty
    pages have an empty text. Pages without a host form one site. Repeated rows
    are extracted alike; an empty table gives no rows; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host(url_col).alias("host"),
                        F.col(html_col).alias("html"))
    removed = unimportant_paths(rows.select("host", "html"), min_pages, min_importance)

    @F.pandas_udf("string")
    def text(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, () if p is None else set(p)) for h, p in zip(html, paths)], dtype=object)

    return join_checked(rows, removed, "host", "left", max_rows=20_000, materialize=True).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text("html", "removed").alias("text"))
