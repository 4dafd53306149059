"""Landed web pages: titles from URLs and section lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.text import url_page_title


def page_titles(pages: DataFrame) -> DataFrame:
    """Each page's title: the URL path's last segment with ``_`` as space."""
    return pages.select("page_id", "url", url_page_title("url").alias("title"))


def _strip_tags(c):
    text = F.regexp_replace(c, r"<[^>]*>", " ")
    for entity, char in (("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def page_sections(pages: DataFrame) -> DataFrame:
    """Per page: its title key and ``sections``, an ordered list of
    ``(title, text)`` parsed from the article body.

    A section starts at a bold lead-in paragraph (``<p><b>Heading<br>``) and
    runs to the next one; its text has tags removed and white space folded.
    """
    article = F.coalesce(F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1), F.col("html"))
    parts = F.split(article, "<p><b>")
    chunks = F.filter(parts, lambda _, i: i > 0)
    sections = F.transform(chunks, lambda ch: F.struct(
        _strip_tags(F.substring_index(ch, "<br>", 1)).alias("title"),
        _strip_tags(F.regexp_replace(ch, r"(?s)^.*?<br>", "")).alias("text")))
    return pages.select("page_id", url_page_title("url").alias("page_title"), sections.alias("sections"))


def page_section_lookup(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Answer ``(page_title, section)`` requests from landed pages.

    Returns the page's section titles, the requested section's text and a
    status: ``ok``, ``page_not_found`` or ``section_not_found``. Pages are
    matched by the title derived from their URL; the first page with a
    given title (lowest id) answers.
    """
    sec = page_sections(pages)
    first = sec.groupBy("page_title").agg(F.min_by(F.struct("page_id", "sections"), "page_id").alias("_p"))
    first = first.select("page_title", F.col("_p.page_id").alias("page_id"), F.col("_p.sections").alias("sections"))
    j = requests.join(first, "page_title", "left")
    match = F.filter("sections", lambda s: s["title"] == F.col("section"))
    text = F.try_element_at(match, F.lit(1))["text"]
    status = F.when(F.col("page_id").isNull(), "page_not_found") \
        .when(F.size(match) == 0, "section_not_found").otherwise("ok")
    return j.select("page_title", "section", "page_id",
                    F.transform("sections", lambda s: s["title"]).alias("section_titles"),
                    F.when(status == "ok", text).alias("text"), status.alias("status"))
