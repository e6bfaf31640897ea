"""Text, link and date formatting for views and digest cards.

Missing parts of a link or label are rendered as empty text, never as the
word ``null`` and never as a null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base address of repository pages.
REPO_HOST = "https://github.com/"
# Code fence used around commit subjects and release titles in cards.
FENCE = "```"
# Zero-width space: name and value of the spacer fields that pad a card row.
SPACER = "​"


def _text(c) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def first_line(c) -> Column:
    """Text before the first CR or LF; the whole text when there is none."""
    return F.regexp_extract(_text(c), r"^[^\r\n]*", 0)


def strip_backticks(c) -> Column:
    return F.replace(_text(c), F.lit("`"), F.lit(""))


def code_block(c) -> Column:
    """Fenced block: three backticks, LF, the text, LF, three backticks."""
    return F.concat(F.lit(FENCE + "\n"), _text(c), F.lit("\n" + FENCE))


def owner_url(location) -> Column:
    return F.concat(F.lit(REPO_HOST), _text(location))


def repo_url(owner, name) -> Column:
    return F.concat(F.lit(REPO_HOST), _text(owner), F.lit("/"), _text(name))


def release_url(owner, name, release_id) -> Column:
    """Repository URL plus ``/releases/<id>``; a missing id leaves the slash."""
    return F.concat(repo_url(owner, name), F.lit("/releases/"), _text(release_id))


def link(text, url) -> Column:
    """Markdown link with the URL in angle brackets, so it is not previewed."""
    return F.concat(F.lit("["), _text(text), F.lit("](<"), _text(url), F.lit(">)"))


def author_label(author) -> Column:
    return F.concat(F.lit("Author: "), _text(author))


def epoch_tag(ts) -> Column:
    """``<t:SECONDS>`` chat timestamp tag, seconds floored; null for a null time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lit("<t:"), F.unix_seconds(col).cast("string"), F.lit(">"))


def long_date(ts) -> Column:
    """Plain-text date such as ``07 June 2025 16:18``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "dd MMMM yyyy HH:mm")


def sortable_date(ts) -> Column:
    """Universal sortable form ``yyyy-MM-dd HH:mm:ssZ``, in UTC."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss'Z'")


def file_list(files) -> Column:
    """File names joined with ``", "``; null names as empty text."""
    col = F.col(files) if isinstance(files, str) else files
    return F.coalesce(F.array_join(col, ", ", ""), F.lit(""))


def collated(c) -> Column:
    """Sort key under the Unicode root collation: ``a A á b B``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, "UNICODE")
