"""Text and URL expressions: XML escaping, form encoding, base URLs, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xml_escape(text: Column) -> Column:
    """Escape the four characters XML text needs; ampersand first.

    Apostrophes and all other Unicode stay as UTF-8 (named HTML entities such
    as ``&eacute;`` are not valid XML, so they are never produced).
    """
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def form_encode(text: Column) -> Column:
    """Form-style percent encoding: space as '+', only A-Z a-z 0-9 - _ . kept.

    ``url_encode`` leaves '*' alone, so it is encoded afterwards.
    """
    return F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))


def base_url(home: Column) -> Column:
    """The site's home URL without trailing slashes."""
    return F.regexp_replace(home, r"/+$", "")


def trailing_slash(permalink_structure: Column) -> Column:
    """'/' when the site's URL template ends with a slash, else ''."""
    return F.when(permalink_structure.endswith("/"), F.lit("/")).otherwise(F.lit(""))


def home_host(home: Column) -> Column:
    """Lower-cased host of a home URL ('' when it has no scheme)."""
    return F.lower(F.regexp_extract(home, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def day(ts: Column) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(ts)
