"""SURT-style URL keys that sort the pages of a domain and its subdomains together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any string. The capture groups exclude the scheme, user info, "www.", default ports and fragment.
_URL = (
    r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\d*\.)?"
    r"(?<host>[^/?#:]*+)(?::(?:80|443)\b)?(?<port>[^/?#]*+)/?(?<path>[^?#]*+)\??(?<query>[^#]*+)"
)


def url_key(url: Column) -> Column:
    """``https://www.News.example.com/a?z=1&b=2#top`` becomes ``com,example,news)/a?b=2&z=1``.

    Every text has a key, and null has that of the empty one. No key holds spaces or control characters.
    """
    normalized_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(
        F.reverse(F.array_remove(F.split(host, r"\."), "")), ","
    )
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    return F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )
