"""URL filters with dated lists: every capture is judged by the entries that
were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def url_host(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def url_keys(url: Column) -> Column:
    """What a list may name a URL by: its host, every parent domain, and its
    host with each leading part of the path."""
    labels, path = F.split(url_host(url), r"\."), F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    parts = F.array_remove(F.split(path, "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.transform(parts, lambda _, i: F.concat_ws("/", url_host(url), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.array_distinct(F.concat(domains, folders))


def list_key(key: Column) -> Column:
    """A list entry as ``url_keys`` writes it: the host in lower case, a path as
    it is."""
    return F.concat(F.lower(F.substring_index(key, "/", 1)), F.regexp_extract(key, r"^[^/]*(/.*?)?/?$", 1))


def validity_periods(entries: DataFrame) -> DataFrame:
    """Turn dated entries ``(key, category, action, at)`` into the periods
    ``(key, category, since, until)`` in which a key was listed.

    An ``add`` holds until the next entry for the same key and category, and
    without end if there is none. Of entries at the same moment a ``remove`` is
    the last. Hosts are the same in any case, paths are not. Entries without a
    key or time are ignored."""
    history = Window.partitionBy("key", "category").orderBy("at", "action")
    return (entries.where("key is not null and at is not null").withColumn("key", list_key(F.col("key")))
            .withColumn("until", F.lead("at").over(history))
            .where("action = 'add' and (until is null or until > at)")
            .select("key", "category", F.col("at").alias("since"), "until"))


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: ``(id_col, host, categories, blocked)``.

    ``categories`` are those under which the URL, a folder above it, its host or
    a parent domain was listed at the time of the fetch, sorted. A null or
    unreadable URL or a null time matches nothing. Captures that share an id
    share their categories. Other columns are not read."""
    seen = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("time"))
    active = (seen.select("id", "time", F.explode(url_keys(F.col("url"))).alias("key"))
              .join(validity_periods(entries), "key")
              .where("time >= since and (until is null or time < until)")
              .groupBy("id").agg(F.sort_array(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories")))
    return (seen.join(active, "id", "left")
            .select(F.col("id").alias(id_col), url_host(F.col("url")).alias("host"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.col("categories").isNotNull().alias("blocked")))
