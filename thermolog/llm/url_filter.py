"""Judging page addresses by host and path rules and by a list of addresses.

A list can be far larger than memory. A blocked Bloom filter of its canonical
addresses, of fixed size, passes every listed page and few others; an exact join
of those with the list then removes the false hits. Pages that the filter holds
back are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blocks of 512 bits: at most 8 MB go to every task, whatever the length of the list.
MOST_BLOCKS = 1 << 17
ADDRESSES_PER_BLOCK = 32
PROBES = 6


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for addresses of the same page; null for a null address and for one without a host.

    Leaves out the scheme, a leading ``www.`` or ``m.``, the fragment, tracking
    parameters (``utm_*`` and ``ref``) and slashes at the end; sorts the others.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[^=]*|ref)(=|$)")))
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(F.size(kept) > 0, F.lit("?")).otherwise(""),
                                            F.array_join(kept, "&")))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule (host, path, verdict) that fits, else null.

    A rule fits its host and all subdomains where the path starts with its path.
    """
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def bloom_filter(addresses: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the one column of ``addresses``: eight 64-bit words to a block.

    It has a block for every 32 addresses, and ``MOST_BLOCKS`` at most; a longer
    list only lets more false hits through to the join.
    """
    key = F.xxhash64(addresses.columns[0])
    wanted = addresses.count() // ADDRESSES_PER_BLOCK + 1
    blocks = min(MOST_BLOCKS, 1 << int(wanted - 1).bit_length())
    places = addresses.select(F.pmod(key, F.lit(blocks)).cast("int").alias("block"),
                              F.explode(F.array(*[_place(key, k) for k in range(PROBES)])).alias("place"))
    words = (places.groupBy("block", F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))).toArrow()
    bits = np.zeros((blocks, 8), np.int64)
    bits[words["block"].to_numpy(), words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _place(key: Column, probe: int) -> Column:
    """The bit of its block, 0 to 511, that a key's probe looks at."""
    return F.shiftrightunsigned(key, 10 + 9 * probe).bitwiseAND(511).cast("int")


def possibly_listed(address: Column, bits: np.ndarray) -> Column:
    """False only for addresses that were certainly not put into the filter."""

    @F.arrow_udf(T.BooleanType())
    def probe(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        block = bits[np.mod(values, len(bits))]
        hit = np.ones(len(values), bool)
        for k in range(PROBES):
            place = (values.view(np.uint64) >> np.uint64(10 + 9 * k)).astype(np.int64) & 511
            hit &= (block[np.arange(len(values)), place >> 6] >> (place & 63)) & 1 == 1
        return pa.array(hit)

    return probe(F.xxhash64(address))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every page.

    The longest fitting rule decides; without one, ``block`` where the page's
    canonical address is in ``listed`` (one column of addresses, with or without a
    scheme, repeated or null ones allowed), else ``allow``. Pages without an address have an empty host
    and path and are allowed.
    """
    entry = F.col(listed.columns[0])
    entry = F.when(entry.contains("://"), entry).otherwise(F.concat(F.lit("http://"), entry))
    addresses = listed.select(canonical(entry).alias("address")).filter("address IS NOT NULL").distinct()
    bits = bloom_filter(addresses)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("address"))
              .withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
              .withColumn("possible", possibly_listed(F.col("address"), bits) & F.col("address").isNotNull()))
    exact = judged.filter("possible").join(addresses.withColumn("listed", F.lit(True)), "address", "left")
    both = judged.filter("NOT possible").withColumn("listed", F.lit(False)).unionByName(exact)
    is_listed = F.coalesce("listed", F.lit(False))
    return both.select("page_id", "host", "path", "fitting.rule",
                       F.coalesce("fitting.verdict", F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
                       is_listed.alias("listed"))
