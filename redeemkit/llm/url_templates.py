"""Judge URLs by fixed rules and by learned path templates.

Each host has a tree of path templates.  Numbers and codes in a path are
wildcards from the start.  Branches that are rare, or whose share of bad
pages does not differ from that of their siblings, merge into a wildcard
too.  A template is split again, however deep its paths are, until no branch
stands out.  It is blocked if its smoothed share of bad pages is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.sources import storage

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and path beginning; a rule holds for its host and all subdomains.
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CODE = r"[0-9a-fA-F]{8,}(?:-[0-9a-fA-F]+)*|[0-9]+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def path_segments(path: Column) -> Column:
    """All path segments, numbers and codes as ``*``."""
    return F.filter(F.split(F.regexp_replace(path, _CODE, "*"), "/"), lambda s: s != "")


def blocked_shapes(pages: DataFrame, run: str, least_pages: int = 5, least_difference: float = 1.96,
                   strength: float = 4.0, least_purity: float = 0.5) -> DataFrame:
    """``host`` and ``segments`` of the path shapes whose template is blocked.

    ``pages`` has ``host``, ``segments`` and ``bad`` (1 bad, 0 good, null
    unknown).  A branch stays apart if it has ``least_pages`` pages and its
    share of bad pages differs from its siblings' by ``least_difference``
    standard errors.  Shares are smoothed towards the overall one with the
    weight of ``strength`` pages.  A template without a known bad page is
    never blocked.
    """
    counts = ("n", "known", "bad")
    total = lambda: [F.sum(c).alias(c) for c in counts]
    shapes = storage.staged(
        pages.groupBy("host", "segments").agg(F.count("*").alias("n"), F.count("bad").alias("known"),
                                              F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), run, "shapes")
    whole = shapes.agg(*total()).first()
    if not whole["known"]:
        return shapes.select("host", "segments").limit(0)
    template, level = ["host", "template"], 0
    shapes = shapes.withColumns({"template": F.lit(""), "start": F.lit(0), "open": F.lit(True)})
    while True:
        left = shapes.where("open")
        # Only a template with both good and bad pages can have branches that differ.
        mixed = (left.groupBy(*template).agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
                 .where("all_bad > 0 and all_bad < all_known"))
        places = left.select(*template, "start", *counts, F.posexplode("segments").alias("position", "segment")).where("position >= start")
        named = places.groupBy(*template, "position", "segment").agg(*total()).where(F.col("n") >= least_pages).join(mixed, template)
        # Paths that end before a position are a branch there as well.
        ended = (places.groupBy(*template, "position").agg(*total()).join(mixed, template)
                 .withColumns({"segment": F.lit(""), **{c: F.col(f"all_{c}") - F.col(c) for c in counts}}))
        others, pooled = F.col("all_known") - F.col("known"), F.col("all_bad") / F.col("all_known")
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "known") + F.try_divide(F.lit(1), others)))
        gap = F.abs(F.try_divide("bad", "known") - F.try_divide(F.col("all_bad") - F.col("bad"), others))
        apart = (F.col("n") >= least_pages) & (F.col("known") > 0) & (others > 0) & (gap >= least_difference * error)
        apart = storage.staged(named.unionByName(ended).where(apart).select(*template, "position", "segment"), run, f"apart_{level}")
        if apart.isEmpty():
            break
        first = apart.groupBy(*template).agg(F.min("position").alias("position"))
        here = F.coalesce(F.get("segments", F.col("position")), F.lit(""))
        shapes = (shapes.join(first, template, "left").withColumn("segment", here)
                  .join(apart.withColumn("_name", F.col("segment")), [*template, "position", "segment"], "left"))
        split = F.col("position").isNotNull()
        deeper = F.concat("template", F.lit("/"), "position", F.lit(":"), F.coalesce("_name", F.lit("*")))
        shapes = storage.staged(shapes.select(
            "host", "segments", *counts, F.when(split, deeper).otherwise(F.col("template")).alias("template"),
            F.coalesce(F.col("position") + 1, "start").alias("start"), split.alias("open")), run, f"shapes_{level}")
        level += 1
    purity = (F.col("bad") + strength * whole["bad"] / whole["known"]) / (F.col("known") + strength)
    blocked = shapes.groupBy("host", "template").agg(*total()).where((F.col("bad") > 0) & (purity >= least_purity)).select("host", "template")
    return shapes.join(blocked, ["host", "template"]).select("host", "segments")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (1 bad, 0 good, null
    unknown).  A fitting rule decides; elsewhere a page is blocked if its
    path template is.  Null and malformed urls share the empty host and path.
    """
    run = storage.new_run_dir(pages.sparkSession, "url_templates")
    host, path = split_url(F.col("url"))
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    pages = (pages.select("page_id", "bad", host.alias("host"), path.alias("path"))
             .withColumns({"segments": path_segments(F.col("path")), "rule": rule, "_decided": decided}))
    pages = storage.staged(pages, run, "pages")
    blocked = blocked_shapes(pages, run).withColumn("_blocked", F.lit(True))
    verdict = F.coalesce("_decided", F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW))
    return pages.join(blocked, ["host", "segments"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url; a page is known to be bad if the document whose id ends its path is of low quality."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("quality").isin(0, 1))
    bad = labels.groupBy(F.col("doc_id").cast("string").alias("_doc")).agg((1 - F.min("quality")).alias("bad"))
    number = F.regexp_extract(split_url(F.col("url"))[1], r"([0-9]+)(?:\.[a-z]+)?/?$", 1)
    return judge(pages.withColumn("_doc", number).join(bad, "_doc", "left"))
