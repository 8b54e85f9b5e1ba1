"""URL filter: stated rules first, then templates learned from the URLs the rules judge.

Paths form a tree per host.  Where a node has many different children (ids,
slugs) they become one wildcard, and children whose share of blocked URLs does
not differ from their parent's are merged into a wildcard too.  Sections that
a stated rule judges are never merged with others, about which their verdicts
say nothing.  What is left are path templates such as ``/en/*``.  A template is rejected by its smoothed
share of blocked URLs: a host's own count is backed by the same template on
its parent domain.  Without evidence a template is allowed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.expressions import ascii_lower
from tokenlake.sources.paths import stored


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both NULL when none does.

    A rule is ``(verdict, "host/path")``; it fits its host and every subdomain
    where the URL's path starts with the rule's.  The list is configuration of
    a few dozen entries, evaluated in the scan.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        site, _, rest = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def undecided_nodes(tree: DataFrame, level: int) -> DataFrame:
    """``h, t``: host and template of nodes whose URLs go on after ``level`` segments and differ in their labels."""
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    nodes = tree.groupBy("host", "template").agg(*sums, F.max(F.size("segments") > level).alias("longer"))
    alike = (F.col("labelled") == 0) | (F.col("blocked") == F.col("n")) | ((F.col("labelled") == F.col("n")) & (F.col("blocked") == 0))
    return nodes.filter(F.col("longer") & ~alike).select(F.col("host").alias("h"), F.col("template").alias("t"))


def path_templates(urls: DataFrame, depth: int = 3, min_children: int = 10, z: float = 2.0) -> DataFrame:
    """Template of every distinct ``host, path``, with its counts.

    ``urls`` has ``host, path, n, labelled, blocked``.  From ``depth``
    segments on, only nodes whose URLs differ in their labels are split further;
    what follows elsewhere shares one open end, ``/**``.  Levels are decided from the top: a
    node's children become a wildcard when there are at least ``min_children``
    and on average fewer than two URLs in each, and a single child when it has
    a digit or its share of blocked URLs lies within ``z`` standard errors of
    its parent's.  Ids and last segments among many children share ``/*``;
    other merged children are ``/*judged`` or ``/*open``, with labels or without.
    """
    tree = urls.withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/")).withColumn("template", F.lit(""))
    node = (F.col("host") == F.col("h")) & (F.col("template") == F.col("t"))
    for level in count():
        if level >= depth:
            undecided = stored(undecided_nodes(tree, level), f"url-undecided-{level}")
            if undecided.isEmpty():
                break
            ends = F.col("t").isNull() & (F.size("segments") > level)
            tree = stored(
                tree.join(undecided, node, "left").select(
                    *urls.columns,
                    F.when(ends, F.slice("segments", 1, level)).otherwise(F.col("segments")).alias("segments"),
                    F.concat("template", F.when(ends, "/**").otherwise("")).alias("template"),
                ),
                f"url-tree-{level}",
            )
        child = F.get("segments", F.lit(level))
        children = tree.groupBy("host", "template", child.alias("child")).agg(
            *[F.sum(c).alias(c) for c in ("n", "labelled", "blocked")],
            F.max(F.size("segments") > level + 1).alias("section"),
        )
        parents = children.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
            F.count("child").alias("width"), *[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")]
        )
        rate = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
        spread = F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
        apart = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - rate)
        variable = (F.col("width") >= min_children) & (F.col("all_n") < 2 * F.col("width"))
        alike = (F.col("width") > 1) & (F.col("labelled") > 0) & (apart <= z * spread)
        numbered = F.col("child").rlike("[0-9]")
        one_kind = variable & (numbered | ~F.col("section"))
        wildcard = F.when(one_kind, "/*").when(F.col("labelled") > 0, "/*judged").otherwise("/*open")
        wild = stored(
            children.join(parents, node)
            .filter(F.col("child").isNotNull() & (variable | alike | numbered))
            .select(F.col("host").alias("h"), F.col("template").alias("t"), F.col("child").alias("c"), wildcard.alias("wildcard")),
            f"url-wildcards-{level}",
        )
        step = F.when(child.isNull(), "").when(F.col("c").isNotNull(), F.col("wildcard")).otherwise(F.concat(F.lit("/"), child))
        tree = tree.join(wild, node & (child == F.col("c")), "left").select(
            *urls.columns, "segments", F.concat("template", step).alias("template")
        )
    rest = F.when(F.size("segments") > level, "/**").otherwise("")
    return tree.select(*urls.columns, F.concat("template", rest).alias("template"))


def template_purity(templates: DataFrame, weight: float = 4.0) -> DataFrame:
    """``host, template, purity``: smoothed share of blocked URLs of each template.

    ``weight`` counts like so many labelled URLs at the parent domain's share,
    and there like so many allowed ones.
    """
    own = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    domain = F.regexp_replace("host", r"^[^.]+\.(?=[^.]+\.)", "")
    shared = own.groupBy(domain.alias("d"), F.col("template").alias("t")).agg(
        (F.sum("blocked") / (F.sum("labelled") + weight)).alias("prior")
    )
    purity = (F.col("blocked") + weight * F.col("prior")) / (F.col("labelled") + weight)
    return own.join(shared, (domain == F.col("d")) & (F.col("template") == F.col("t"))).select(
        "host", "template", purity.alias("purity")
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], max_blocked: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of ``pages``.

    URLs that a stated rule judges keep its verdict and teach the tree; the
    rest are blocked when their template's purity exceeds ``max_blocked``.  A
    NULL URL or one without ``://`` has an empty host and path, which form a
    template of their own.  Repeated rows are judged alike; an empty table
    gives an empty result; other columns are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = stated_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "stated": verdict})
    urls = ruled.groupBy("host", "path").agg(
        F.count("*").alias("n"),
        F.count("stated").alias("labelled"),
        F.count(F.when(F.col("stated") == "block", 1)).alias("blocked"),
    )
    templates = stored(path_templates(stored(urls, "urls")), "url-templates")
    purity = stored(template_purity(templates), "template-purity")
    learned = stored(
        templates.join(purity, ["host", "template"]).select(
            F.col("host").alias("h"), F.col("path").alias("p"), "template", "purity"
        ),
        "judged-urls",
    )
    judged = F.when(F.col("purity") > max_blocked, "block").otherwise("allow")
    return ruled.join(learned, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("stated", judged).alias("verdict"), "template", "purity"
    )
