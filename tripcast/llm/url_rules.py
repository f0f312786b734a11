"""Allow and block decisions for web pages by URL rules, shared among aliases.

A rule names a host and the beginning of a path; it fits the host, all its
subdomains and all paths that begin so, and the longest fitting rule decides.
Pages that redirect to each other, or name each other as canonical, are one
resource under several addresses. Such links form components, and a page without
a rule of its own takes the decision of its aliases: allowed if any of them is
allowed explicitly, else blocked if any is blocked. All other pages are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.storage import read_table, stored

# Verdict, host and path of each rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host(rest: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0), UPPER, LOWER)


def path(rest: Column) -> Column:
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def without_dots(path_: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` steps taken; an empty one is the root."""
    steps = F.split(F.substr(path_, F.lit(2)), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    ends_in_folder = path_.rlike(r"/\.\.?$") & (F.size(taken) > 0)
    return (F.when(path_ == "", "/")
            .when(path_.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"), F.when(ends_in_folder, "/").otherwise("")))
            .otherwise(path_))


def address(rest: Column) -> Column:
    """Host, path and query: what a server sees of a URL, whatever its scheme."""
    return F.concat(host(rest), without_dots(path(rest)), F.regexp_extract(rest, r"^[^?#]*([^#]*)", 1))


def rule_for(host_: Column, path_: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as ``length, verdict, rule``, or null; allow wins ties."""
    fits = [F.when(((host_ == h) | host_.endswith(f".{h}")) & path_.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(verdict == "allow").alias("allow"), F.lit(h + p).alias("rule")))
            for verdict, h, p in rules]
    return F.greatest(*fits, F.lit(None), F.lit(None))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses joined by a canonical link or a redirect in ``html``."""
    canonical = F.regexp_extract("html", r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(
        "html", r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    rest = after_scheme(F.col("url"))
    found = pages.where(rest.isNotNull() & F.col("html").rlike(r"(?i)\bcanonical\b|\bhttp-equiv\b")).select(
        rest.alias("rest"), F.explode(F.array(canonical, redirect)).alias("target"))
    target = F.col("target")
    own_path = path(F.col("rest"))
    folder = F.when(own_path == "", "/").otherwise(F.regexp_extract(own_path, r"^.*/", 0))
    beside = lambda *parts: address(F.concat(host(F.col("rest")), *parts, target))
    resolved = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), address(after_scheme(target)))
                .when(target.startswith("//"), address(F.substr(target, F.lit(3))))
                .when(target.startswith("/"), beside())
                .when(target.startswith("?"), beside(own_path))
                .when(~target.rlike(r"^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)"), beside(folder)))
    return found.select(address(F.col("rest")).alias("a"), resolved.alias("b")).where("b <> ''")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null URL or one without ``://`` has an empty host and path, fits no rule,
    has no aliases and is allowed. Repeated rows get equal verdicts.
    """
    parts = pages.select("page_id", "url").withColumn("rest", after_scheme(F.col("url"))).select(
        "page_id", host(F.col("rest")).alias("host"), path(F.col("rest")).alias("path"), address(F.col("rest")).alias("address"))
    judged = parts.withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    members = stored(connected_components(alias_links(pages)), "aliases")
    slash = F.instr(F.concat("id", F.lit("/")), "/")
    by_rule = members.withColumn("own", rule_for(
        F.regexp_extract("id", r"^[^/?]*", 0), F.when(slash > 0, F.regexp_extract("id", r"^[^/?]*([^?]*)", 1)), rules))
    shared = by_rule.where("own is not null").groupBy("component_id").agg(F.max("own.allow").alias("shared_allow"))
    aliases = members.join(shared, "component_id").select(F.col("id").alias("address"), "shared_allow")
    allow = F.coalesce("own.allow", "shared_allow", F.lit(True))
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


# The rules alone, without aliases, as DuckDB SQL over ``pages``.
PAGE_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), split AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(verdict, h, p) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), fitting AS (
  SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(verdict, length(h || p)) AS verdict
  FROM split JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
  GROUP BY page_id
)
SELECT page_id, coalesce(host, '') AS host, coalesce(path, '') AS path, rule, coalesce(verdict, 'allow') AS verdict
FROM split LEFT JOIN fitting USING (page_id)
"""
