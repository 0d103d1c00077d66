"""URL filters: pattern rules indexed by their rarest literal token.

Rules come from a table with the columns name, verdict (block or allow),
pattern and site. There are two kinds:

* A site rule (site is true) is a host and a path prefix, as in
  ``example.com/en/``. It covers the host with all its subdomains.
* A pattern rule is a piece of ``host/path`` in the style of common filter
  lists: ``*`` stands for any characters, ``^`` for one that is neither letter
  nor digit (or for either end), and ``|`` first or last for the start or end.

Every URL that a rule matches must hold the rule's whole tokens (letters and
digits between other characters). Spark counts how many URLs hold each token,
and a rule is filed under its rarest one. A URL then fetches rules by its own
tokens, and only those run their regular expression. Rules without a whole
token are tried on every URL. The list of rules is sent to every worker; it is
written by people, and 100,000 rules take some 50 MB there.

Scheme, query and fragment are not looked at. Pattern rules ignore the case of
ASCII letters, site rules only that of the host. Site rules come first, the
longest winning; where none matches, the matching pattern rule with the first
name decides, and all else is allowed. A null URL and one without ``://`` have
an empty host and path. Repeated pages and rules change nothing; very long URLs
are read whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER = str.maketrans(CAPITALS, SMALL)


@dataclass(frozen=True)
class Rule:
    name: str
    verdict: str
    expression: str
    tokens: tuple[str, ...]
    site: bool


RULE_COLUMNS = "name string, verdict string, pattern string, site boolean"
SITE_RULES = [(site, verdict, site, True) for site, verdict in (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))]
PATTERN_RULES = [(name, "block", pattern, False) for name, pattern in (
    ("gambling", "^casino^"), ("gambling", "^online^poker^"), ("gambling", "^sports^betting^"),
    ("adult", "^free^porn^"), ("adult", "^live^porn^"), ("adult", "^xxx^"),
    ("pirated", "^warez^"), ("pirated", "^keygen^"),
    ("login page", "/wp-login.php|"), ("login page", "/user/login|"),
    ("script folder", "/cgi-bin/"), ("tracking", "/pixel.gif|"), ("tracking", "|adserver."))]
PIECES = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}


def make_rule(name: str, verdict: str, pattern: str, site: bool) -> Rule:
    """The rule's regular expression, and the tokens that every URL it matches holds whole."""
    if site:
        host, _, path = pattern.partition("/")
        host = host.translate(LOWER)
        return Rule(name, verdict, r"\A(?:[^/]*\.)?" + re.escape(f"{host}/{path}"), tuple(re.findall("[a-z0-9]+", host)), True)
    pattern = pattern.translate(LOWER)
    body = pattern.removeprefix("|").removesuffix("|")
    expression = "".join(PIECES.get(c) or re.escape(c) for c in body)
    # a token is whole if neither a star nor an open end of the pattern touches it
    closed = ("" if pattern.startswith("|") else "*") + body + ("" if pattern.endswith("|") and len(pattern) > 1 else "*")
    tokens = tuple(re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", closed))
    return Rule(name, verdict, r"\A" * pattern.startswith("|") + expression + r"\Z" * (pattern.endswith("|") and len(pattern) > 1), tokens, False)


def read_rules(table: DataFrame) -> list[Rule]:
    """Every different rule of a table with ``RULE_COLUMNS``; rows without a pattern are no rules."""
    rows = table.select("name", "verdict", "pattern", F.coalesce("site", F.lit(False))).where("pattern != ''").distinct()
    return [make_rule(name or pattern, verdict or "block", pattern, site) for name, verdict, pattern, site in rows.collect()]


def host_and_path(url: str = "url") -> tuple:
    """Columns: lower-case host and path, both empty if there is no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, CAPITALS, SMALL), path


def token_counts(places: DataFrame, tokens: list[str]) -> dict[str, int]:
    """How many rows of (host, path) hold each of the rules' tokens."""
    own = F.array_distinct(F.split(F.translate(F.concat("host", "path"), CAPITALS, SMALL), "[^a-z0-9]+"))
    wanted = places.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    found = places.select(F.explode(own).alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count()
    return dict(map(tuple, found.collect()))


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without one under the empty token."""
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)
    return index


def decide(fits: list[Rule]) -> dict:
    """What the matching rules make of a URL."""
    if sites := [r for r in fits if r.site]:
        best = max(sites, key=lambda r: (len(r.name), r.name, r.verdict))
        return {"rule": best.name, "verdict": best.verdict, "pattern": None}
    best = min(fits, key=lambda r: (r.name, r.verdict), default=None)
    return {"rule": None, "verdict": best.verdict if best else "allow", "pattern": best.name if best else None}


def judge_urls(pages: DataFrame, rule_table: DataFrame) -> DataFrame:
    """page_id, host, path, rule (the site rule), verdict and pattern (the pattern rule) for every row of (page_id, url)."""
    host, path = host_and_path()
    places = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = read_rules(rule_table)
    index = index_rules(rules, token_counts(places, sorted({t for r in rules for t in r.tokens})))
    shared = pages.sparkSession.sparkContext.broadcast(index)
    compiled: dict[str, re.Pattern] = {}

    def matches(rule: Rule, place: str, lower: str) -> bool:
        expression = compiled.get(rule.expression) or compiled.setdefault(rule.expression, re.compile(rule.expression, re.S))
        return expression.search(place if rule.site else lower) is not None

    def look_up(host: str, path: str) -> dict:
        place = host + path
        lower = place.translate(LOWER)
        fetched = [r for t in {*re.split("[^a-z0-9]+", lower), ""} for r in shared.value.get(t, ())]
        return decide([r for r in fetched if matches(r, place, lower)])

    @F.arrow_udf("struct<rule:string,verdict:string,pattern:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([look_up(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())],
                        pa.struct([(n, pa.string()) for n in ("rule", "verdict", "pattern")]))

    return places.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.*")


def run_url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Judge the URL of every page under ``path``."""
    rules = spark.createDataFrame(SITE_RULES + PATTERN_RULES, RULE_COLUMNS)
    return judge_urls(read_table(spark, path, "pages").select("page_id", "url"), rules)
