"""Secret scans over file histories, each distinct content scanned once per rule version.

Versions are addressed by the hash of their content.  A ledger holds which (content, rule
version) pairs were scanned and what was found.  A run scans the pairs that the ledger lacks
and joins findings back to every path and version with that content.  DataFrame functions
only: spans come from the matches and the gaps between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.text import filled
from creditmart.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A pattern, the group whose length decides, and its least length.  A new ``version`` is scanned anew."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


NAMES = "(password|passwd|secret|token|api_?key)"
RULES = (
    Rule("assign", 1, "(?i)" + NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPANS = "array<struct<kind:string,version:int,start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """The rule's matches, leftmost first and not overlapping, as kind, rule version, start and end in code points."""
    whole, value = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    # Fields are named by position: the gap before a match, the match, and the value in it.
    # The last gap, after all matches, has neither.
    steps = F.arrays_zip(*(F.transform(x, F.length) for x in (F.split(text, rule.pattern, -1), whole, value)))
    empty = F.array().cast(SPANS)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["0"]
        end = start + F.coalesce(x["1"], F.lit(0))
        span = F.array(F.struct(F.lit(rule.kind), F.lit(rule.version), start, end)).cast(SPANS)
        found = F.when(x["2"] >= rule.least, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def scan_new(files: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows to append: ``blob, rules, spans`` of contents with a rule version not scanned yet.

    ``blob`` is the SHA-256 of the content, ``rules`` the names of the rule versions scanned now.
    """
    blobs = files.select(F.unhex(F.sha2(filled(files[text]), 256)).alias("blob"), filled(files[text]).alias("text"))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        lacking = blobs.select("blob").distinct().join(seen, "blob", "left").select("blob", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        todo = blobs.join(lacking.where(F.size("rules") > 0), "blob").dropDuplicates(["blob"])
    found = (F.when(F.array_contains("rules", r.name), spans(F.col("text"), r)).otherwise(F.array().cast(SPANS)) for r in rules)
    return todo.select("blob", "rules", F.concat(*found).alias("spans"))


def findings(files: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every file version as ``file`` (its columns without the text) with all its ``spans``, by start and then rule order.

    Findings of rule versions other than those given are left out.  A null text is read as
    empty; a version without findings has an empty list.
    """
    # Stored first: a join of stored rows can split a content with very many paths among tasks.
    found = cut_lineage(ledger.where(F.size("spans") > 0).groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    names = F.array(*(F.lit(r.name) for r in rules))
    rank = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(names, F.concat_ws(":", s["kind"], s["version"])).alias("rule"), s.alias("span")))
    ordered = F.transform(F.array_sort(F.filter(rank, lambda r: r["rule"] > 0)), lambda r: r["span"])
    columns = [files[c] for c in files.columns if c != text]
    versions = files.select(F.struct(*columns).alias("file"), F.unhex(F.sha2(filled(files[text]), 256)).alias("blob"))
    return versions.join(found, "blob", "left").select("file", F.coalesce(ordered, F.array().cast(SPANS)).alias("spans"))


def written(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
