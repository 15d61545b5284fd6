"""Secret scans that read every distinct content once per rule version.

Every version of every file or document is addressed by the hash of its
content.  A ledger table records which contents were scanned with which
version of which rule, and what was found.  A scan looks only at pairs that
the ledger lacks, adds them, and joins all findings back to every path that
holds the content.  New paths with known content cost no scan, and a changed
rule rescans for that rule alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """What a secret looks like.  Matches whose ``group`` is shorter than ``least`` do not count."""

    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secrets, in the order in which findings at the same place are listed.
RULES = {
    "assign": Rule(1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   2, 6),
    "access": Rule(1, "AKIA[A-Z0-9]+", 0, 20),
    "hex": Rule(1, "[0-9a-f]{24,}"),
    "private_key": Rule(1, "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    "web_token": Rule(1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
}
_FINDINGS = "array<struct<rule:string,start:bigint,end:bigint>>"
_LEDGER = f"blob string, scanned array<string>, findings {_FINDINGS}"


def _rule_names(rules: dict[str, Rule]) -> Column:
    return F.array(*[F.lit(f"{kind}@{rule.version}") for kind, rule in rules.items()])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger's rows, none if it was never written."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _matches(kind: str, rule: Rule) -> Column:
    """Lengths of the text before each match, of the match, and of the group that must be long enough."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = [F.transform(part, F.length) for part in (
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)))]
    name = f"{kind}@{rule.version}"
    return F.when(F.array_contains("missing", name) & F.rlike(text, pattern), F.struct(
        F.lit(name).alias("rule"), F.lit(rule.least).alias("least"),
        F.arrays_zip(*[x.alias(n) for x, n in zip(lengths, ("gap", "size", "checked"), strict=True)]).alias("matches")))


def scan_contents(contents: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Ledger rows for ``blob``, ``text`` and ``missing`` (names of the rules to apply).

    Positions count code points.  They follow from the lengths of the
    matches and of the text between them, summed in order.
    """
    spots = (
        contents.select("blob", F.explode(F.array_compact(F.array(
            *[_matches(kind, rule) for kind, rule in rules.items()]))).alias("found"))
        .select("blob", "found.rule", "found.least", F.posexplode("found.matches").alias("place", "match"))
        .where("match.size is not null"))
    through = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    findings = (
        spots.withColumn("end", F.sum(F.col("match.gap") + F.col("match.size")).over(through))
        .where("match.checked >= least")
        .groupBy("blob").agg(F.collect_list(
            F.struct("rule", F.col("end") - F.col("match.size"), "end")).cast(_FINDINGS).alias("findings")))
    return contents.select("blob", F.col("missing").alias("scanned")).join(findings, "blob", "left").select(
        "blob", "scanned", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def find_secrets(versions: DataFrame, ledger_path: str, rules: dict[str, Rule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return the findings of each row.

    Returns per row its id, ``blob`` (SHA-256 of its text) and ``findings``:
    ``start``, ``order``, ``kind`` and ``end`` (exclusive) of every secret,
    sorted.  A null text counts as empty.  Repeated rows and equal texts are
    scanned once and each get the findings.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = versions.select(F.col(id_col), F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("known"))
    unseen = (
        rows.select("blob", "text").dropDuplicates(["blob"]).join(known, "blob", "left")
        .withColumn("missing", F.array_except(_rule_names(rules), F.coalesce("known", F.array().cast("array<string>"))))
        .where("size(missing) > 0").select("blob", "text", "missing"))
    scan_contents(unseen, rules).write.mode("append").parquet(ledger_path)

    kinds = list(rules)
    kind = F.split(F.col("found.rule"), "@")[0]
    findings = (
        read_ledger(spark, ledger_path).select("blob", F.explode("findings").alias("found"))
        .where(F.array_contains(_rule_names(rules), F.col("found.rule")))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
            F.col("found.start").alias("start"), F.array_position(F.array(*map(F.lit, kinds)), kind).alias("order"),
            kind.alias("kind"), F.col("found.end").alias("end")))).alias("findings")))
    none = F.array().cast(findings.schema["findings"].dataType)
    return rows.select(id_col, "blob").join(findings, "blob", "left").select(
        id_col, "blob", F.coalesce("findings", none).alias("findings"))


def spans(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
