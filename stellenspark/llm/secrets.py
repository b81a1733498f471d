"""Secrets in every version of every file, scanned once per content and rule version.

A ledger keeps what was found in each blob, named by the SHA-256 of its content. A run scans only
blobs that the ledger doesn't hold under the current rule version, adds them, and joins the
findings back to every path with that content. All of it is DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int>>"
LEDGER = "blob string, spans " + SPANS + ", rules string"


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, of which `counted` (a group, 0 for all) has at least `least` characters."""

    kind: str
    pattern: str
    counted: int = 0
    least: int = 1


#: Keyword assignments, cloud access keys and long hexadecimal strings. Matches of the last two are
#: whole runs of their characters, so the least length can stand in the pattern.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


def spans(text: Column, order: int, rule: Rule) -> Column:
    """The rule's matches in a text, leftmost first and without overlaps, as `SPANS`.

    Splitting at the matches gives the text between them, so adding up lengths gives the places,
    in characters (code points).
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.counted))
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), counted.alias("counted")
    )
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("found"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.char_length(part["before"])
        end = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.char_length(part["counted"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(seen["found"], F.array(span))).otherwise(seen["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda seen: seen["found"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(F.expr(f"cast(array() as {SPANS})"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) for every row of `versions` (path, text), after bringing `ledger` up to date.

    `ledger` is a folder that all executors reach; it is made if missing. The rule version is a
    hash of the rules, so changed rules scan everything anew and keep the older findings. A null
    text counts as empty. Spans are ordered by start, then by the order of the rules.
    """
    spark = versions.sparkSession
    version = spark.range(1).select(F.sha2(F.lit(repr(rules)), 256)).first()[0][:16]
    blobs = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = blobs.withColumn("blob", F.sha2("text", 256))
    scanned = read_ledger(spark, ledger, version)
    unseen = blobs.dropDuplicates(["blob"]).join(scanned, "blob", "left_anti")
    found = F.array_sort(F.concat(*(spans(F.col("text"), i, rule) for i, rule in enumerate(rules))))
    unseen.select("blob", found.alias("spans"), F.lit(version).alias("rules")).write.partitionBy("rules").mode(
        "append"
    ).parquet(ledger)
    findings = read_ledger(spark, ledger, version).where(F.size("spans") > 0).dropDuplicates(["blob"])
    none = F.expr(f"cast(array() as {SPANS})")
    return (
        blobs.select("path", "blob")
        .join(findings, "blob", "left")
        .select("path", "blob", F.coalesce("spans", none).alias("spans"))
    )


def read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """(blob, spans) scanned under a rule version; empty where the ledger doesn't exist yet."""
    schema = StructType.fromDDL(LEDGER)
    try:
        found = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], schema)
    return found.where(F.col("rules") == version).drop("rules")
