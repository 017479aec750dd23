"""Daily report of new secrets in a corpus whose documents change.

A ledger holds a row for every secret that a document ever had, as a hash.  A scan adds what it
finds for the first time and reports just that, so a secret that moves, is repeated, or goes and comes back is
reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.session import cut_lineage
from creditmart.sources.generations import read_current, replace

# A quoted value of 16 characters or more, assigned to a name that ends in one of these words.
QUOTED = r'(?i)(?:password|secret|token|api_key)\x20*[=:]\x20*"([A-Za-z0-9+/_-]{16,})"'
LEDGER = "report_date date, doc_id long, version_id long, secret_hash string, line int"


def quoted_secrets(versions: DataFrame) -> DataFrame:
    """``LEDGER`` rows: where each document has each of its secrets first, by ``saved_at`` and then ``version_id``.

    Null texts have none.  Lines count from 1.
    """
    # An assignment never spans lines, so lines are searched one by one.
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct((i + 1).alias("line"), F.regexp_extract_all(line, F.lit(QUOTED), F.lit(1)).alias("secrets")))
    found = versions.where(F.col("text").rlike(QUOTED)).select("doc_id", "saved_at", "version_id", F.inline(F.filter(lines, lambda x: F.size(x["secrets"]) > 0)))
    each = found.select("doc_id", "saved_at", "version_id", "line", F.explode("secrets").alias("secret"))
    first = each.groupBy("doc_id", F.sha2("secret", 256).alias("secret_hash")).agg(F.min(F.struct("saved_at", "version_id", "line")).alias("v"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("v.saved_at") / 86400).cast("int"))
    return first.select(day.alias("report_date"), "doc_id", "v.version_id", "secret_hash", "v.line")


def report_new(versions: DataFrame, ledger: str) -> DataFrame:
    """Findings in these versions that the ledger in this folder lacks; they are added to it.

    Versions of one day or of many may be given, and given again.
    """
    spark = versions.sparkSession
    schema = spark.createDataFrame([], LEDGER).schema
    known = read_current(spark, ledger, schema, "report_date").select("doc_id", "secret_hash")
    new = cut_lineage(quoted_secrets(versions).join(known, ["doc_id", "secret_hash"], "left_anti").select(schema.names))
    days = [r.report_date for r in new.select("report_date").distinct().collect()]
    replace(read_current(spark, ledger, schema, "report_date", days).unionAll(new), ledger, "report_date", days)
    return new
