"""Stored JSON responses of a paged endpoint: typed records per array
element, a quarantine of bodies that are not arrays, and a health summary.

Bodies are parsed once into Spark's ``variant`` type, which keeps each
value's JSON type, so a field is taken only when it has the declared type
(an id given as a string or a decimal is null, not coerced).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.plans.logs import PARSED_TASK_LOG_SQL, split_lines
from streamlens.session import new_work_dir
from streamlens.sinks.files import set_aside
from streamlens.sinks.merged import MergedTable
from streamlens.sources.tables import read_table, spread, stream_table
from streamlens.streaming.jobs import run_available

# Declared element schema: field name, JSON types accepted, Spark type.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
RECORD_FIELDS = [
    ("id", _INTEGER_TYPES, "bigint"),
    ("user_id", _INTEGER_TYPES, "bigint"),
    ("title", ["STRING"], "string"),
    ("completed", ["BOOLEAN"], "boolean"),
]


def _parsed(body: Column | str = "body") -> Column:
    """The value of a body that is one JSON value from start to end, or null.

    The parser stops after the first complete value, so the body is parsed as
    the first element of an array with a second one after it: text behind the
    value then breaks the array or changes its length. Text that ends that array
    itself does not fit into an object, which the body has to do as well."""
    b = F.col(body) if isinstance(body, str) else body
    pair = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"end"]')))
    whole = (F.size(pair.cast("array<variant>")) == 2) & (F.try_variant_get(pair, "$[1]", "string") == "end")
    whole = whole & F.try_parse_json(F.concat(F.lit('{"v":'), b, F.lit("}"))).isNotNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key (the last value counts), as the format
    allows; the session's parser refuses them otherwise."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def _typed_field(element: Column, name: str, json_types: list[str], spark_type: str) -> Column:
    raw = F.variant_get(element, f"$.{name}", "variant")
    ok = F.schema_of_variant(raw).isin(*json_types)
    return F.when(ok, F.try_variant_get(element, f"$.{name}", spark_type))


def split_payloads(payloads: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Return (records, quarantine).

    Records: one row per JSON object in the array body of a status-200
    response: fetch_id, pos, the columns of the response named in ``keep``,
    then the declared fields. Quarantine: status-200 responses whose body is
    not a valid JSON array, with fetch_id and body.
    """
    ok = payloads.where(F.col("status") == 200).withColumn("__v", _parsed())
    arrays = ok.where(_is_array(F.col("__v")))
    quarantine = ok.where(~_is_array(F.col("__v"))).select("fetch_id", "body")
    elements = arrays.select("fetch_id", *keep, F.posexplode(F.col("__v").cast("array<variant>"))
                             .alias("pos", "__e"))
    objects = elements.where(F.schema_of_variant("__e").startswith("OBJECT"))
    records = objects.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), *keep,
        *[_typed_field(F.col("__e"), n, t, s).alias(n) for n, t, s in RECORD_FIELDS])
    return records, quarantine


def records(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of every valid array body (see :func:`split_payloads`)."""
    return split_payloads(payloads, keep)[0]


def quality_summary(payloads: DataFrame) -> DataFrame:
    """Responses and array elements per status and parse outcome:
    ``array``, ``other_json``, ``invalid`` (non-empty, does not parse) or
    ``empty`` (null or empty body)."""
    v = _parsed()
    outcome = (F.when(F.col("body").isNull() | (F.col("body") == ""), "empty")
                .when(v.isNull(), "invalid")
                .when(_is_array(v), "array")
                .otherwise("other_json"))
    n = F.when(_is_array(v), F.size(v.cast("array<variant>"))).otherwise(0)
    return (payloads.select("status", outcome.alias("outcome"), n.alias("n"))
                    .groupBy("status", "outcome")
                    .agg(F.count(F.lit(1)).alias("responses"),
                         F.sum("n").cast("bigint").alias("elements")))


def item_versions(payloads: DataFrame) -> DataFrame:
    """One row per item in the responses, with its newest version: id, user_id,
    title, completed, fetch_id, fetched_at, pos."""
    fields = [name for name, _, _ in RECORD_FIELDS]
    return newest_items(records(payloads, keep=["fetched_at"]).where(F.col("id").isNotNull()).select(
        *fields, "fetch_id", "fetched_at", "pos"))


def newest_items(versions: DataFrame) -> DataFrame:
    """Per id the version with the largest fetched_at, fetch_id and position in
    its array, taken whole."""
    newest = versions.groupBy("id").agg(
        F.max_by(F.struct(*versions.columns[1:]), F.struct("fetched_at", "fetch_id", "pos")).alias("v"))
    return newest.select("id", "v.*")


def keep_items(payloads: DataFrame, items_root: str, bad_root: str, checkpoint: str) -> StreamingQuery:
    """Update the item table below ``items_root`` with the responses that have
    come since the last run on ``checkpoint``; bodies that are not arrays go to
    ``bad_root``. Items that the responses do not list stay, and responses may
    come in any order or again. Read the table with :func:`current_items`."""
    spark = payloads.sparkSession
    items = MergedTable(spark, items_root, newest_items)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        split_payloads(batch)[1].write.mode("overwrite").parquet(f"{bad_root}/batch={batch_id}")
        items.add(item_versions(batch), batch_id)

    return run_available(payloads.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def current_items(spark: SparkSession, items_root: str) -> DataFrame:
    """The stored items: id, user_id, title, completed, fetch_id, fetched_at."""
    return MergedTable(spark, items_root, newest_items).read().drop("pos")


def rejects(log: DataFrame, payloads: DataFrame) -> DataFrame:
    """Unusable rows of both inputs as stored: log lines that do not parse, and
    responses that failed or whose body is not a JSON array."""
    lines = split_lines(log)[1].select(
        F.lit("task_log").alias("source"), "file", "line_no", F.lit(None).cast("bigint").alias("fetch_id"),
        F.col("line").alias("raw"))
    usable = F.coalesce(F.col("status") == 200, F.lit(False)) & _is_array(_parsed())
    bodies = payloads.where(~usable).select(
        F.lit("api_payloads").alias("source"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"), "fetch_id", F.col("body").alias("raw"))
    return lines.unionByName(bodies)


# -- jobs over stored tables -------------------------------------------------

def json_payload_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the array bodies; other bodies are set aside as
    ``bad_bodies``."""
    accept_repeated_keys(spark)
    found, bad = split_payloads(read_table(spark, base_dir, "api_payloads", spread_rows=True))
    set_aside(bad, "json_payload_records", "bad_bodies")
    return found


def current_api_items(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The newest version of every item, from an item table that the stored
    responses keep current; bodies that are not arrays go to its ``bad_bodies``.

    ``store`` is the folder of an item table from earlier runs: only responses
    in files that came since are then read. Without it a new one is begun."""
    accept_repeated_keys(spark)
    store = store or new_work_dir(spark, "api_items")
    keep_items(stream_table(spark, base_dir, "api_payloads"), f"{store}/items", f"{store}/bad_bodies",
               f"{store}/checkpoint")
    return current_items(spark, f"{store}/items")


def rejected_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log line and response that the log and JSON jobs cannot use,
    stored as ``rows``, with their number per source as ``counts``."""
    accept_repeated_keys(spark)
    rows = set_aside(rejects(read_table(spark, base_dir, "task_log"),
                             read_table(spark, base_dir, "api_payloads", spread_rows=True)),
                     "rejected_inputs", "rows")
    set_aside(rows.groupBy("source").count(), "rejected_inputs", "counts")
    return rows


def payload_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return quality_summary(read_table(spark, base_dir, "api_payloads", spread_rows=True))


# Jobs over a folder of stored tables, for the command line.
JOBS = (
    "json_payload_records",
    "payload_quality_summary",
    "current_api_items",
    "rejected_inputs",
)


# -- reference SQL (DuckDB) over the same tables -----------------------------

JSON_PAYLOAD_RECORDS_SQL = """
WITH arr AS (
  SELECT fetch_id, body::JSON AS j FROM api_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
el AS (
  SELECT fetch_id, (p - 1)::INTEGER AS pos, j -> (p - 1)::INTEGER AS e
  FROM arr, LATERAL (SELECT unnest(range(1, json_array_length(j)::BIGINT + 1)) AS p))
SELECT fetch_id, pos,
       CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.id')::BIGINT END AS id,
       CASE WHEN json_type(e, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN (e ->> '$.user_id')::BIGINT END AS user_id,
       CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN e ->> '$.title' END AS title,
       CASE WHEN json_type(e, '$.completed') = 'BOOLEAN' THEN (e ->> '$.completed')::BOOLEAN END AS completed
FROM el WHERE json_type(e) = 'OBJECT'
"""

CURRENT_API_ITEMS_SQL = f"""
SELECT r.id, r.user_id, r.title, r.completed, r.fetch_id, p.fetched_at
FROM ({JSON_PAYLOAD_RECORDS_SQL}) r JOIN (SELECT DISTINCT fetch_id, fetched_at FROM api_payloads) p USING (fetch_id)
WHERE r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.fetched_at DESC, r.fetch_id DESC, r.pos DESC) = 1
"""

REJECTED_INPUTS_SQL = f"""
SELECT 'task_log' AS source, file, line_no, NULL::BIGINT AS fetch_id, line AS raw
FROM task_log ANTI JOIN ({PARSED_TASK_LOG_SQL}) p USING (file, line_no)
UNION ALL
SELECT 'api_payloads', NULL, NULL, fetch_id, body FROM api_payloads
WHERE NOT coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
"""

PAYLOAD_QUALITY_SUMMARY_SQL = """
SELECT status, outcome, count(*)::BIGINT AS responses, sum(n)::BIGINT AS elements
FROM (SELECT status,
             CASE WHEN body IS NULL OR body = '' THEN 'empty'
                  WHEN NOT json_valid(body) THEN 'invalid'
                  WHEN json_type(body::JSON) = 'ARRAY' THEN 'array'
                  ELSE 'other_json' END AS outcome,
             CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                  THEN json_array_length(body::JSON) ELSE 0 END AS n
      FROM api_payloads)
GROUP BY 1, 2
"""
