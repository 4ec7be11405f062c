"""Chat-agent jobs: request parsing, entity lookup, gallery replies, catalog and tag answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.paths import normalize_label
from lumen.operators import chat as ch
from lumen.operators.photos import photo_inventory
from lumen.plans.photos import PHOTO_INVENTORY_SQL
from lumen.sources.tables import read_table


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable, _ = ch.parse_requests(read_table(spark, tables_dir, "chat_requests"))
    return usable


def chat_request_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per usable webhook request (retries folded, parameters as a map)."""
    return parsed_requests(spark, tables_dir)


def chat_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose body is not valid JSON or has no parameters object, with the reason."""
    _, quarantine = ch.parse_requests(read_table(spark, tables_dir, "chat_requests"))
    return quarantine


def write_chat_quarantine(spark: SparkSession, tables_dir: str, path: str) -> None:
    chat_request_quarantine(spark, tables_dir).select("request_id", "reason").write.mode("overwrite").parquet(path)


def entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter values mapped to every canonical entity value their synonym belongs to."""
    return ch.resolve_entities(parsed_requests(spark, tables_dir), read_table(spark, tables_dir, "entities"))


def gallery_webhook_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery requests answered by the first matching rule."""
    return ch.gallery_replies(parsed_requests(spark, tables_dir))


def tutorial_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prerequisite and schedule answers from the tutorial catalog."""
    return ch.tutorial_answers(parsed_requests(spark, tables_dir), read_table(spark, tables_dir, "tutorials"))


def image_tag_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers about a named photo's tags."""
    return ch.image_tag_answers(
        parsed_requests(spark, tables_dir), read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "image_tags")
    )


def unanswered_chat_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that no gallery, catalog entry, tag list or photo class answered, with how often and by how many they were asked."""
    parsed = parsed_requests(spark, tables_dir)
    classes = photo_inventory(read_table(spark, tables_dir, "photos")).where("status = 'ok'").select("label").distinct()
    answers = [
        gallery_webhook_replies(spark, tables_dir),
        tutorial_answers(spark, tables_dir).where("speech is not null"),
        image_tag_answers(spark, tables_dir).where(F.size("tags") > 0),
        parsed.select("request_id", normalize_label(ch.param("flowers")).alias("label")).join(classes, "label", "left_semi"),
    ]
    answered = answers[0].select("request_id")
    for more in answers[1:]:
        answered = answered.unionByName(more.select("request_id"))
    return ch.unanswered_questions(parsed, answered)


def approx_daily_sessions(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct sessions and requests per UTC day, estimated with HyperLogLog++ sketches."""
    raw = read_table(spark, tables_dir, "chat_requests")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return raw.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
        F.approx_count_distinct("request_id", rsd).alias("requests"),
    )


# ---------------------------------------------------------------- the answer in SQL (DuckDB), checked by the tests

PARSED_CTE = """
first AS (SELECT * FROM chat_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, body) = 1),
parsed AS (
  SELECT request_id, session_id, received_at,
    try_cast(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS event_ts,
    json_extract_string(body, '$.result.metadata.intentName') AS intent,
    json_extract_string(body, '$.result.resolvedQuery') AS query,
    json_transform(json_extract(body, '$.result.parameters'), '"MAP(VARCHAR, VARCHAR)"') AS parameters
  FROM first
  WHERE json_valid(body) AND json_type(json_extract(body, '$.result.parameters')) = 'OBJECT')
"""

CHAT_REQUEST_PARSING_SQL = f"""
WITH {PARSED_CTE}
SELECT request_id, session_id, received_at AT TIME ZONE 'UTC' AS received_at, event_ts AT TIME ZONE 'UTC' AS event_ts,
       intent, query, parameters
FROM parsed
"""

ENTITY_RESOLUTION_SQL = f"""
WITH {PARSED_CTE},
items AS (SELECT request_id, unnest(map_keys(parameters)) AS key, unnest(map_values(parameters)) AS raw FROM parsed),
syn AS (SELECT DISTINCT value, lower(trim(unnest(synonyms))) AS k FROM entities)
SELECT DISTINCT request_id, key, raw, value FROM items JOIN syn ON lower(trim(items.raw)) = syn.k
WHERE raw IS NOT NULL AND raw <> ''
"""

GALLERY_WEBHOOK_REPLIES_SQL = f"""
WITH {PARSED_CTE},
m AS (SELECT *, CASE
    WHEN parameters['pathway'] = 'roads' THEN 0 WHEN parameters['vehicles'] = 'vehicles' THEN 1
    WHEN parameters['crossing'] = 'crossing' THEN 2 WHEN parameters['buildings'] = 'buildings' THEN 3
    WHEN parameters['null'] = 'clear' THEN 4 END AS r FROM parsed)
SELECT request_id, session_id, event_ts AT TIME ZONE 'UTC' AS event_ts,
  ['pathway', 'vehicles', 'crossing', 'buildings', NULL][r + 1] AS gallery,
  ['pathways are displayed', 'Vehicles are displayed', 'Crossing Images are displayed', 'Buildings are displayed',
   'screen is cleared'][r + 1] AS speech,
  ['pathways are displayed', 'Vehicles are displayed', 'Crossing Images are displayed', 'Buildings are displayed',
   'screen is cleared'][r + 1] AS display_text,
  'image database' AS source, r = 4 AS cleared
FROM m WHERE r IS NOT NULL
"""

TUTORIAL_ANSWERS_SQL = f"""
WITH {PARSED_CTE},
a AS (SELECT request_id,
        CASE WHEN map_contains(parameters, 'prerequisite') THEN 'prerequisite' ELSE 'schedule' END AS kind,
        CASE WHEN map_contains(parameters, 'prerequisite') THEN parameters['prerequisite'] ELSE parameters['Tutorial'] END AS asked
      FROM parsed WHERE map_contains(parameters, 'prerequisite') OR map_contains(parameters, 'Tutorial')),
f AS (SELECT * FROM tutorials QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_no) = 1)
SELECT request_id, kind, asked, f.entry_no, f.prerequisite, f.date, f.description,
  CASE WHEN f.entry_no IS NULL THEN NULL
       WHEN kind = 'prerequisite' THEN 'Prerequisites for tutorial ' || coalesce(asked, 'null') || ': ' || coalesce(f.prerequisite, 'null')
       ELSE 'Tutorial ' || coalesce(asked, 'null') || ' is on ' || coalesce(f.date, 'null') || '. Its about ' || coalesce(f.description, 'null') END AS speech,
  'tutorial database' AS source
FROM a LEFT JOIN f ON a.asked = f.name
"""

IMAGE_TAG_ANSWERS_SQL = f"""
WITH {PARSED_CTE},
a AS (SELECT request_id, parameters['image'] AS image, parameters['contains'] AS contains
      FROM parsed WHERE map_contains(parameters, 'image')),
p AS (SELECT regexp_replace(string_split(path, '/')[-1], '\\.[^.]*$', '') AS image, min(photo_id) AS photo_id FROM photos GROUP BY 1),
t AS (SELECT image_id, tag, max(score) AS score FROM image_tags WHERE tag IS NOT NULL GROUP BY 1, 2),
l AS (SELECT image_id, list(tag ORDER BY score DESC, tag) AS tags FROM t GROUP BY 1),
j AS (SELECT a.request_id, a.image, p.photo_id, a.contains,
        CASE WHEN p.photo_id IS NULL THEN NULL ELSE coalesce(l.tags, []::VARCHAR[]) END AS tags
      FROM a LEFT JOIN p ON a.image = p.image LEFT JOIN l ON l.image_id = p.photo_id)
SELECT request_id, image, photo_id, contains,
  CASE WHEN contains IS NULL OR photo_id IS NULL THEN NULL ELSE list_contains(tags, contains) END AS has_tag, tags
FROM j
"""

UNANSWERED_CHAT_QUESTIONS_SQL = f"""
WITH {PARSED_CTE},
ok AS (SELECT label FROM ({PHOTO_INVENTORY_SQL}) WHERE status = 'ok'),
answered AS (
  SELECT request_id FROM ({GALLERY_WEBHOOK_REPLIES_SQL})
  UNION SELECT request_id FROM ({TUTORIAL_ANSWERS_SQL}) WHERE speech IS NOT NULL
  UNION SELECT request_id FROM ({IMAGE_TAG_ANSWERS_SQL}) WHERE len(tags) > 0
  UNION SELECT request_id FROM parsed
        WHERE trim(regexp_replace(lower(parameters['flowers']), '[^a-z0-9]+', ' ', 'g')) IN (SELECT label FROM ok)),
q AS (SELECT *, trim(regexp_replace(lower(query), '\\s+', ' ', 'g')) AS question,
             request_id NOT IN (SELECT request_id FROM answered) AS open FROM parsed WHERE query IS NOT NULL)
SELECT question, count(*) AS requests, count(*) FILTER (open) AS unanswered, count(DISTINCT session_id) FILTER (open) AS sessions,
       max(received_at) FILTER (open) AT TIME ZONE 'UTC' AS last_at
FROM q WHERE question <> '' GROUP BY question HAVING count(*) FILTER (open) > 0
"""
