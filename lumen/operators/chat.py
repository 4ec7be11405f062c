"""Chat-agent webhook requests: parsing, entity lookup, gallery rules, catalog and tag answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.functions.ordering import previous_in_order, with_positions, with_runs
from lumen.functions.paths import file_stem

# gallery rules in the order they are tried: (parameter, value, gallery, speech)
GALLERY_RULES = [
    ("pathway", "roads", "pathway", "pathways are displayed"),
    ("vehicles", "vehicles", "vehicles", "Vehicles are displayed"),
    ("crossing", "crossing", "crossing", "Crossing Images are displayed"),
    ("buildings", "buildings", "buildings", "Buildings are displayed"),
    ("null", "clear", None, "screen is cleared"),
]
GALLERY_SOURCE = "image database"
TUTORIAL_SOURCE = "tutorial database"


def param(name: str) -> Column:
    """The value of one request parameter, NULL when absent."""
    return F.try_element_at(F.col("parameters"), F.lit(name))


def has_param(name: str) -> Column:
    return F.map_contains_key(F.col("parameters"), F.lit(name))


def first_arrival(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received_at (then the smallest body).

    min_by is a partial aggregate, so retries of one busy request are combined map-side.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    picked = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), F.struct(F.col("received_at"), F.col("body"))).alias("_r")
    )
    return picked.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add parsed body fields and ``reason`` (NULL when usable, else invalid_json or no_parameters).

    A body is valid if it is one whole JSON value, by the letter of the standard. Each field is
    read by its own path, so an odd value elsewhere in the body does not hide it.
    """
    body = F.col("body")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body string, _bad string", strict | {"columnNameOfCorruptRecord": "_bad"})
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    valid = F.coalesce(one & whole["_bad"].isNull(), F.lit(False))
    field = lambda path: F.when(valid, F.get_json_object(body, path))
    given = F.from_json(body, "result struct<parameters: map<string,string>>", strict)["result"]["parameters"]
    parsed = requests.withColumn("_parameters", F.when(valid, given))
    reason = F.when(~valid, F.lit("invalid_json")).when(F.col("_parameters").isNull(), F.lit("no_parameters"))
    return parsed.select(
        *requests.columns,
        F.try_to_timestamp(field("$.timestamp")).alias("event_ts"),
        field("$.result.metadata.intentName").alias("intent"),
        field("$.result.resolvedQuery").alias("query"),
        F.col("_parameters").alias("parameters"),
        reason.alias("reason"),
    )


def parse_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable requests, quarantine) from a webhook log; retries are folded into one request."""
    parsed = parse_bodies(first_arrival(requests))
    usable = parsed.where(F.col("reason").isNull()).select(
        "request_id", "session_id", "received_at", "event_ts", "intent", "query", "parameters"
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select("request_id", "session_id", "received_at", "reason", "body")
    return usable, quarantine


def parameter_items(parsed: DataFrame) -> DataFrame:
    """``request_id, key, raw``: one row per parameter with a non-empty value."""
    return parsed.select("request_id", F.explode("parameters").alias("key", "raw")).where(
        F.col("raw").isNotNull() & (F.col("raw") != "")
    )


def resolve_entities(parsed: DataFrame, entities: DataFrame) -> DataFrame:
    """``request_id, key, raw, value``: every entity value whose synonym equals the parameter value,
    both trimmed and lower-cased."""
    items = parameter_items(parsed).withColumn("_k", F.lower(F.trim("raw")))
    synonyms = entities.select("value", F.explode("synonyms").alias("syn")).select(
        "value", F.lower(F.trim("syn")).alias("_k")
    ).distinct()
    return items.join(synonyms, "_k").select("request_id", "key", "raw", "value").dropDuplicates(["request_id", "key", "value"])


def gallery_replies(parsed: DataFrame, rules=GALLERY_RULES) -> DataFrame:
    """Requests that match a gallery rule, with the gallery to show and the spoken reply.

    The first rule whose parameter equals its value exactly wins; no match, no row.
    """
    rule_no = None
    for i, (name, value, _, _) in reversed(list(enumerate(rules))):
        cond = F.coalesce(param(name) == F.lit(value), F.lit(False))
        rule_no = F.when(cond, F.lit(i)) if rule_no is None else F.when(cond, F.lit(i)).otherwise(rule_no)
    galleries = F.array(*[F.lit(g).cast("string") for _, _, g, _ in rules])
    speeches = F.array(*[F.lit(s) for _, _, _, s in rules])
    clear = [i for i, (_, _, g, _) in enumerate(rules) if g is None]
    matched = parsed.withColumn("_rule", rule_no).where(F.col("_rule").isNotNull())
    return matched.select(
        "request_id",
        "session_id",
        "event_ts",
        F.get(galleries, F.col("_rule")).alias("gallery"),
        F.get(speeches, F.col("_rule")).alias("speech"),
        F.get(speeches, F.col("_rule")).alias("display_text"),
        F.lit(GALLERY_SOURCE).alias("source"),
        F.col("_rule").isin(*clear).alias("cleared") if clear else F.lit(False).alias("cleared"),
    )


def reply_json(replies: DataFrame) -> DataFrame:
    """``request_id, reply``: the webhook reply ``{speech, displayText, source}`` as JSON."""
    return replies.select(
        "request_id",
        F.to_json(F.struct(F.col("speech"), F.col("display_text").alias("displayText"), F.col("source"))).alias("reply"),
    )


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("null"))


def tutorial_answers(parsed: DataFrame, tutorials: DataFrame) -> DataFrame:
    """Answers to prerequisite and schedule questions from the first catalog entry with the asked name."""
    asks = parsed.where(has_param("prerequisite") | has_param("Tutorial")).select(
        "request_id",
        F.when(has_param("prerequisite"), F.lit("prerequisite")).otherwise(F.lit("schedule")).alias("kind"),
        F.when(has_param("prerequisite"), param("prerequisite")).otherwise(param("Tutorial")).alias("asked"),
    )
    first = tutorials.groupBy("name").agg(
        F.min_by(F.struct("entry_no", "prerequisite", "date", "description"), F.col("entry_no")).alias("_t")
    )
    joined = asks.join(first, asks["asked"] == first["name"], "left")
    found = F.col("_t").isNotNull()
    speech = (
        F.when(~found, F.lit(None).cast("string"))
        .when(
            F.col("kind") == "prerequisite",
            F.concat(F.lit("Prerequisites for tutorial "), _text("asked"), F.lit(": "), _text("_t.prerequisite")),
        )
        .otherwise(
            F.concat(F.lit("Tutorial "), _text("asked"), F.lit(" is on "), _text("_t.date"), F.lit(". Its about "), _text("_t.description"))
        )
    )
    return joined.select(
        "request_id", "kind", "asked",
        F.col("_t.entry_no").alias("entry_no"), F.col("_t.prerequisite").alias("prerequisite"),
        F.col("_t.date").alias("date"), F.col("_t.description").alias("description"),
        speech.alias("speech"), F.lit(TUTORIAL_SOURCE).alias("source"),
    )


def image_tag_answers(parsed: DataFrame, photos: DataFrame, tags: DataFrame) -> DataFrame:
    """Does the named photo carry the given tag, and which tags does it carry (as stored)."""
    asks = parsed.where(has_param("image")).select(
        "request_id", param("image").alias("image"), param("contains").alias("contains")
    )
    named = photos.groupBy(file_stem("path").alias("image")).agg(F.min("photo_id").alias("photo_id"))
    found = asks.join(named, "image", "left")
    wanted = found.where(F.col("photo_id").isNotNull()).select(F.col("photo_id").alias("image_id")).distinct()
    best = (
        tags.where(F.col("tag").isNotNull())
        .join(wanted, "image_id", "left_semi")
        .groupBy("image_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    lists = best.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("k"), F.col("tag").alias("t")))).alias("_p")
    ).select(F.col("image_id").alias("photo_id"), F.transform("_p", lambda x: x["t"]).alias("_tags"))
    out = found.join(lists, "photo_id", "left")
    tag_list = F.when(F.col("photo_id").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("_tags"), F.array().cast("array<string>")))
    has = F.when(F.col("contains").isNull() | F.col("photo_id").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.array_contains(tag_list, F.col("contains"))
    )
    return out.select("request_id", "image", "photo_id", "contains", has.alias("has_tag"), tag_list.alias("tags"))


def unanswered_questions(parsed: DataFrame, answered: DataFrame) -> DataFrame:
    """``question, requests, unanswered, sessions, last_at``: what was asked and at least once left without an answer.

    ``answered`` holds the ``request_id`` of every request with an answer, repeats allowed. Case
    and white space of a question don't count; requests without one are left out.
    """
    question = F.trim(F.regexp_replace(F.lower("query"), r"(?U)\s+", " ")).alias("question")
    asked = parsed.select("request_id", "session_id", "received_at", question).where("question <> ''")
    met = asked.join(answered.select("request_id", F.lit(True).alias("_answered")).distinct(), "request_id", "left")
    open_ = F.col("_answered").isNull()
    return met.groupBy("question").agg(
        F.count("*").alias("requests"), F.count_if(open_).alias("unanswered"),
        F.countDistinct(F.when(open_, F.col("session_id"))).alias("sessions"), F.max(F.when(open_, F.col("received_at"))).alias("last_at"),
    ).where("unanswered > 0")


# ---------------------------------------------------------------- per-session sequences


def sessionize(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Conversations per session: a new one starts when the gap to the previous request exceeds
    ``gap_minutes`` (exactly the gap continues it). Requests are ordered by event_ts, then
    request_id; retries of a request count once.

    Returns ``session_id, start_ts, end_ts, requests, intents`` (distinct non-null, ascending).
    """
    once = requests.where(F.col("event_ts").isNotNull()).groupBy("request_id").agg(
        F.min_by(F.struct("session_id", "event_ts", "intent"), F.col("received_at")).alias("_r")
    ).select("request_id", "_r.session_id", "_r.event_ts", "_r.intent")
    intents = F.when(F.col("intent").isNull(), F.array().cast("array<string>")).otherwise(F.array("intent"))
    single = once.select(
        "session_id", F.col("event_ts").alias("start_ts"), F.col("event_ts").alias("end_ts"), F.lit(1).cast("long").alias("requests"),
        intents.alias("intents"), "request_id",
    )
    return join_conversations(single, gap_minutes, ["request_id"])


def join_conversations(parts: DataFrame, gap_minutes: int = 30, ties: list[str] | None = None) -> DataFrame:
    """Joins parts of conversations of which none overlaps another, where at most ``gap_minutes`` lie between them.

    ``parts`` and the result hold ``session_id, start_ts, end_ts, requests, intents``; ``ties``
    orders parts that start together.
    """
    rows = previous_in_order(parts, "session_id", [F.col("start_ts"), *map(F.col, ties or [])], ["end_ts"])
    gap = F.unix_micros("start_ts") - F.unix_micros("_prev_end_ts")
    starts = F.col("_prev_end_ts").isNull() | (gap > F.lit(gap_minutes * 60_000_000))
    return with_runs(rows, starts, "_conv").groupBy("_conv").agg(
        F.first("session_id").alias("session_id"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("requests").alias("requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("intents")))).alias("intents"),
    ).drop("_conv")


def latest_display(replies: DataFrame) -> DataFrame:
    """Per session, the state set by its last reply (event_ts with NULL first, then request_id)."""
    order = F.struct(F.col("event_ts").isNotNull().alias("a"), F.col("event_ts").alias("t"), F.col("request_id").alias("r"))
    latest = replies.groupBy("session_id").agg(F.max_by(F.struct("gallery", "event_ts", "request_id"), order).alias("_s"))
    return latest.select(
        "session_id", F.col("_s.gallery").alias("gallery"), F.col("_s.event_ts").alias("updated_ts"), F.col("_s.request_id").alias("request_id")
    )


def display_feed(replies: DataFrame) -> DataFrame:
    """Per session, the gallery updates pushed to the screen: non-empty states that differ from
    the last one pushed. A clear pushes nothing and does not reset that memory.

    Replies are ordered by event_ts (NULL first), then request_id; the previous shown state
    comes from a join on global position and the sequence number from per-session
    positions, so a busy session is not sorted in one task.
    """
    once = replies.dropDuplicates(["request_id"]).where(~F.col("cleared") & F.col("gallery").isNotNull())
    order = [F.col("event_ts").asc_nulls_first(), F.col("request_id")]
    rows = previous_in_order(once.select("session_id", "event_ts", "request_id", "gallery"), "session_id", order, ["gallery"])
    emitted = rows.where(F.col("_prev_gallery").isNull() | (F.col("_prev_gallery") != F.col("gallery"))).drop("_pos", "_prev_gallery")
    numbered = with_positions(emitted, order, by=["session_id"], name="_seq")
    return numbered.select("session_id", (F.col("_seq") + 1).alias("seq"), "event_ts", "request_id", "gallery")


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Requests and distinct sessions per UTC hour of event time and intent (retries once)."""
    once = parsed.where(F.col("event_ts").isNotNull()).dropDuplicates(["request_id"])
    return once.groupBy(F.window("event_ts", "1 hour").alias("w"), "intent").agg(
        F.count("*").alias("requests"), F.countDistinct("session_id").alias("sessions")
    ).select(F.col("w.start").alias("window_start"), "intent", "requests", "sessions")
