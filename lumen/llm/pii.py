"""Personal data in documents: e-mail addresses, IP addresses, card and phone numbers.

Generators propose spans, and their rules confirm those in standard notation. Looser
generators also propose what people write instead, such as "name (at) host (dot) org" or a
phone number without its country. Gradient-boosted trees judge those by their format and
the words before them. The trees learn from the corpus itself: confirmed spans and the same
data in other notations are examples, and what failed the rules and broken variants are
counter-examples. Held-out examples set the probability from which a span counts.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumen.llm.tables import cut

KINDS = ("email", "ip", "card", "phone")
_NAME = "[A-Za-z0-9._%+-]"
#: Possessive repeats and look-behinds keep the search linear in the text; they match what the plain patterns match.
GENERATORS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "loose email": rf"(?<!{_NAME}){_NAME}++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "loose number": r"(?<![0-9A-Za-z.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,18}(?![0-9A-Za-z-])",
}
#: Spans that the trees are fitted on at most; each gives a few examples.
TRAINING_SPANS = 5_000
#: The share of spans over the threshold that must be right among held-out examples.
PRECISION = 0.99
_CONTEXT = 24


def _proposed(text: Column, name: str) -> Column:
    """The generator's matches in order, each with the length of the text since the last one and its context."""
    found = F.regexp_extract_all(text, F.lit(GENERATORS[name]), F.lit(0))
    row = lambda pieces: lambda value, i: F.struct(
        F.lit(name).alias("generator"), i.alias("at"), value.alias("value"), F.length(F.get(pieces, i)).alias("gap"), F.right(F.get(pieces, i), F.lit(_CONTEXT)).alias("before")
    )
    listed = F.transform(F.array(F.struct(found.alias("found"), F.split(text, GENERATORS[name], -1).alias("pieces"))), lambda x: F.transform(x["found"], row(x["pieces"])))[0]
    return F.when(text.rlike(GENERATORS[name]), listed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number of ordinary length is right."""
    places = F.filter(F.split(F.reverse(F.substring(digits, 1, 40)), ""), lambda x: x != "")
    weighed = F.transform(places, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise((2 * x.cast("int")) % 10 + F.when(x.cast("int") > 4, 1).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, x: total + x) % 10 == 0


def _confirmed() -> Column:
    """Whether a base generator's ``value`` keeps its kind's rule."""
    value, digits = F.col("value"), _digits(F.col("value"))
    small = F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3) & (F.right(x, F.lit(3)).cast("int") <= 255))
    return (
        F.when(F.col("generator") == "email", True)
        .when(F.col("generator") == "ip", small)
        .when(F.col("generator") == "card", F.length(digits).between(13, 19) & _luhn(digits))
        .when(F.col("generator") == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def _features(df: DataFrame) -> DataFrame:
    """``df(value, before)`` with a vector of format and context features."""
    value, before, digits = F.substring("value", 1, 80), F.lower("before"), _digits(F.substring("value", 1, 80))
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    widths = F.transform(groups, lambda g: F.length(g))
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    count = lambda what: number(F.length(value) - F.length(F.translate(value, what, "")))
    columns = {
        "length": number(F.length("value")), "digits": number(F.length(digits)), "groups": number(F.size(groups)),
        "widest": number(F.array_max(widths)), "first": number(F.get(widths, F.lit(0))), "last": number(F.get(widths, F.size(widths) - 1)),
        "dots": count("."), "dashes": count("-"), "spaces": count(" "), "brackets": count("()[]"),
        "at": number(value.rlike(r"@|[(\[]at[)\]]")), "check_digit": number(_luhn(digits)),
        "largest": number(F.array_max(F.transform(groups, lambda g: F.right(g, F.lit(4)).cast("int")))),
        "says_phone": number(before.rlike("phone|tel|call|fax|mobil")), "says_card": number(before.rlike("card|visa|master|amex|carte|karte")),
        "says_mail": number(before.rlike("mail|contact|write")), "assigned": number(before.rlike("[=:#\"'] ?$")),
    }
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df.withColumns(columns)).drop(*columns)


def _examples(spans: DataFrame) -> DataFrame:
    """Labelled variants ``value, before, label, held_out`` of a bounded number of spans."""
    some = cut(spans.where("not generator like 'loose%'").orderBy(F.xxhash64("value", "row", "start")).limit(TRAINING_SPANS))
    value, yes = F.col("value"), F.col("confirmed")
    plain = F.regexp_replace(value, r"^\+[0-9]+ ?", "")
    variants = {
        "email": [(F.regexp_replace(F.replace(value, F.lit("@"), F.lit(" (at) ")), r"\.", " (dot) "), 1), (F.regexp_replace(value, r"@.*", "@ home. Then"), 0)],
        "ip": [(F.regexp_replace(value, r"\.[0-9]+$", ""), 0), (F.regexp_replace(value, r"\.", " "), 0)],
        "card": [(F.regexp_replace(value, r"([0-9]{4})(?=[0-9])", "$1."), 1), (F.concat(F.expr("substring(value, 1, length(value) - 1)"), ((F.right(value, F.lit(1)).cast("int") + 3) % 10).cast("string")), 0)],
        "phone": [(plain, 1), (F.regexp_replace(plain, "[() -]+", "."), 1), (F.regexp_replace(plain, "[^0-9]", ""), 0)],
    }
    made = some.select("value", "before", yes.cast("double").alias("label"))
    for kind, changed in variants.items():
        for new, label in changed:
            made = made.unionByName(some.where(yes & (F.col("generator") == kind)).select(new.alias("value"), "before", F.lit(float(label)).alias("label")))
    return _features(made).withColumn("held_out", F.pmod(F.xxhash64("value"), F.lit(4)) == 0)


def fit(spans: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Trees and the least probability at which held-out examples are right often enough; None without both labels."""
    examples = cut(_examples(spans))
    if examples.where("not held_out").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(examples.where("not held_out"))
    scored = model.transform(examples.where("held_out")).groupBy(F.floor(100 * vector_to_array("probability")[1]).alias("p")).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    threshold, right, n = 1.01, 0.0, 0
    for row in sorted(scored.collect(), key=lambda r: -r.p):  # at most 101 rows
        right, n = right + row.right, n + row.n
        if right >= PRECISION * n:
            threshold = row.p / 100
    return model, max(threshold, 0.5)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs(doc_id, text)``.

    ``spans`` lists ``kind, start, end, base`` in order of kind and start, in characters, the end
    exclusive. ``base`` marks what the rules confirm; the others were accepted by the trees, and
    never overlap one that is confirmed. Null and empty texts have no spans. Texts are read once;
    what goes on is one row for each proposed span.
    """
    text = F.coalesce("text", F.lit(""))
    proposed = F.concat(*[F.coalesce(_proposed(text, g), F.array().cast("array<struct<generator:string,at:int,value:string,gap:int,before:string>>")) for g in GENERATORS])
    rows = cut(docs.select("doc_id", proposed.alias("proposed")).withColumn("row", F.monotonically_increasing_id()))
    so_far = Window.partitionBy("row", "generator").orderBy("at")
    spans = rows.select("row", F.explode("proposed").alias("x")).select("row", "x.*").withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
    spans = cut(spans.withColumns({"start": F.col("end") - F.length("value"), "confirmed": _confirmed()}))
    kind = lambda c: F.array_position(F.array(*map(F.lit, KINDS)), c).cast("int")
    base = spans.where("confirmed").select("row", kind(F.col("generator")).alias("kind"), "start", "end", F.lit(True).alias("base"))
    found = base
    fitted = fit(spans)
    if fitted:
        model, threshold = fitted
        taken = base.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
        free = spans.where("generator like 'loose%'").join(taken, "row", "left")
        overlaps = F.exists("taken", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")))
        free = _features(free.where(~F.coalesce(overlaps, F.lit(False))))
        digits = F.length(_digits(F.col("value")))
        named = F.when(F.col("generator") == "loose email", 1).when((digits >= 13) & _luhn(_digits(F.col("value"))), 3).when(digits.between(9, 15), 4)
        added = model.transform(free).where(vector_to_array("probability")[1] >= threshold).select("row", named.alias("kind"), "start", "end", F.lit(False).alias("base"))
        found = base.unionByName(added.where("kind is not null"))
    grouped = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "base"))).alias("spans"))
    named = F.transform("spans", lambda x: F.struct(F.get(F.array(*map(F.lit, KINDS)), x["kind"] - 1).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["base"].alias("base")))
    return rows.select("row", "doc_id").join(grouped, "row", "left").select("doc_id", F.coalesce(named, F.array().cast("array<struct<kind:string,start:long,end:long,base:boolean>>")).alias("spans"))
