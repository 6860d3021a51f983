"""Personal data in texts: fixed rules, and boosted trees for the rest.

Generators propose every span that might be personal data, overlapping ones
too. Rules decide on those of known form: mail addresses, IP addresses, payment
cards and international phone numbers. Boosted trees judge all other numbers
and spelt-out addresses by their form and the words around them; the threshold
of each kind is set on findings that the trees have not seen.

Everything is a DataFrame or SQL function. The text stays where it is read:
only positions, and no text, are shuffled.
"""

from __future__ import annotations

import dataclasses
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.session import keep

# Patterns never try a place again that lies inside a run they have read, so
# their time grows with the text alone.
_MAIL = "[A-Za-z0-9._%+-]"
GENERATORS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z])[(]?+[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+",
    "address": rf"(?<!{_MAIL}){_MAIL}++(?: ?[(\[](?:at|AT)[)\]] ?| (?:at|AT) )[A-Za-z0-9-]++(?:(?i: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]++)++",
}
# What a text must hold to have any span of a kind; the others are not read.
_NEEDS = {"email": ["@"], "phone": ["+"], "address": [" at ", " AT ", "(at)", "[at]", "(AT)", "[AT]"]}
KINDS = tuple(GENERATORS)
RULES = KINDS[:4]

_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
_BEFORE, _AFTER = 40, 12

# Labelled findings that one fit reads, and the share of accepted findings that
# must be personal data.
FIT_ROWS = 6000
PRECISION = 0.98


@dataclasses.dataclass
class PersonalDataModel:
    """Trees, and the least score of an accepted span of each kind."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: Column, value: Column) -> Column:
    """Whether a span that a rule's generator proposes is what it looks like."""
    n = F.length(_digits(value))
    return (
        F.when(kind == 0, F.lit(True))
        .when(kind == 1, value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == 2, n.between(12, 19) & F.call_function("luhn_check", _digits(value)))
        .when(kind == 3, n.between(9, 15))
        .otherwise(F.lit(False))
    )


def _features(kind: Column, value: Column, before: Column, after: Column) -> list[Column]:
    """Form and surroundings of a span, as numbers."""
    digits = _digits(value)
    yes = lambda column: column.cast("double")
    return [
        yes(kind == 5),
        F.length(value).cast("double"),
        F.length(digits).cast("double"),
        F.length(F.regexp_replace(value, "[0-9A-Za-z]+", "")).cast("double"),
        yes(value.rlike("^[(]?0[1-9]")),
        yes(value.rlike("^(?:19|20)[0-9]{2}(?![0-9])")),
        yes(value.rlike("^[(]?[0-9]{3}[) -]{1,2}[0-9]{3}[ .-][0-9]{4}$")),
        yes(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")),
        yes(value.rlike(r"[(\[]")),
        yes(value.rlike(r"(?i) dot |[(\[]dot")),
        yes(before.rlike(r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|reach|contact|whatsapp|sms)\b[^0-9]{0,14}$")),
        yes(before.rlike(r"(?i)\b(ssn|social security|passport|account|iban|tax id|licen[cs]e no|born|insurance)\b[^0-9]{0,14}$")),
        yes(before.rlike(r"(?i)\b(mail|e-mail|email|write|address)\b.{0,14}$")),
        yes(before.rlike(r"(?i)\b(order|invoice|isbn|version|ticket|serial|item|part|sku|page|row|total|build|id|no)\b[^0-9]{0,6}$")),
        yes(before.rlike("[|;,=/#_.-] ?$")),
        yes(after.rlike("^[0-9A-Za-z_%/=]")),
    ]


N_FEATURES = 16


def _proposals(texts: DataFrame, text: str, own: list[str]) -> DataFrame:
    """One row for each proposed span, at least one for each row of ``texts``:
    columns ``own``, the row's number, kind, place among its kind, characters
    since the last of its kind, length, whether a rule holds, and features."""
    at = range(len(KINDS))
    found = texts.select(F.monotonically_increasing_id().alias("__row"), *own, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    found = found.withColumn("__digits", F.col("__text").rlike("[0-9]"))

    def read(kind: str, column: Column) -> Column:
        needs = [F.contains("__text", F.lit(part)) for part in _NEEDS.get(kind, [])]
        return F.when(reduce(or_, needs) if needs else F.col("__digits"), column).otherwise(F.array(F.lit("")).cast("array<string>"))

    between = [read(kind, F.split("__text", p, -1)).alias(f"__p{k}") for k, (kind, p) in enumerate(GENERATORS.items())]
    matches = [read(kind, F.regexp_extract_all("__text", F.lit(p), F.lit(0))).alias(f"__v{k}") for k, (kind, p) in enumerate(GENERATORS.items())]
    found = found.select("__row", *own, *between, *matches)

    def spans(k: int) -> Column:
        # Texts between spans: one more than spans.
        near = F.arrays_zip(F.col(f"__v{k}").alias("value"), F.col(f"__p{k}").alias("left"), F.slice(f"__p{k}", 2, F.size(f"__p{k}")).alias("right"))
        cut = F.transform(
            near,
            lambda x, i: F.struct(F.lit(k).alias("kind"), i.alias("i"), F.length(x["left"]).cast("bigint").alias("gap"), x["value"].alias("value"), F.right(x["left"], F.lit(_BEFORE)).alias("before"), F.left(x["right"], F.lit(_AFTER)).alias("after")),
        )
        # The text after the last span has none beside it; nor have unread texts.
        return F.filter(cut, lambda x: x["value"] != "")

    each = found.select("__row", *own, F.explode_outer(F.concat(*map(spans, at))).alias("__s"))
    kind, value, before, after = (F.col(f"__s.{c}") for c in ("kind", "value", "before", "after"))
    return each.select(
        "__row", *own, kind.alias("__kind"), F.col("__s.i").alias("__i"), F.col("__s.gap").alias("__gap"), F.length(value).cast("bigint").alias("__length"), _holds(kind, value).alias("__holds"),
        *[F.coalesce(f, F.lit(0.0)).alias(f"__f{i}") for i, f in enumerate(_features(kind, value, before, after))],
    )


def _located(spans: DataFrame) -> DataFrame:
    """With ``__start`` and ``__end`` of each span, in code points."""
    same = Window.partitionBy("__row", "__kind").orderBy("__i")
    end = F.sum(F.col("__gap") + F.col("__length")).over(same)
    return spans.repartition("__row").withColumn("__end", end).withColumn("__start", F.col("__end") - F.col("__length"))


def _assembled(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"__f{i}" for i in range(N_FEATURES)], outputCol="__features").transform(spans)


def example_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Made-up findings to learn from: phone, identity and account numbers and
    spelt-out addresses, beside dates, orders, versions and plain prose."""
    drawn = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    pick = lambda salt, *options: F.get(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), drawn(salt, len(options)).cast("int"))
    number = lambda salt, n: F.lpad(drawn(salt, 10**n).cast("string"), n, "0")
    word = lambda salt: F.concat(*[pick(f"{salt}{i}", "ra", "ne", "ti", "lo", "mas", "en", "ber", "ku", "") for i in range(3)], F.lit("n"))
    form = lambda pattern, *parts: F.format_string(pattern, *parts)
    a, b, c = number("a", 3), number("b", 3), number("c", 4)
    personal = pick(
        "personal", form("(%s) %s-%s", a, b, c), form("%s-%s-%s", a, b, c), form("%s %s %s", a, b, c), form("0%s %s%s", a, b, c), form("0%s/%s%s", a, b, c), form("%s-%s-%s", a, number("d", 2), c), form("%s %s %s %s", c, number("e", 4), number("f", 4), number("d", 2)),
        form("%s (at) %s (dot) org", word("u"), word("v")), form("%s.%s [at] %s.com", word("u"), word("w"), word("v")), form("%s at %s dot net", word("u"), word("v")),
    )
    leads = pick("lead", "phone ", "call me at ", "tel. ", "mobile: ", "ssn ", "account ", "passport ", "fax ", "contact: ", "reach us: ", "write to ", "mail: ")
    other = pick(
        "other", form("20%s-%s-%s 20%s", number("g", 2), number("h", 2), number("i", 2), number("j", 2)), form("%s%s%s%s", c, number("e", 4), number("f", 4), number("k", 4)), form("%s%s", a, c), form("978-%s-%s-1", a, number("l", 5)), form("%s.%s.%s.%s.%s", a, b, a, b, a),
        form("%s-%s%s", a, b, c), form("%s %s %s %s", a, b, a, b), F.repeat(F.concat(b, F.lit(" ")), F.lit(9)), F.repeat(F.concat(number("n", 1), F.lit(" ")), F.lit(30)), form("%s/%s/%s", a, c, b), form("%s at %s.Then", word("u"), word("v")), form("%s at %s.%s", word("u"), word("v"), number("m", 1)), form("%s at the.%s", word("u"), word("v")),
    )
    plain = pick("plain", "order ", "invoice no ", "isbn ", "version ", "| ", "total ", "", "", "", "item ", "id=")
    drawn_rows = spark.range(0, rows, 1, 2).withColumn("is_personal", drawn("label", 2) == 1)
    before = F.concat(word("x"), F.lit(" "), word("y"), F.lit(" "), F.when(F.col("is_personal") & (drawn("bare", 5) > 0), leads).when(F.col("is_personal"), F.lit("")).otherwise(plain))
    value = F.when(F.col("is_personal"), personal).otherwise(other)
    made = drawn_rows.select("is_personal", before.alias("before"), value.alias("value"), F.concat(pick("end", " ", ", ", ".\n", " | "), word("z")).alias("after"))
    start = F.length("before").cast("bigint")
    return made.select(F.concat("before", "value", "after").alias("text"), start.alias("start"), (start + F.length("value")).alias("end"), "is_personal")


def fit(labelled: DataFrame, precision: float = PRECISION, rows: int = FIT_ROWS) -> PersonalDataModel:
    """Learn from reviewed findings: ``text``, ``start``, ``end`` (code points)
    and ``is_personal``. At most ``rows`` of them are read, chosen by hash.

    Three quarters grow the trees. The rest sets the threshold of each kind:
    the lowest score above which ``precision`` of the findings are personal
    data, or one that nothing reaches."""
    used = labelled.select("text", "start", "end", "is_personal").dropna().orderBy(F.xxhash64("text", "start", "end"), "text", "start", "end", "is_personal").limit(rows)
    used = used.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    spans = _located(_proposals(used, "text", ["start", "end", "is_personal", "held"]))
    spans = keep(_assembled(spans.where("__kind >= 4 AND __start < end AND start < __end")).select("__kind", "__features", "held", F.col("is_personal").cast("double").alias("label")).coalesce(2))
    trees = GBTClassifier(featuresCol="__features", labelCol="label", maxIter=10, maxDepth=4, stepSize=0.3, seed=5, cacheNodeIds=False).fit(spans.where("NOT held"))
    known = trees.transform(spans.where("held")).select("__kind", "label", vector_to_array("probability")[1].alias("score")).collect()
    spans.unpersist()
    thresholds = {}
    for k in range(len(RULES), len(KINDS)):
        good, thresholds[KINDS[k]] = 0.0, 2.0
        ranked = sorted(((r["score"], r["label"]) for r in known if r["__kind"] == k), reverse=True)
        for i, (score, label) in enumerate(ranked, 1):
            good += label
            if (i == len(ranked) or ranked[i][0] < score) and good >= precision * i:
                thresholds[KINDS[k]] = score
    return PersonalDataModel(trees, thresholds)


def find(documents: DataFrame, model: PersonalDataModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans``, an array of (start, kind, end, score, covered) by
    start and kind, for each row of ``documents``. Positions are code points,
    the end exclusive; ``kind`` counts :data:`KINDS` from 0, and ``covered`` is
    the end of all earlier spans.

    Spans of the rules score 1 and always stay. Spans that the trees accept
    join them where they overlap none of these. Null and empty texts have no
    spans; rows without an id and rows that share one are kept apart. Other
    columns are ignored.
    """
    spans = _assembled(_proposals(documents.select(F.col(id).alias("__id"), F.col(text).alias("__t")), "__t", ["__id"]))
    score = F.when(F.col("__holds"), F.lit(1.0)).otherwise(vector_to_array("probability")[1])
    least = F.get(F.array(*[F.lit(model.thresholds.get(k, 0.0)) for k in KINDS]), F.col("__kind"))
    scored = model.trees.transform(spans).select("__row", "__id", "__kind", "__i", "__gap", "__length", "__holds", score.alias("__score"), ((F.col("__kind") >= len(RULES)) & (score >= least)).alias("__accepted"))
    so_far = lambda *order: Window.partitionBy("__row").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = lambda column: F.when(F.col("__holds"), F.col(column))
    reached = F.max(held("__end")).over(so_far("__start", "__kind"))
    next_one = F.min(held("__start")).over(so_far(F.desc("__start"), F.desc("__kind")))
    free = F.coalesce(reached <= F.col("__start"), F.lit(True)) & F.coalesce(next_one >= F.col("__end"), F.lit(True))
    stays = F.col("__holds") | (F.col("__accepted") & free)
    earlier = Window.partitionBy("__row").orderBy("__start", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("__stays"), F.col("__end"))).over(earlier), F.lit(0))
    span = F.struct(F.col("__start").alias("start"), F.col("__kind").alias("kind"), F.col("__end").alias("end"), F.col("__score").alias("score"), covered.alias("covered"))
    marked = _located(scored).withColumn("__stays", stays).select("__row", "__id", F.when(F.col("__stays"), span).alias("__span"))
    return marked.groupBy("__row").agg(F.first("__id").alias(id), F.array_sort(F.collect_list("__span")).alias("spans")).select(id, "spans")


def redacted(text: Column | str, spans: Column | str) -> Column:
    """The text with every span that :func:`find` returns replaced by its kind,
    as in ``[email]``; null stays null."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    kinds = F.array(*map(F.lit, KINDS))
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    parts = F.transform(spans, lambda s: F.concat(cut(s["covered"], s["start"]), F.lit("["), F.get(kinds, s["kind"]), F.lit("]")))
    rest = cut(F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)), F.length(text))
    return F.concat(F.array_join(parts, ""), rest)
