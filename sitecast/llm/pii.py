"""Personal data in documents: strict formats, and near misses selected by boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecast.llm.spans import match_spans, replace_spans, spans_text, tagged
from sitecast.llm.storage import stored

# Repeated groups are possessive: Java then loops instead of recursing, however long the text.
LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# High-recall generator: any group of seven or more digits with up to two separators between them.
NUMBER = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
# Parts of such a group that may be numbers of their own, sought from every run of digits in it: a card written in
# one piece or in fours, and the longest phone number that ends before a space.
PART_START = r"(?=(.{1,64}))[+(]?[0-9]++"  # group 1 holds more than any part and the digits after it
CARD_PARTS = (
    r"^[0-9]{16,19}(?![0-9])",
    r"^[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])",
    r"^[0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-]?[0-9]{1,3}(?![0-9])",
)
PHONE_PART = r"^[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![().-]*[0-9])"
KINDS = ("email", "ip", "card", "phone", "number")

# An international prefix that is set apart from at least seven more digits.
PREFIX = r"^\+[0-9]{1,3}[\x20.-]*+(?=[(\x20.-]*+(?:[0-9][^0-9]*+){7})(?<=[\x20.-])"

CONTEXT_CHARS = 24
# What a number looks like without its leading +, which only strict formats ask for (`bare`), and what stands around it.
FEATURES = {
    "digits": "length(digits)",
    "separators": "length(bare) - length(digits)",
    "groups": "size(split(bare, '[^0-9]+'))",
    "brackets": "CAST(contains(value, '(') AS INT)",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "longest_group": "array_max(transform(split(bare, '[^0-9]+'), g -> length(g)))",
    "leading_zero": "CAST(digits LIKE '0%' AS INT)",
    "distinct_digits": "size(array_distinct(split(digits, '')))",
    "inside_word": r"CAST(before rlike '[\\p{L}0-9_/=.-]$' OR after rlike '^[\\p{L}_/=]' AS INT)",
    "near_contact": "CAST(lower(before) rlike 'tel|phone|fon|call|fax|mobil|contact|@' AS INT)",
    "near_payment": "CAST(lower(before) rlike 'card|visa|iban|account|konto|compte|cuenta' AS INT)",
}


@dataclass(frozen=True)
class BoostingParams:
    """recall is the share of held-out confirmed numbers, their telling marks removed, that must reach the score threshold."""

    trees: int = 10
    depth: int = 3
    recall: float = 0.95
    least_examples: int = 20
    seed: int = 11


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the right doubled, sum divisible by 10."""
    terms = F.transform(
        F.split(F.reverse(_digits(value)), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)),
    )
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0


def _octets(value: Column) -> Column:
    return ~F.exists(
        F.split(value, r"\."),
        lambda p: (F.length(F.ltrim(p, F.lit("0"))) > 3) | (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") > "255"),
    )


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of the strict formats by kind: e-mail and IPv4 addresses, payment cards, international phone numbers."""
    return {
        "email": match_spans(text, EMAIL, "@"),
        "ip": match_spans(text, ADDRESS, None, _octets),
        "card": match_spans(text, CARD, None, _luhn),
        "phone": match_spans(text, PHONE, r"\+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
    }


def _confirmed(value: Column) -> Column:
    """Whether a number taken by itself is a payment card or an international phone number."""
    size = F.length(_digits(value))
    card = value.rlike(r"^[0-9](?:[\x20-]?[0-9])*+$") & size.between(16, 19)
    return F.when(value.startswith("+"), size.between(8, 15)).when(card, _luhn(value)).otherwise(False)


def _parts(group: Column) -> Column:
    """Numbers that may stand side by side in a digit group. They may overlap, and share the context before the group."""

    def starting(piece: Column, rest: Column) -> Column:
        values = F.array_distinct(F.array(*[F.regexp_extract(rest, pattern, 0) for pattern in (*CARD_PARTS, PHONE_PART)]))
        start = group["start"] + piece["start"]
        end = lambda v: start + F.length(v)
        return F.transform(
            F.filter(values, lambda v: (v != "") & ((start > group["start"]) | (end(v) < group["end"]))),
            lambda v: F.struct(
                start.alias("start"),
                end(v).alias("end"),
                v.alias("value"),
                F.concat(group["before"], F.when(piece["start"] > 0, " ").otherwise("")).alias("before"),
                F.when(end(v) < group["end"], F.substring(rest, F.length(v) + 1, F.lit(CONTEXT_CHARS))).otherwise(group["after"]).alias("after"),
            ),
        )

    rests = F.regexp_extract_all(group["value"], F.lit(PART_START), F.lit(1))
    return F.flatten(F.zip_with(match_spans(group["value"], PART_START), rests, starting))


def _numbers(found: DataFrame) -> DataFrame:
    """Every digit group and part of one: row, start, end, value, before, after, whether it is a `part`, and
    `strict` (1 where a strict span covers it)."""
    groups = found.select("row", F.explode("numbers").alias("c"))
    parts = groups.select("row", F.explode(_parts(F.col("c"))).alias("c"))
    known = found.select("row", F.explode("strict").alias("c")).select("row", "c.start", "c.end", F.lit(True).alias("known"))
    spans = groups.select("row", "c.*", F.lit(False).alias("part")).unionByName(parts.select("row", "c.*", F.lit(True).alias("part")))
    # Of the strict spans that start no later, the one that reaches furthest tells whether any covers a number.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.coalesce(F.max(F.when(F.col("known"), F.col("end"))).over(earlier), F.lit(0))
    covered = spans.unionByName(known, allowMissingColumns=True).withColumn("strict", (reach >= F.col("end")).cast("int"))
    return covered.filter("known IS NULL").drop("known")


def _featured(rows: DataFrame) -> DataFrame:
    digits = rows.withColumn("digits", _digits(F.col("value"))).withColumn("bare", F.ltrim(F.col("value"), F.lit("+")))
    return digits.select("*", *[F.expr(f"CAST({e} AS DOUBLE)").alias(f"f_{n}") for n, e in FEATURES.items()])


def fit_selector(candidates: DataFrame, params: BoostingParams) -> tuple[PipelineModel, float] | None:
    """Boosted trees telling personal numbers from others, and the least score of a personal one.

    candidates: numbers with their context and `strict` (1 where a strict format confirms the number).
    Confirmed phone numbers are also learnt from without their international prefix. Numbers that no
    format confirms may be personal all the same, so the threshold comes from confirmed ones alone:
    the wanted share of those held out must reach it. All candidates take part, a fifth of them held out.
    None when there are too few confirmed or unconfirmed ones to learn from.
    """
    examples = candidates.withColumn("h", F.xxhash64("value", "before", F.lit(params.seed))).withColumn("label", F.col("strict").cast("double"))
    local = F.regexp_replace("value", PREFIX, "")
    forms = F.when(F.col("strict") == 1, F.array_distinct(F.array(F.col("value"), local))).otherwise(F.array("value"))
    examples = stored(_featured(examples.withColumn("value", F.explode(forms))), "pii-examples")
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < params.least_examples:
        return None
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features"),
            GBTClassifier(maxIter=params.trees, maxDepth=params.depth, seed=params.seed),
        ]
    )
    held_out = F.pmod("h", F.lit(5)) == 0
    model = pipeline.fit(examples.filter(~held_out))
    scores = model.transform(examples.filter(held_out & (F.col("label") == 1))).select(vector_to_array("probability")[1].alias("score"))
    threshold = scores.agg(F.percentile_approx("score", 1 - params.recall, 10000)).first()[0]
    return None if threshold is None else (model, threshold)


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Personal data of every document.

    Strict formats are always reported. Other digit groups, and the numbers that may stand side
    by side in them, are candidates: those that are a card or phone number when taken by
    themselves are selected, and trees boosted on format and context, with the numbers that a
    strict format confirms as examples, select those that look alike. They are reported as kind
    `number` unless a strict span covers them, and may overlap other spans.

    Returns one row per input row: doc_id and `spans`, an array of (start, rank, end, kind,
    value) by kind, then start, positions in code points. Null and empty texts have none.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return _scan(docs.select(F.col(id_col).alias("doc_id"), text.alias("body")), params).select("doc_id", "spans")


def _scan(rows: DataFrame, params: BoostingParams, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strict and selected spans of (doc_id, body) rows; `keep` names columns to carry along."""
    strict = [tagged(spans, kind, KINDS.index(kind)) for kind, spans in strict_spans(F.col("body")).items()]
    context = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["value"].alias("value"),
        F.substring("body", F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        F.substring("body", s["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after"),
    )
    found = stored(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            *keep,
            F.concat(*strict).alias("strict"),
            F.transform(match_spans(F.col("body"), NUMBER), context).alias("numbers"),
        ),
        "pii-candidates",
    )
    numbers = stored(_numbers(found.filter(F.size("numbers") > 0)), "pii-numbers")
    selector = fit_selector(numbers.filter("NOT part"), params)
    loose = numbers.filter("strict = 0").withColumn("certain", _confirmed(F.col("value")))
    if selector is None:
        selected = loose.filter("certain")
    else:
        model, threshold = selector
        selected = model.transform(_featured(loose)).filter(F.col("certain") | (vector_to_array("probability")[1] >= threshold))
    # A selected part stands for the smaller ones inside it.
    larger = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.when(F.col("part"), F.col("end"))).over(larger), F.lit(0))
    chosen = stored(
        selected.select("row", "start", "end", "value", "certain", reach.alias("reach"))
        .filter("certain OR reach < end")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "value"))).alias("extra")),
        "pii-selected",
    )
    extra = F.coalesce(tagged(F.col("extra"), "number", KINDS.index("number")), F.array().cast(found.schema["strict"].dataType))
    # Texts may be carried along: only those with digit groups are joined, and where few numbers were selected none is moved.
    joined = found.filter(F.size("numbers") > 0).join(chosen, "row", "left").select("row", "doc_id", *keep, F.concat("strict", extra).alias("spans"))
    return joined.unionByName(found.filter(F.size("numbers") == 0).select("row", "doc_id", *keep, F.col("strict").alias("spans")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each strict format, a hash of those spans, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind in KINDS[:-1]],
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"] != "number")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        count("number"),
    )


def redact(docs: DataFrame, text_col: str = "text", params: BoostingParams = BoostingParams()) -> DataFrame:
    """Documents with every personal span replaced by its kind, e.g. <EMAIL>; all columns are kept.

    Selected numbers are replaced along with the strict formats. A text without any, or null, is unchanged.
    """
    rows = docs.select(
        F.lit(None).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"), F.struct(*docs.columns).alias("doc")
    )
    found = _scan(rows, params, keep=("doc",))
    clean = replace_spans(F.col(f"doc.{text_col}"), F.col("spans"))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"doc.{c}") for c in docs.columns])
