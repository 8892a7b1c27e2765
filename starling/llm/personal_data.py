"""Personal data in texts: patterns propose spans, boosted trees decide.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers; these base spans always count.  Wider patterns propose more candidates,
such as phone numbers without a plus sign, which may overlap each other.
Gradient-boosted trees score these by their format and by the words around them.
They learn from invented base matches rewritten in the wider forms, and thresholds
calibrated on examples kept apart select spans.  The examples are always the same, so
a text gives the same spans in every table.

Everything runs as DataFrame operations.  Patterns use possessive repeats and
start at the edges of runs, so their time stays in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.runtime import cut_lineage
from starling.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Base patterns, written so that a failed match is not tried again inside the same run of characters.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider patterns for further candidates of the same kinds.
WIDE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|@)[\])]\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[\[(](?:dot|\.)[\])]\x20?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "card": r"(?<![0-9.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?:\([0-9]{2,5}\)|00[0-9]{1,3}|0[0-9]{2,4})[\x20./-][0-9](?:[\x20./-]?[0-9]){5,11}+(?![0-9])",
}
# Text that has to be there for a pattern to match; a cheap test before the patterns.
NEEDS = {"email": r"@|(?i)[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]|[0-9][)\x20./-]"}
# Words that announce personal data, in the languages of the corpus.
CONTEXT = r"(?i)\b(?:e-?mail|mail|contact|contacto|kontakt|tel|phone|call|mobile|fax|telefon|handy|téléphone|teléfono|card|visa|karte|carte|tarjeta|ip|host|server)\b[^.\n]{0,12}$"
AROUND = 24
BLOCK = 256
MATCHES = "array<struct<start:int,found:string,before:string,after:string>>"
# Examples to fit on, for each kind and label, and the fewest of each label that both parts of them need.
FIT_EXAMPLES = 3_000
LEAST_EXAMPLES = 50
LEAST_PRECISION = 0.98
EXAMPLES = 4_000
_MODELS: dict[str, SpanModel] = {}
FEATURES = ("digits", "length", "separators", "luhn", "at", "dots", "brackets", "octets", "letters_before", "letters_after", "announced", "kind_no")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; appending to short arrays keeps long texts linear."""

    def cut(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
        return F.when(F.size(values) > 0, blocks).otherwise(F.slice(F.array(values), 1, 0))

    return bound(values, cut)


def matches(text: Column, pattern: str) -> Column:
    """Array of ``(start, found, before, after)`` for all matches, left to right.

    Starts count code points; ``before`` has up to ``AROUND`` characters ahead of the match,
    ``after`` the one behind it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The texts between the matches give their places.
    between, none = F.split(text, pattern, -1), F.array().cast(MATCHES)

    def parts(both: Column) -> Column:
        size, later = F.size(both.found), lambda values: F.slice(values, F.lit(2), F.size(both.found))
        return F.arrays_zip(F.slice(both.gaps, F.lit(1), size).alias("gap"), both.found.alias("found"), later(both.gaps).alias("gap_after"), later(both.found).alias("found_after"))

    def state(at: Column, tail: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), tail.alias("tail"), out.alias("out"))

    def step(now: Column, part: Column) -> Column:
        start, before = now.at + F.length(part.gap), F.right(F.concat(now.tail, part.gap), F.lit(AROUND))
        after = F.left(F.concat(part.gap_after, F.coalesce(part.found_after, F.lit(""))), F.lit(1))
        match = F.struct(start.alias("start"), part.found.alias("found"), before.alias("before"), after.alias("after"))
        return state(start + F.length(part.found), F.right(F.concat(before, part.found), F.lit(AROUND)), F.concat(now.out, F.array(match)))

    def block_step(now: Column, block: Column) -> Column:
        return F.aggregate(block, state(now.at, now.tail, none), step, lambda done: state(done.at, done.tail, F.concat(now.out, F.array(done.out))))

    blocks = in_blocks(bound(F.struct(found.alias("found"), between.alias("gaps")), parts))
    return F.aggregate(blocks, state(F.lit(0), F.lit(""), F.array().cast(f"array<{MATCHES}>")), block_step, lambda done: F.flatten(done.out))


def sound(kind: Column, found: Column) -> Column:
    """Whether a match of a base pattern is real: octets, digit counts and check digit."""
    number = digits(found)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(F.split(found, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)))
        .when(kind == "card", F.length(number).between(16, 19) & F.call_function("luhn_check", number))
        .otherwise(F.length(number).between(8, 15))
    )


def well_formed(kind: Column, found: Column) -> Column:
    """Whether a wider candidate has the format of its kind."""
    return sound(kind, found) & ((kind != "email") | found.rlike("[A-Za-z]{2}$"))


def labelled(kind: str, strict: bool):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s.start.alias("start"), s.found.alias("found"), s.before.alias("before"), s.after.alias("after"), F.lit(strict).alias("strict"))


def of_kind(kind: str):
    return lambda s: s.kind == kind


def row_key() -> Column:
    """Tells documents apart by id and text; repeated rows share a key, and their spans."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def candidates(docs: DataFrame) -> DataFrame:
    """Every proposed span of ``docs(row_id, text)``: kind, start, found text, text around it, and whether it is a base span."""
    text = F.col("text")
    none = F.array().cast(MATCHES)
    proposed = []
    for kind in KINDS:
        for patterns, strict in ((BASE, True), (WIDE, False)):
            if kind in patterns:
                spans = F.when(text.rlike(NEEDS[kind]), matches(text, patterns[kind])).otherwise(none)
                proposed.append(F.transform(spans, labelled(kind, strict)))
    spans = docs.where(text.rlike(r"[0-9@]|(?i)[\[(]at[\])]")).select("row_id", F.explode(F.concat(*proposed)).alias("s"))
    length = F.length("s.found")
    return spans.select(
        "row_id",
        "s.kind",
        "s.start",
        (F.col("s.start") + length).alias("end"),
        "s.found",
        "s.strict",
        "s.before",
        "s.after",
        (F.col("s.strict") & sound(F.col("s.kind"), F.col("s.found"))).alias("base"),
    )


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context features of candidates, as numbers."""
    found, number = F.col("found"), digits(F.col("found"))
    count = lambda pattern: F.length(found) - F.length(F.regexp_replace(found, pattern, ""))
    values = {
        "digits": F.length(number),
        "length": F.least(F.length(found), F.lit(100)),
        "separators": count(r"[\x20./_-]"),
        "luhn": F.coalesce(F.call_function("luhn_check", number), F.lit(False)),
        "at": found.rlike(r"@|(?i)[\[(]at[\])]"),
        "dots": count(r"\."),
        "brackets": count(r"[()\[\]]"),
        "octets": F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
        "letters_before": F.col("before").rlike(r"[\p{L}_]$"),
        "letters_after": F.col("after").rlike(r"^[\p{L}_]"),
        "announced": F.col("before").rlike(CONTEXT),
        "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")),
    }
    return spans.withColumns({name: value.cast("double") for name, value in values.items()})


def wider_forms() -> Column:
    """Array of ``(kind, found, real)``: a base match written as wider candidates, and look-alikes made from it."""
    kind, found, base = F.col("kind"), F.col("found"), F.col("base")
    number = digits(found)
    other = F.pmod(F.xxhash64("row_id", "start"), F.lit(2)) == 0  # half of the matches take the second form
    form = lambda name, text, real: F.struct(F.lit(name).alias("kind"), text.alias("found"), real.alias("real"))
    in_fours = lambda number, mark: F.regexp_replace(number, "^(.{4})(.{4})(.{4})(.{4})$", f"$1{mark}$2{mark}$3{mark}$4")
    address = F.when(other, F.regexp_replace(F.regexp_replace(found, r"\.(?=[^@]*$)", " [dot] "), "@", " [at] ")).otherwise(F.regexp_replace(found, "@", "(at)"))
    local = F.regexp_replace(F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]*\(", "("), r"^\+", "00")
    wrong_digit = F.concat(F.left(number, F.lit(15)), F.pmod(F.right(number, F.lit(1)).try_cast("int") + 1, F.lit(10)).cast("string"))
    forms = (
        F.when(kind == "email", F.array(form("email", address, F.lit(True))))
        .when(kind == "phone", F.array(form("phone", F.when(other, F.regexp_replace(local, r"^\(0*([0-9]{2,4})\)", "0$1")).otherwise(local), base)))
        .when(kind == "ip", F.array(form("phone", F.concat(F.lit("0"), found), F.lit(False))))
        .when(F.length(number) == 16, F.array(form("card", in_fours(number, "."), base), form("card", in_fours(wrong_digit, "."), ~base & F.call_function("luhn_check", wrong_digit)), form("phone", in_fours(F.concat(F.lit("0"), F.right(number, F.lit(15))), " "), F.lit(False))))
        .when(F.length(number) < 5, F.array(form("email", F.concat(number, F.when(other, " [at] ").otherwise("(at)"), number, F.lit(".50")), F.lit(False))))
    )
    fits = lambda s: F.coalesce(*(F.when(s.kind == name, s.found.rlike(f"^(?:{pattern})$")) for name, pattern in WIDE.items()))
    return F.filter(forms, fits)


class SpanModel:
    """Boosted trees over candidate features, and for each kind they decide the score from which a candidate counts."""

    def __init__(self, trees=None, thresholds: dict[str, float] | None = None):
        self.trees, self.thresholds = trees, thresholds or {}

    def score(self, spans: DataFrame) -> DataFrame:
        scored = self.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans))
        return scored.withColumn("score", vector_to_array("probability")[1])

    def choose(self, spans: DataFrame) -> DataFrame:
        """Wider candidates that count, with their scores; format checks decide the kinds without a threshold."""
        counts = well_formed(F.col("kind"), F.col("found"))
        if not self.thresholds:
            return spans.where(counts).withColumn("score", F.lit(1.0))
        for kind, threshold in self.thresholds.items():
            counts = F.when(F.col("kind") == kind, F.col("score") >= threshold).otherwise(counts)
        return self.score(with_features(spans)).where(counts)


def fit_spans(spans: DataFrame, most: int = FIT_EXAMPLES) -> SpanModel:
    """Fit on about ``most`` real and ``most`` false examples of each kind, made from matches of the base patterns.

    The examples of a quarter of the texts are kept apart to set the thresholds:
    for each kind the lowest score from which ``LEAST_PRECISION`` of them are real.
    """
    forms = spans.where("strict").select("row_id", "start", "before", "after", F.explode(wider_forms()).alias("s")).select("row_id", "start", "before", "after", "s.*")
    counts = {(r.kind, r.real): r["count"] for r in forms.groupBy("kind", "real").count().collect()}
    learnt = [kind for kind in WIDE if min(counts.get((kind, real), 0) for real in (True, False)) >= LEAST_EXAMPLES]
    if not learnt:
        return SpanModel()
    share = F.coalesce(*(F.when((F.col("kind") == kind) & (F.col("real") == real), F.lit(most / counts[kind, real])) for kind in learnt for real in (True, False)))
    drawn = forms.where(F.pmod(F.xxhash64("row_id", "start", "found"), F.lit(1_000_000)) < share * 1_000_000)
    sample = cut_lineage(with_features(drawn).select("kind", "real", *FEATURES, (F.pmod(F.xxhash64("row_id"), F.lit(4)) == 0).alias("apart")))
    parts = {(r.kind, r.real, r.apart): r["count"] for r in sample.groupBy("kind", "real", "apart").count().collect()}
    learnt = [kind for kind in learnt if min(parts.get((kind, real, apart), 0) for real in (True, False) for apart in (True, False)) >= LEAST_EXAMPLES]
    if not learnt:
        return SpanModel()
    sample = sample.where(F.col("kind").isin(learnt))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample.withColumn("label", F.col("real").cast("double")))
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, featuresCol="features", labelCol="label").fit(vectors.where("NOT apart"))
    scored = SpanModel(trees).score(sample.where("apart")).groupBy("kind", "score").agg(F.sum(F.col("real").cast("long")).alias("real"), F.count("*").alias("all"))
    down = Window.partitionBy("kind").orderBy(F.desc("score"))  # at most a quarter of the sample
    precise = scored.select("kind", "score", (F.sum("real").over(down) / F.sum("all").over(down)).alias("precision")).where(F.col("precision") >= LEAST_PRECISION)
    return SpanModel(trees, {r.kind: max(0.5, r.lowest) for r in precise.groupBy("kind").agg(F.min("score").alias("lowest")).collect()})


def invented_spans(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Made-up matches of the base patterns to learn from: the same for every table, so that a text's spans depend on the text alone."""
    pick = lambda salt, size: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(size)).cast("string")
    word = lambda salt, words: F.get(F.array(*map(F.lit, words)), pick(salt, len(words)).cast("int"))
    number = lambda salt, size: F.lpad(pick(salt, 10**size), size, "0")
    found = {
        "email": F.concat(word(1, ("jo", "info", "a.lee", "max_m", "x")), pick(2, 999), F.lit("@"), word(3, ("mail", "post", "web-shop", "uni")), pick(4, 99), word(5, (".example.com", ".example.org", ".co.example", ".example"))),
        "ip": F.concat_ws(".", *[pick(k, 256) for k in range(6, 10)]),
        "phone": F.concat(F.lit("+"), pick(10, 99), word(11, (" (", "-(", " (0")), F.lit(1).cast("string"), number(12, 2), F.lit(") "), number(13, 3), word(14, ("-", " ", ".")), number(15, 4)),
        # One number in ten has the right check digit, so further ones are drawn for cards.
        "card": F.concat(F.lit("4"), number(16, 15)),
        "count": number(17, 3),
    }
    rows = spark.range(10 * n).withColumn("kind", F.explode(F.array(*map(F.lit, found)))).where((F.col("id") < n) | (F.col("kind") == "card"))
    made = F.coalesce(*(F.when(F.col("kind") == kind, value) for kind, value in found.items()))
    before = word(18, ("and so ", "see ", "call ", "mail: ", "card ", "the price was ", "(", "", "no. ", "tel. ", "Kontakt: "))
    spans = rows.select(F.col("id").cast("string").alias("row_id"), F.when(F.col("kind") == "count", "card").otherwise(F.col("kind")).alias("kind"), F.lit(0).alias("start"), made.alias("found"), before.alias("before"), word(19, (" ", ",", ".", "", ")")).alias("after"), F.lit(True).alias("strict"))
    return spans.withColumn("base", sound(F.col("kind"), F.col("found")))


def span_model(spark: SparkSession) -> SpanModel:
    """The model fitted on invented examples, once for each session."""
    key = spark.sparkContext.applicationId
    if key not in _MODELS:
        _MODELS[key] = fit_spans(invented_spans(spark))
    return _MODELS[key]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(row_id, spans)`` for rows of ``docs(row_id, text)`` with personal data.

    ``spans`` is an array of ``(order, start, end, kind, base)`` in order of kind
    and start; starts and ends count code points.  Base spans always stay.  An
    added span never overlaps a base span or an added one with a better score
    that starts in it.
    """
    spans = cut_lineage(candidates(docs))
    kept = spans.where("base").withColumn("score", F.lit(2.0))
    kept = kept.unionAll(span_model(docs.sparkSession).choose(spans.where("NOT strict")).select(kept.columns))
    # Spans that overlap, also by way of others, form a cluster; only these are compared.
    line = Window.partitionBy("row_id").orderBy("start", "end")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    placed = kept.withColumn("opens", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("cluster", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    clusters = placed.groupBy("row_id", "cluster").agg(F.collect_set(F.struct(order.alias("order"), "start", "end", "kind", "base", "score")).alias("all"))
    clear = lambda s: s.base | ~F.exists("all", lambda o: (o.start < s.end) & (s.start < o.end) & (o.base | (o.score > s.score) | ((o.score == s.score) & (F.struct(o.start, o.order) < F.struct(s.start, s.order)))))
    return clusters.groupBy("row_id").agg(F.sort_array(F.flatten(F.collect_list(F.filter("all", clear)))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets, such as ``<email>``.

    All columns and rows stay, null texts too.  Where spans of two kinds overlap
    they are replaced together, by the kind of the first.
    """
    # The columns of docs travel in one struct, so that their names cannot clash.
    numbered = docs.select(F.struct("*").alias("row"), row_key().alias("row_id"), "text")
    found = find_personal_data(numbered.select("row_id", "text"))
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def state(at: Column, rest: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), rest.alias("rest"), out.alias("out"))

    def block_step(now: Column, block: Column) -> Column:
        """Append the text up to the last end in this block of spans; only that part of the text is searched."""
        end = F.greatest(now.at, F.array_max(F.transform(block, lambda s: s.end)))
        part = F.left(now.rest, end - now.at)

        def step(done: Column, s: Column) -> Column:
            cut = F.array(F.substring(done.rest, done.at - now.at + 1, s.start - done.at), F.concat(F.lit("<"), s.kind, F.lit(">")))
            return F.when(s.start >= done.at, state(s.end, done.rest, F.concat(done.out, cut))).otherwise(state(F.greatest(done.at, s.end), done.rest, done.out))

        rest = F.substring(now.rest, end - now.at + 1, F.length("text"))
        return F.aggregate(block, state(now.at, part, F.array().cast("array<string>")), step, lambda done: state(done.at, rest, F.concat(now.out, F.array(F.array_join(done.out, "")))))

    first = state(F.lit(0), F.col("text"), F.array().cast("array<string>"))
    clean = F.aggregate(in_blocks(in_order), first, block_step, lambda done: F.concat(F.array_join(done.out, ""), done.rest))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)
    return numbered.join(found, "row_id", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digest of base spans, and all spans, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    numbered = docs.withColumn("row_id", row_key())
    found = find_personal_data(numbered)
    base = F.filter("spans", lambda s: s.base)
    counts = [F.coalesce(F.size(F.filter(base, of_kind(kind))), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (
        numbered.select("doc_id", "row_id")
        .join(found, "row_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)))
        .select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
    )
