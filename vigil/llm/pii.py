"""Personal data: strict formats plus boosted trees over high-recall candidates, in DataFrame operations only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import boosting
from vigil.llm.text import packed

KINDS = ("email", "ip", "card", "phone")

# Strict formats. Where a plain pattern would try every start in a long run of characters, a
# look-behind allows only the run's start (or the end of the match before it): same matches, linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain at least for the pattern to be worth running.
HINTS = {"email": "@", "ip": ".", "phone": "+"}

# Loose formats: spaced or bracketed addresses, numbers in groups, numbers without a plus sign.
# A mail address ends in letters, unlike the time in "lunch @ 12.30".
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?@ ?| ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++)++(?<=[A-Za-z]{2})",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])(?<![0-9][ .-])[0-9](?:[ .-]?[0-9]){12,18}(?![ .-]?[0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+|00)?[0-9]{0,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z])",
}
#: What a text must contain at least for any format: an at sign, a bracketed "at" or four digits with little between
#: them. All begin with one character class, which passes over other characters faster than three alternatives.
LOOSE_HINT = r"[@\[(0-9](?:(?<=@)|(?<=[\[(])at[\])]|(?<=[0-9])[ .()\[\]-]*+[0-9][ .()\[\]-]*+[0-9][ .()\[\]-]*+[0-9])"

CUES = {
    "email": r"(?i)(?:mail|contact|write|address)\W*$", "ip": r"(?i)(?:\bip|host|server|from|address)\W*$",
    "card": r"(?i)(?:card|visa|credit|payment|pay)\W*$", "phone": r"(?i)(?:phone|tel|call|mobile|fax|dial)\W*$",
}
CONTEXT = 24
FEATURES = ("kind", "digits", "letters", "separators", "groups", "longest_group", "valid_octets", "luhn", "cue",
            "digit_near", "letter_near")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))


def passes_luhn(text: Column) -> Column:
    """The check-digit rule of payment cards: from the right, every second digit counts double, its digits added."""
    number = F.split(F.reverse(digits(text)), "")
    values = F.transform(F.filter(number, lambda d: d != ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def octets_valid(text: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return text.rlike(rf"^{octet}(?:\[?\.\]?{octet}){{3}}$")


def matches(text: Column, pattern: str) -> Column:
    """All matches, left to right without overlap: array of (start, end, value) in code points.

    The text between matches comes from a split by the same pattern; the
    lengths of both, added up, give the positions.
    """
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    done = F.aggregate(
        both, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), a["found"]).otherwise(F.concat(a["found"], F.array(F.struct(
                (a["at"] + F.length(x["gap"])).alias("start"),
                (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                x["value"].alias("value"))))).alias("found")),
        lambda a: a["found"])
    return F.when(text.rlike(pattern), done).otherwise(none)


def strict_spans(text: Column, kind: str) -> Column:
    """Spans of one kind that match its strict format and pass its check; failing matches are dropped."""
    checks = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: octets_valid(x["value"]),
        "card": lambda x: passes_luhn(x["value"]),
        "phone": lambda x: F.length(digits(x["value"])).between(8, 15),
    }
    hint = HINTS.get(kind)
    text = F.when(F.contains(text, F.lit(hint)), text).otherwise("") if hint else text
    spans = F.filter(matches(text, STRICT[kind]), checks[kind])
    return F.transform(spans, lambda x: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def candidates(text: Column) -> Column:
    """Spans of all loose formats with their features; spans of different kinds may overlap."""

    def described(kind: str) -> Column:
        def features(x: Column) -> Column:
            value = x["value"]
            before = F.substring(text, F.greatest(x["start"] - CONTEXT, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT)))
            after = F.substring(text, x["end"] + 1, F.lit(3))
            groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
            columns = {
                "kind": F.lit(KINDS.index(kind)),
                "digits": F.length(digits(value)),
                "letters": F.length(F.regexp_replace(value, F.lit("[^A-Za-z]"), F.lit(""))),
                "separators": F.regexp_count(value, F.lit("[ .()-]")),
                "groups": F.size(groups),
                "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
                "valid_octets": octets_valid(value).cast("int"),
                "luhn": passes_luhn(value).cast("int"),
                "cue": before.rlike(CUES[kind]).cast("int"),
                "digit_near": F.concat(F.right(before, F.lit(3)), after).rlike("[0-9]").cast("int"),
                "letter_near": F.concat(F.right(before, F.lit(1)), F.left(after, F.lit(1))).rlike("[A-Za-z]").cast("int"),
            }
            return F.struct(x["start"].alias("start"), x["end"].alias("end"),
                            *[columns[n].cast("double").alias(n) for n in FEATURES])

        return F.transform(matches(text, LOOSE[kind]), features)

    return F.concat(*[described(kind) for kind in KINDS])


@dataclass
class Detector:
    """Trees over candidate features and, for each kind, the log-odds from which a candidate is redacted."""

    trees: boosting.Trees
    thresholds: dict[str, float]


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def all_strict(text: Column) -> Column:
    """Strict spans of all kinds: array of (kind, start, end), by kind and then start."""
    return F.concat(*[strict_spans(text, kind) for kind in KINDS])


def calibrated(margins: np.ndarray, right: np.ndarray, count: np.ndarray, precision: float, least: int = 20) -> float:
    """The lowest log-odds from which at least ``precision`` of ``least`` or more candidates are right; else infinity.

    ``count`` candidates have each of the ``margins``, and ``right`` of them are personal data.
    """
    order = np.argsort(-margins)
    right, count = np.cumsum(right[order]), np.cumsum(count[order])
    good = np.flatnonzero((right >= precision * count) & (count >= least))
    return float(margins[order][good[-1]]) if len(good) else float("inf")


def rewritten(kind: Column, value: Column) -> Column:
    """Looser ways to write a strict match: array of (kind, value); kind -1 is a mere list of numbers."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    bare = F.substring(value, F.lit(2), F.length(value))
    forms = {
        "email": [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
                  for at, dot in ((" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", "."))],
        "ip": [F.replace(value, F.lit("."), F.lit("[.]"))],
        "card": [F.regexp_replace(digits(value), "([0-9]{4})(?=[0-9])", "$1.")],
        "phone": [bare, F.concat(F.lit("00"), bare), F.regexp_replace(bare, "^[0-9]{1,3}[ .-]+", "")],
    }
    made = F.array().cast("array<struct<kind:int,value:string>>")
    for k, name in enumerate(KINDS):
        written = [F.struct(F.lit(k).alias("kind"), form.alias("value")) for form in forms[name]]
        if name == "ip":
            written.append(F.struct(F.lit(-1).alias("kind"), F.replace(value, F.lit("."), F.lit(" ")).alias("value")))
        made = F.when(kind == k, F.array(*written)).otherwise(made)
    return made


def examples(docs: DataFrame, text: str) -> DataFrame:
    """Candidates as :func:`find` meets them, beyond the strict spans: their features and ``label``.

    Nobody has to label anything. Positives are strict matches, written in
    looser ways between the words around them. Negatives are candidates of
    another kind than the data they lie in, and those that fail the check of
    their kind. Any other candidate may well be personal data that is only
    loosely written, so it is no example of either.
    """
    rows = docs.select(F.col(text).alias("text")).filter(F.col("text").rlike(LOOSE_HINT))
    rows = rows.select("text", all_strict(F.col("text")).alias("strict"))
    found = rows.select("strict", F.explode(candidates(F.col("text"))).alias("x"))
    x = F.col("x")
    inside = F.exists("strict", lambda s: overlaps(s, x))
    known = F.exists("strict", lambda s: (s["kind"] == x["kind"]) & overlaps(s, x))
    fails = (((x["kind"] == KINDS.index("ip")) & (x["valid_octets"] == 0))
             | ((x["kind"] == KINDS.index("card")) & (x["luhn"] == 0))
             | ((x["kind"] == KINDS.index("phone")) & ~x["digits"].between(8, 15)))
    wrong = found.filter(~known & (inside | fails)).select("x.*", F.lit(0.0).alias("label"))

    # Exploding the column "strict" would make Spark filter by its size, and for that search every text of ``docs``.
    spans = rows.select("text", F.explode(all_strict(F.col("text"))).alias("s"))
    start, end = F.col("s.start"), F.col("s.end")
    before = F.substring("text", F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    after = F.substring("text", end + 1, F.lit(CONTEXT))
    forms = F.transform(rewritten(F.col("s.kind"), F.substring("text", start + 1, end - start)), lambda form: F.struct(
        form["kind"].alias("kind"), F.length(before).alias("start"),
        (F.length(before) + F.length(form["value"])).alias("end"), F.concat(before, form["value"], after).alias("text")))
    made = spans.select(F.explode(forms).alias("form"))
    made = made.select("form", F.explode(candidates(F.col("form.text"))).alias("x")).filter(overlaps(F.col("form"), x))
    return wrong.unionByName(made.select("x.*", (x["kind"] == F.col("form.kind")).cast("double").alias("label")))


def first_by_hash(docs: DataFrame, count: int) -> DataFrame:
    """All rows of the ``count`` documents whose ids come first by their hash; rows without an id are left out.

    The last of these ids bounds them, so that a filter finds their rows before anything looks at the texts.
    """
    key = F.xxhash64("doc_id")
    ids = docs.select("doc_id").distinct().select(key.alias("key"), "doc_id").orderBy("key", "doc_id").limit(count)
    last_key, last_id = ids.orderBy(F.desc("key"), F.desc("doc_id")).first() or (None, None)
    return docs.filter(F.col("doc_id").isNotNull() & ((key < F.lit(last_key)) | (
        (key == F.lit(last_key)) & (F.col("doc_id") <= F.lit(last_id)))))


def fit(docs: DataFrame, text: str = "text", max_docs: int = 20_000, precision: float = 0.99) -> Detector:
    """Train on the :func:`examples` of at most ``max_docs`` documents, chosen by a hash of the id.

    A fifth of all documents, however many there are, is kept out of training
    and sets the threshold of each kind to ``precision``.
    """
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    table = examples(first_by_hash(docs.filter(~aside), max_docs), text)
    data = np.array([tuple(r) for r in table.select(*FEATURES, "label").collect()], float).reshape(-1, len(FEATURES) + 1)
    data = data[np.lexsort(data.T)]
    trees = boosting.train(data[:, :-1], data[:, -1], trees=20, depth=3, rate=0.4)
    # Log-odds in steps of a hundredth, so that the counts stay few.
    margin = F.floor(trees.margin_column([F.col(name) for name in FEATURES]) * 100) / 100
    counts = examples(docs.filter(aside), text).groupBy("kind", margin.alias("margin")).agg(
        F.sum("label").alias("right"), F.count("*").alias("count"))
    held = np.array([tuple(r) for r in counts.collect()], float).reshape(-1, 4)
    return Detector(trees, {kind: calibrated(*held[held[:, 0] == k, 1:].T, precision) for k, kind in enumerate(KINDS)})


def find(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Add ``strict_spans`` and ``spans``: arrays of (kind, start, end), by kind (its place in ``KINDS``) and start.

    ``spans`` holds the strict spans and the candidates that the trees accept:
    those at or above the threshold of their kind that overlap no strict span
    and no accepted candidate of a higher score. Positions count code points,
    the end is exclusive. A null text has no spans. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    strict = F.when(content.rlike(LOOSE_HINT), all_strict(content)).otherwise(all_strict(F.lit("")))
    found = F.when(content.rlike(LOOSE_HINT), candidates(content)).otherwise(candidates(F.lit("")))
    least = F.array(*[F.lit(detector.thresholds[kind]) for kind in KINDS])
    rows = packed(docs, strict.alias("strict_spans"), found.alias("candidates"))
    rows = rows.withColumn("candidates", F.filter("candidates", lambda x: ~F.exists(
        "strict_spans", lambda s: overlaps(s, x))))
    scored = F.transform("candidates", lambda x: F.struct(
        x["kind"].cast("int").alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        detector.trees.margin_column([x[name] for name in FEATURES]).alias("margin")))
    rows = rows.withColumn("candidates", F.filter(scored, lambda x: x["margin"] >= F.element_at(least, x["kind"] + 1)))

    def beaten(x: Column) -> Column:
        return F.exists("candidates", lambda o: overlaps(o, x) & (
            F.struct(-o["margin"], o["kind"], o["start"]) < F.struct(-x["margin"], x["kind"], x["start"])))

    added = F.transform(F.filter("candidates", lambda x: ~beaten(x)),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("strict_spans", "spans")]
    return rows.select(*kept, "strict_spans", F.array_sort(F.concat("strict_spans", added)).alias("spans"))


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace every found span by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first. Texts without spans,
    null texts and all other columns stay as they are.
    """
    kinds = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    found = find(packed(docs, F.col(text).alias("content")), detector, "content")
    by_place = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    content = F.col("content")
    rebuilt = F.aggregate(
        by_place, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, x: F.struct(
            F.greatest(a["at"], x["end"]).alias("at"),
            F.when(x["start"] < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
                F.substring(content, a["at"] + 1, x["start"] - a["at"]),
                F.element_at(kinds, x["kind"] + 1)))).alias("parts")),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(content, a["at"] + 1, F.length(content))))
    clean = F.when(F.size("spans") > 0, rebuilt).otherwise(content)
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
