"""Personal data in texts: fixed formats, plus look-alikes chosen by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual formats are
always found.  High-recall generators then propose further, overlapping candidates: addresses
written with "(at)" or in other scripts, and any digits grouped like a number.  Boosted trees
score them by format and context.  They learn from the confirmed personal data of the corpus, also
as it would look in other forms (a phone number without its country code, an address with
"(at)").  A candidate outside the fixed formats is a counter-example only if its form is none of
these, or if the words before it name something else, as in "part no." or "invoice"; the others may
be personal or not and teach nothing, however many there are.  Features take few values each, so the corpus is counted into a
table of feature combinations of fixed maximal size, and the trees are fitted to those counts.
A threshold per generator, set where at least ``PRECISION`` of the candidates above it are
confirmed, selects what is added.

Everything over the texts is DataFrame functions; only the counted table meets the driver.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look-behinds keep long runs of letters or digits linear;
# they match the same spans as the plain greedy forms.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Generators of further candidates: the kind a chosen span is reported as, and its pattern.
GENERATORS = {
    "address": (r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]++(?:\x20?[(\[]dot[)\]]\x20?[\p{L}0-9._%+-]++)*+\x20?(?:@|\(at\)|\[at\])\x20?"
                r"[\p{L}0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\p{L}0-9-]++)*+"),
    "number": r"[+(]?[0-9](?:(?:[\x20./-]|\)[\x20/-]?|\x20?\((?=[0-9]{1,5}\))|\x20[/-]\x20)?[0-9]){6,}+",
    "digits": r"[0-9]{7,}+",
}
PRECISION = 0.95
ROUNDS, RATE = 40, 0.3
FEATURES = ["generator", "n_digits", "n_gaps", "n_dots", "lead", "before", "after", "context", "figure"]
#: Words shortly before a span that tell what it is.
CONTEXTS = ["mail|contact|write to", "phone|tel|call|fax|mobile", "card|visa|credit|account"]
#: Words right before a number that say it counts or names a thing; they have the context number after ``CONTEXTS``.
THINGS = (r"(?i)\b(?:article|batch|case|catalog(?:ue)?|code|id|invoice|isbn|issn|item|lot|model|order|page|part|patent|product|reference|ref|"
          r"serial|size|sku|ticket|total|tracking|version|no|nr|number)s?\W*(?:(?:no|nr|number|id|code)\W*)?$")
THING = len(CONTEXTS) + 1
#: Digits grouped as a date, a span of years or thousands.
FIGURE = (r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9](?![0-9])|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}(?![0-9])"
          r"|(?:19|20)[0-9]{2}\x20?[/-]\x20?(?:19|20)[0-9]{2}$|[0-9]{1,3}(?:\.[0-9]{3})+$)")
COUNTRY_CODE = r"^\+(1|7|[0-9]{1,3}(?=[\x20().-])|[0-9]{2})"
#: (n_gaps, n_dots, lead) of phone numbers without country code, as in 555-123-4567, 555.123.4567 or (030) 123-4567.
NATIONAL = [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (0, 2, 0), (2, 0, 1), (3, 0, 1), (4, 0, 1)]


def _found(text: str, pattern: str, guard: Column) -> Column:
    """Matches of ``pattern`` in column ``text`` as structs (start, end, body, before, after); positions in code points."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", "\u0001$1\u0002"), "\u0001")
    none = F.expr("cast(array() as array<struct<start:int,end:int,body:string,before:string,after:string>>)")

    def step(state: Column, part: Column) -> Column:
        body = F.substring_index(part, "\u0002", 1)
        hit = F.contains(part, F.lit("\u0002"))
        end = state["place"] + F.length(body)
        rest = F.substring_index(part, "\u0002", -1)
        span = F.struct(state["place"].alias("start"), end.alias("end"), body.alias("body"),
                        state["before"].alias("before"), F.left(rest, F.lit(1)).alias("after"))
        return F.struct((state["place"] + F.length(part) - hit.cast("int")).alias("place"),
                        F.right(rest, F.lit(24)).alias("before"),
                        F.when(hit, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("place"), F.lit("").alias("before"), none.alias("spans"))
    return F.when(guard, F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.substring(
        F.when(i % 2 == 0, doubled).otherwise(backwards), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def _confirmed(text: str) -> Column:
    """All spans of the fixed formats as structs (start, kind_no, end), in order."""
    some_digits = F.col("_numeric")
    length = lambda span: F.length(_digits(span["body"]))
    kinds = [
        _found(text, EMAIL, F.contains(F.col(text), F.lit("@"))),
        F.filter(_found(text, IP, some_digits), lambda s: s["body"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        F.filter(_found(text, CARD, some_digits), lambda s: F.when(length(s).between(12, 19), _luhn(_digits(s["body"]))).otherwise(False)),
        F.filter(_found(text, PHONE, F.contains(F.col(text), F.lit("+"))), lambda s: length(s).between(9, 15)),
    ]

    def numbered(no: int):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("kind_no"), s["end"].alias("end"))

    return F.array_sort(F.concat(*(F.transform(spans, numbered(no)) for no, spans in enumerate(kinds))))


def _sign_class(sign: Column) -> Column:
    return F.when(sign.rlike(r"^[\s]?$"), 0).when(sign.rlike(r"[\p{L}0-9]"), 1).otherwise(2)


def _features(span: Column, generator: int) -> list[Column]:
    body, digits = span["body"], _digits(span["body"])
    context = F.when(span["before"].rlike(THINGS), THING).otherwise(0)
    for no, words in enumerate(CONTEXTS, 1):
        context = F.when(span["before"].rlike(f"(?i)(?:{words})"), no).otherwise(context)
    if generator == 0:  # written-out signs count as the signs; only a domain that ends in letters has dots
        domain = F.regexp_extract(F.regexp_replace(body, r"[(\[]dot[)\]]", "."), r"(?:@|\(at\)|\[at\])(.*\p{L}{2})$", 1)
        gaps, dots = F.lit(0), F.length(F.regexp_replace(domain, r"[^.]", ""))
    else:
        gaps, dots = F.length(F.regexp_replace(body, r"[^\x20()/-]", "")), F.length(F.regexp_replace(body, r"[^.]", ""))
    return [F.lit(generator), F.least(F.length(digits), F.lit(20)), F.least(gaps, F.lit(4)), F.least(dots, F.lit(4)),
            F.when(body.startswith("+"), 2).when(body.startswith("("), 1).otherwise(0),
            _sign_class(F.right(span["before"], F.lit(1))), _sign_class(span["after"]), context,
            F.lit(0) if generator == 0 else body.rlike(FIGURE).cast("int")]


def _candidates(text: str) -> Column:
    signs = [F.contains(F.col(text), F.lit(sign)) for sign in ("@", "(at)", "[at]")]
    guards = [signs[0] | signs[1] | signs[2], F.col("_numeric"), F.col("_numeric")]

    def described(no: int):
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), *(
            value.cast("int").alias(name) for name, value in zip(FEATURES, _features(s, no))),
            F.length(F.regexp_extract(s["body"], COUNTRY_CODE, 1)).alias("n_code"))

    return F.concat(*(F.transform(_found(text, pattern, guard), described(no))
                      for no, (pattern, guard) in enumerate(zip(GENERATORS.values(), guards))))


def _overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` plus _base and _candidates; the two marks used for positions can't occur in the searched text."""
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit("\u0001")) | F.contains(text, F.lit("\u0002"))
    clean = docs.withColumn("_text", F.when(marked, F.translate(text, "\u0001\u0002", "\u0003\u0003")).otherwise(text))
    clean = clean.withColumn("_numeric", F.col("_text").rlike("[0-9]"))
    return (clean.withColumn("_base", _confirmed("_text")).withColumn("_candidates", _candidates("_text"))
            .drop("_numeric"))


@dataclass(frozen=True)
class CandidateModel:
    """Trees as (feature, cut, (feature, cut, low, high) on either side), and each generator's least score."""

    trees: tuple
    least: tuple[float, ...]

    def score(self, span: Column) -> Column:
        """The boosted score of a candidate struct."""
        def leaf(node: tuple) -> Column:
            name, cut, low, high = node
            return F.when(span[FEATURES[name]] <= cut, F.lit(low)).otherwise(F.lit(high))
        return reduce(lambda a, b: a + b, (F.when(span[FEATURES[name]] <= cut, leaf(left)).otherwise(leaf(right))
                                           for name, cut, left, right in self.trees), F.lit(0.0))


def _best_split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, int, float, float]:
    """The cut of one feature that lowers the logistic loss most: (feature, cut, value below, value above)."""
    value = lambda g, h: -g / (h + 1.0)
    gain = lambda g, h: g * g / (h + 1.0)
    best, choice = -1.0, (0, 99, value(slope.sum(), bend.sum()), 0.0)
    for name in range(x.shape[1]):
        g, h = np.bincount(x[:, name], slope, 21).cumsum(), np.bincount(x[:, name], bend, 21).cumsum()
        gains = gain(g, h) + gain(g[-1] - g, h[-1] - h)
        cut = int(np.argmax(gains))
        if gains[cut] > best:
            best, choice = gains[cut], (name, cut, float(value(g[cut], h[cut])), float(value(g[-1] - g[cut], h[-1] - h[cut])))
    return choice


def _examples(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature combinations with their numbers of examples and of personal ones, from counted (*FEATURES, n_code, total, personal)."""
    good: Counter = Counter()
    bad: Counter = Counter()
    forms = set()
    for *features, n_code, _, personal in rows:
        generator, n_digits, _, _, _, before, after, context, _ = features
        good[tuple(features)] += personal
        if personal and generator == 1 and n_code and context != THING:
            for length in (n_digits - n_code, n_digits - n_code + 1):  # the second with a leading 0
                for form in NATIONAL:
                    good[(1, length, *form, before, after, context, 0)] += personal
                    bad[(1, length, *form, before, after, THING, 0)] += personal
                    forms.add((1, length, *form, 0))
                for digits in (1, 2):  # plain digits are a phone number only where a word says so
                    good[(digits, length, 0, 0, 0, before, after, 2, 0)] += personal
                    forms.add((digits, length, 0, 0, 0, 2))
    for *features, _, total, personal in rows:
        generator, n_digits, n_gaps, n_dots, lead, _, _, context, figure = features
        plain = generator > 0 and not n_gaps and not n_dots and not lead
        form = (generator, n_digits, n_gaps, n_dots, lead, context if plain else figure)
        if generator > 0 and context == THING or form not in forms and not (generator == 0 and n_dots):
            bad[tuple(features)] += total - personal
    keys = sorted(key for key in good | bad if good[key] + bad[key])
    personal = np.array([good[key] for key in keys], float)
    return np.array(keys, np.int64).reshape(len(keys), len(FEATURES)), personal + np.array([bad[key] for key in keys], float), personal


def fit_candidates(docs: DataFrame) -> CandidateModel:
    """Fit boosted trees to the candidates of all texts; those that overlap a confirmed span are personal data."""
    columns = [*FEATURES, "n_code"]
    seen = _with_spans(docs.select("text")).select("_base", F.explode("_candidates").alias("c")).select(
        *(F.col(f"c.{name}") for name in columns), _overlaps(F.col("_base"), F.col("c")).alias("personal"))
    rows = seen.groupBy(*columns).agg(F.count("*"), F.sum(F.col("personal").cast("int"))).collect()
    x, total, personal = _examples([tuple(row) for row in rows])
    score, trees = np.zeros(len(x)), []
    for _ in range(ROUNDS if len(x) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = total * chance - personal, total * chance * (1 - chance)
        name, cut, _, _ = _best_split(x, slope, bend)
        low = x[:, name] <= cut
        sides = []
        for side in (low, ~low):
            feature, at, below, above = _best_split(x[side], slope[side], bend[side])
            sides.append((feature, at, RATE * below, RATE * above))
            score[side] += np.where(x[side][:, feature] <= at, RATE * below, RATE * above)
        trees.append((name, cut, *sides))
    least = []
    for generator in range(len(GENERATORS)):
        own = np.flatnonzero(x[:, 0] == generator)
        own = own[np.argsort(-score[own], kind="stable")]
        good = np.flatnonzero((personal[own].cumsum() / (total[own].cumsum() + 1) >= PRECISION)
                              & np.append(np.diff(score[own]) < 0, True)[:len(own)])
        sure = np.log(PRECISION / (1 - PRECISION))  # a candidate's own score must promise as much
        least.append(max(float(score[own][good[-1]]) - 1e-9, sure) if len(good) else 1e9)
    return CandidateModel(tuple(trees), tuple(least))


def find_personal_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``docs`` plus ``base_spans`` and ``personal_spans``: arrays of (start, kind_no, end) in order.

    kind_no indexes ``KINDS``; positions count code points of the whole text, end exclusive.
    personal_spans holds all base spans and the chosen candidates that overlap none of them;
    of overlapping candidates the highest-scoring one stays (then the first, then the longest).
    Null and empty texts have no spans.
    """
    least = F.array(*map(F.lit, model.least))
    scored = _with_spans(docs).withColumn("_candidates", F.transform("_candidates", lambda c: F.struct(
        (-model.score(c)).alias("loss"), c["start"].alias("start"), (-c["end"]).alias("minus_end"), c["end"].alias("end"),
        F.when(c["generator"] == 0, 0).when(c["n_digits"] >= 12, 2).otherwise(3).alias("kind_no"),
        F.get(least, c["generator"]).alias("least"))))
    chosen = F.array_sort(F.filter("_candidates", lambda c: (-c["loss"] >= c["least"]) & ~_overlaps(F.col("_base"), c)))
    free = F.aggregate(chosen, F.expr("cast(array() as array<struct<start:int,kind_no:int,end:int>>)"), lambda kept, c: F.when(
        _overlaps(kept, c), kept).otherwise(F.concat(kept, F.array(F.struct(c["start"], c["kind_no"], c["end"])))))
    return (scored.withColumn("_free", free)
            .withColumn("personal_spans", F.array_sort(F.concat("_base", "_free")))
            .withColumnRenamed("_base", "base_spans").drop("_text", "_candidates", "_free"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind, as in ``[email]``.

    Columns and their order stay; n_chars, where there is one, follows the new text.
    Overlapping spans become one replacement, named after the first.
    """
    found = find_personal_data(docs.withColumnsRenamed({c: f"_in_{c}" for c in docs.columns}).withColumn("text", F.col("_in_text")),
                               fit_candidates(docs))
    text, names = F.col("text"), F.array(*(F.lit(f"[{kind}]") for kind in KINDS))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["place"]
        piece = F.concat(F.substring(text, state["place"] + 1, s["start"] - state["place"]), F.get(names, s["kind_no"]))
        return F.struct(F.greatest(state["place"], s["end"]).alias("place"),
                        F.when(fresh, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("place"), F.expr("cast(array() as array<string>)").alias("out"))
    clean = F.aggregate("personal_spans", start, step, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, state["place"] + 1, F.length(text))))
    found = found.withColumn("_clean", F.when(F.size("personal_spans") > 0, clean).otherwise(text))
    changed = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        length = F.length("_clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("personal_spans") > 0, length).otherwise(F.col("_in_n_chars"))
    return found.select(*(changed.get(c, F.col(f"_in_{c}")).alias(c) for c in docs.columns))


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how often each fixed format occurs, a digest of those spans, and all spans found."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_candidates(docs))
    kind_nos = F.transform("base_spans", lambda s: s["kind_no"])
    counts = [(F.size(kind_nos) - F.size(F.array_remove(kind_nos, no))).cast("bigint").alias(f"n_{kind}")
              for no, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written("base_spans"), 256).alias("base_sha256"),
                        _written("personal_spans").alias("spans"))
