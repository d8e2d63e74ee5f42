"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans; card numbers must pass the Luhn check, bank
account numbers the mod-97 check, addresses and phone numbers their ranges.
Words near a span raise its score. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import read_corpus

#: Characters of an account number by country, after the country code and two check digits.
ACCOUNT_SIZES = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{size}}}(?![A-Za-z0-9])"
                     for size, codes in ACCOUNT_SIZES.items())
#: Patterns are possessive and start only where a longer match could not, so long texts take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A text without this character has no match.
NEEDS = {"email": "@", "phone": "+", "ssn": "-"}
ALWAYS = ("email", "ip", "card", "phone")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
CONTEXT = {
    "email": r"\b(mail|email|e-mail|contact|write)\b",
    "ip": r"\b(ip|address|host|server|login)\b",
    "card": r"\b(card|credit|visa|mastercard|amex|payment|cvv|karte|carte|tarjeta)\b",
    "phone": r"\b(phone|call|tel|telephone|mobile|fax|telefon|teléfono|téléphone)\b",
    "iban": r"\b(iban|account|bank|konto|compte|cuenta)\b",
    "ssn": r"\b(ssn|social|security|taxpayer)\b",
}
CONTEXT_WEIGHT, LEAST_SCORE, NEAR = 0.4, 0.5, 40
BLOCK = 512


def computed(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once and not again for each element a lambda handles."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(values: Column) -> Column:
    """Prefix sums of an array of longs, in blocks so that long arrays stay cheap."""
    zero = F.lit(0).cast("long")
    total = lambda numbers: F.aggregate(numbers, zero, lambda a, x: a + x)

    def within(block: Column, before: Column) -> Column:
        start = F.struct(before.alias("sum"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(block, start, lambda s, x: F.struct(
            (s["sum"] + x).alias("sum"), F.concat(s["all"], F.array(s["sum"] + x)).alias("all")), lambda s: s["all"])

    def joined(blocks: Column) -> Column:
        return computed(F.transform(blocks, total), lambda totals: F.flatten(F.transform(
            blocks, lambda block, place: within(block, total(F.slice(totals, F.lit(1), place))))))

    return computed(values, lambda v: computed(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK).cast("int")),
                    lambda b: F.slice(v, b * BLOCK + 1, BLOCK)), joined))


def passes_luhn(digits: Column) -> Column:
    def weighted(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighted(i)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The international bank account check: moved, spelled in digits, remainder 1."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
        (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)) == 1


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*+([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(kind: str, text: Column, found: Column) -> Column:
    """Valid spans of one kind, from its matches and the text between them."""

    def placed(gaps: Column) -> Column:
        ends = running_sums(F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda x: (
            F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).cast("long")))
        after = F.slice(gaps, F.lit(2), F.size(found))
        whole = F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("before"),
                             after.alias("after"), F.slice(ends, F.lit(1), F.size(found)).alias("end"))
        return F.transform(whole, span)

    def span(s: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(s["before"], F.lit(NEAR)), F.left(s["after"], F.lit(NEAR))))
        return F.struct(
            F.lit(kind).alias("kind"), (s["end"] - F.length(s["found"])).alias("start"), s["end"].alias("end"),
            s["found"].alias("found"),
            F.least(F.lit(1.0), F.lit(SCORES[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_WEIGHT).otherwise(0.0))
            .alias("score"))

    keep = lambda s: _valid(kind, s["found"]) & (F.lit(kind in ALWAYS) | (s["score"] >= LEAST_SCORE))
    return F.filter(computed(F.split(text, PATTERNS[kind], -1), placed), keep)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal``: spans (kind, start, end, found, score) of ``text``.

    Offsets count code points, the end is exclusive. Spans come by kind in the
    order of ``PATTERNS``, then by start; spans of different kinds may overlap.
    E-mail and IP addresses, card and phone numbers are kept whatever their
    score; the other kinds need ``LEAST_SCORE``. Null and empty texts have none. An
    input column ``personal`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    found = {f"_{kind}": F.when(F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True),
                                F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
             for kind, pattern in PATTERNS.items()}
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,found:string,score:double>>")
    spans = [F.when(F.size(f"_{kind}") > 0, _spans(kind, text, F.col(f"_{kind}"))).otherwise(empty) for kind in PATTERNS]
    return documents.withColumns(found).withColumn("personal", F.concat(*spans)).drop(*found)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every personal span of ``text`` replaced by its kind, as in ``[EMAIL]``; null stays null."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("upto"))
    piece = lambda start, size: F.substring(F.col("text"), (start + 1).cast("int"), size.cast("int"))
    masked = F.aggregate(
        F.array_sort(F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        state,
        lambda s, span: F.struct(
            F.concat(s["done"], piece(s["upto"], F.greatest(span["start"] - s["upto"], F.lit(0))),
                     F.when(span["end"] > s["upto"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
                     ).alias("done"),
            F.greatest(s["upto"], span["end"]).alias("upto")),
        lambda s: F.concat(s["done"], piece(s["upto"], F.length("text"))))
    found = find_personal_data(documents)
    return found.withColumn("text", F.when(F.size("personal") > 0, masked).otherwise(F.col("text"))).drop("personal")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    placed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in ALWAYS],
        F.sha2(placed(F.filter("personal", lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"),
        placed(F.col("personal")).alias("spans"))
