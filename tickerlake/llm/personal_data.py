"""Finding personal data in texts with built-in column functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of an account number (IBAN) by country, without spaces.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")


#: Patterns of each kind. A pattern that begins with a run of characters may start only where
#: such a run starts or where the last match ended, which keeps long runs from being searched
#: again from each of their characters; possessive repeats keep the matcher's stack flat.
#: That of account numbers matches the two letters of the country and has the whole number as its
#: group, so the next number is found also where it begins within a wrong one.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join(_account(*item) for item in ACCOUNTS.items())})\b))[A-Z]{{2}}",
    "id_number": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
}
#: Kinds whose valid matches always count. Other kinds need a score.
BASE = ("email", "ip", "card", "phone")
#: What a valid match scores, and what it gains from a word of its kind nearby.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "id_number": 0.3}
NEARBY = {
    "email": "mail|contact|write", "ip": "address|server|host", "card": "card|visa|credit|pay",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|bank|account|transfer", "id_number": "ssn|social|security|insurance",
}
GAIN = 0.3
REACH = 50
#: Matches that are placed and scored together.
PART = 256
#: A text without a match of this has no span of the kind; checking it is cheap.
HINTS = {"email": "@", "phone": "+"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod_97(text: Column) -> Column:
    """Whether an account number's check digits are right: read in base 10 with A = 10 to Z = 35, it leaves 1 of 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c < "A", c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (F.when(c < "A", rest * 10).otherwise(rest * 100) + value(c)) % 97
    return F.aggregate(F.split(turned, "(?!^)(?=.)"), F.lit(0), step) == 1


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    if kind == "iban":
        return _mod_97(text)
    return F.lit(True)


def _parts(text: Column, pairs: Column, passed) -> Column:
    """Runs of ``PART`` gaps and matches, each with its place and the text around it.

    What is looked up for each match then never passes the whole text again.
    """
    def part(every: Column, seen: Column, number: Column) -> Column:
        own = F.slice(every, number * PART + 1, F.lit(PART))
        end = F.aggregate(own, seen["end"], lambda place, pair: place + F.length(pair["gap"]) + passed(pair["match"]))
        first = F.greatest(seen["end"] - REACH, F.lit(0))
        around = F.substr(text, first + 1, end - first + 2 * REACH)  # a match can end after its part
        return F.struct(end.alias("end"), F.array_append(seen["parts"], F.struct(
            seen["end"].alias("start"), first.alias("first"), around.alias("around"), own.alias("pairs"))).alias("parts"))

    none = F.array().cast("array<struct<start:int,first:int,around:string,pairs:array<struct<match:string,gap:string>>>>")
    # An array of one array, so that the patterns are matched once and not for each part.
    return F.transform(F.array(pairs), lambda every: F.aggregate(
        F.sequence(F.lit(0), F.floor(F.size(every) / PART).cast("int")), F.struct(F.lit(0).alias("end"), none.alias("parts")),
        lambda seen, number: part(every, seen, number), lambda seen: seen["parts"]))[0]


def spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind as structs of kind, start, end and score, in text order.

    Splitting at the pattern gives the texts between its matches, whose lengths
    place each match in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 1 if kind == "iban" else 0)
    gaps = F.split(text, PATTERNS[kind], -1)
    none = F.array().cast("array<struct<start:int,match:string>>")
    passed = lambda match: F.lit(2) if kind == "iban" else F.length(match)
    place = lambda seen, pair: F.struct(
        (seen["end"] + F.length(pair["gap"]) + passed(pair["match"])).alias("end"),
        F.concat(seen["found"], F.when(_valid(kind, pair["match"]), F.array(F.struct(
            (seen["end"] + F.length(pair["gap"])).alias("start"), pair["match"].alias("match")))).otherwise(none)).alias("found"))
    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))

    def scored(span: Column, part: Column) -> Column:
        end = span["start"] + F.length(span["match"])
        before = F.substr(part["around"], F.greatest(span["start"] - REACH, F.lit(0)) - part["first"] + 1, F.least(span["start"], F.lit(REACH)))
        near = F.lower(F.concat_ws(" ", before, F.substr(part["around"], end - part["first"] + 1, F.lit(REACH))))
        score = F.lit(SCORES[kind]) + F.when(near.rlike(NEARBY[kind]), GAIN).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    def found(part: Column) -> Column:
        spans = F.aggregate(part["pairs"], F.struct(part["start"].alias("end"), none.alias("found")), place, lambda seen: seen["found"])
        return F.transform(spans, lambda span: scored(span, part))

    spans = F.flatten(F.transform(_parts(text, pairs, passed), found))
    hint = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    return F.when(hint, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Find personal data in every document.

    Patterns propose spans; number ranges, Luhn and mod-97 checksums confirm
    them; words nearby raise their score. E-mail and IP addresses, card and
    phone numbers always count once confirmed; account and identity numbers
    count from ``least_score``.

    Returns per row the key, the number of each base kind, ``base_sha256`` (of
    the base spans listed as ``kind:start:end``), ``spans`` (all spans, listed
    likewise) and ``findings`` (structs with scores). Offsets are in code
    points, ends exclusive. A null text counts as empty and has no spans, equal
    rows get equal results, and an empty input gives no rows.
    """
    rows = docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = rows.select(key, *[spans_of(kind, F.col("_text")).alias(f"_{kind}") for kind in PATTERNS])
    more = [F.filter(f"_{kind}", lambda s: s["score"] >= least_score) for kind in PATTERNS if kind not in BASE]
    base = F.concat(*[F.col(f"_{kind}") for kind in BASE])
    return found.select(
        key, *[F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, *more)).alias("spans"), F.concat(base, *more).alias("findings"))
