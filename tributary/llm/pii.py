"""Finding and masking personal data with built-in SQL functions only.

Regular expressions propose spans, checksums (Luhn for cards, mod-97 for bank accounts) and
number ranges confirm them, and words shortly before a span raise its score. Spans of the four
plain kinds (email, ip, card, phone) are kept once confirmed; the two kinds whose form alone
proves little (iban, ssn) also need a score of ``MIN_SCORE``.

The patterns use possessive quantifiers and look-behind, so a text takes linear time even when
it holds very long runs of digits or letters. Positions count code points, ends are exclusive.

Null texts count as empty and give no spans. Repeated rows give repeated results, an empty
table gives an empty result, and other columns of the input are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.names import fresh_names

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a whole run of digits with single blanks or hyphens between them, 13 to 19 digits long
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = tuple(PATTERNS)
BASE_KINDS = ("email", "ip", "card", "phone")

# A text without this character holds no span of the kind.
NEEDS = {"email": "@", "phone": "+", "ip": "."}

# Score of a confirmed span, and the words before it that add CONTEXT_BONUS.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.3}
CONTEXT_WORDS = {
    "email": "mail|email|contact",
    "ip": "ip|address|server|host",
    "card": "card|visa|mastercard|amex|credit|debit|payment",
    "phone": "phone|tel|telephone|mobile|call|fax",
    "iban": "iban|account|bank|bic|swift",
    "ssn": "ssn|social security|taxpayer",
}
CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
MIN_SCORE = 0.6


def luhn_valid(number: Column) -> Column:
    """Whether a non-empty string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(number, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number (capitals and digits only) leaves remainder 1 modulo 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        char = F.substr(turned, place, F.lit(1))
        return F.when(char <= "9", (rest * 10 + char.cast("int")) % 97).otherwise(
            (rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."),
                        lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return luhn_valid(F.regexp_replace(match, "[^0-9]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    if kind == "iban":
        plain = F.regexp_replace(match, " ", "")
        return F.length(plain).between(15, 34) & mod97_valid(plain)
    if kind == "ssn":
        return ~match.rlike("^(?:000|666|9..)|-00-|-0000$")
    return F.lit(True)


def _proposed(kind: str, text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found) if kind in NEEDS else found


def _spans(kind: str, text: Column, matches: Column) -> Column:
    """Confirmed and scored spans: the text between the matches tells where each one lies."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    state = F.struct(F.lit(0).alias("at"),
                     F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)").alias("found"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.array_append(so_far["found"], F.struct(
            start.alias("start"), end.alias("end"), pair["match"].alias("match"))).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    located = F.aggregate(pairs, state, add, lambda done: done["found"])

    def scored(span: Column) -> Column:
        before = F.least(span["start"], F.lit(CONTEXT_CHARS))
        context = F.lower(F.substr(text, span["start"] - before + 1, before))
        bonus = F.when(context.rlike(rf"\b(?:{CONTEXT_WORDS[kind]})\b"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.round(F.least(F.lit(1.0), F.lit(SCORE[kind]) + bonus), 2).alias("score"))

    spans = F.transform(F.filter(located, lambda span: _confirmed(kind, span["match"])), scored)
    if kind not in BASE_KINDS:
        spans = F.filter(spans, lambda span: span["score"] >= MIN_SCORE)
    return F.when(F.size(matches) > 0, spans).otherwise(
        F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)"))


def find_spans(df: DataFrame, text: str = "text", output: str = "pii") -> DataFrame:
    """``df`` with column ``output``: an array of (kind, start, end, score) in the order of
    ``KINDS``, then of start. An existing column of that name is replaced."""
    whole, *matches = fresh_names(df, "whole", *(f"{kind}_matches" for kind in KINDS))
    filled = df.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    proposed = filled.withColumns({name: _proposed(kind, F.col(whole)) for kind, name in zip(KINDS, matches)})
    spans = F.concat(*(_spans(kind, F.col(whole), F.col(name)) for kind, name in zip(KINDS, matches)))
    return proposed.withColumn(output, spans).drop(whole, *matches)


def mask_spans(df: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """Replace each span in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark, named for the span that starts first. Texts without
    spans stay as they are, also null ones.
    """
    whole = F.col(text)
    state = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def add(so_far: Column, span: Column) -> Column:
        between = F.substr(whole, so_far["at"] + 1, span["start"] - so_far["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] < so_far["at"], F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), so_far["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"),
                     F.concat(so_far["parts"], F.array(between, mark)).alias("parts")))

    by_start = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    masked = F.aggregate(by_start, state, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(whole, done["at"] + 1)))
    return df.withColumn(text, F.when(F.size(F.col(spans)) > 0, masked).otherwise(whole))


def span_digest(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of the plain kinds, a checksum of their spans, and all spans as text."""
    found = find_spans(df.select(key, text), text, "pii").select(key, "pii")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(key, *(count(kind) for kind in BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"),
                        F.array_join(F.transform("pii", lambda s: s["score"].cast("string")), ",").alias("scores"))
