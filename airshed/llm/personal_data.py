"""Find and mask personal data in texts.

Patterns propose spans, checks confirm them (address ranges, digit counts, the
Luhn sum of card numbers, the mod-97 remainder of bank accounts), and words
shortly before a span raise its score. E-mail and network addresses, cards and
phone numbers are always reported once confirmed; bank accounts and national
numbers only if their score reaches the threshold.

Everything is built from column expressions. A null text holds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.spans import let, matches, replace_matches


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digit sum must end in 0."""
    def weighed(char: Column, i: Column) -> Column:
        value = char.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The first four characters move to the end, letters count from 10, the remainder must be 1."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (total * 100 + code - 55) % 97).otherwise((total * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


# Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN "
    "SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Accounts of each country's length, written in one piece or in groups of four."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{groups}}}"
                     + (f"\\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _card(found: Column) -> Column:
    return let(_digits(found), lambda d: F.length(d).between(16, 19) & passes_luhn(d))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what it looks like, what confirms it, which words support it."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    words: str
    score: float
    always: bool = True


# Each pattern starts where a run of its first characters starts (or at the end
# of the previous match), so long runs are read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), "mail|contact|write|kontakt|correo|courriel", 0.8),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), "ip|host|server|address|adresse", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, "card|visa|credit|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda found: F.length(_digits(found)).between(8, 15), "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", _account_pattern(), passes_mod97, "iban|account|bank|konto|compte|cuenta", 0.7, always=False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$"), "ssn|social security|national|identity", 0.3,
         always=False),
)
ALWAYS = tuple(kind.name for kind in KINDS if kind.always)


def _score(kind: Kind, before: Column) -> Column:
    return F.when(F.lower(before).rlike(rf"\b(?:{kind.words})"), kind.score + 0.2).otherwise(kind.score)


def _accepted(kind: Kind, found: Column, before: Column, least_score: float) -> Column:
    return kind.confirmed(found) if kind.always else kind.confirmed(found) & (_score(kind, before) >= least_score)


def find_personal_data(documents: DataFrame, least_score: float = 0.5, text: str = "text",
                       output: str = "personal_data") -> DataFrame:
    """Add an array of spans (``kind``, ``start``, ``end``, ``score``), by kind as listed, then start.

    A column already named like the output is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: Kind) -> Column:
        accepted = F.filter(matches(whole, kind.pattern, across=True),
                            lambda s: _accepted(kind, s["found"], s["before"], least_score))
        return F.transform(accepted, lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            _score(kind, s["before"]).alias("score")))

    return documents.withColumn(output, F.concat(*map(spans, KINDS)))


def mask_personal_data(text: Column, least_score: float = 0.5) -> Column:
    """The text with each confirmed span exchanged for its kind in angle brackets.

    Kinds are masked one after another, those that can hold others first. A null
    text stays null.
    """
    order = ("email", "phone", "iban", "card", "national_id", "ip")

    def masked(own: Column, kind: Kind) -> Column:
        return replace_matches(own, kind.pattern, lambda found, before: F.when(
            _accepted(kind, found, before, least_score), f"<{kind.name.upper()}>").otherwise(found), across=True)

    def after(own: Column, kinds: list[Kind]) -> Column:
        return let(masked(own, kinds[0]), lambda rest: after(rest, kinds[1:])) if kinds else own

    return after(text, sorted(KINDS, key=lambda kind: order.index(kind.name)))
