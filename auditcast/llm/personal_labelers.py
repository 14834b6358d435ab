"""Candidate patterns for personal data (PII), and the regex, gazetteer and context labelers that vote on matches.

Patterns target Java's regex engine. Their lookbehinds and possessive quantifiers don't change what matches; they keep
matching linear and prevent stack overflows on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Prior accuracy of each labeler.
LABELER_PRIORS = {
    "format": 0.95,
    "gazetteer": 0.8,
    "stop_list": 0.9,
    "cue": 0.85,
    "counter_cue": 0.9,
}

# Gazetteers, in lower case.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co uk us de fr es eu"
CARD_PREFIXES = (
    "30 34 35 36 37 38 40 41 42 43 44 45 46 47 48 49 51 52 53 54 55 60 62 65"
)
IBAN_COUNTRY_CODES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
STREET_NAMES = "main high church park oak pine maple cedar elm lake hill mill market station washington north south"
GIVEN_NAMES = """
    alice ana andrew anna barbara bob carlos carmen charles christopher daniel david elizabeth emily emma george hans
    james jane javier jean jennifer jessica john josé joseph juan julia karen klaus laura linda lisa luis maria marie
    mark mary matthew michael nancy olivia patricia paul peter pierre richard robert sarah sophie susan thomas william
"""
FAMILY_NAMES = """
    anderson bernard brown davis doe dubois dupont fernández fischer garcia garcía gonzález jackson johnson jones lee
    lópez martin martínez meyer miller moore müller rodríguez schmidt schneider smith taylor weber williams wilson
"""
NAME_STOP_WORDS = """
    a an and at by for from in is it of on that the this to with der die das und el la las le les los un une
    avenue city company general hall institute license new north public road school south street university version
"""
STREET_TYPES = "Street|Avenue|Road|Lane|Drive|Boulevard|Court|Place|Square|Terrace|Way|St|Ave|Rd|Blvd"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra"

# Context keywords that count as positive or negative evidence when they appear shortly before a candidate.
PHONE_CUES = (
    "call|cell|contact|fax|mobile|phone|reach|tel|telefon|telephone|téléphone|teléfono"
)
EMAIL_CUES = "contact|correo|courriel|e-mail|email|mail|mailto|reach|write"
NAME_CUES = f"{TITLES}|name|named|dear|signed|sincerely|regards|patient|author"
COUNTER_CUES = "build|invoice|isbn|order|part|ref|release|section|serial|sku|ticket|tracking|version|licensed"

DIGIT = "[0-9]"
CAPITALISED = r"\p{Lu}\p{Ll}++"
OBFUSCATED_AT = r" ?[\[({] ?(?i:at) ?[\])}] ?"
OBFUSCATED_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| dot )"


@dataclass(frozen=True)
class SpanFinder:
    """A candidate pattern for one ``kind`` of PII, together with its labeler configuration.

    ``pattern`` runs only on texts that match ``trigger``. ``is_well_formed`` returns true, false, or null to abstain.
    The ``parts`` regex extracts the tokens of a candidate that are looked up in the gazetteer and the stop list.
    """

    kind: str
    trigger: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    cues: str
    gazetteer: str = ""
    stop_list: str = ""
    parts: str = r"\p{L}+"
    is_base: bool = False

    def votes(self, match: Column) -> Column:
        """Return one vote per labeler in ``LABELER_PRIORS``: 1 for PII, -1 for not PII, 0 to abstain."""
        tokens = regexp_extract_all(lower(match["value"]), lit(self.parts), 0)

        def contains_any(words: str) -> Column:
            return (
                arrays_overlap(tokens, split(lit(" ".join(words.split())), " "))
                if words
                else lit(False)
            )

        def is_preceded_by(words: str) -> Column:
            return match["before"].rlike(
                rf"(?iu)(?<!\p{{L}})(?:{words})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
            )

        return array(
            coalesce(2 * self.is_well_formed(match["value"]).cast("int") - 1, lit(0)),
            contains_any(self.gazetteer).cast("int"),
            -contains_any(self.stop_list).cast("int"),
            is_preceded_by(self.cues).cast("int"),
            -is_preceded_by(COUNTER_CUES).cast("int"),
        )


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        return (
            when(idx % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(14, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_valid_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


FINDERS = (
    SpanFinder(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _is_not_null,
        EMAIL_CUES,
        TOP_LEVEL_DOMAINS,
        is_base=True,
    ),
    SpanFinder(
        "ip",
        DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        "address|client|host|ip|server",
        is_base=True,
    ),
    SpanFinder(
        "card",
        DIGIT,
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card_number,
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        CARD_PREFIXES,
        parts="^..",
        is_base=True,
    ),
    SpanFinder(
        "phone",
        DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        PHONE_CUES,
        is_base=True,
    ),
    SpanFinder(
        "email",
        r"[\[({]| dot ",
        rf"(?<![\w.+-])[\w.+-]++(?:{OBFUSCATED_AT}[\w-]++(?:(?:{OBFUSCATED_DOT}|\.)[\w-]++)++"
        rf"| at [\w-]++(?:{OBFUSCATED_DOT}[\w-]++)++)",
        _is_not_null,
        EMAIL_CUES,
        TOP_LEVEL_DOMAINS,
    ),
    SpanFinder(
        "phone",
        DIGIT,
        r"(?=[(0-9])(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w|[ .-][0-9])",
        lambda value: when(value.rlike(r"[ .)-][0-9]{3}[.-]"), True),
        PHONE_CUES,
    ),
    SpanFinder(
        "ssn",
        DIGIT,
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        "security|ssn",
    ),
    SpanFinder(
        "iban",
        DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[0-9][A-Z0-9]{3}){1,5}(?: ?[0-9]{1,3})?(?!\w)",
        _is_valid_iban,
        "account|compte|cuenta|iban|konto",
        IBAN_COUNTRY_CODES,
        parts="^..",
    ),
    SpanFinder(
        "birthdate",
        DIGIT,
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        lambda value: when(~value.rlike("(19|20)[0-9]{2}"), False),
        "birth|birthday|born|dob|geboren|nacida|nacido|né|née",
    ),
    SpanFinder(
        "address",
        DIGIT,
        rf"[0-9](?<![\w.].)[0-9]{{0,4}} (?:{CAPITALISED} ){{1,3}}(?:{STREET_TYPES})(?!\p{{L}})",
        lambda value: when(~value.endswith(" St"), True),
        "address|deliver|lives|living|resides|ship",
        STREET_NAMES,
    ),
    SpanFinder(
        "name",
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{TITLES}|Call|Contact|Dear|Hello|The)[. ])"
        rf"(?:{CAPITALISED}(?: \p{{Lu}}\.)?(?: {CAPITALISED}){{1,2}}|(?<=(?:{TITLES})\.? ){CAPITALISED})",
        lambda value: when(value.rlike(r"(?<!\S)(\S++) \1(?!\S)"), False),
        NAME_CUES,
        GIVEN_NAMES + FAMILY_NAMES,
        NAME_STOP_WORDS,
    ),
)
BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.is_base)
