"""PII candidate detectors and the labelers that vote on each candidate.

A labeler receives the candidate's `value` and the context `before` and `after` it. It votes 1 for
PII, -1 for not PII, or 0 to abstain. All patterns run in linear time and constant stack space,
regardless of match length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ["form", "check", "gazetteer", "cue", "isolation"]

# Gazetteers: common given names and surnames in English, German, French and Spanish; street
# suffixes; mail providers; card issuer prefixes; country calling codes; and access key prefixes.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen
    Catherine Charles Christine Claire Daniel David Elena Elizabeth Emily Emma Francisco François
    George Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Karl Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Margaret Maria
    María Marie Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Pablo Patricia Paul Pedro
    Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
""".split()
SURNAMES = """
    Anderson Becker Bernard Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Hernández Hoffmann Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau
    Müller Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber
    Williams Wilson
""".split()
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St".split()
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
CARD_ISSUERS = r"^(?:2[2-7]|3[04-8]|4|5[1-5]|6[0245])"
CALLING_CODES = r"^\+(?:1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
KEY_PREFIXES = r"^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"

# Context words before a candidate that suggest it is not PII of any kind.
IMPERSONAL_CUES = (
    "build|checksum|commit|hash|invoice|isbn|md5|order|serial|sha[0-9]*|sku|version"
)

_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|write"
_NAME_CUES = "contact|dear|dr|frau|hello|herr|hi|madame|monsieur|mr|mrs|ms|name|prof|señora?|signed"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AT_MOST_TWO_WORDS = r"(?:\P{L}++\p{L}++){0,2}\P{L}+"
_AT, _DOT = (rf" ?[\[(]{word}[\])] ?" for word in ("at", "dot"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return F.coalesce(in_range, F.lit(False))


def _is_card(value: Column) -> Column:
    """Return whether `value` has 14 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        product = digit.cast("int") * (idx % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _any_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


@dataclass(frozen=True)
class Detector:
    """A candidate regex and the configuration for its labelers.

    If `base_kind` is set, a match of `pattern` that passes `check` always gets that kind. Other
    matches get `added_kind`, if it is set and the classifier accepts them. `clue` is a prefilter
    regex: texts that fail it cannot contain a match and are skipped.
    """

    pattern: str
    clue: str
    cues: str
    base_kind: str | None = None
    added_kind: str | None = None
    check: Callable[[Column], Column] | None = None
    good_form: str | None = None
    bad_form: str | None = None
    listed: str | None = None
    must_be_listed: bool = False

    def votes(self, value: Column, before: Column, after: Column) -> Column:
        """Return an array of votes for a candidate, in `LABELERS` order."""

        def matches(pattern: str | None) -> Column:
            return F.lit(False) if pattern is None else value.rlike(pattern)

        def is_preceded_by(cues: str) -> Column:
            return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){_AT_MOST_TWO_WORDS}$")

        is_partial_token = before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(
            r"^[\p{L}\p{N}_]"
        )
        return F.array(
            _vote(matches(self.good_form), matches(self.bad_form)),
            _vote(self.check(value), F.lit(True)) if self.check else F.lit(0),
            _vote(matches(self.listed), F.lit(self.must_be_listed)),
            _vote(is_preceded_by(self.cues), is_preceded_by(IMPERSONAL_CUES)),
            _vote(F.lit(False), is_partial_token),
        )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)


# Spans with the same start offset are reported in this order.
DETECTORS = [
    Detector(
        # Anchoring at the start of a run of address characters, or at the end of the previous
        # match, finds the same leftmost matches without repeatedly rescanning long words.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        cues=_MAIL_CUES,
        base_kind="email",
        check=lambda value: value.contains("@"),
        good_form=r"\.[A-Za-z]{2,}+$",
        listed=_any_word_pattern(MAIL_PROVIDERS),
    ),
    Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="[0-9]",
        cues="address|client|from|host|ip",
        base_kind="ip",
        check=_is_ip,
    ),
    Detector(
        r"[0-9](?:[ -]?[0-9])++",
        clue="[0-9]",
        cues="account|amex|card|carte|karte|konto|mastercard|tarjeta|visa",
        base_kind="card",
        added_kind="account",
        check=_is_card,
        good_form=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        bad_form=r"^.{0,11}$|^.{24}",
        listed=CARD_ISSUERS + ".{12,21}$",
    ),
    Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="[0-9]",
        cues=_PHONE_CUES,
        base_kind="phone",
        added_kind="telephone",
        check=_is_phone,
        good_form=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,4}\)?){2,5}$",
        bad_form=r"^.{0,7}$|^.{24}",
        listed=CALLING_CODES + ".{6,20}$",
    ),
    Detector(
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        r"|(?<![0-9][ .-])(?<![0-9])0[1-9](?:[ ./-]?[0-9]){7,10}+(?![ .-]?[0-9])",
        clue="[0-9]",
        cues=_PHONE_CUES,
        added_kind="telephone",
        good_form=r"^(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-....$|^0.(?: ..){4}$",
        bad_form=r"^..[./-]..[./-](?:19|20)",
    ),
    Detector(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        clue="[0-9]",
        cues="security|ssn|taxpayer",
        added_kind="ssn",
        check=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
    ),
    Detector(
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        clue="[0-9]",
        cues="apikey|auth|bearer|key|passwd|password|secret|token",
        added_kind="secret",
        good_form=r"^[0-9a-f]{32,64}$|^(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]{32,}+$",
        bad_form=r"[a-z]{3}[_-][a-z]{3,}+[_-][a-z]{3}",
        listed=KEY_PREFIXES,
    ),
    Detector(
        rf"(?<![0-9.])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        clue="[0-9]",
        cues="address|adresse|dirección|lives?|living|resides?|ship",
        added_kind="address",
        listed=_any_word_pattern(STREET_WORDS),
        must_be_listed=True,
    ),
    Detector(
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++",
        clue=r"[\[(]at",
        cues=_MAIL_CUES,
        added_kind="mailbox",
        good_form=r"[ .\])][a-z]{2,4}$",
        listed=_any_word_pattern(MAIL_PROVIDERS),
    ),
    Detector(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?iu:{_NAME_CUES}))"
        rf"(?: {_CAPITALISED})++",
        clue=" ",
        cues=_NAME_CUES,
        added_kind="name",
        bad_form=r"^(\S++) \1\b|^(?:\S++ ){4}",
        listed=_any_word_pattern(GIVEN_NAMES + SURNAMES),
        must_be_listed=True,
    ),
]

BASE_KINDS = [detector.base_kind for detector in DETECTORS if detector.base_kind]
