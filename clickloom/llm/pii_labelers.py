"""PII types and the weak labelers that vote on their candidates: 1 for positive, -1 for negative, 0 to abstain."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("regex", "gazetteer", "context")

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = (
    "alice|ana|andrew|anna|anne|antonio|barbara|carlos|carmen|charles|claire|daniel|david|elizabeth|emily|emma|george|"
    "hans|isabel|james|jane|jean|jennifer|jessica|john|jose|josé|joseph|juan|julia|karen|klaus|laura|linda|lisa|luis|"
    "maria|maría|marie|mary|matthew|michael|michel|miguel|monika|nancy|olivia|patricia|paul|peter|pierre|richard|"
    "robert|sarah|sophie|stefan|susan|thomas|ursula|william|wolfgang"
)
SURNAMES = (
    "anderson|becker|bernard|brown|clark|davis|doe|dubois|durand|fernández|fischer|garcia|garcía|gonzález|harris|"
    "jackson|johnson|jones|lee|lewis|lopez|lópez|martin|martinez|martínez|meyer|miller|moore|moreau|müller|robinson|"
    "rodriguez|rodríguez|sánchez|schmidt|schneider|smith|taylor|thompson|wagner|walker|weber|williams|wilson"
)
# Words indicating that a capitalised phrase is not a person's name.
INSTITUTIONS = (
    "airport|avenue|bank|center|church|city|college|company|foundation|group|hospital|hotel|inc|institute|license|"
    "ltd|museum|park|public|river|road|school|states|street|university|version"
)
MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|mail|orange|outlook|proton|protonmail|yahoo"
)
ROLE_MAILBOXES = "admin|contact|info|no-reply|noreply|sales|support|webmaster"
STREET_TYPES = "avenue|ave|boulevard|blvd|court|drive|lane|place|road|rd|square|street|st|terrace|way"
# Payment card issuer prefixes, country calling codes, toll-free area codes and non-public network prefixes.
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
CALLING_CODES = "1|7|31|32|33|34|39|41|43|44|49|52|55|61|81|86|91"
TOLL_FREE = "800|833|844|855|866|877|888"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
# Context keywords that precede contact details, and those that precede non-PII identifiers.
MAIL_CUES = "contact|e-?mail|mail|reach|write"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
IMPERSONAL_CUES = "build|chapter|invoice|isbn|item|model|order|part|release|section|serial|sku|ticket|tracking|version"

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NEVER_MATCH_PATTERN = "(?!)"


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & _passes_luhn(
        _extract_digits(value)
    )


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII.

    Attributes:
        pattern: Regex that finds candidates. Look-behinds and possessive quantifiers keep matching linear and avoid
            stack overflows. A look-behind is cheapest after the first character, which rules out most positions.
        needs: Cheap prefilter that every text containing a candidate passes.
        well_formed: The regex labeler: validates the value's format or checksum, or returns null to abstain.
        listed: Case-insensitive regex for values that the gazetteer labeler marks positive.
        barred: Case-insensitive regex for values that the gazetteer labeler marks negative.
        cues: Keywords for the context labeler, which marks a candidate positive if it closely follows one.
        certain: Whether a well-formed candidate counts as PII regardless of the other labelers' votes.
        plausible: Predicate that selects which regex matches become candidates.
    """

    name: str
    pattern: str
    needs: Callable[[Column], Column]
    well_formed: Callable[[Column], Column]
    cues: str
    listed: str = NEVER_MATCH_PATTERN
    barred: str = NEVER_MATCH_PATTERN
    certain: bool = False
    plausible: Callable[[Column], Column] = F.isnotnull

    def votes(self, match: Column) -> Column:
        """Return the votes for one match from `regex_matches`, in `LABELERS` order."""
        value, before = match["value"], match["before"]
        has_pii_cue = before.rlike(rf"(?iU)\b(?:{self.cues})\b\W*(?:\w+\W+){{0,2}}$")
        has_non_pii_cue = before.rlike(
            rf"(?iU)\b(?:{IMPERSONAL_CUES})\b(?:\W+(?:id|no|number))?\W*$"
        )
        return F.array(
            F.coalesce(2 * self.well_formed(value).cast("int") - 1, F.lit(0)),
            F.when(value.rlike(f"(?iU){self.barred}"), -1)
            .when(value.rlike(f"(?iU){self.listed}"), 1)
            .otherwise(0),
            F.when(has_non_pii_cue, -1).when(has_pii_cue, 1).otherwise(0),
        )


# Features the final classifier uses in addition to the votes, as (match field, regex) pairs.
SPAN_FEATURES = {
    "opens_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
    "follows_label": ("before", r"[:=] ?\z"),
    "is_enclosed": ("before", r"[\"'(<\[]\z"),
    "runs_on": ("after", r"^[\p{L}\p{N}_/]"),
    "is_grouped": ("value", "[ -]"),
}


def extract_span_features(match: Column) -> Column:
    return F.array(
        *(
            match[field].rlike(pattern).cast("int")
            for field, pattern in SPAN_FEATURES.values()
        )
    )


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=lambda text: text.contains("@"),
        well_formed=F.isnotnull,
        cues=MAIL_CUES,
        listed=rf"@(?:{MAIL_PROVIDERS})[0-9]*\.",
        barred=f"^(?:{ROLE_MAILBOXES})@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        needs=_has_digit,
        well_formed=lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        cues="address|client|host|ip|login|server",
        barred=rf"^(?:{PRIVATE_NETWORKS})\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_has_digit,
        well_formed=_is_card,
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        listed=f"^(?:{CARD_ISSUERS})",
        barred="^[0189]",
        certain=True,
        plausible=lambda value: F.length(_extract_digits(value)).between(13, 19),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_has_digit,
        well_formed=lambda value: F.length(_extract_digits(value)).between(8, 15),
        cues=PHONE_CUES,
        listed=rf"^\+(?:{CALLING_CODES})",
        barred=r"^\+0",
        certain=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=lambda text: text.contains("[at") | text.contains("(at"),
        well_formed=lambda value: value.rlike(r"\W[a-z]{2,6}$"),
        cues=MAIL_CUES,
        listed=rf"\b(?:{MAIL_PROVIDERS})\b",
        barred=rf"^(?:{ROLE_MAILBOXES})\b",
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        needs=_has_digit,
        well_formed=lambda value: F.when(
            value.rlike(r"^(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-"), True
        ),
        cues=PHONE_CUES,
        barred=rf"^\(?(?:{TOLL_FREE})",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w+-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs=_has_digit,
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        cues="security|social|ssn|taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs=_has_digit,
        well_formed=_is_iban,
        cues="account|compte|cuenta|iban|konto|transfer",
        listed=f"^(?:{IBAN_COUNTRIES})",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]?[./][0-9]{1,2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{2})(?![./-]?[0-9])",
        needs=_has_digit,
        well_formed=lambda value: F.when(~value.rlike(r"\b(?:19|20)[0-9]{2}\b"), False),
        cues="birth|birthday|born|dob|geboren|nacida|nacido|né|née",
    ),
    PiiKind(
        "address",
        r"[0-9](?<![\w.,-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        needs=_has_digit,
        well_formed=lambda value: F.when(value.startswith("0"), False),
        cues="address|deliver|lived|lives|living|resides|ship",
        listed=f" (?:{STREET_TYPES})$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})(?<!Ask|Call|Contact|Dear|Dr|Hello|Hi|Miss|Mr|Mrs|Ms|The)"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}+",
        needs=F.isnotnull,
        well_formed=lambda value: F.when(value.rlike(r"^(\S+) \1"), False).when(
            value.rlike(r" \p{Lu}\. "), True
        ),
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|named|señor|señora|signed|sincerely",
        listed=f"^(?:{GIVEN_NAMES}) | (?:{SURNAMES})$",
        barred=rf"\b(?:{INSTITUTIONS})\b",
    ),
)
