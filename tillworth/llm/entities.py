"""PII detection rules: regex patterns for identifiers, addresses and secrets, and word lists for person names."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amélie Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma"
    " Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Monika Olivia"
    " Patricia Priya Sabine Sarah Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Alejandro Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James"
    " Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul Peter Pierre"
    " Rahul Richard Robert Stefan Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# Honorifics that precede a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Surname suffixes that indicate gender in Slavic languages and Greek.
GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|sk[ia]|ová|ος|ου|ης|ας)$"
)
# Street types. These follow the street name in English, are a suffix in German, and precede it in French and Spanish.
ENGLISH_STREETS = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace"
GERMAN_STREETS = "straße|strasse|gasse|allee"
FRENCH_STREETS = "rue|avenue|boulevard|chemin|impasse|quai"
SPANISH_STREETS = "Calle|Avenida|Paseo|Plaza"
# Articles and prepositions within French and Spanish street names.
PARTICLES = "de|del|des|du|la|las|le|les|los"
# Matches the non-identifying part of a single address word.
GENERIC_STREET_PART = f"(?i)(?:^(?:{ENGLISH_STREETS}|{FRENCH_STREETS}|{SPANISH_STREETS}|{PARTICLES})|{GERMAN_STREETS})$"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|sk-|[sr]k_live_)"
_SECRET_VALUE_CHAR = r"""[^\s"',;]"""
_SECRET_NAME = (
    r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
)
_SECRET_ASSIGNMENT = rf"""{_SECRET_NAME}(?:=|:(?= {{0,3}}(?:["']|{_SECRET_VALUE_CHAR}{{0,64}}\d))) {{0,3}}["']?(?:Bearer )?+"""
_WEB_TOKEN = r"(?:Bearer (?=[\w.~+/-]{0,64}\d)|(?=eyJ[\w-]{8,}+\.eyJ))[\w~+/-]{16,}+(?:\.[\w~+/-]++){0,4}"
_KEY_HEADER, _KEY_FOOTER = (
    f"-----{marker} [A-Z ]{{0,24}}PRIVATE KEY-----" for marker in ("BEGIN", "END")
)
_PLACE_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+){0,3}"
# Exclude years and fragments of longer numbers.
_HOUSE_NUMBER = r"(?<!\d[.,:])(?!(?:19|20)\d\d\b)[1-9]\d{0,4}+[A-Za-z]?(?![.,:-]\d)"
_NAMED_STREET = rf"(?:(?:{PARTICLES}) ){{0,2}}{_PLACE_NAME}(?: {_PLACE_NAME})?"
_NUMBER_FIRST_ADDRESS = rf"{_HOUSE_NUMBER}(?: (?:{_PLACE_NAME} ){{1,3}}(?:{ENGLISH_STREETS})|,? (?i:{FRENCH_STREETS}) {_NAMED_STREET})"
_STREET_ADDRESS = (
    rf"{_NUMBER_FIRST_ADDRESS}"
    rf"|(?:(?:{SPANISH_STREETS}) {_NAMED_STREET},?|\p{{Lu}}[\p{{L}}-]{{2,40}}(?i:{GERMAN_STREETS})) {_HOUSE_NUMBER}"
)


class EntityType(NamedTuple):
    """The detection pattern, non-identifying prefix and suffix, and normalization rule for one entity type.

    `grouped` values are compared by digits and uppercase letters only, so spacing and punctuation may vary.
    `verbatim` values are compared exactly. All other values are compared in lowercase.
    """

    pattern: str
    kept_start: str = "^"
    kept_end: str = "$"
    grouped: bool = False
    verbatim: bool = False


# Ordered by precedence: if several types match at the same position, the first is used.
ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
        kept_end=r"\.\p{L}+$",
    ),
    "private_key": EntityType(
        rf"{_KEY_HEADER}[A-Za-z0-9+/=\\\s]{{16,}}+{_KEY_FOOTER}",
        kept_start=f"^{_KEY_HEADER}",
        kept_end=f"{_KEY_FOOTER}$",
        verbatim=True,
    ),
    "secret": EntityType(
        rf"{_KEY_PREFIX}(?=[\w-]{{0,64}}[\dA-Z])[\w-]{{16,}}|{_WEB_TOKEN}"
        rf"|{_SECRET_ASSIGNMENT}(?!{_KEY_HEADER})(?={_SECRET_VALUE_CHAR}{{0,8}}[\p{{L}}\p{{N}}]){_SECRET_VALUE_CHAR}{{6,}}",
        kept_start=f"^(?:{_SECRET_ASSIGNMENT}|Bearer )?(?:{_KEY_PREFIX}|eyJ)?(?=.)",
        verbatim=True,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        grouped=True,
    ),
    "ipv6": EntityType(
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})"
    ),
    "mac": EntityType(r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}"),
    "ipv4": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "card": EntityType(
        r"\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})", grouped=True
    ),
    "ssn": EntityType(r"\d{3}-\d\d-\d{4}", grouped=True),
    "phone": EntityType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ().-]{0,2}\d){7,14}(?!\.\d)",
        kept_start=r"^(?:\+\d{1,3}(?=[ .(-])|\+\d|1(?=[ .(-]))?",
        grouped=True,
    ),
    "street": EntityType(_STREET_ADDRESS),
}
# Skip ordinary words quickly: every type has a digit or symbol in or right after its first word, or a fixed prefix.
_CANDIDATE_LOOKAHEAD = rf"""(?=\p{{L}}*+(?:[^\s.,]|\.\S| {{1,3}}[=:\d])|{_KEY_PREFIX}|(?=[A-Z])(?:Bearer|{SPANISH_STREETS}) )"""
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_SURNAME = r"(?:Ma?c|O')?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_NOT_STREET_LOOKAHEAD = (
    rf"(?!(?<=\d[A-Za-z]? )(?:{_PLACE_NAME} ){{1,3}}(?:{ENGLISH_STREETS}){_END})"
)
_PERSON_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}{_NOT_STREET_LOOKAHEAD}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?={_GIVEN_NAME} ))"
    rf"((?:{_GIVEN_NAME} ){{0,3}}{_SURNAME}){_END}"
)
# Every value contains its type's prefilter pattern. Each must start with a `_PREFILTER_START` character (rare in prose).
_PREFILTER_START = r"[\p{Lu}0123456789@=:_+-]"
_PREFILTER_PATTERNS = {
    "email": r"@[\p{L}\p{N}-]++\.",
    "private_key": _KEY_HEADER,
    "secret": rf"{_KEY_PREFIX}|[_-](?<={_KEY_PREFIX})|Bearer |J(?<=eyJ)|[=:](?<={_SECRET_NAME}.)",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
    "ipv6": rf":{_HEXTET}:(?:{_HEXTET})?:",
    "mac": r":\p{XDigit}{2}:\p{XDigit}{2}:",
    "ipv4": r"\d\.\d++\.\d++\.\d",
    "card": r"\d{4}[ -]?\d{4}",
    "ssn": r"-\d\d-\d{4}",
    "phone": r"\d{3}[ .-]\d{4}|\+\d",
    "street": rf"{_NUMBER_FIRST_ADDRESS}|(?:{SPANISH_STREETS}) |\d(?<=(?i:{GERMAN_STREETS}) .)",
}


def may_have_mentions(text: Column) -> Column:
    """Cheaply check whether `mention_pattern` could match, with no false negatives and few false positives."""
    prefilter = "|".join(
        [*(_PREFILTER_PATTERNS[name] for name in ENTITY_TYPES), _PERSON_NAME]
    )
    # Consuming the first character and then looking behind skips other characters faster than a leading lookahead.
    return text.rlike(f"{_PREFILTER_START}(?<=(?={prefilter}).)")


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of all person names. A name is a surname after an honorific or a known given name."""
    names = regexp_extract_all(text, lit(_PERSON_NAME), 1)
    return sort_array(
        array_distinct(flatten(transform(names, lambda name: split(name, " ")))),
        asc=False,
    )


def mention_pattern(name_words: Column) -> Column:
    """Build a regex matching all `ENTITY_TYPES` and every word from `extract_name_words`, even on its own."""
    identifiers = f"{_CANDIDATE_LOOKAHEAD}(?:{'|'.join(entity_type.pattern for entity_type in ENTITY_TYPES.values())})"
    pattern_prefix = rf"{_START}(?:{identifiers}|(?=\p{{Lu}})(?:(?!)"
    return concat(concat_ws("|", lit(pattern_prefix), name_words), lit(f")){_END}"))


def classify_mention(mention: Column) -> Column:
    """Classify a `mention_pattern` match as a key of `ENTITY_TYPES`, 'given' or 'surname'."""
    label = when(mention.isin(ALL_GIVEN_NAMES), "given")
    for name, entity_type in ENTITY_TYPES.items():
        label = label.when(mention.rlike(rf"^(?:{entity_type.pattern})\z"), name)
    return label.otherwise("surname")
