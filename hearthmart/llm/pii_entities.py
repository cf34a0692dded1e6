"""PII definitions: regex patterns for structured entities and lexicons for person names."""

from dataclasses import dataclass

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAME = (
    r"(?i:(?:[a-z]{1,16}+_){0,3}(?:passw(?:or)?d|secret|token|(?:api|access)_?key))"
)
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

WORD_START = rf"(?<!{_WORD_CHARACTER})"
WORD_END = rf"(?!{_WORD_CHARACTER})"


@dataclass(frozen=True)
class Pattern:
    """A PII mention pattern: a preserved ``label`` prefix followed by the ``value`` to replace."""

    kind: str
    value: str
    label: str = ""

    def regex(self) -> str:
        """Return the regex for the full mention, with no capturing groups."""
        return f"(?:{self.label})(?:{self.value})"


# Mentions that begin with a letter or any word character, tried in this order.
WORDY_PATTERNS = (
    Pattern(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    Pattern("secret", r"[A-Z0-9]{16}", label="A[KS]IA"),
    Pattern(
        "secret",
        r"[A-Za-z0-9_-]{20,}+",
        label="gh[oprsu]_|sk-|[sr]k_live_|xox[abp]-|AIza",
    ),
    Pattern(
        "secret",
        r"(?=[^\s\x22']*?[\p{L}\p{N}])[^\s\x22']{5,}[^\s\x22'.,;)]",
        label=rf"{_SECRET_NAME}[\x22']?(?: ?= ?[\x22']?|: ?[\x22']|: ?(?=\S*?\d))",
    ),
    Pattern(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?"
    ),
    Pattern("ipv6", r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}"),
)

# Mentions that begin with a digit, a plus sign or a parenthesis, tried in this order.
NUMERIC_PATTERNS = (
    Pattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    Pattern(
        "card",
        r"\d{15,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    ),
    Pattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    Pattern(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        label=r"(?:\+\d{1,3}[ .-]?)?",
    ),
    Pattern(
        "phone",
        r"(?=(?:[ .()-]{0,2}\d){7})\(?\d{1,12}\)?(?:[ .-]\d{2,8}(?!\d|\.\d+\.)){0,4}",
        label=r"\+(?:\d{1,3}[ .-]|\d)",
    ),
)

PATTERNS = WORDY_PATTERNS + NUMERIC_PATTERNS

# Entity kinds compared by letters and digits only, and the one kind that is case-sensitive.
UNPUNCTUATED_KINDS = ("card", "iban", "phone", "ssn")
CASE_SENSITIVE_KIND = "secret"

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()


@dataclass(frozen=True)
class NameLexicon:
    """A script's common given names, plus syllables and suffixes for generating synthetic names."""

    given: dict[str, str]
    syllables: str
    given_endings: dict[str, str]
    family_endings: dict[str, str]


NAMES = {
    "Latin": NameLexicon(
        given={
            "female": "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma "
            "Fatima Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary María "
            "Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula",
            "male": "Ahmed Antonio Bob Carlos Daniel David François Hans Jacques James Javier Jean "
            "John Joseph José Juan Klaus Louis Luis Lukas Michael Miguel Mohammed Paul Peter "
            "Pierre Richard Robert Stefan Thomas William Wolfgang",
        },
        syllables="bal ber cor dal fen gar hal jor kel lan lor mar mel nor ral sel tam val ver wil",
        given_endings={"female": "a ina ella ia", "male": "o us an ik"},
        family_endings={"neutral": "son ton er ley ez ard"},
    ),
    "Cyrillic": NameLexicon(
        given={
            "female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        syllables="бел бор вел гор дан зар кам лад мил мир рад свет тих яр",
        given_endings={"female": "ана ина ослава", "male": "ий омир ослав"},
        family_endings={"female": "ова ина ская", "male": "ов ин ский"},
    ),
    "Greek": NameLexicon(
        given={
            "female": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
            "male": "Γεώργιος Γιώργος Δημήτριος Ιωάννης Νικόλαος",
        },
        syllables="βαλ γαλ δημ καλ λαμ μαρ μελ νικ παν τιμ φιλ χαρ",
        given_endings={"female": "ία ίνη ίκη", "male": "ίας ίνος έας"},
        family_endings={"female": "ίδου άκη άτου", "male": "ίδης άκης άτος"},
    ),
}

GIVEN_NAME_GENDERS = {
    name: gender
    for lexicon in NAMES.values()
    for gender, names in lexicon.given.items()
    for name in names.split()
}

# Suffixes that mark a family name as female; Latin-script family names are gender-neutral.
FEMALE_FAMILY_NAME = r"[ая]$|^\p{IsGreek}.*[^ςσ]$"

# Inclusive code point range (first, last) of the replacement letters for each script.
LETTER_RANGES = {
    "Latin": "az",
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Hebrew": "את",
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가갿",
    "Han": "一丿",
}
