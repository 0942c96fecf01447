"""Reference data for detecting and generating person names (Latin, Cyrillic and Greek) and street addresses."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple


class Script(NamedTuple):
    """A script's common given names by gender, plus the letters and suffixes used to generate synthetic names."""

    given_names: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, list[str]]


SCRIPTS = {
    "LATIN": Script(
        {
            "female": """alice amelia ana anna barbara camille carmen charlotte chloé claire elena elizabeth emily emma
                fatima hannah isabel jane jennifer jessica julia laura linda lucía margaret maria marie mary maría
                monika nathalie olivia patricia petra priya sabine sarah sofia sophie susan ursula""".split(),
            "male": """ahmed andrew antonio bob carlos charles daniel david françois george hans jacques james javier
                jean john joseph josé juan jürgen klaus louis lukas manuel matthew michael miguel mohammed nicolas
                oliver paul peter pierre rahul richard robert stefan thomas william wolfgang""".split(),
        },
        "bdfghklmnprstv",
        "aeiou",
        {
            "female": ["a", "ia", "ine", "ella"],
            "male": ["o", "us", "an", "ert"],
            "": ["er", "ez", "ont", "ley"],
        },
    ),
    "CYRILLIC": Script(
        {
            "female": "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
            "male": "александр алексей андрей владимир дмитрий иван михаил николай пётр сергей".split(),
        },
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": ["а", "ия", "ина"], "male": ["ий", "ан", "ей"], "": [""]},
    ),
    "GREEK": Script(
        {
            "female": "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία".split(),
            "male": "γεώργιος γιώργος δημήτρης ιωάννης κώστας νίκος χρήστος".split(),
        },
        "βγδκλμνπρτ",
        "αειο",
        {"female": ["α", "η"], "male": ["ος", "ης"], "": [""]},
    ),
}

GENDERS = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra"], "female"
    ),
    **dict.fromkeys(["Mr", "Sir", "Monsieur", "Herr", "Señor", "Sr"], "male"),
    **dict.fromkeys(["Dr", "Prof"], ""),
}

# Gender-specific suffixes of Russian and Greek surnames.
GENDERED_ENDINGS = (
    "ова",
    "ева",
    "ина",
    "ская",
    "ов",
    "ев",
    "ин",
    "ский",
    "ου",
    "ος",
    "ης",
    "ας",
)

# English, French, Spanish and German street keywords, keyed by position relative to the street name.
STREET_WORDS = {
    "after": ("Street", "Road", "Avenue", "Lane", "Boulevard"),
    "before": ("rue", "avenue", "boulevard", "calle", "avenida"),
    "particle": ("de", "del", "des", "du", "la"),
    "ending": ("straße", "strasse", "gasse", "allee", "weg"),
}


def detect_script(word: str) -> Script:
    """Return the script of the word's first character, defaulting to Latin for unsupported scripts."""
    return SCRIPTS.get(
        unicodedata.name(word[0], "").partition(" ")[0], SCRIPTS["LATIN"]
    )
