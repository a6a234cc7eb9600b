"""Reference data and helpers for detecting personal names and generating surrogates of the same gender and script."""

import random
import unicodedata
from functools import cache

# Common given names, by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "alice amelia anna barbara camille carmen caroline catherine charlotte claire claudia elena "
    "elizabeth emily emma fatima hannah ingrid isabel jane jennifer jessica julia karen laura linda lucia margaret "
    "maria marie mary monika natalie olivia patricia priya sarah sofia sophie susan",
    (
        "latin",
        "male",
    ): "ahmed alexander andrew antonio benjamin carlos charles christopher daniel david diego edward "
    "françois george henry jacques james javier john joseph juan jürgen klaus louis lukas manuel matthew michael "
    "miguel mohammed pablo paul peter pierre richard robert stefan thomas william wolfgang",
    (
        "cyrillic",
        "female",
    ): "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей борис владимир дмитрий иван игорь михаил николай павел сергей",
    ("greek", "female"): "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("arabic", "male"): "إبراهيم أحمد خالد محمد محمود مصطفى يوسف",
    ("devanagari", "female"): "अंजलि अनीता नेहा प्रिया राधिका सुनीता",
    ("devanagari", "male"): "अमित अर्जुन राजेश राहुल संजय सुरेश",
}
# Honorifics, by the gender they indicate. A trailing full stop is optional.
TITLES = {
    "female": "Mrs. Ms. Miss Frau Madame Mme. Mlle. Señora Sra. Srta. Госпожа Κυρία السيدة श्रीमती सुश्री",
    "male": "Mr. Herr Monsieur Señor Sr. Господин Κύριος السيد श्री",
    "unknown": "Dr. Prof.",
}
# Phrases that precede a name.
INTRODUCTION_PHRASES = (
    "My name is",
    "Full name:",
    "Ich heiße",
    "Je m'appelle",
    "Me llamo",
    "Mi chiamo",
    "Меня зовут",
)
# Suffixes for generated given names, and gendered surname suffixes ordered so that longer ones match first.
GIVEN_NAME_SUFFIXES = {
    "female": {
        "latin": "ina",
        "cyrillic": "ина",
        "greek": "ία",
        "arabic": "ة",
        "devanagari": "िता",
    },
    "male": {
        "latin": "us",
        "cyrillic": "ий",
        "greek": "ος",
        "arabic": "ان",
        "devanagari": "ेश",
    },
}
SURNAME_SUFFIXES = "ская ский ова ева ина ов ев ин όπουλος οπούλου ίδης ίδου άκης άκη ος ου ová ska ski ova ov".split()
# Consonants and vowels used to generate pseudowords.
LETTERS_BY_SCRIPT = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "greek": ("βγδζθκλμνπρτφχ", "αειου"),
    "arabic": ("بتجحدرزسفكلمن", "اوي"),
    "devanagari": ("कगचजतदनपबमरलवस", "ािीुेो"),
}

GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}


def detect_script(word: str) -> str:
    """Return the lowercase script name of a word's first letter, taken from its Unicode name."""
    return unicodedata.name(word[0], "latin").split()[0].lower()


def generate_pseudoword(reference: str, length: int, rng: random.Random) -> str:
    """Generate a `length`-letter word in the script of `reference`, pronounceable for scripts in `LETTERS_BY_SCRIPT`."""
    letter_groups = LETTERS_BY_SCRIPT.get(detect_script(reference)) or [
        _nearby_script_letters(reference[0])
    ]
    return "".join(
        rng.choice(letter_groups[i % len(letter_groups)]) for i in range(length)
    )


def split_surname(surname: str) -> tuple[str, str]:
    """Split a surname into its family stem and its gendered suffix, which may be empty."""
    suffix = next(
        (
            ending
            for ending in SURNAME_SUFFIXES
            if surname.endswith(ending) and len(surname) > len(ending) + 1
        ),
        "",
    )
    return surname.removesuffix(suffix), suffix


@cache
def _nearby_script_letters(letter: str) -> str:
    block_start = ord(letter) // 128 * 128
    category_and_script = (unicodedata.category(letter), detect_script(letter))
    block_chars = map(chr, range(block_start, block_start + 128))
    return "".join(
        char
        for char in block_chars
        if (unicodedata.category(char), detect_script(char)) == category_and_script
    )
