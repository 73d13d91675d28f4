"""Synthetic names, addresses and titles, built from syllables and short word lists."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws

from reelmart.functions.draws import RowRandomGenerator

_WORD_PREFIXES = "B Br C D Dr F G H J K L M N P R S St T V W".split()
_VOWELS = "a e i o u".split()
_GIVEN_NAME_SUFFIXES = "ra lin mon na ris vel dan sa lo ren mi tte".split()
_FAMILY_NAME_SUFFIXES = (
    "lby rton wick nsen ldo rrow mmer ssel ndry ckett lman rvik zzi nford".split()
)
_STREET_TYPES = "Street Avenue Road Lane Court Way Drive Place".split()
_TOWN_SUFFIXES = "rville nburg lford mport sdale xfield nbridge rhaven".split()
_TITLE_ADJECTIVES = """
    amber bitter broken burning crimson distant electric endless fallen frozen gentle golden hidden
    hollow iron last lonely lucky midnight northern paper quiet restless secret silver stolen
    sunken velvet wild winter
""".split()
_TITLE_NOUNS = """
    anthem bridge canyon carnival compass crown echo empire garden harbor harvest horizon island
    journey lantern letter mirror orchard parade promise river signal station storm summit
    tide tower valley voyage witness
""".split()


def random_person_name(rng: RowRandomGenerator, name: str) -> Column:
    """Generate a given name followed by a family name."""
    given_name = _random_word(rng, f"{name}/given", _GIVEN_NAME_SUFFIXES)
    return concat_ws(
        " ", given_name, _random_word(rng, f"{name}/family", _FAMILY_NAME_SUFFIXES)
    )


def random_street_address(rng: RowRandomGenerator, name: str) -> Column:
    """Generate a house number followed by a street name."""
    return concat_ws(
        " ",
        rng.integer(f"{name}/house", 1, 9999).cast("string"),
        _random_word(rng, f"{name}/street", _FAMILY_NAME_SUFFIXES),
        rng.choice(f"{name}/kind", _STREET_TYPES),
    )


def random_postal_address(rng: RowRandomGenerator, name: str) -> Column:
    """Generate a street address with a town and postal code on a second line."""
    town = _random_word(rng, f"{name}/town", _TOWN_SUFFIXES)
    postal_code = rng.integer(f"{name}/code", 10_000, 99_999).cast("string")
    return concat_ws(
        "\n", random_street_address(rng, name), concat_ws(" ", town, postal_code)
    )


def random_movie_title(rng: RowRandomGenerator, name: str) -> Column:
    """Generate an adjective and a noun prefixed with random syllables (900 million combinations)."""
    adjective = rng.choice(f"{name}/quality", _TITLE_ADJECTIVES)
    syllables = (_random_word(rng, f"{name}/syllable/{i}", [""]) for i in range(2))
    return concat_ws(
        " ",
        adjective,
        concat(*syllables, _random_word(rng, f"{name}/thing", _TITLE_NOUNS)),
    )


def _random_word(rng: RowRandomGenerator, name: str, suffixes: list[str]) -> Column:
    return concat(
        rng.choice(f"{name}/opening", _WORD_PREFIXES),
        rng.choice(f"{name}/vowel", _VOWELS),
        rng.choice(f"{name}/ending", suffixes),
    )
